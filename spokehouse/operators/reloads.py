"""Operations on typed incoming batches before they are merged into the history.

A load is the set of rows that share a batch time and a load time. Only the latest load of each batch is kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.operators.relational import broadcast_if_small, semi_join
from spokehouse.scratch import materialize, self_contained

_READING_COLUMNS = [name for name in schemas.HISTORY.names if name != "created_at"]


def summarize_incoming_batches(incoming: DataFrame) -> DataFrame:
    """Return one row per batch time with its number of `loads` and its latest `created_at`."""
    return materialize(
        incoming.groupBy("execution_date").agg(
            F.count_distinct("created_at").alias("loads"),
            F.max("created_at").alias("created_at"),
        )
    )


def keep_latest_loads(incoming: DataFrame, batch_summary: DataFrame) -> DataFrame:
    """Return the rows of each batch's latest load, as found by `summarize_incoming_batches`, including duplicates."""
    return semi_join(
        incoming,
        broadcast_if_small(batch_summary.select("execution_date", "created_at")),
    )


@self_contained
def reload_changes(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count the distinct readings that a merge would add, remove and leave unchanged, per incoming batch."""
    batch_summary = summarize_incoming_batches(incoming)
    existing = semi_join(
        history, broadcast_if_small(batch_summary.select("execution_date"))
    )
    combined = existing.select(
        *_READING_COLUMNS, F.lit(False).alias("is_new")
    ).unionByName(
        keep_latest_loads(incoming, batch_summary).select(
            *_READING_COLUMNS, F.lit(True).alias("is_new")
        )
    )
    readings = combined.groupBy(*_READING_COLUMNS).agg(
        F.max("is_new").alias("comes"), (~F.min("is_new")).alias("was")
    )
    in_incoming = F.col("comes")
    in_history = F.col("was")
    station_changes = readings.groupBy("execution_date", "station_id").agg(
        F.count_if(in_incoming & ~in_history).alias("added"),
        F.count_if(in_history & ~in_incoming).alias("removed"),
        F.count_if(in_incoming & in_history).alias("unchanged"),
    )
    is_station_removed = F.isnotnull("station_id") & (
        F.col("added") + F.col("unchanged") == 0
    )
    batch_changes = station_changes.groupBy("execution_date").agg(
        *(F.sum(name).alias(name) for name in ("added", "removed", "unchanged")),
        F.count_if(is_station_removed).alias("lost_stations"),
    )
    return batch_summary.drop("created_at").join(batch_changes, "execution_date")
