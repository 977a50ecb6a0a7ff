"""Migrate existing tables into a warehouse and merge typed batches into them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.functions.times import Period, timestamp_ntz_literal, month_label
from spokehouse.jobs.summaries import count_summary, entry_summary
from spokehouse.operators.conversion import convert_or_quarantine, with_reason
from spokehouse.operators.forecast_feed import as_delivered
from spokehouse.operators.relational import (
    broadcast_if_small,
    semi_join,
    union_batches,
    anti_join,
)
from spokehouse.operators.reloads import summarize_incoming_batches, keep_latest_loads
from spokehouse.operators.staging import stage_stations
from spokehouse.scratch import materialize, scratch_space
from spokehouse.sources.catalog import Warehouse
from spokehouse.sources.files import FileSystemClient
from spokehouse.sources.tables import scan_table


class BatchTimeBounds(Period):
    """The range of valid batch times for a table."""

    def fault(self) -> Column:
        """Return the rejection reason for a row's `execution_date`, or null if it is valid."""
        batch_time = F.col("execution_date")
        return F.when(batch_time.isNull(), "no_time").when(
            ~self.holds(batch_time), "time_out_of_range"
        )


# Default range of months covered by the history table.
DEFAULT_BOUNDS = BatchTimeBounds(datetime(2024, 1, 1), datetime(2027, 1, 1))


class RowCountMismatch(RuntimeError):
    """Raised when the number of rows written differs from the number read."""


def with_feed_id(df: DataFrame, feed_id: int | None = None) -> DataFrame:
    """Add a `feed_id` column. Null marks rows from an unknown feed, which a load of any feed replaces."""
    return df.withColumn("feed_id", F.lit(feed_id).cast("bigint"))


def record_pending_changes(warehouse: Warehouse, batches: DataFrame) -> None:
    """Record the batch times about to change (`batches.execution_date`) for the next incremental refresh.

    Skipped if the warehouse has no summaries, since its first refresh processes the full history.
    """
    if warehouse.day_entries.partitions():
        warehouse.changed_batches.append(batches.select("execution_date").distinct())


def replace_batches(warehouse: Warehouse, df: DataFrame, batch_keys: DataFrame) -> None:
    """Replace the stored batches matching `batch_keys` (batch time and, optionally, feed) with `df`."""
    record_pending_changes(warehouse, batch_keys)
    warehouse.history.replace(df, batch_keys)


def replace_feed_batches(
    warehouse: Warehouse, df: DataFrame, batch_keys: DataFrame
) -> None:
    """Replace the feed batches in `batch_keys` with `df`, along with unknown-feed rows at the batch times in `df`."""
    replace_batches(
        warehouse, df, batch_keys.unionByName(with_feed_id(df.select("execution_date")))
    )


def write_monthly(
    warehouse: Warehouse,
    history: DataFrame,
    bounds: BatchTimeBounds | None = None,
    feed_id: int | None = None,
) -> None:
    """Overwrite the history table with `history`, tagged with `feed_id`. Reject rows outside `bounds`, if given."""
    if bounds:
        rejected = history.withColumn("reason", bounds.fault()).filter(
            F.isnotnull("reason")
        )
        warehouse.rejected_history.overwrite(rejected)
        history = history.filter(bounds.fault().isNull())
    entry_summary(warehouse).clear()
    count_summary(warehouse).clear()
    is_clustered = warehouse.history.are_gathered(history.select("execution_date"))
    warehouse.history.overwrite(with_feed_id(history, feed_id), is_clustered)


def write_forecasts(warehouse: Warehouse, forecasts: DataFrame) -> None:
    """Overwrite the warehouse's forecast table with `forecasts`."""
    warehouse.forecasts.overwrite(as_delivered(forecasts))


def monthly_inventory(warehouse: Warehouse) -> DataFrame:
    """Return row and batch counts per month, with rejected rows grouped under `rejected`."""
    batch_time = F.col("execution_date")
    batch_counts = union_batches(
        warehouse.history.read()
        .groupBy(batch_time)
        .count()
        .withColumn("batch_month", month_label(batch_time)),
        warehouse.rejected_history.read()
        .groupBy(batch_time)
        .count()
        .withColumn("batch_month", F.lit("rejected")),
    )
    return batch_counts.groupBy("batch_month").agg(
        F.sum("count").alias("row_count"),
        F.count(batch_time).alias("batches"),
        F.min(batch_time).alias("first_batch"),
        F.max(batch_time).alias("last_batch"),
    )


def replace_snapshot(warehouse: Warehouse, incoming: DataFrame) -> None:
    """Replace all stored rows for each batch time in `incoming` with its latest load."""
    with scratch_space(warehouse.spark):
        batches = summarize_incoming_batches(incoming)
        replace_batches(
            warehouse,
            with_feed_id(keep_latest_loads(incoming, batches)),
            batches.select("execution_date"),
        )


def add_missing_batches(warehouse: Warehouse, df: DataFrame) -> None:
    """Insert rows whose batch time is not yet stored, and write the rest to `skipped_history`.

    Each day is written atomically, so a rerun after an interruption cannot mistake a partial batch for a complete one.
    """
    history = warehouse.history
    with scratch_space(warehouse.spark):
        stored_times = broadcast_if_small(
            materialize(history.read_around(df).select("execution_date").distinct())
        )
        warehouse.skipped_history.overwrite(
            semi_join(df, stored_times).withColumn("reason", F.lit("batch_is_stored"))
        )
        missing = anti_join(df, stored_times)
        record_pending_changes(warehouse, missing)
        history.rewrite(
            history.partitions_of(missing),
            lambda existing: existing.unionByName(missing),
        )


def migrate_history(
    spark: SparkSession,
    source: str,
    target: str,
    migrated_at: datetime,
    bounds: BatchTimeBounds = DEFAULT_BOUNDS,
) -> Warehouse:
    """Cast the untyped history at `source` to the typed schema and load it into the warehouse at `target`.

    All output is first written to a staging directory and its row count validated, so a run that fails there
    publishes nothing. A new history table is then published with a single rename. An existing table receives only
    its missing batch times: stored batches are left unchanged, and incoming rows for them go to `skipped_history`.
    """
    text_history = scan_table(spark, source, schemas.TEXT_HISTORY)
    typed, quarantined = convert_or_quarantine(
        with_reason(text_history, bounds.fault())
    )
    warehouse = Warehouse(spark, target)
    fs = FileSystemClient(spark)
    with fs.new_folder(warehouse.root, "_migration") as staging_dir:
        staging = Warehouse(spark, staging_dir.path)
        write_monthly(
            staging, typed.withColumn("created_at", timestamp_ntz_literal(migrated_at))
        )
        staging.quarantined_text.overwrite(quarantined)

        accepted = staging.history.read()
        rejected = staging.quarantined_text.read()
        written_count = accepted.count() + rejected.count()
        expected_count = text_history.count()
        if written_count != expected_count:
            raise RowCountMismatch(
                f"Read {expected_count} rows but wrote {written_count}."
            )

        warehouse.quarantined_text.overwrite(rejected)
        if warehouse.history.exists():
            add_missing_batches(warehouse, accepted)
        else:
            fs.rename(staging.history.path, warehouse.history.path)
    return warehouse


def stage_mixed_history(
    warehouse: Warehouse, history: DataFrame, text_history: DataFrame
) -> DataFrame:
    """Return staged readings for the union of a typed and an untyped history. Invalid text rows are quarantined."""
    typed, quarantined = convert_or_quarantine(with_reason(text_history))
    warehouse.quarantined_text.overwrite(quarantined)
    return stage_stations(union_batches(history, typed))
