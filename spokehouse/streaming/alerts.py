"""Streaming alerts for stations with no bikes available."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse import schemas
from spokehouse.functions.times import timestamp_ntz_literal
from spokehouse.operators.levels import find_empty_periods, get_station_levels
from spokehouse.operators.relational import anti_join
from spokehouse.scratch import materialize
from spokehouse.session import run_concurrently
from spokehouse.sources.catalog import Warehouse
from spokehouse.sources.tables import (
    PartitionedTable,
    by_day,
    get_partition_day,
    read_time_range,
)
from spokehouse.streaming.runner import start_job

EMPTY_PERIODS = schemas.schema(
    station_id=schemas.TEXT,
    empty_since=schemas.TIME,
    alert_at=schemas.TIME,
    cleared_at=schemas.TIME,
)
_COUNTS = schemas.schema(
    station_id=schemas.TEXT, execution_date=schemas.TIME, bike_cnt=schemas.INT
)

_MAX_LISTED_STATIONS = 1000


def alerts_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the empty-station alerts table, partitioned by day cleared. Open alerts have their own partition."""
    return warehouse.daily("serving/empty_alerts", EMPTY_PERIODS, "cleared_at")


def stream_empty_alerts(
    history: DataFrame,
    warehouse: Warehouse,
    alert_after: timedelta = timedelta(minutes=30),
    every: str | None = None,
) -> StreamingQuery:
    """Raise an alert when a station has been empty for `alert_after`, and clear it once bikes are available.

    A late row can extend, split or remove an empty period, so each station's periods are recomputed from
    its earliest new row (`restart`). Older counts are not read: a period that was open at that time resumes
    from its stored row. A typical micro-batch therefore scans only its own day and the open periods.
    """
    layout = by_day(F.col("execution_date"), "station_id", "execution_date")
    counts = warehouse.partitioned("state/empty_alerts/counts", _COUNTS, layout)
    periods = warehouse.daily("state/empty_alerts/spells", EMPTY_PERIODS, "cleared_at")
    alerts = alerts_table(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        counts.append(batch_df)
        restart_times = materialize(
            batch_df.groupBy("station_id").agg(F.min("execution_date").alias("restart"))
        )
        min_restart, max_restart = restart_times.agg(
            F.min("restart"), F.max("restart")
        ).first()
        if min_restart is None:
            return

        def read_reopened_periods(table: PartitionedTable) -> DataFrame:
            """Read the stored periods that had not ended before their station's restart time."""
            # The partition for open periods sorts after every date partition.
            partitions = [
                day
                for day in table.partitions()
                if get_partition_day(day) >= min_restart.date().isoformat()
            ]
            is_affected = F.isnull("cleared_at") | (
                F.col("cleared_at") >= F.col("restart")
            )
            return (
                table.read(partitions)
                .join(restart_times, "station_id")
                .filter(is_affected)
            )

        candidate_counts = read_time_range(
            counts, "execution_date", min_restart
        ).filter(_build_scan_filter(restart_times, max_restart))
        recent_counts = candidate_counts.join(restart_times, "station_id")
        counts_since_restart = recent_counts.filter(
            F.col("execution_date") >= F.col("restart")
        ).drop("restart")
        levels = get_station_levels(
            counts_since_restart.unionByName(
                _get_carryover_counts(read_reopened_periods(periods))
            )
        )
        recomputed_periods = materialize(find_empty_periods(levels, alert_after))
        run_concurrently(
            warehouse.spark,
            lambda: _replace_reopened_periods(
                periods, read_reopened_periods(periods), recomputed_periods
            ),
            lambda: _replace_reopened_periods(
                alerts,
                read_reopened_periods(alerts),
                recomputed_periods.filter(F.isnotnull("alert_at")),
            ),
        )

    return start_job(
        "empty_alerts",
        history.select(*_COUNTS.names).dropna(),
        warehouse,
        process_batch,
        every,
    )


def _build_scan_filter(restart_times: DataFrame, max_restart: datetime) -> Column:
    """Build a scan predicate that reads older counts only for the few stations with earlier restart times."""
    earliest_restarts = (
        restart_times.filter(F.col("restart") < timestamp_ntz_literal(max_restart))
        .orderBy("restart")
        .take(_MAX_LISTED_STATIONS)
    )
    cutoff = (
        earliest_restarts[-1].restart
        if len(earliest_restarts) == _MAX_LISTED_STATIONS
        else max_restart
    )
    return (F.col("execution_date") >= timestamp_ntz_literal(cutoff)) | F.col(
        "station_id"
    ).isin([row[0] for row in earliest_restarts])


def _get_carryover_counts(reopened_periods: DataFrame) -> DataFrame:
    """Return the zero counts needed to resume each period: at its start and alert times, if before `restart`."""
    event_times = reopened_periods.withColumn(
        "execution_date", F.explode(F.array("empty_since", "alert_at"))
    )
    before_restart = event_times.filter(F.col("execution_date") < F.col("restart"))
    return before_restart.select(
        "station_id", "execution_date", F.lit(0).alias("bike_cnt")
    )


def _replace_reopened_periods(
    table: PartitionedTable, reopened_periods: DataFrame, recomputed_periods: DataFrame
) -> None:
    """Replace `reopened_periods` with `recomputed_periods`, skipping unchanged rows."""
    existing_periods = reopened_periods.select(*EMPTY_PERIODS.names)
    inserts = anti_join(recomputed_periods, existing_periods)
    deletes = anti_join(existing_periods, recomputed_periods)
    changes = materialize(
        inserts.withColumn("is_new", F.lit(True)).unionByName(
            deletes, allowMissingColumns=True
        )
    )
    table.replace(
        changes.filter(F.col("is_new")),
        changes.select("station_id", "empty_since", "cleared_at"),
    )
