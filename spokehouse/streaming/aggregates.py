"""Streaming aggregates over deduplicated readings, recomputed when late data arrives.

Each job maintains its own state table of readings. A micro-batch appends its new readings to that table,
and the affected groups are then recomputed from it. Overwriting a group instead of incrementing it keeps
the update idempotent when a micro-batch is replayed.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse import schemas
from spokehouse.functions.times import to_naive_utc
from spokehouse.jobs.refresh import upsert_hours
from spokehouse.network import HOME_CELL, LOCAL_ZONE, Cell
from spokehouse.operators.forecasts import filter_by_cell, pivot_forecasts
from spokehouse.operators.quality import batch_faults, evaluate_batches
from spokehouse.operators.relational import semi_join, union_batches
from spokehouse.operators.usage import (
    aggregate_batch_availability,
    datum_hour,
    get_hour_bounds,
    aggregate_hourly_utilization,
    filter_to_hours,
    compute_rolling_availability,
    window_start,
)
from spokehouse.sources.catalog import STATION_SORT_COLUMNS, Warehouse
from spokehouse.sources.tables import PartitionedTable
from spokehouse.streaming.runner import start_job
from spokehouse.streaming.serving import (
    append_new_readings,
    latest_forecasts_table,
    upsert_forecasts,
)

BATCH_CHECKS = schemas.schema(
    schemas.BATCH_QUALITY_METRICS, is_future=schemas.BOOLEAN, passed=schemas.BOOLEAN
)

AVAILABILITY = schemas.schema(
    window_start=schemas.TIME,
    readings=schemas.LONG,
    empty_share=schemas.DOUBLE,
    full_share=schemas.DOUBLE,
)

_UTILIZATION = schemas.schema(
    datum_hour=schemas.TIME, readings=schemas.LONG, avg_utilization_rate=schemas.DOUBLE
)
UTILIZATION_WEATHER = schemas.schema(_UTILIZATION, schemas.WEATHER)


def batch_checks_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of data quality results per batch time."""
    return warehouse.monthly("serving/batch_checks", BATCH_CHECKS, "execution_date")


def availability_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table with the share of empty and full readings per one-hour sliding window."""
    return warehouse.monthly(
        "serving/rolling_availability", AVAILABILITY, "window_start"
    )


def utilization_weather_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of hourly utilization and weather."""
    return warehouse.monthly(
        "serving/utilization_weather", UTILIZATION_WEATHER, "datum_hour"
    )


def _readings_state_table(warehouse: Warehouse, job_name: str) -> PartitionedTable:
    return warehouse.daily(
        f"state/{job_name}/readings",
        schemas.READINGS,
        "created_at",
        STATION_SORT_COLUMNS,
    )


def stream_batch_checks(
    history: DataFrame,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Run data quality checks on each batch as its rows arrive. `as_of` defaults to the processing time."""
    state_table = _readings_state_table(warehouse, "batch_checks")
    checks_table = batch_checks_table(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        batch_times = append_new_readings(state_table, batch_df)
        quality_metrics = batch_faults(state_table.lookup(batch_times))
        checks_table.replace(
            evaluate_batches(quality_metrics, to_naive_utc(as_of)),
            batch_times.toDF("execution_date"),
        )

    return start_job("batch_checks", history, warehouse, process_batch, every)


def stream_rolling_availability(
    history: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Track how often stations are empty or full over a sliding window."""
    state_table = _readings_state_table(warehouse, "rolling_availability")
    target_table = availability_table(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        windows = append_new_readings(state_table, batch_df).select(window_start())
        readings = state_table.read_around(get_hour_bounds(windows, "created_at"))
        target_table.replace(
            semi_join(
                compute_rolling_availability(aggregate_batch_availability(readings)),
                windows,
            ),
            windows,
        )

    valid_history = history.filter(
        F.isnotnull("execution_date") & F.isnotnull("bike_cnt")
    )
    return start_job(
        "rolling_availability", valid_history, warehouse, process_batch, every
    )


def stream_utilization_weather(
    history: DataFrame,
    forecasts: DataFrame,
    warehouse: Warehouse,
    forecast_tz: str = LOCAL_ZONE,
    cell: Cell = HOME_CELL,
    every: str | None = None,
) -> StreamingQuery:
    """Join the history and forecast streams by hour, updating an hour when either side changes.

    Spark's built-in stream-stream outer join requires a watermark and cannot update emitted rows, so the
    streams are unioned instead. This also gives the target table a single writer.
    """
    state_table = _readings_state_table(warehouse, "utilization_weather")
    forecast_table = latest_forecasts_table(
        warehouse, "state/utilization_weather/forecasts"
    )
    target_table = utilization_weather_table(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        upsert_forecasts(
            forecast_table,
            batch_df.filter(F.isnotnull("forecast")).select("forecast.*"),
        )
        batch_times = append_new_readings(
            state_table, batch_df.filter(F.isnotnull("reading")).select("reading.*")
        )
        hours = batch_times.select(datum_hour("created_at"))
        readings = filter_to_hours(
            state_table.read_around(get_hour_bounds(hours, "created_at")),
            "created_at",
            hours,
        )
        upsert_hours(
            target_table,
            hours,
            aggregate_hourly_utilization(readings),
            pivot_forecasts(forecast_table.read()),
            forecast_tz,
        )

    combined_stream = union_batches(
        history.filter(F.isnotnull("execution_date")).select(
            F.struct("*").alias("reading")
        ),
        filter_by_cell(forecasts, cell).select(F.struct("*").alias("forecast")),
    )
    return start_job(
        "utilization_weather", combined_stream, warehouse, process_batch, every
    )
