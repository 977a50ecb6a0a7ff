"""Streaming jobs that ingest station and forecast responses as they land and keep the marts up to date."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokehouse import schemas
from spokehouse.functions.times import to_naive_utc
from spokehouse.jobs.history import replace_feed_batches
from spokehouse.jobs.loads import ingest_station_pages, upsert_forecast_issues
from spokehouse.jobs.refresh import refresh_marts
from spokehouse.operators.station_feed import (
    BATCH_KEY,
    StationDelivery,
    with_execution_date,
)
from spokehouse.scratch import materialize
from spokehouse.sources.catalog import Warehouse
from spokehouse.streaming.runner import start_job

_RECEIVED_PAGES = schemas.schema(schemas.STATION_PAGES, execution_date=schemas.TIME)


def absorb_station_pages(warehouse: Warehouse, pages: DataFrame) -> None:
    """Incrementally load station pages into the history table.

    A run's pages can arrive separately, and a late page can invalidate a run that appeared valid. All pages
    are therefore retained, and any batch that receives a new page is reprocessed in full. Rows from a run
    that is no longer selected are deleted, even if no other run replaces it. Only runs ingested through this
    stream can replace it, so do not also load the same batches with a batch job.
    """
    raw_pages_table = warehouse.daily(
        "raw/station_pages", _RECEIVED_PAGES, "execution_date"
    )
    dated_pages = with_execution_date(pages)
    raw_pages_table.append(dated_pages)
    affected_batches = materialize(dated_pages.select(*BATCH_KEY).distinct())

    def write_history(delivery: StationDelivery) -> None:
        dropped_run_keys = delivery.dropped_runs.withColumnRenamed(
            "run_at", "created_at"
        ).select(*BATCH_KEY, "created_at")
        stale_batches = warehouse.history.lookup(dropped_run_keys).select(*BATCH_KEY)
        replace_feed_batches(
            warehouse,
            delivery.rows,
            materialize(delivery.batches.union(stale_batches).distinct()),
        )

    ingest_station_pages(
        warehouse, raw_pages_table.lookup(affected_batches), write_history
    )


def stream_snapshots(
    pages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream station pages into the history table, matching a batch load of all pages received so far."""
    return start_job(
        "snapshots",
        pages,
        warehouse,
        lambda batch_df: absorb_station_pages(warehouse, batch_df),
        every,
    )


def stream_forecasts(
    pages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid poll per issue and cell into the forecast table, regardless of arrival order."""
    return start_job(
        "forecasts",
        pages,
        warehouse,
        lambda batch_df: upsert_forecast_issues(warehouse, batch_df, keep_newer=True),
        every,
    )


def stream_marts(
    pages: DataFrame,
    warehouse: Warehouse,
    read_forecasts: Callable[[], DataFrame] | None = None,
    as_of: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load pages as in `stream_snapshots`, refreshing the marts and the quality report after each micro-batch.

    Forecasts are reloaded for each refresh, by default from the warehouse. Without `as_of`, the quality
    checks use the time of each refresh.
    """

    def process_batch(batch_df: DataFrame) -> None:
        absorb_station_pages(warehouse, batch_df)
        forecasts = (read_forecasts or warehouse.forecasts.read)()
        refresh_marts(warehouse, forecasts, to_naive_utc(as_of))

    return start_job("marts", pages, warehouse, process_batch, every)
