"""Load feed responses from the landing zone into a warehouse's raw tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.functions.times import Period
from spokehouse.jobs.history import record_pending_changes, replace_feed_batches
from spokehouse.operators.forecast_feed import (
    counted_items,
    delivered_rows,
    not_outdated,
    rejected_polls,
)
from spokehouse.operators.forecasts import CELL_KEY, ISSUE_KEY
from spokehouse.operators.relational import union_batches
from spokehouse.operators.station_feed import (
    StationDelivery,
    parse_latest_elements,
    parse_distinct_responses,
    evaluate_runs,
    parse_station_pages,
    build_station_delivery,
)
from spokehouse.scratch import materialize, scratch_space
from spokehouse.session import cached, run_concurrently
from spokehouse.sources.catalog import Warehouse
from spokehouse.sources.landing import read_forecast_pages, read_station_pages
from spokehouse.sources.tables import store


def ingest_station_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    write_rows: Callable[[StationDelivery], None],
) -> None:
    """Parse `pages` once, record dropped runs and quarantined elements, and write valid rows with `write_rows`."""
    with scratch_space(warehouse.spark):
        elements = materialize(parse_latest_elements(pages))
        delivery = build_station_delivery(
            elements, materialize(evaluate_runs(elements))
        )
        run_keys = delivery.runs.select(*schemas.RUN_KEY.names)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.dropped_runs.replace(delivery.dropped_runs, run_keys),
            lambda: warehouse.quarantined_elements.replace(
                delivery.quarantined, run_keys
            ),
            lambda: write_rows(delivery),
        )


def load_station_feed(
    spark: SparkSession, source: str, target: str, period: Period | None = None
) -> Warehouse:
    """Load station pages from `source` into the warehouse at `target`, filtering batch times to `period` if given.

    Each run replaces its own feed's batch and any imported rows with the same batch time and an unknown feed.
    """
    warehouse = Warehouse(spark, target)
    pages = read_station_pages(spark, source, period)
    ingest_station_pages(
        warehouse,
        pages,
        lambda delivery: replace_feed_batches(
            warehouse, delivery.rows, delivery.batches
        ),
    )
    return warehouse


def append_pages(warehouse: Warehouse, pages: DataFrame) -> None:
    """Append rows from the valid runs in `pages` to the history, leaving existing rows unchanged."""

    def append_rows(delivery: StationDelivery) -> None:
        record_pending_changes(warehouse, delivery.batches)
        warehouse.history.append(delivery.rows)

    ingest_station_pages(warehouse, pages, append_rows)


def append_snapshot(
    spark: SparkSession, source: str, target: str, period: Period | None = None
) -> Warehouse:
    """Append manually triggered runs (no logical time) from `source`, optionally only those started in `period`.

    Not idempotent: nothing is deleted, so a rerun duplicates the snapshots.
    """
    warehouse = Warehouse(spark, target)
    append_pages(
        warehouse,
        read_station_pages(spark, source, period).filter(F.isnull("logical_time")),
    )
    return warehouse


def archive_station_pages(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Rebuild and return the untyped archive of all elements in `pages`. Malformed JSON is quarantined."""
    malformed_body = F.when(~F.col("is_json"), F.col("body"))
    with cached(
        parse_distinct_responses(pages).withColumn("body", malformed_body)
    ) as responses:
        malformed = responses.filter(~F.col("is_json")).select(
            *schemas.STATION_PAGES.names
        )
        store(malformed, warehouse.path("rejects/invalid_responses"))
        return store(
            parse_station_pages(responses), warehouse.path("raw/station_archive")
        )


def upsert_forecast_issues(
    warehouse: Warehouse, pages: DataFrame, keep_newer: bool = False
) -> None:
    """Upsert the forecasts in `pages` by issue and cell. With `keep_newer`, keep stored rows from a later poll."""
    table = warehouse.forecasts
    with scratch_space(warehouse.spark):
        items = materialize(counted_items(pages))
        updates, rejected = delivered_rows(items), rejected_polls(items)
        if keep_newer:
            updates = not_outdated(updates, table.read_around(updates))
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.rejected_polls.replace(
                rejected, rejected.select("poll_id", "polled_at")
            ),
            lambda: table.replace(updates, updates.select(*schemas.ISSUE_KEY.names)),
        )


def load_forecast_feed(
    spark: SparkSession, source: str, target: str, period: Period | None = None
) -> Warehouse:
    """Load forecasts from `source` into the warehouse at `target`, filtering poll times to `period` if given."""
    warehouse = Warehouse(spark, target)
    upsert_forecast_issues(warehouse, read_forecast_pages(spark, source, period))
    return warehouse


def summarize_stored_batches(warehouse: Warehouse) -> DataFrame:
    """Return the row count and latest load time per stored station batch and per forecast issue and cell."""
    metrics = F.count("*").alias("row_count"), F.max("created_at").alias("last_loaded")
    snapshots = warehouse.history.read().groupBy(
        F.lit("bike_realtime").alias("table_name"), "execution_date"
    )
    issues = warehouse.forecasts.read().groupBy(
        F.lit("weather_realtime").alias("table_name"), *ISSUE_KEY, *CELL_KEY
    )
    batches = union_batches(
        snapshots.agg(*metrics, F.sum("bike_cnt").alias("total_bikes")),
        issues.agg(*metrics),
    )
    return batches.select(
        "table_name",
        "execution_date",
        *ISSUE_KEY,
        *CELL_KEY,
        "row_count",
        "last_loaded",
        "total_bikes"
    )
