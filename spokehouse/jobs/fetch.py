"""Jobs that fetch feed responses into the landing zone, including error responses, and optionally load them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.functions.times import timestamp_ntz_literal, to_naive_utc
from spokehouse.jobs.loads import append_pages, upsert_forecast_issues
from spokehouse.operators.forecasts import CELL_KEY, with_due_issue
from spokehouse.operators.geography import get_station_cells
from spokehouse.operators.relational import anti_join
from spokehouse.operators.station_feed import RUN_KEY, with_execution_date
from spokehouse.scratch import materialize, scratch_space, self_contained
from spokehouse.session import run_concurrently
from spokehouse.sources import feeds
from spokehouse.sources.catalog import Warehouse
from spokehouse.sources.landing import forecast_landing, station_landing
from spokehouse.sources.services import FeedService


@self_contained
def fetch_station_pages(
    runs: DataFrame, service: FeedService, landing: str
) -> DataFrame:
    """Fetch all pages for `runs` into the `landing` directory, and return one row per page with its outcome."""
    return feeds.station_fetch_log(_land_station_pages(runs, service, landing))


def _land_station_pages(
    runs: DataFrame, service: FeedService, landing: str
) -> DataFrame:
    attempts_df = feeds.fetch_paginated_runs(runs, service)
    station_landing(runs.sparkSession, landing).append(
        attempts_df.filter(F.col("attempt") > 0)
    )
    return attempts_df


def fetch_and_append(
    warehouse: Warehouse,
    station_feeds_df: DataFrame,
    service: FeedService,
    fetched_at: datetime | None = None,
) -> None:
    """Fetch each `feed_id` once using its `page_size`, and append the snapshot at `fetched_at` (default: now).

    If any page of a feed fails, that feed adds no rows and is recorded as a dropped run. This job is append-only
    and not idempotent: running it twice for the same timestamp duplicates the snapshot.
    """
    time_columns = {
        "logical_time": F.lit(None).cast("string"),
        "run_at": timestamp_ntz_literal(to_naive_utc(fetched_at)),
    }
    with scratch_space(warehouse.spark):
        attempts_df = _land_station_pages(
            station_feeds_df.withColumns(time_columns),
            service,
            warehouse.station_landing,
        )
        failures_by_run = (
            feeds.station_fetch_log(attempts_df)
            .dropna(subset="reason")
            .groupBy(*RUN_KEY)
        )
        failed_runs_df = materialize(
            with_execution_date(failures_by_run.agg(F.min("reason").alias("reason")))
        )
        warehouse.dropped_runs.replace(failed_runs_df, failed_runs_df.drop("reason"))
        append_pages(
            warehouse,
            anti_join(
                attempts_df.select(*schemas.STATION_PAGES.names),
                failed_runs_df.select("feed_id"),
            ),
        )


@self_contained
def fetch_forecasts(
    requests: DataFrame, service: FeedService, warehouse: Warehouse
) -> DataFrame:
    """Fetch each requested forecast issue and grid cell into the landing zone, and return each request's outcome."""
    deliveries_df = _land_forecasts(requests, service, warehouse)
    return deliveries_df.select(
        *requests.columns, "attempts", "outcome", "poll_id", "body_bytes", "reason"
    )


def _land_forecasts(
    requests: DataFrame, service: FeedService, warehouse: Warehouse
) -> DataFrame:
    """Fetch forecasts into the landing zone, merging each paginated issue into a single response.

    The individual pages and any truncated issues are written to `forecast_parts`, which load jobs do not read.
    """
    attempts_df = feeds.fetch_paginated_forecasts(requests, service)
    deliveries_df = materialize(
        feeds.merge_forecast_pages(attempts_df, requests.columns)
    )
    responses_df = feeds.attempts_to_polls(attempts_df).filter(F.col("attempt") > 0)
    retried_df = responses_df.filter((F.col("page_no") == 1) & ~F.col("is_last"))
    landing_df = deliveries_df.filter(~F.col("is_cut")).unionByName(
        retried_df, allowMissingColumns=True
    )
    first_parts_df = responses_df.join(
        deliveries_df.filter("is_cut OR is_joined"), "poll_id", "left_semi"
    )
    parts_df = first_parts_df.unionByName(responses_df.filter(F.col("page_no") > 1))
    run_concurrently(
        warehouse.spark,
        lambda: forecast_landing(warehouse.spark, warehouse.forecast_landing).append(
            landing_df
        ),
        lambda: warehouse.forecast_parts.append(parts_df),
    )
    return deliveries_df


def run_forecast_cycle(
    warehouse: Warehouse,
    dim_station_df: DataFrame,
    schedule_df: DataFrame,
    service: FeedService,
) -> None:
    """Fetch and load the forecast issue due at each `due_at` in `schedule_df`, for every grid cell with a station.

    Only complete issues are upserted. Polls that failed, received no response or were truncated are recorded in
    `failed_polls` with a reason, and a rerun replaces those records.
    """
    issues_df = with_due_issue(schedule_df.select("due_at"), F.col("due_at"))
    requests = feeds.build_forecast_requests(
        get_station_cells(dim_station_df), issues_df
    )
    with scratch_space(warehouse.spark):
        deliveries_df = _land_forecasts(requests, service, warehouse)
        warehouse.failed_polls.replace(
            deliveries_df.dropna(subset="reason"),
            deliveries_df.select(*CELL_KEY, "due_at"),
        )
        upsert_forecast_issues(
            warehouse,
            deliveries_df.filter(F.isnull("reason")).select(
                *schemas.FORECAST_PAGES.names
            ),
        )
