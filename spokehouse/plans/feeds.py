"""Queries that fetch, inspect and load station and forecast feed responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.functions.times import Period, hour_start
from spokehouse.jobs import fetch, loads
from spokehouse.jobs.alerts import write_feed_alerts
from spokehouse.jobs.cycle import run_station_cycle
from spokehouse.jobs.history import write_forecasts, write_monthly
from spokehouse.operators import forecast_feed, station_feed
from spokehouse.operators.forecasts import ISSUE_KEY, with_due_issue
from spokehouse.plans.inputs import DEFAULT_AS_OF, Inputs, get_warehouse
from spokehouse.session import run_concurrently
from spokehouse.sources import feeds, landing
from spokehouse.sources.catalog import raw_path
from spokehouse.streaming.polling import FeedPoller

# Default period for range loads, covering the hours around `DEFAULT_AS_OF`.
DEFAULT_PERIOD = Period(datetime(2024, 3, 2, 23, 30), datetime(2024, 3, 3, 2, 30))


def paged_station_fetch(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fetch the pages of every recorded station feed run into the landing zone and return the per-page fetch log."""
    pages = Inputs(spark, data_dir).raw("station_pages")
    landing_dir = get_warehouse(spark, target).station_landing
    fetch_log = fetch.fetch_station_pages(
        feeds.recorded_runs(pages), feeds.recorded_station_service(pages), landing_dir
    )
    return fetch_log.drop("reason")


def forecast_fetch(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fetch and land each recorded forecast issue for every cell with stations, and return the per-request log."""
    inputs = Inputs(spark, data_dir)
    warehouse = get_warehouse(spark, target)
    pages = inputs.raw("forecast_pages")
    requests = feeds.build_forecast_requests(
        inputs.cells, with_due_issue(pages, F.col("polled_at")).select(*ISSUE_KEY)
    )
    return fetch.fetch_forecasts(
        requests, feeds.recorded_forecast_service(pages), warehouse
    ).drop("reason")


def live_feed_polling(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay the recorded feeds through the poller at every poll time of either feed and return its log.

    The `poll` command runs the same poller against the live feeds on a wall-clock schedule.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = get_warehouse(spark, target)
    pages = inputs.raw("station_pages")
    polls = inputs.raw("forecast_pages")
    services = feeds.recorded_polling_service(pages), feeds.recorded_forecast_service(
        polls, hourly=True
    )
    poller = FeedPoller(
        warehouse, feeds.recorded_feeds(pages, pages), lambda: inputs.cells, *services
    )
    station_ticks = (
        inputs.stream("station_pages")
        .dropna(subset="logical_time")
        .select(station_feed.batch_time())
    )
    ticks = station_ticks.union(
        inputs.stream("forecast_pages").select("polled_at")
    ).toDF("tick")
    poller.start(ticks, every=None).awaitTermination()
    return poller.log.read()


def one_off_fetch_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    fetched_at: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Seed the history table, append one fetch of each recorded feed as of `fetched_at`, and return the table."""
    inputs = Inputs(spark, data_dir)
    warehouse = get_warehouse(spark, target)
    write_monthly(warehouse, inputs.history)
    pages_as_of = feeds.get_recorded_pages_as_of(
        inputs.raw("station_pages"), fetched_at
    )
    station_feeds = feeds.recorded_feeds(inputs.raw("station_pages"), pages_as_of)
    fetch.fetch_and_append(
        warehouse,
        station_feeds,
        feeds.recorded_station_service(pages_as_of),
        fetched_at,
    )
    return warehouse.history.read().select(*schemas.HISTORY.names)


def forecast_cycle(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Seed the forecast table, run the forecast cycle for every recorded hour, and return the table."""
    inputs = Inputs(spark, data_dir)
    warehouse = get_warehouse(spark, target)
    write_forecasts(warehouse, inputs.forecasts)
    polls = inputs.raw("forecast_pages")
    hours = polls.select(hour_start(F.col("polled_at")).alias("due_at"))
    fetch.run_forecast_cycle(
        warehouse,
        inputs.dimension,
        hours,
        feeds.recorded_forecast_service(polls, hourly=True),
    )
    return warehouse.forecasts.read().select(*schemas.FORECASTS.names)


def station_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome (`won`, `lost` or `dropped`), reason and row counts of each station feed run."""
    return station_feed.run_outcomes(Inputs(spark, data_dir).raw("station_pages"))


def feed_failure_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write an alert for each scheduled fetch that failed without a successful retry, and return the table."""
    inputs = Inputs(spark, data_dir)
    warehouse = get_warehouse(spark, target)
    write_feed_alerts(
        warehouse, inputs.raw("station_pages"), inputs.raw("forecast_pages")
    )
    return warehouse.feed_alerts.read()


def station_response_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each station feed response by status."""
    return station_feed.classify_responses(Inputs(spark, data_dir).raw("station_pages"))


def forecast_response_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each forecast feed response by status."""
    return forecast_feed.classify_polls(Inputs(spark, data_dir).raw("forecast_pages"))


def parse_station_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive the station records of every response as strings, storing unparseable responses separately."""
    pages = Inputs(spark, data_dir).raw("station_pages")
    warehouse = get_warehouse(spark, target)
    return loads.archive_station_pages(warehouse, pages)


def parse_forecast_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the items of every valid forecast poll, including superseded polls."""
    return forecast_feed.parse_forecast_pages(
        Inputs(spark, data_dir).raw("forecast_pages")
    )


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the fields observed in each station feed and when they first appeared."""
    return station_feed.field_drift(
        station_feed.parse_distinct_responses(
            Inputs(spark, data_dir).raw("station_pages")
        )
    )


def station_feed_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the landed station pages and return the history table."""
    source = raw_path(data_dir, "station_pages")
    return loads.load_station_feed(
        spark, source, get_warehouse(spark, target).root
    ).history.read()


def forecast_feed_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the landed forecast responses and return the forecast table."""
    source = raw_path(data_dir, "forecast_pages")
    warehouse = loads.load_forecast_feed(
        spark, source, get_warehouse(spark, target).root
    )
    return warehouse.forecasts.read().select(*schemas.FORECASTS.names)


def forecast_issue_replace(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Seed the forecast table, upsert the newly polled forecast issues, and return the table."""
    warehouse = get_warehouse(spark, target)
    write_forecasts(warehouse, Inputs(spark, data_dir).forecasts)
    return forecast_feed_load(spark, data_dir, warehouse.root)


def manual_snapshot_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Seed the history table, append the manually triggered runs, and return row counts per batch."""
    warehouse = get_warehouse(spark, target)
    write_monthly(warehouse, Inputs(spark, data_dir).history)
    loads.append_snapshot(spark, raw_path(data_dir, "station_pages"), warehouse.root)
    # Seeded rows have a null `feed_id`, which distinguishes them from appended rows.
    return (
        warehouse.history.read()
        .groupBy("execution_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count("feed_id").alias("appended_rows"),
            F.sum("bike_cnt").alias("total_bikes"),
        )
    )


def landed_range_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Seed the raw tables, land all responses, load only those in `period`, and return row counts per stored batch."""
    inputs = Inputs(spark, data_dir)
    warehouse = get_warehouse(spark, target)
    run_concurrently(
        spark,
        lambda: write_monthly(warehouse, inputs.history),
        lambda: write_forecasts(warehouse, inputs.forecasts),
        lambda: landing.station_landing(spark, warehouse.station_landing).append(
            inputs.raw("station_pages")
        ),
        lambda: landing.forecast_landing(spark, warehouse.forecast_landing).append(
            inputs.raw("forecast_pages")
        ),
    )
    run_concurrently(
        spark,
        lambda: loads.load_station_feed(
            spark, warehouse.station_landing, warehouse.root, period
        ),
        lambda: loads.load_forecast_feed(
            spark, warehouse.forecast_landing, warehouse.root, period
        ),
    )
    return loads.summarize_stored_batches(warehouse)


def station_cycle(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    period: Period | None = None,
) -> DataFrame:
    """Seed the history table, run one cycle on all pages (or those in `period`), and return the hourly mart."""
    inputs = Inputs(spark, data_dir)
    warehouse = get_warehouse(spark, target)
    write_monthly(warehouse, inputs.history)
    pages = landing.read_station_pages(
        spark, raw_path(data_dir, "station_pages"), period
    )
    run_station_cycle(warehouse, pages, inputs.forecasts, as_of)
    return warehouse.hourly_mart.read()
