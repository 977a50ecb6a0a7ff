"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.functions.times import (
    HOUR,
    Period,
    hour_start,
    timestamp_ntz_literal,
    to_naive_utc,
)
from spokehouse.jobs import history, loads, marts, takeover
from spokehouse.jobs.alerts import write_feed_alerts
from spokehouse.jobs.checks import Declaration, read_check_specs, write_check_report
from spokehouse.jobs.cycle import run_station_cycle
from spokehouse.jobs.dashboard import refresh_warehouse_dashboard
from spokehouse.jobs.fetch import fetch_and_append, run_forecast_cycle
from spokehouse.jobs.publish import get_configured_database, publish_dashboard_tables
from spokehouse.jobs.refresh import refresh_marts
from spokehouse.network import HOME_CELL
from spokehouse.operators.geography import get_station_cells
from spokehouse.operators.staging import deduplicate_readings
from spokehouse.plans.index import discover_queries
from spokehouse.session import build_session
from spokehouse.sources import feeds
from spokehouse.sources.catalog import Warehouse
from spokehouse.sources.landing import read_forecast_pages, read_station_pages
from spokehouse.sources.tables import scan_table
from spokehouse.streaming.loads import stream_forecasts, stream_marts
from spokehouse.streaming.polling import FeedPoller
from spokehouse.streaming.runner import read_landing_stream

# Read feed API keys from environment variables to keep them out of process listings and logs.
STATION_KEY_VARIABLE = "SPOKEHOUSE_STATION_KEY"
FORECAST_KEY_VARIABLE = "SPOKEHOUSE_FORECAST_KEY"

Time = datetime | None


def _resolve_period(
    start: datetime | None,
    end: datetime | None,
    default_duration: timedelta = timedelta.resolution,
) -> Period | None:
    """Build the period for `--start` and `--end`, if given. `end` defaults to `start + default_duration`."""
    return (
        Period(start or datetime.min, end or start + default_duration)
        if start or end
        else None
    )


def _single_feed_df(spark: SparkSession) -> DataFrame:
    feed_columns = F.lit(1).cast("bigint").alias("feed_id"), F.lit(
        feeds.DEFAULT_PAGE_SIZE
    ).alias("page_size")
    return spark.range(1, numPartitions=1).select(*feed_columns)


def _read_relations(tables: Warehouse) -> dict[str, DataFrame]:
    return marts.get_relations(tables, tables.history.read(), tables.forecasts.read())


def _enforce_checks(report_df: DataFrame, strict: bool) -> DataFrame:
    if strict and (failed_checks := report_df.filter(~F.col("passed")).collect()):
        raise SystemExit(
            "Failed checks: "
            + ", ".join(f"{row.check_name}({row.column_name})" for row in failed_checks)
        )
    return report_df


def import_history(
    spark: SparkSession, source: str, warehouse: str, feed: int | None
) -> None:
    """Initialize the history table from a typed table, overwriting existing data."""
    history.write_monthly(
        Warehouse(spark, warehouse),
        scan_table(spark, source, schemas.HISTORY),
        feed_id=feed,
    )


def import_database(
    spark: SparkSession, warehouse: str, tables: Sequence[str], as_of: datetime
) -> None:
    """Initialize the history and forecast tables from the database configured in the Spark session."""
    source_tables = takeover.SourceTables(*tables)
    takeover.import_database(
        Warehouse(spark, warehouse),
        get_configured_database(spark),
        as_of,
        source_tables,
    )


def import_forecasts(spark: SparkSession, source: str, warehouse: str) -> None:
    """Initialize the forecast table from a source table, overwriting existing data."""
    history.write_forecasts(
        Warehouse(spark, warehouse), scan_table(spark, source, schemas.FORECASTS)
    )


def migrate(spark: SparkSession, source: str, warehouse: str, as_of: datetime) -> None:
    """Backfill missing batches from an untyped history table and quarantine the remaining rows."""
    history.migrate_history(spark, source, warehouse, as_of)


def poll(
    spark: SparkSession, warehouse: str, station_url: str, forecast_url: str
) -> None:
    """Poll the live feeds until stopped, writing responses to the warehouse landing zone."""
    tables = Warehouse(spark, warehouse)
    single_row_df = spark.range(1, numPartitions=1)
    home_cell_df = single_row_df.select(
        F.lit(HOME_CELL.nx).alias("nx"), F.lit(HOME_CELL.ny).alias("ny")
    )
    poller = FeedPoller(
        tables,
        _single_feed_df(spark),
        lambda: get_station_cells(tables.dim_station.read())
        .drop("station_id")
        .union(home_cell_df),
        feeds.live_station_service(station_url, os.environ[STATION_KEY_VARIABLE]),
        feeds.live_forecast_service(forecast_url, os.environ[FORECAST_KEY_VARIABLE]),
    )
    poller.start().awaitTermination()


def fetch_once(spark: SparkSession, warehouse: str, station_url: str) -> None:
    """Fetch one snapshot from the live station feed and append it to the history table."""
    service = feeds.live_station_service(station_url, os.environ[STATION_KEY_VARIABLE])
    fetch_and_append(Warehouse(spark, warehouse), _single_feed_df(spark), service)


def forecast_cycle(
    spark: SparkSession, warehouse: str, forecast_url: str, as_of: datetime
) -> None:
    """Fetch and load the latest scheduled forecast issue for every grid cell that contains a station."""
    tables = Warehouse(spark, warehouse)
    schedule_df = spark.range(1, numPartitions=1).select(
        hour_start(timestamp_ntz_literal(as_of)).alias("due_at")
    )
    service = feeds.live_forecast_service(
        forecast_url, os.environ[FORECAST_KEY_VARIABLE]
    )
    run_forecast_cycle(tables, tables.dim_station.read(), schedule_df, service)


def load_stations(
    spark: SparkSession, source: str, warehouse: str, start: Time, end: Time
) -> None:
    """Load station pages from the landing zone, optionally filtered to one batch time or a time range."""
    loads.load_station_feed(spark, source, warehouse, _resolve_period(start, end))


def load_forecasts(
    spark: SparkSession, source: str, warehouse: str, start: Time, end: Time
) -> None:
    """Load forecast responses from the landing zone, optionally filtered to one polling hour or a time range."""
    loads.load_forecast_feed(
        spark, source, warehouse, _resolve_period(start, end, HOUR)
    )


def append_snapshots(
    spark: SparkSession, source: str, warehouse: str, start: Time, end: Time
) -> None:
    """Append runs from the landing zone that have no logical time."""
    loads.append_snapshot(spark, source, warehouse, _resolve_period(start, end))


def alerts(spark: SparkSession, warehouse: str, start: Time, end: Time) -> None:
    """Write an alert for each landed fetch that failed twice, optionally within one hour or a range of whole hours."""
    tables = Warehouse(spark, warehouse)
    period = _resolve_period(start, end, HOUR)
    station_pages_df = read_station_pages(spark, tables.station_landing, period)
    write_feed_alerts(
        tables,
        station_pages_df,
        read_forecast_pages(spark, tables.forecast_landing, period),
    )


def merge_snapshots(spark: SparkSession, source: str, warehouse: str) -> None:
    """Upsert typed batches into the history table, replacing each matching batch."""
    history.replace_snapshot(
        Warehouse(spark, warehouse), scan_table(spark, source, schemas.HISTORY)
    )


def cycle(
    spark: SparkSession,
    source: str,
    warehouse: str,
    as_of: datetime,
    start: Time,
    end: Time,
) -> None:
    """Load station pages from the landing zone, rebuild the marts and run the data quality checks."""
    tables = Warehouse(spark, warehouse)
    pages_df = read_station_pages(spark, source, _resolve_period(start, end))
    run_station_cycle(tables, pages_df, tables.forecasts.read(), as_of)


def rebuild(spark: SparkSession, warehouse: str) -> None:
    """Rebuild the marts from the raw tables."""
    tables = Warehouse(spark, warehouse)
    marts.write_marts(tables, tables.history.read(), tables.forecasts.read())


def refresh(spark: SparkSession, warehouse: str, as_of: datetime) -> None:
    """Incrementally refresh the marts and the quality report from changes to the history table."""
    tables = Warehouse(spark, warehouse)
    refresh_marts(tables, tables.forecasts.read(), as_of)


def check(
    spark: SparkSession, warehouse: str, as_of: datetime, strict: bool
) -> DataFrame:
    """Run the data quality checks and show the report."""
    tables = Warehouse(spark, warehouse)
    marts.write_quality_report(
        tables, deduplicate_readings(tables.history.read()), as_of
    )
    return _enforce_checks(tables.quality_report.read(), strict)


def check_declared(
    spark: SparkSession,
    warehouse: str,
    checks: str | None,
    as_of: datetime,
    strict: bool,
) -> DataFrame:
    """Run the checks defined in a TOML file against the staging views and marts, and show the report."""
    tables = Warehouse(spark, warehouse)
    write_check_report(tables, _read_relations(tables), read_check_specs(checks), as_of)
    return _enforce_checks(tables.check_report.read(), strict)


def failures(
    spark: SparkSession, warehouse: str, of: Sequence[str], as_of: datetime
) -> DataFrame:
    """Show the rows or values that fail one check."""
    return Declaration(*of).failures(
        _read_relations(Warehouse(spark, warehouse)), as_of
    )


def dashboard(spark: SparkSession, warehouse: str, as_of: datetime) -> DataFrame:
    """Write the dashboard's tables and show its header."""
    return refresh_warehouse_dashboard(Warehouse(spark, warehouse), as_of)["header"]


def publish(spark: SparkSession, warehouse: str) -> None:
    """Publish the marts and forecasts to the database configured in the Spark session."""
    tables = Warehouse(spark, warehouse)
    tables_to_publish = (
        tables.dim_station,
        tables.status_fact,
        tables.hourly_mart,
        tables.forecasts,
    )
    publish_dashboard_tables(
        get_configured_database(spark), *(table.read() for table in tables_to_publish)
    )


def follow_stations(
    spark: SparkSession,
    source: str,
    warehouse: str,
    every: str | None,
    files: int | None,
) -> None:
    """Stream station pages from the landing zone, keeping the marts and the quality report up to date."""
    pages_df = read_landing_stream(spark, source, schemas.STATION_PAGES, files)
    stream_marts(pages_df, Warehouse(spark, warehouse), every=every).awaitTermination()


def follow_forecasts(
    spark: SparkSession,
    source: str,
    warehouse: str,
    every: str | None,
    files: int | None,
) -> None:
    """Stream forecast responses from the landing zone into the warehouse."""
    pages_df = read_landing_stream(spark, source, schemas.FORECAST_PAGES, files)
    stream_forecasts(pages_df, Warehouse(spark, warehouse), every).awaitTermination()


def query(
    spark: SparkSession, name: str, data: str, output: str | None
) -> DataFrame | None:
    """Run a named query against a data directory, and show or write the result."""
    result_df = discover_queries()[name](spark, data)
    if output is None:
        return result_df
    result_df.write.parquet(output)
    return None


COMMANDS: Sequence[Callable[..., DataFrame | None]] = (
    import_history,
    import_forecasts,
    import_database,
    migrate,
    poll,
    fetch_once,
    forecast_cycle,
    load_stations,
    load_forecasts,
    append_snapshots,
    merge_snapshots,
    cycle,
    rebuild,
    refresh,
    check,
    check_declared,
    failures,
    alerts,
    dashboard,
    publish,
    follow_stations,
    follow_forecasts,
    query,
)


def _build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each subcommand's options from its handler's parameter names."""
    option_specs = {
        "source": {"required": True, "help": "Parquet file or folder to read"},
        "warehouse": {"required": True, "help": "folder of the warehouse"},
        "as_of": {
            "type": datetime.fromisoformat,
            "default": to_naive_utc(),
            "help": "UTC time to take for now",
        },
        "start": {
            "type": datetime.fromisoformat,
            "help": "first UTC time to take; without --end, one batch or hour",
        },
        "end": {"type": datetime.fromisoformat, "help": "first UTC time not to take"},
        "feed": {
            "type": int,
            "help": "id of the feed that the rows came from; without it, any feed replaces them",
        },
        "tables": {
            "nargs": 3,
            "default": takeover.SourceTables(),
            "metavar": ("TYPED", "UNTYPED", "FORECASTS"),
        },
        "checks": {
            "help": "TOML file of checks by table and column; without it, the package's checks.toml"
        },
        "of": {"required": True, "nargs": 3, "metavar": ("TABLE", "COLUMN", "CHECK")},
        "files": {
            "type": int,
            "help": "most files per micro-batch, to work off a backlog in steps",
        },
        "strict": {
            "action": "store_true",
            "help": "exit with an error if a check fails",
        },
        "every": {
            "help": "interval such as '10 minutes'; without it, work off what has landed and stop"
        },
        "station_url": {
            "required": True,
            "help": f"base URL; the key is read from {STATION_KEY_VARIABLE}",
        },
        "forecast_url": {
            "required": True,
            "help": f"URL; the key is read from {FORECAST_KEY_VARIABLE}",
        },
        "name": {
            "required": True,
            "choices": sorted(discover_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
        "data": {"required": True, "help": "folder of the raw tables"},
        "output": {"help": "new folder for the result"},
    }
    parser = argparse.ArgumentParser(
        prog="spokehouse", description="Jobs of the bike-share warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler in COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in list(inspect.signature(handler).parameters)[1:]:
            subparser.add_argument(f"--{name.replace('_', '-')}", **option_specs[name])
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = vars(_build_parser().parse_args(arguments))
    result_df = options.pop("run")(
        SparkSession.getActiveSession() or build_session(), **options
    )
    if result_df is not None:
        result_df.show(truncate=False)
