"""Queries for the monitoring dashboard panels."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from spokehouse.jobs.dashboard import refresh_dashboard
from spokehouse.network import HOME_CELL, Cell
from spokehouse.operators import forecasts, monitoring
from spokehouse.operators.usage import (
    build_hourly_usage_weather,
    build_utilization_weather_since,
)
from spokehouse.plans.inputs import DEFAULT_AS_OF, Inputs, get_warehouse


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write all panels and return the header: freshness, fleet KPIs and weather."""
    inputs = Inputs(spark, data_dir, packed=False)
    output_dir = get_warehouse(spark, target).path("dashboard")
    hourly = build_utilization_weather_since(
        inputs.staged, inputs.forecasts, as_of - timedelta(hours=monitoring.CHART_HOURS)
    )
    return refresh_dashboard(
        inputs.fact, inputs.dimension, hourly, inputs.forecasts, output_dir, as_of
    )["header"]


def last_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of the latest snapshot."""
    return monitoring.last_update(Inputs(spark, data_dir, packed=False).fact)


def freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the timestamp and age of the latest snapshot."""
    return monitoring.freshness(Inputs(spark, data_dir, packed=False).fact, as_of)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status fact rows with the latest timestamp."""
    return monitoring.latest_snapshot(Inputs(spark, data_dir, packed=False).fact)


def snapshot_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet KPIs for the latest snapshot."""
    return monitoring.snapshot_kpis(latest_snapshot(spark, data_dir))


def snapshot_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet KPIs for every snapshot."""
    return monitoring.kpi_history(Inputs(spark, data_dir).fact)


def station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot's readings with station names and coordinates."""
    return monitoring.station_map(
        latest_snapshot(spark, data_dir), Inputs(spark, data_dir).dimension
    )


def station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points on the station map."""
    return monitoring.station_count(
        latest_snapshot(spark, data_dir), Inputs(spark, data_dir).dimension
    )


def top_loaded_stations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top `k` readings by load rate in the latest snapshot."""
    return monitoring.top_stations(
        latest_snapshot(spark, data_dir), Inputs(spark, data_dir).dimension, k
    )


def station_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return a deterministic preview of the latest snapshot."""
    return monitoring.preview_stations(
        latest_snapshot(spark, data_dir), Inputs(spark, data_dir).dimension, n
    )


def trailing_day_chart(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = monitoring.CHART_HOURS,
) -> DataFrame:
    """Return recent hourly utilization and temperature, flagging hours with precipitation."""
    inputs = Inputs(spark, data_dir, packed=False)
    hourly = build_utilization_weather_since(
        inputs.staged, inputs.forecasts, as_of - timedelta(hours=hours)
    )
    return monitoring.trailing_chart(hourly, as_of, hours)


def ordered_series(
    spark: SparkSession, data_dir: str, descending: bool = True
) -> DataFrame:
    """Return the main mart sorted by hour, latest first by default."""
    inputs = Inputs(spark, data_dir)
    return monitoring.ordered_series(
        build_hourly_usage_weather(inputs.staged, inputs.forecasts), descending
    )


def newest_issue(
    spark: SparkSession, data_dir: str, cell: Cell = HOME_CELL
) -> DataFrame:
    """Return the issue date and time of a cell's latest forecast."""
    return forecasts.get_latest_issue(
        forecasts.filter_by_cell(Inputs(spark, data_dir).forecasts, cell)
    )


def latest_issue_rows(
    spark: SparkSession, data_dir: str, cell: Cell = HOME_CELL
) -> DataFrame:
    """Return the stored rows of a cell's latest forecast issue."""
    return forecasts.get_latest_issue_rows(
        forecasts.filter_by_cell(Inputs(spark, data_dir).forecasts, cell)
    )


def current_weather(
    spark: SparkSession, data_dir: str, cell: Cell = HOME_CELL
) -> DataFrame:
    """Return the temperature and precipitation code for the dashboard header."""
    return forecasts.get_current_weather(
        forecasts.filter_by_cell(Inputs(spark, data_dir).forecasts, cell)
    )


def current_weather_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's weather for the first hour of its latest forecast issue."""
    return forecasts.get_current_weather_by_cell(Inputs(spark, data_dir).forecasts)
