"""Streaming plans. Each processes all available input in a data directory and returns the final table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse import schemas
from spokehouse.plans.inputs import DEFAULT_AS_OF, Inputs, get_warehouse
from spokehouse.streaming import aggregates, alerts, loads, serving


def stream_station_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load station snapshots as their pages land."""
    warehouse = get_warehouse(spark, target)
    loads.stream_snapshots(
        Inputs(spark, data_dir).stream("station_pages"), warehouse
    ).awaitTermination()
    return warehouse.history.read()


def stream_forecast_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load forecast issues as their poll responses land."""
    warehouse = get_warehouse(spark, target)
    loads.stream_forecasts(
        Inputs(spark, data_dir).stream("forecast_pages"), warehouse
    ).awaitTermination()
    return warehouse.forecasts.read().select(*schemas.FORECASTS.names)


def stream_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load station snapshots as they land, refresh the marts, and return the hourly mart."""
    inputs = Inputs(spark, data_dir)
    warehouse = get_warehouse(spark, target)
    pages = inputs.stream("station_pages")
    loads.stream_marts(
        pages, warehouse, lambda: inputs.forecasts, as_of
    ).awaitTermination()
    return warehouse.hourly_mart.read()


def stream_stage_readings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the deduplicated staged readings."""
    warehouse = get_warehouse(spark, target)
    serving.stream_staged_readings(
        Inputs(spark, data_dir).stream("bike_realtime"), warehouse
    ).awaitTermination()
    return serving.staged_table(warehouse).read()


def stream_latest_forecasts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the latest forecast for each grid cell, target time and category."""
    forecasts = Inputs(spark, data_dir).stream("weather_realtime")
    warehouse = get_warehouse(spark, target)
    serving.stream_latest_forecasts(forecasts, warehouse).awaitTermination()
    return serving.latest_forecasts_table(warehouse).read()


def stream_station_state(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain each station's latest bike count and load rate."""
    history = Inputs(spark, data_dir).stream("bike_realtime")
    warehouse = get_warehouse(spark, target)
    serving.stream_station_state(history, warehouse).awaitTermination()
    return serving.station_state_table(warehouse).read()


def stream_usage_weather_join(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join the station stream to the forecast stream by hour."""
    inputs = Inputs(spark, data_dir)
    warehouse = get_warehouse(spark, target)
    streams = inputs.stream("bike_realtime"), inputs.stream("weather_realtime")
    aggregates.stream_utilization_weather(*streams, warehouse).awaitTermination()
    return aggregates.utilization_weather_table(warehouse).read()


def stream_rolling_availability(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track the shares of empty and full station readings over a one-hour sliding window."""
    history = Inputs(spark, data_dir).stream("bike_realtime")
    warehouse = get_warehouse(spark, target)
    aggregates.stream_rolling_availability(history, warehouse).awaitTermination()
    return aggregates.availability_table(warehouse).read()


def stream_batch_checks(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the data quality checks on each batch."""
    history = Inputs(spark, data_dir).stream("bike_realtime")
    warehouse = get_warehouse(spark, target)
    aggregates.stream_batch_checks(history, warehouse, as_of).awaitTermination()
    return aggregates.batch_checks_table(warehouse).read()


def stream_empty_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Raise and clear alerts for stations that stay empty for at least 30 minutes."""
    history = Inputs(spark, data_dir).stream("bike_realtime")
    warehouse = get_warehouse(spark, target)
    alerts.stream_empty_alerts(history, warehouse).awaitTermination()
    return alerts.alerts_table(warehouse).read()
