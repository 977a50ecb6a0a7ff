"""Queries for the staging layer and data marts."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse import schemas
from spokehouse.jobs.marts import rebuild_and_count, write_status_fact
from spokehouse.network import HOME_CELL, LOCAL_ZONE, Cell
from spokehouse.operators import forecasts, stations, usage
from spokehouse.plans.inputs import Inputs, get_warehouse


def stage_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated history readings with staging column names and a status key."""
    return Inputs(spark, data_dir).staged


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently issued forecast value for each grid cell, target time and category."""
    return forecasts.get_latest_forecasts(
        Inputs(spark, data_dir).forecasts, by_cell=True
    )


def hourly_weather_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest forecasts to one row per grid cell and target hour."""
    return forecasts.build_hourly_weather_by_cell(Inputs(spark, data_dir).forecasts)


def station_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the station dimension table: each station's latest name and position."""
    table = get_warehouse(spark, target).dim_station
    table.overwrite(Inputs(spark, data_dir).dimension)
    return table.read()


def station_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each station's name and position."""
    return stations.station_versions(Inputs(spark, data_dir).history)


def status_fact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the status fact table: each reading that has a station ID, with its load rate."""
    warehouse = get_warehouse(spark, target)
    write_status_fact(warehouse, Inputs(spark, data_dir).history)
    return warehouse.status_fact.read()


def reading_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its station's previous bike count and the inferred rentals."""
    return usage.with_previous_count(Inputs(spark, data_dir).staged)


def hourly_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average station utilization and reading count per hour."""
    return usage.aggregate_hourly_utilization(Inputs(spark, data_dir).staged)


def estimated_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of rentals per hour."""
    return usage.estimated_rentals(
        usage.build_batch_spans(Inputs(spark, data_dir, packed=False).staged)
    )


def hourly_usage_weather(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the hourly usage and weather mart, without time zone conversion."""
    inputs = Inputs(spark, data_dir, coded=False)
    table = get_warehouse(spark, target).hourly_mart
    table.overwrite(usage.build_hourly_usage_weather(inputs.staged, inputs.forecasts))
    return table.read()


def hourly_usage_weather_local(
    spark: SparkSession,
    data_dir: str,
    forecast_tz: str = LOCAL_ZONE,
    cell: Cell = HOME_CELL,
) -> DataFrame:
    """Return the hourly mart with the forecast time zone applied, so usage and weather join on the same instant."""
    inputs = Inputs(spark, data_dir, coded=False)
    return usage.build_hourly_usage_weather(
        inputs.staged, inputs.forecasts, forecast_tz, cell
    )


def cell_hourly_usage_weather(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the mart of hourly usage and weather per grid cell."""
    table = get_warehouse(spark, target).cell_hourly_mart
    table.overwrite(Inputs(spark, data_dir).cell_hours(*schemas.WEATHER.names))
    return table.read()


def warehouse_rebuild(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Register the two staging views, rebuild the three marts, and return the row count of each."""
    inputs = Inputs(spark, data_dir)
    return rebuild_and_count(
        inputs.history, inputs.forecasts, get_warehouse(spark, target).root
    )
