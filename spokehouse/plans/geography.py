"""Geospatial queries for forecast grid mapping and station proximity."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import geography, rebalancing
from spokehouse.operators.neighbourhoods import (
    find_nearest_with_bikes,
    get_latest_batch,
    filter_geolocated_stations,
    find_walk_groups,
)
from spokehouse.plans.inputs import Inputs


def station_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct station position in the history to its grid cell."""
    positions = (
        Inputs(spark, data_dir)
        .history.select("station_id", "latitude", "longitude")
        .distinct()
    )
    return geography.assign_grid_cells(positions)


def grid_cell_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre coordinates of every grid cell that has forecasts."""
    return geography.grid_cell_centers(
        geography.get_forecast_cells(Inputs(spark, data_dir).forecasts)
    )


def nearest_forecast_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each station, find the nearest grid cell that has forecasts."""
    inputs = Inputs(spark, data_dir)
    return geography.find_nearest_forecast_cell(
        inputs.cells, geography.get_forecast_cells(inputs.forecasts)
    )


def forecast_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the forecast issues required by the station history but missing from the forecast table."""
    inputs = Inputs(spark, data_dir)
    return geography.plan_forecast_backfill(
        inputs.history, inputs.cells, inputs.forecasts
    )


def nearest_station_with_bikes(
    spark: SparkSession, data_dir: str, radius_m: float = 1000
) -> DataFrame:
    """For each station in the latest snapshot, find the nearest other station with an available bike."""
    inputs = Inputs(spark, data_dir)
    return find_nearest_with_bikes(
        filter_geolocated_stations(inputs.dimension),
        get_latest_batch(inputs.history),
        radius_m,
    )


def station_walk_groups(
    spark: SparkSession, data_dir: str, radius_m: float = 500
) -> DataFrame:
    """Group stations into service areas: connected components of stations linked by distances up to `radius_m`."""
    return find_walk_groups(
        filter_geolocated_stations(Inputs(spark, data_dir).dimension), radius_m
    )


def rebalancing_moves(
    spark: SparkSession, data_dir: str, max_distance_m: int = 1000
) -> DataFrame:
    """Plan bike moves that bring stations in the latest snapshot towards half capacity, nearest pairs first."""
    inputs = Inputs(spark, data_dir)
    balances = rebalancing.compute_station_balances(
        filter_geolocated_stations(inputs.dimension), get_latest_batch(inputs.history)
    )
    return rebalancing.plan_rebalancing_moves(balances, max_distance_m)
