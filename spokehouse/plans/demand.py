"""Queries for per-station rentals and availability."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models.demand import forecast_demand
from spokehouse.models.risk import empty_risk
from spokehouse.models.segments import build_rental_profiles, cluster_usage_profiles
from spokehouse.operators import demand, levels, sketches
from spokehouse.plans.inputs import Inputs, get_warehouse
from spokehouse.sources.tables import store

# Default train/test cutoff: data from this timestamp onward is held out from training.
DEFAULT_HELD_OUT_FROM = datetime(2024, 3, 1)


def station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rentals and returns by station and hour."""
    return demand.aggregate_hourly_flow(Inputs(spark, data_dir).levels)


def station_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each station's availability profile by weekday and local hour."""
    return levels.build_weekly_profile(Inputs(spark, data_dir).levels)


def rental_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up rentals by day, month and all time, per station and network-wide."""
    return demand.roll_up_rentals(Inputs(spark, data_dir).levels)


def daily_top_stations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return each day's top `k` stations by rentals, with their previous day's rank."""
    return demand.daily_top_stations(Inputs(spark, data_dir).levels, k)


def empty_full_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods during which a station was empty or full."""
    return levels.find_empty_full_periods(Inputs(spark, data_dir).history)


def regular_level_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's bike count to the batch interval, forward-filling short gaps."""
    return levels.resample_levels(Inputs(spark, data_dir).levels)


def truck_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate likely truck rebalancing moves from rides, per station and day."""
    return demand.detect_truck_moves(Inputs(spark, data_dir).levels)


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station-hours with unusually high or low rentals."""
    return demand.detect_demand_anomalies(station_hourly_flow(spark, data_dir))


def approx_load_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate load rate quantiles per day and over the full history."""
    return sketches.estimate_load_rate_quantiles(Inputs(spark, data_dir).fact)


def station_usage_segments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster stations into four segments by daily rental profile, and write the centroids."""
    segments, centroids = cluster_usage_profiles(
        build_rental_profiles(Inputs(spark, data_dir).levels)
    )
    store(centroids, get_warehouse(spark, target).path("models/usage_segments"))
    return segments


def station_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    held_out_from: datetime = DEFAULT_HELD_OUT_FROM,
) -> DataFrame:
    """Train an hourly rental model on calendar and weather features, and score the held-out hours."""
    model_dir = get_warehouse(spark, target).path("models/demand")
    return forecast_demand(
        Inputs(spark, data_dir).station_hours("temp", "rain_type"),
        held_out_from,
        model_dir,
    )


def empty_station_risk(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    held_out_from: datetime = DEFAULT_HELD_OUT_FROM,
) -> DataFrame:
    """Train a model of the probability that a station is empty one hour ahead, and score the held-out levels."""
    model_dir = get_warehouse(spark, target).path("models/empty_risk")
    return empty_risk(Inputs(spark, data_dir).levels, held_out_from, model_dir)
