"""Plans that analyze the forecasts and the effect of weather on bike usage."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models.precipitation import adjusted_effects
from spokehouse.network import HOME_CELL, Cell
from spokehouse.operators import forecasts, usage, weather_effects
from spokehouse.plans.inputs import Inputs
from spokehouse.plans.marts import hourly_usage_weather_local


def usage_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate city-wide hourly usage by precipitation type and temperature band."""
    return weather_effects.aggregate_usage_by_condition(
        hourly_usage_weather_local(spark, data_dir)
    )


def weather_usage_correlation(
    spark: SparkSession, data_dir: str, cell: Cell = HOME_CELL
) -> DataFrame:
    """Compute the correlation between usage and weather at lags from -12 to +12 hours."""
    inputs = Inputs(spark, data_dir)
    weather = forecasts.build_hourly_weather(inputs.forecasts, cell)
    return weather_effects.compute_lagged_correlations(
        usage.aggregate_hourly_usage(inputs.staged), weather
    )


def station_rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's rentals in wet and dry hours."""
    return weather_effects.compute_station_rain_effect(
        Inputs(spark, data_dir).station_hours("rain_type")
    )


def levels_with_known_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each station level to the latest forecast available at its batch time (an as-of join)."""
    inputs = Inputs(spark, data_dir)
    return weather_effects.join_forecast_as_of(
        inputs.levels, inputs.cells, inputs.forecasts
    )


def forecast_revision_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much earlier forecasts differ from the latest issue, by lead time."""
    return forecasts.compute_revisions_by_lead_time(Inputs(spark, data_dir).forecasts)


def rain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive wet hours per grid cell, with rentals for those hours and the same hours a day earlier."""
    inputs = Inputs(spark, data_dir)
    weather = forecasts.get_cell_measures(inputs.forecasts, ["rain_type"])
    return weather_effects.find_rain_episodes(
        weather, usage.aggregate_cell_hourly_usage(inputs.staged, inputs.cells)
    )


def weather_demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress hourly rentals on temperature and precipitation for each grid cell."""
    return weather_effects.fit_demand_regression(
        Inputs(spark, data_dir).cell_hours("temp", "rain_type")
    )


def adjusted_weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each precipitation type on rentals, controlling for station and time of day."""
    return adjusted_effects(Inputs(spark, data_dir).station_hours("rain_type"))
