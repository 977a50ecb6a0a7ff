"""Analysis of weather effects on bike usage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.times import HOUR, hour_start, to_local_time
from spokehouse.functions.weather import is_wet, precip_label
from spokehouse.network import LOCAL_ZONE
from spokehouse.operators.forecasts import CELL_KEY, build_forecast_validity_periods
from spokehouse.operators.relational import (
    broadcast_if_small,
    number_runs,
    union_batches,
)
from spokehouse.operators.usage import join_weather
from spokehouse.scratch import materialize

USAGE_MEASURES = ["estimated_rentals", "avg_utilization_rate"]
WEATHER_MEASURES = ["temp", "rain_prob", "humidity"]


def _drop_missing_weather(hourly: DataFrame) -> DataFrame:
    return hourly.filter(F.col("temp").isNotNull() & F.col("rain_type").isNotNull())


def _varies(col_name: str) -> Column:
    return F.min(col_name) < F.max(col_name)


def join_flow_with_weather(
    flow: DataFrame,
    station_cells: DataFrame,
    weather: DataFrame,
    forecast_tz: str = LOCAL_ZONE,
) -> DataFrame:
    """Left-join each station-hour in `flow` to the weather for its grid cell. Unmatched rows get null weather."""
    return join_weather(
        flow.join(station_cells, "station_id", "left"), weather, forecast_tz
    )


def aggregate_usage_by_condition(hourly: DataFrame, band_degrees: int = 5) -> DataFrame:
    """Compute mean hourly usage by precipitation type and temperature band."""
    label = precip_label(F.col("rain_type")).alias("condition_label")
    temp_band = F.try_multiply(
        F.floor(F.col("temp") / band_degrees), F.lit(band_degrees)
    ).alias("temp_band")
    return (
        _drop_missing_weather(hourly)
        .groupBy(label, temp_band)
        .agg(
            F.count("*").alias("hours"),
            F.avg("estimated_rentals").alias("avg_rentals"),
            F.avg("avg_utilization_rate").alias("avg_utilization_rate"),
        )
    )


def compute_lagged_correlations(
    usage: DataFrame, weather: DataFrame, max_shift_hours: int = 12
) -> DataFrame:
    """Compute the Pearson correlation of each usage measure with each weather measure `shift_hours` later.

    The shift with the strongest correlation indicates the time zone offset between the two sources.
    """
    shift = F.explode(F.sequence(F.lit(-max_shift_hours), F.lit(max_shift_hours)))
    shifted_hour = F.timestamp_add("HOUR", F.col("shift_hours"), F.col("datum_hour"))
    pairs = (
        usage.unpivot("datum_hour", USAGE_MEASURES, "usage_measure", "x")
        .withColumn("shift_hours", shift)
        .withColumn("fcst_timestamp", shifted_hour)
        .join(
            weather.unpivot("fcst_timestamp", WEATHER_MEASURES, "weather_measure", "y"),
            "fcst_timestamp",
        )
        .dropna(subset=["x", "y"])
    )
    all_combinations = (
        usage.sparkSession.range(1, numPartitions=1)
        .select(shift.alias("shift_hours"))
        .withColumn("usage_measure", F.explode(F.lit(USAGE_MEASURES)))
        .withColumn("weather_measure", F.explode(F.lit(WEATHER_MEASURES)))
    )
    coefficient = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    correlation = F.when(_varies("x") & _varies("y"), coefficient)
    return (
        union_batches(pairs, all_combinations)
        .groupBy("shift_hours", "usage_measure", "weather_measure")
        .agg(F.count("x").alias("pairs"), correlation.alias("correlation"))
    )


def compute_station_rain_effect(station_hours: DataFrame) -> DataFrame:
    """Compute each station's mean rentals in wet and dry hours from `join_flow_with_weather` output."""
    is_wet_hour = is_wet(F.col("rain_type"))
    rentals = F.col("rentals")
    hours_with_forecast = station_hours.filter(F.col("rain_type").isNotNull())
    station_stats = hours_with_forecast.groupBy("station_id").agg(
        F.count_if(is_wet_hour).alias("wet_hours"),
        F.count_if(~is_wet_hour).alias("dry_hours"),
        F.avg(F.when(is_wet_hour, rentals)).alias("wet_rentals"),
        F.avg(F.when(~is_wet_hour, rentals)).alias("dry_rentals"),
    )
    return station_stats.withColumn(
        "wet_ratio", F.try_divide("wet_rentals", "dry_rentals")
    )


def join_forecast_as_of(
    levels: DataFrame,
    station_cells: DataFrame,
    forecasts: DataFrame,
    forecast_tz: str = LOCAL_ZONE,
) -> DataFrame:
    """Join each level to the forecast for its hour that was available at the time, avoiding look-ahead bias.

    This is an as-of join. Forecasts are split into non-overlapping validity periods, so each level is
    joined on its cell and hour and matches at most one row.
    """
    batch_time = F.col("execution_date")
    cell_lookup = materialize(
        station_cells.select(
            "station_id", F.col("nx").alias("level_nx"), F.col("ny").alias("level_ny")
        )
    )
    levels_with_cell = levels.join(
        broadcast_if_small(cell_lookup), "station_id", "left"
    )
    join_conditions = [
        F.col("level_nx") == F.col("nx"),
        F.col("level_ny") == F.col("ny"),
        hour_start(to_local_time(batch_time, forecast_tz)) == F.col("fcst_timestamp"),
        batch_time >= F.col("known_from"),
        F.col("known_until").isNull() | (batch_time < F.col("known_until")),
    ]
    # Periods compress so well that Spark could underestimate their size and broadcast millions of rows. A shuffle
    # hash join also avoids sorting the levels.
    periods = broadcast_if_small(
        materialize(build_forecast_validity_periods(forecasts, forecast_tz)),
        otherwise="shuffle_hash",
    )
    return levels_with_cell.join(periods, join_conditions, "left").select(
        *levels.columns, "temp", "rain_type"
    )


def find_rain_episodes(
    weather: DataFrame, cell_usage: DataFrame, forecast_tz: str = LOCAL_ZONE
) -> DataFrame:
    """Find runs of consecutive wet hours per cell, with rentals for those hours and the same hours a day earlier."""
    hour = F.col("fcst_timestamp")
    wet_hours = weather.filter(
        is_wet(F.col("rain_type")) & (F.minute(hour) == 0)
    ).select(*CELL_KEY, hour)

    days_later = F.col("days_later")
    rentals = F.col("estimated_rentals")
    shifted_hour = F.timestamp_add(
        "DAY", days_later, to_local_time(F.col("datum_hour"), forecast_tz)
    )
    hourly_rentals = (
        cell_usage.withColumn("days_later", F.explode(F.lit([0, 1])))
        .groupBy(*CELL_KEY, shifted_hour.alias("fcst_timestamp"))
        .agg(
            F.sum(F.when(days_later == 0, rentals)).alias("rentals"),
            F.sum(F.when(days_later == 1, rentals)).alias("rentals_day_before"),
        )
    )

    is_consecutive = hour - F.lag(hour).over(
        Window.partitionBy(*CELL_KEY).orderBy(hour)
    ) == F.lit(HOUR)
    wet_hour_rentals = wet_hours.join(
        hourly_rentals, [*CELL_KEY, "fcst_timestamp"], "left"
    )
    episodes = number_runs(
        wet_hour_rentals, CELL_KEY, "fcst_timestamp", is_consecutive
    ).groupBy(*CELL_KEY, "run_no")
    return episodes.agg(
        F.min(hour).alias("first_hour"),
        F.max(hour).alias("last_hour"),
        F.count("*").alias("hours"),
        F.sum("rentals").alias("rentals"),
        F.sum("rentals_day_before").alias("rentals_day_before"),
    ).drop("run_no")


def fit_demand_regression(cell_hours: DataFrame) -> DataFrame:
    """Fit `rentals = intercept + temp_effect * temp + wet_effect * wet` per cell by ordinary least squares.

    With a binary regressor the fit is two parallel lines, one through the means of the wet hours and one
    through those of the dry hours. It is derived from central moments, which Spark aggregates in one pass
    without catastrophic cancellation. The solution is unique if both wet and dry hours occur and the
    temperature varies within at least one group; otherwise the coefficients are null.
    """
    x = F.col("temp")
    y = F.col("estimated_rentals")
    n = F.count("*")
    group_stats = (
        _drop_missing_weather(cell_hours)
        .groupBy(*CELL_KEY, is_wet(F.col("rain_type")).alias("wet"))
        .agg(
            n.alias("hours"),
            F.avg(x).alias("x"),
            F.avg(y).alias("y"),
            F.when(_varies("temp"), F.var_pop(x) * n).alias("sxx"),
            (F.covar_pop(x, y) * n).alias("sxy"),
            F.when(_varies("estimated_rentals"), F.var_pop(y) * n)
            .otherwise(0.0)
            .alias("syy"),
        )
    )
    means = F.struct("hours", "x", "y")
    cell_stats = group_stats.groupBy(*CELL_KEY).agg(
        *(F.sum(name).alias(name) for name in ("hours", "sxx", "sxy", "syy")),
        F.max(F.when(F.col("wet"), means)).alias("wet"),
        F.max(F.when(~F.col("wet"), means)).alias("dry"),
    )
    wet, dry = F.col("wet"), F.col("dry")
    slope = F.when(wet.isNotNull() & dry.isNotNull(), F.try_divide("sxy", "sxx"))
    ss_between = (
        F.pow(wet["y"] - dry["y"], 2) * wet["hours"] * dry["hours"] / F.col("hours")
    )
    ss_residual = F.col("syy") - slope * F.col("sxy")
    return cell_stats.select(
        *CELL_KEY,
        "hours",
        (dry["y"] - slope * dry["x"]).alias("intercept"),
        slope.alias("temp_effect"),
        (wet["y"] - dry["y"] - slope * (wet["x"] - dry["x"])).alias("wet_effect"),
        (1 - F.try_divide(ss_residual, F.col("syy") + ss_between)).alias("r_squared"),
    )
