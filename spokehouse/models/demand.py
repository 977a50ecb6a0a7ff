"""Forecast hourly rentals per station from calendar and weather features."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.times import to_local_time, timestamp_ntz_literal
from spokehouse.functions.weather import is_wet, precip_label
from spokehouse.models.blending import BlendedModel
from spokehouse.models.factors import Term, mean_squared_errors
from spokehouse.network import LOCAL_ZONE
from spokehouse.scratch import materialize, self_contained
from spokehouse.sources.tables import store

DEMAND_TERMS = (
    (
        Term(("hour",), prior=5),
        Term(("is_weekend", "hour"), prior=30),
        Term(("wetness",), prior=30),
        Term(("wetness", "condition"), prior=100),
        Term(("temp_band",), prior=200),
    ),
    (
        Term(("station_id",), prior=3),
        Term(("station_id", "is_weekend", "part_of_day"), prior=20),
        Term(("station_id", "is_weekend", "hour"), prior=30),
    ),
)

_NO_FORECAST = "no_forecast"
_DEGREES_PER_BAND = 3
_HOURS_PER_DAYPART = 3


def calendar_features(timestamp: Column, zone: str) -> dict[str, Column]:
    """Derive local hour, part-of-day and weekend features from a UTC timestamp."""
    local_time = to_local_time(timestamp, zone)
    return {
        "hour": F.hour(local_time),
        "part_of_day": F.floor(F.hour(local_time) / _HOURS_PER_DAYPART),
        "is_weekend": F.weekday(local_time) >= 5,
    }


def _weather_features() -> dict[str, Column]:
    rain_type = F.col("rain_type")
    features = {
        "wetness": F.when(is_wet(rain_type), "wet").when(rain_type.isNotNull(), "dry"),
        "condition": precip_label(rain_type),
        "temp_band": F.floor(F.col("temp") / _DEGREES_PER_BAND).cast("string"),
    }
    return {
        name: F.coalesce(value, F.lit(_NO_FORECAST)) for name, value in features.items()
    }


def _with_baseline(training: DataFrame, rows: DataFrame) -> DataFrame:
    hourly_means_df = training.groupBy("station_id", "hour").agg(
        F.avg("rentals").alias("baseline")
    )
    baseline = F.coalesce(
        "baseline", training.agg(F.avg("rentals")).scalar(), F.lit(0.0)
    )
    return rows.join(hourly_means_df, ["station_id", "hour"], "left").withColumn(
        "baseline", baseline
    )


@self_contained
def forecast_demand(
    station_hours: DataFrame,
    held_out_from: datetime,
    target: str,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Train on the `join_flow_with_weather` rows before `held_out_from`, and score the rest.

    `baseline` is the station's mean for that hour of the day. The model is saved to `target/model`, and
    the holdout errors of the model and the baseline to `target/errors`.
    """
    features = {**calendar_features(F.col("datum_hour"), zone), **_weather_features()}
    examples_df = materialize(
        station_hours.withColumns(features).select(
            "station_id", "datum_hour", "rentals", *features
        )
    )
    is_held_out = F.col("datum_hour") >= timestamp_ntz_literal(held_out_from)
    train_df = examples_df.filter(~is_held_out)

    model = BlendedModel(f"{target}/model", DEMAND_TERMS, _with_baseline)
    model.fit(train_df, "datum_hour", "rentals")

    predictions_df = model.predict(
        _with_baseline(train_df, examples_df.filter(is_held_out)), "predicted"
    )
    scored_df = materialize(
        predictions_df.select(
            "station_id", "datum_hour", "rentals", "baseline", "predicted"
        )
    )
    store(mean_squared_errors(scored_df, "rentals", "predicted"), f"{target}/errors")
    return scored_df
