"""Predict the probability that a station will have no bikes."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.occupancy import is_empty
from spokehouse.functions.times import HOUR, timestamp_ntz_literal, seconds_between
from spokehouse.models.blending import BlendedModel
from spokehouse.models.demand import calendar_features
from spokehouse.models.factors import Term, mean_squared_errors
from spokehouse.network import LOCAL_ZONE
from spokehouse.scratch import materialize, self_contained
from spokehouse.sources.tables import store

# Lower bounds of the bike count buckets. Low counts get finer buckets because the last few bikes matter most.
STOCK_BANDS = (1, 2, 3, 4, 6, 9, 14)

RISK_TERMS = (
    (
        Term(("stock",), prior=0.5),
        Term(("stock", "is_weekend", "part_of_day"), prior=30),
    ),
    (
        Term(("station_id", "is_empty_now"), prior=30),
        Term(("station_id", "is_empty_now", "is_weekend", "part_of_day"), prior=20),
    ),
)

_DEFAULT_PROBABILITY = 0.5


def build_risk_examples(
    levels: DataFrame, horizon: timedelta = HOUR, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Build features and labels for readings whose station has another reading exactly `horizon` later."""
    timestamp = F.col("execution_date")
    bike_count = F.col("bike_count")
    horizon_seconds = int(horizon.total_seconds())
    epoch_seconds = seconds_between(
        timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp
    )
    label_window = (
        Window.partitionBy("station_id")
        .orderBy(epoch_seconds)
        .rangeBetween(horizon_seconds, horizon_seconds)
    )
    examples_df = levels.withColumn(
        "is_empty_later", is_empty(F.max(bike_count).over(label_window))
    )
    return examples_df.filter(F.isnotnull("is_empty_later")).withColumns(
        {
            "is_empty_now": is_empty(bike_count),
            "stock": sum(
                (bike_count >= lower_bound).cast("int") for lower_bound in STOCK_BANDS
            ),
            **calendar_features(timestamp, zone),
        }
    )


def _with_baseline(training: DataFrame, rows: DataFrame) -> DataFrame:
    # Safe to broadcast: at most two rows, one per value of `is_empty_now`.
    baseline_df = training.groupBy("is_empty_now").agg(
        F.avg(F.col("is_empty_later").cast("int")).alias("baseline")
    )
    return rows.join(F.broadcast(baseline_df), "is_empty_now", "left").fillna(
        _DEFAULT_PROBABILITY, "baseline"
    )


@self_contained
def empty_risk(
    levels: DataFrame,
    held_out_from: datetime,
    target: str,
    horizon: timedelta = HOUR,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Train on examples whose label was known before `held_out_from`, and score examples from that time onwards.

    `baseline` depends only on whether the station is currently empty. The model is saved to `target/model`, and
    the holdout errors of the model and the baseline to `target/errors`.
    """
    examples_df = materialize(
        build_risk_examples(levels, horizon, zone).drop("bike_count", "hour")
    )
    train_df = examples_df.filter(
        F.col("execution_date") < timestamp_ntz_literal(held_out_from - horizon)
    )
    holdout_df = examples_df.filter(
        F.col("execution_date") >= timestamp_ntz_literal(held_out_from)
    )

    model = BlendedModel(f"{target}/model", RISK_TERMS, _with_baseline, ceiling=1.0)
    model.fit(train_df, "execution_date", "is_empty_later")

    predictions_df = model.predict(_with_baseline(train_df, holdout_df), "risk")
    scored_df = materialize(
        predictions_df.select(
            "station_id", "execution_date", "is_empty_later", "baseline", "risk"
        )
    )
    store(mean_squared_errors(scored_df, "is_empty_later", "risk"), f"{target}/errors")
    return scored_df
