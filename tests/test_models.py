"""Tests for the fitted models against NumPy reference implementations and held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.functions.times import timestamp_ntz_literal
from spokehouse.models.demand import forecast_demand
from spokehouse.models.precipitation import ConvergenceError, adjusted_effects
from spokehouse.models.risk import empty_risk
from spokehouse.models.segments import build_rental_profiles, cluster_usage_profiles
from spokehouse.operators.levels import get_station_levels
from spokehouse.plans import demand, weather
from spokehouse.plans.demand import DEFAULT_HELD_OUT_FROM
from spokehouse.plans.demand_sql import STATION_HOURLY_FLOW_SQL
from spokehouse.plans.inputs import Inputs
from spokehouse.plans.inputs_sql import LEVELS_SQL, condition_label
from spokehouse.plans.marts_sql import CELL_HOURLY_USAGE_WEATHER_SQL
from spokehouse.plans.weather_sql import FORECAST_STATION_HOURS_SQL
from tests.builders import parse_timestamp, make_df, make_reading, values
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql

STATION_HOURS = schemas.schema(
    schemas.WEATHER,
    station_id=schemas.TEXT,
    datum_hour=schemas.TIME,
    rentals=schemas.LONG,
)

DEMAND_BASELINE_SQL = f"""
SELECT station_id, datum_hour, rentals, coalesce(
        avg(rentals) FILTER (datum_hour < '2024-03-01') OVER (PARTITION BY station_id, hour(datum_hour)),
        avg(rentals) FILTER (datum_hour < '2024-03-01') OVER (),
        0
    ) AS baseline
FROM ({STATION_HOURLY_FLOW_SQL})
QUALIFY datum_hour >= '2024-03-01'
"""

RISK_BASELINE_SQL = f"""
SELECT now.station_id, now.execution_date, later.bike_count <= 0 AS is_empty_later, coalesce(
        avg(is_empty_later::INTEGER) FILTER (now.execution_date < '2024-02-29 23:00:00')
            OVER (PARTITION BY now.bike_count <= 0),
        0.5
    ) AS baseline
FROM ({LEVELS_SQL}) now JOIN ({LEVELS_SQL}) later
    ON later.station_id = now.station_id AND later.execution_date = now.execution_date + INTERVAL 1 HOUR
QUALIFY now.execution_date >= '2024-03-01'
"""

PREDICTORS = {
    "demand": (
        demand.station_demand_forecast,
        DEMAND_BASELINE_SQL,
        "rentals",
        "predicted",
        np.inf,
    ),
    "empty_risk": (
        demand.empty_station_risk,
        RISK_BASELINE_SQL,
        "is_empty_later",
        "risk",
        1,
    ),
}


@pytest.mark.parametrize(
    "data", ["sample_data", "larger_data", "odd_data", "empty_data"]
)
@pytest.mark.parametrize("model", PREDICTORS)
def test_predictions_are_in_range_and_beat_the_baseline(
    spark, request, warehouse, model, data
):
    query, baseline_sql, label_col, prediction_col, upper_bound = PREDICTORS[model]
    data_dir = request.getfixturevalue(data)
    result_df = query(spark, data_dir, warehouse.root)
    assert_matches_sql(result_df.drop(prediction_col), baseline_sql, data_dir)
    scored_pdf = result_df.toArrow().to_pandas()
    assert (
        np.isfinite(scored_pdf[prediction_col])
        & scored_pdf[prediction_col].between(0, upper_bound)
    ).all()

    if data != "empty_data":
        mse_scores = [
            ((scored_pdf[name] - scored_pdf[label_col]) ** 2).mean()
            for name in (prediction_col, "baseline")
        ]
        # The odd_data tables are random, so a model can at best match the baseline.
        assert (
            mse_scores[0] <= mse_scores[1]
            if data == "odd_data"
            else mse_scores[0] < mse_scores[1]
        )
        assert values(spark.read.parquet(warehouse.path(f"models/{model}/errors"))) == [
            pytest.approx((len(scored_pdf), *mse_scores))
        ]


def test_demand_forecast_uses_weather_and_ignores_held_out_labels(spark, tmp_path):
    def make_station_hour(station_id, time, rain_type, rentals):
        return {
            "station_id": station_id,
            "datum_hour": parse_timestamp(time),
            "rain_type": rain_type,
            "rentals": rentals,
        }

    def predictions(rentals):
        training_rows = [
            make_station_hour(
                "A", f"2024-02-{day:02} 03:00", day % 2, 1 if day % 2 else 20
            )
            for day in range(1, 29)
        ]
        held_out_rows = [
            ("A", "2024-03-04 03:00", 0),
            ("A", "2024-03-05 03:00", 1),
            ("unseen", "2024-03-06 17:00", None),
        ]
        hourly_df = make_df(
            spark,
            training_rows + [make_station_hour(*row, rentals) for row in held_out_rows],
            STATION_HOURS,
        )
        scored_df = forecast_demand(hourly_df, DEFAULT_HELD_OUT_FROM, str(tmp_path))
        return [
            predicted for _, predicted in values(scored_df, "datum_hour", "predicted")
        ]

    dry_pred, rain_pred, unseen_pred = predictions(rentals=0)
    assert rain_pred < unseen_pred < dry_pred
    assert predictions(rentals=1000) == pytest.approx(
        [dry_pred, rain_pred, unseen_pred]
    )


def test_empty_risk_does_not_leak_future_data(spark, sample_data, tmp_path):
    levels_df = Inputs(spark, sample_data).levels
    is_observed = F.col("execution_date") <= timestamp_ntz_literal(
        DEFAULT_HELD_OUT_FROM
    )
    zeroed_future_df = levels_df.withColumn(
        "bike_count", F.when(is_observed, F.col("bike_count")).otherwise(0)
    )
    original_risk_df, modified_risk_df = (
        empty_risk(df, DEFAULT_HELD_OUT_FROM, str(tmp_path))
        .where(is_observed)
        .drop("is_empty_later")
        for df in (levels_df, zeroed_future_df)
    )
    assert not original_risk_df.isEmpty()
    assert_same_rows(original_risk_df, modified_risk_df)


@pytest.mark.parametrize("data", ["larger_data", "odd_data"])
def test_stations_are_assigned_to_nearest_centroid(spark, request, warehouse, data):
    data_dir = request.getfixturevalue(data)
    segments_pdf = (
        demand.station_usage_segments(spark, data_dir, warehouse.root)
        .toArrow()
        .to_pandas()
    )
    flow_pdf = run_sql(STATION_HOURLY_FLOW_SQL, data_dir).to_pandas()
    rentals_by_hour = flow_pdf.pivot_table(
        "rentals", "station_id", flow_pdf.datum_hour.dt.hour, "sum", 0
    )
    rentals_by_hour = rentals_by_hour.reindex(columns=range(24), fill_value=0)[
        rentals_by_hour.sum(axis=1) > 0
    ]
    segments_pdf = segments_pdf.set_index("station_id").sort_index()
    assert segments_pdf.rentals.to_dict() == rentals_by_hour.sum(axis=1).to_dict()

    profiles = rentals_by_hour.div(segments_pdf.rentals, axis=0)
    centroids = profiles.groupby(segments_pdf.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert segments_pdf.distance.to_numpy() == pytest.approx(
        distances[range(len(segments_pdf)), segments_pdf.segment]
    )
    assert segments_pdf.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    saved_centroids = values(
        spark.read.parquet(warehouse.path("models/usage_segments"))
    )
    assert np.array([centroid for _, centroid in saved_centroids]) == pytest.approx(
        centroids.to_numpy()
    )


def test_segments_are_independent_of_partitioning(spark, sample_data):
    profiles_df = build_rental_profiles(Inputs(spark, sample_data).levels)
    assert values(cluster_usage_profiles(profiles_df.coalesce(1))[0]) == values(
        cluster_usage_profiles(profiles_df.repartition(7))[0]
    )


@pytest.mark.parametrize(
    ("hours", "segments"), [([], 0), ([1, 1, 1, 2], 2), ([1] * 30 + [2, 3, 4], 4)]
)
def test_segment_count_matches_distinct_profile_count(spark, hours, segments):
    readings = [
        make_reading(f"ST-{station_index}", f"{hour:02}:{minute}0", 5 - minute)
        for station_index, hour in enumerate(hours)
        for minute in (0, 1)
    ]
    segments_df, _ = cluster_usage_profiles(
        build_rental_profiles(get_station_levels(make_df(spark, readings)))
    )
    assert values(segments_df.select("segment", "distance").distinct()) == [
        (segment, 0.0) for segment in range(segments)
    ]


def test_adjusted_effects_match_iterative_proportional_fitting(spark, larger_data):
    sql = f"SELECT *, {condition_label('rain_type')} AS label FROM ({FORECAST_STATION_HOURS_SQL})"
    hourly_pdf = run_sql(sql, larger_data).to_pandas()
    fitted, effects = pd.Series(1.0, hourly_pdf.index), 1
    for _ in range(100):
        for margin in (
            hourly_pdf.station_id,
            hourly_pdf.datum_hour.dt.hour,
            hourly_pdf.label,
        ):
            scale_factors = (
                hourly_pdf.rentals.groupby(margin).sum() / fitted.groupby(margin).sum()
            ).fillna(0)
            fitted *= margin.map(scale_factors)
        effects *= scale_factors
    assert values(weather.adjusted_weather_effect(spark, larger_data)) == [
        (
            label,
            len(group),
            group.sum(),
            pytest.approx(effects[label] / effects["clear"], rel=1e-8),
        )
        for label, group in hourly_pdf.rentals.groupby(hourly_pdf.label)
    ]


@pytest.mark.parametrize(
    ("hours", "effects"),
    [
        ([], []),
        ([("A", 0, 0), ("A", 1, 3)], [("clear", None), ("rain", None)]),
        ([("A", 0, 4), ("A", 3, 0), ("idle", 0, 0)], [("clear", 1), ("snow", 0)]),
        # It rains mostly at the busy station, so unadjusted means would suggest that rain increases rentals.
        (
            [
                ("busy", 0, 100),
                *[("busy", 1, 50)] * 5,
                *[("calm", 0, 2)] * 5,
                ("calm", 1, 1),
            ],
            [("clear", 1), ("rain", 0.5)],
        ),
        # Station and weather are almost fully confounded: only two hours in two years separate their effects.
        (
            [("A", 0, 10), *[("A", 1, 5)] * 365, *[("B", 0, 4)] * 365, ("B", 1, 2)],
            [("clear", 1), ("rain", 0.5)],
        ),
        # The marginal totals match only in the limit, as the rain factor approaches 0.
        ([("A", 0, 4), ("A", 1, 0), ("B", 1, 3)], [("clear", 1), ("rain", 0)]),
    ],
)
def test_adjusted_effects_match_hand_computed_values(spark, hours, effects):
    rows = [
        {
            "station_id": station_id,
            "datum_hour": parse_timestamp("10:00"),
            "rain_type": rain_type,
            "rentals": rentals,
        }
        for station_id, rain_type, rentals in hours
    ]
    actual = values(
        adjusted_effects(make_df(spark, rows, STATION_HOURS)),
        "condition_label",
        "effect",
    )
    assert actual == [pytest.approx(effect, abs=1e-7) for effect in effects]


def test_adjusted_effects_raises_when_fit_does_not_converge(spark, sample_data):
    with pytest.raises(ConvergenceError):
        adjusted_effects(
            Inputs(spark, sample_data).station_hours("rain_type"), max_passes=1
        )


def test_weather_regression_matches_numpy_least_squares(spark, larger_data):
    hourly_pdf = (
        run_sql(CELL_HOURLY_USAGE_WEATHER_SQL, larger_data)
        .to_pandas()
        .dropna(subset=["temp", "rain_type"])
    )
    expected = []
    for cell, cell_pdf in hourly_pdf.groupby(["nx", "ny"]):
        design_matrix = np.column_stack(
            [np.ones(len(cell_pdf)), cell_pdf.temp, cell_pdf.rain_type > 0]
        )
        rentals = cell_pdf.estimated_rentals
        coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, rentals)
        expected.append(
            pytest.approx(
                (
                    *cell,
                    len(cell_pdf),
                    *coefficients,
                    1 - rss / rentals.var(ddof=0) / len(cell_pdf),
                )
            )
        )
    assert values(weather.weather_demand_regression(spark, larger_data)) == expected
