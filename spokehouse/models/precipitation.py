"""Estimate the effect of each precipitation type on rentals, controlling for station and hour of day.

The model is `rentals = station factor * hour factor * condition factor`, fitted so that expected and observed
rental totals match for every station, hour and condition. This is the Poisson maximum likelihood estimate.

There is one factor per station, but these have a closed-form solution given the others. Each pass over the stations
therefore returns only the gradient and Hessian for the other 30 factors, which are updated with a Newton step.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.weather import (
    PRECIPITATION_LABELS,
    UNKNOWN_LABEL,
    precip_label,
)
from spokehouse.scratch import materialize, self_contained

# The first condition is the reference category.
CONDITIONS = [*PRECIPITATION_LABELS.values(), UNKNOWN_LABEL]

_HOURS = 24
# One row per slot, an (hour, condition) pair, with both parts one-hot encoded.
_DESIGN_MATRIX = np.hstack(
    [
        np.repeat(np.eye(_HOURS), len(CONDITIONS), axis=0),
        np.tile(np.eye(len(CONDITIONS)), (_HOURS, 1)),
    ]
)

# Unidentifiable factors have zero curvature. The ridge term keeps their Newton step finite.
_RIDGE = 1e-13


class ConvergenceError(RuntimeError):
    """Raised when the fitted factors fail to reproduce the observed totals."""


@self_contained
def adjusted_effects(
    station_hours: DataFrame, tolerance: float = 1e-10, max_passes: int = 200
) -> DataFrame:
    """Estimate the factor of each condition in the `join_flow_with_weather` rows, relative to clear weather.

    The fit converges when every total matches within the relative `tolerance`, usually after about five passes.
    Raises `ConvergenceError` if it has not converged after `max_passes`.
    """
    condition_index = (
        F.array_position(F.lit(CONDITIONS), precip_label(F.col("rain_type"))).cast(
            "int"
        )
        - 1
    )
    slot = (F.hour("datum_hour") * len(CONDITIONS) + condition_index).alias("slot")
    stations_df = materialize(
        station_hours.filter(F.isnotnull("rain_type"))
        .groupBy("station_id", slot)
        .agg(F.count("*").alias("hours"), F.sum("rentals").alias("rentals"))
        .groupBy("station_id")
        .agg(
            F.sum("rentals").alias("total"),
            F.collect_list(F.struct("slot", "hours", "rentals")).alias("slots"),
        )
    )
    factors = _fit_condition_factors(stations_df, tolerance, max_passes)
    effects = (
        (factors / factors[0]).tolist() if factors[0] > 0 else [None] * len(CONDITIONS)
    )
    index = F.col("place")
    by_condition = stations_df.select(F.inline("slots")).groupBy(
        (F.col("slot") % len(CONDITIONS)).alias("place")
    )
    return by_condition.agg(
        F.sum("hours").alias("station_hours"), F.sum("rentals").alias("rentals")
    ).select(
        F.get(F.lit(CONDITIONS), index).alias("condition_label"),
        "station_hours",
        "rentals",
        F.get(F.lit(effects).cast("array<double>"), index).alias("effect"),
    )


def _fit_condition_factors(
    stations_df: DataFrame, tolerance: float, max_passes: int
) -> np.ndarray:
    rentals_by_slot = np.zeros(len(_DESIGN_MATRIX))
    for slot, rentals in (
        stations_df.select(F.inline("slots")).groupBy("slot").sum("rentals").collect()
    ):
        rentals_by_slot[slot] = rentals
    observed = rentals_by_slot @ _DESIGN_MATRIX
    factors = (observed > 0).astype(float)
    scale = np.maximum(observed, 1)
    for _ in range(max_passes):
        expected, hessian = _expected_sums(
            stations_df, np.outer(factors[:_HOURS], factors[_HOURS:]).ravel()
        )
        if (np.abs(observed - expected) <= tolerance * scale).all():
            return factors[_HOURS:]
        step = np.linalg.solve(hessian + _RIDGE * np.diag(scale), observed - expected)
        # This damping guarantees that each step increases the likelihood (Bach, "Self-concordant analysis for logistic
        # regression", 2010) and approaches a full Newton step near the solution.
        step_range = np.ptp(_DESIGN_MATRIX @ step)
        factors *= np.exp(step * np.log1p(step_range) / step_range)
    raise ConvergenceError(
        f"The weather factors did not settle in {max_passes} passes."
    )


def _expected_sums(
    stations_df: DataFrame, slot_factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected rentals for each hour and condition, and their derivatives, at the optimal station factors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = batch["total"].to_numpy()
            slots = batch["slots"].flatten()
            shares = np.zeros((len(batch), len(_DESIGN_MATRIX)))
            shares[batch["slots"].value_parent_indices(), slots.field("slot")] = (
                slots.field("hours")
            )
            shares *= slot_factors
            shares /= shares.sum(axis=1, keepdims=True)
            slot_totals = totals @ shares
            factor_shares = shares @ _DESIGN_MATRIX
            hessian = (_DESIGN_MATRIX.T * slot_totals) @ _DESIGN_MATRIX - (
                factor_shares.T * totals
            ) @ factor_shares
            sums = np.vstack([slot_totals @ _DESIGN_MATRIX, hessian]).ravel()
            yield pa.record_batch({"place": np.arange(len(sums)), "amount": sums})

    partial_sums_df = stations_df.filter(F.col("total") > 0).mapInArrow(
        compute_partial_sums, "place bigint, amount double"
    )
    sums = np.zeros((1 + _DESIGN_MATRIX.shape[1], _DESIGN_MATRIX.shape[1]))
    for index, value in partial_sums_df.groupBy("place").sum("amount").collect():
        sums.flat[index] = value
    return sums[0], sums[1:]
