"""Blend a factor model with a simple baseline, using a time-based validation split.

The last quarter of the training period is held out for validation. Models with different prior strengths are fitted
on the earlier data, and each is blended with the baseline using the weight that minimizes validation error. The best
blend is used only if its gain is statistically significant. Otherwise predictions fall back to the baseline.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.functions.times import timestamp_ntz_literal
from spokehouse.models.factors import FactorModel, Term
from spokehouse.session import run_concurrently, get_shared_dir
from spokehouse.sources.files import FileSystemClient
from spokehouse.sources.tables import scan_table, store

_PRIOR_SCALES = (1.0, 0.25, 4.0)
_TRAIN_FRACTION = 0.75
_SIGNIFICANT_GAIN_Z = 2.0
_BLEND_SCHEMA = schemas.schema(prior_scale=schemas.DOUBLE, weight=schemas.DOUBLE)


class _Trial(NamedTuple):
    gain: float = 0.0
    prior_scale: float = 1.0
    weight: float = 0.0


@dataclass(frozen=True)
class BlendedModel:
    """A blended model stored at `path`. `with_baseline(training, rows)` adds a `baseline` column to `rows`."""

    path: str
    layers: Sequence[Sequence[Term]]
    with_baseline: Callable[[DataFrame, DataFrame], DataFrame]
    ceiling: float = math.inf

    def fit(self, training: DataFrame, time_col: str, label_col: str) -> None:
        """Tune the prior scale and blend weight, then refit on all of `training` and save the model."""
        spark = training.sparkSession
        best_trial = _Trial()
        start, end = training.agg(F.min(time_col), F.max(time_col)).first()
        if start != end:
            is_train = F.col(time_col) < timestamp_ntz_literal(
                start + (end - start) * _TRAIN_FRACTION
            )
            with FileSystemClient(spark).new_folder(
                get_shared_dir(spark), "trials"
            ) as trials_dir:
                run_trial = partial(
                    self._trial,
                    training.filter(is_train),
                    training.filter(~is_train),
                    label_col,
                    trials_dir.path,
                )
                trials = run_concurrently(
                    spark, *(partial(run_trial, scale) for scale in _PRIOR_SCALES)
                )
            best_trial = max(trials, key=lambda trial: trial.gain)
        self._factors(self.path, best_trial.prior_scale).fit(training, label_col)
        blend_df = spark.range(1, numPartitions=1).select(
            F.lit(best_trial.prior_scale), F.lit(best_trial.weight)
        )
        store(blend_df.toDF(*_BLEND_SCHEMA.names), f"{self.path}/blend")

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the saved model's prediction as `output_col`. `df` must already have a `baseline` column."""
        weight = (
            scan_table(df.sparkSession, f"{self.path}/blend", _BLEND_SCHEMA)
            .select("weight")
            .scalar()
        )
        shifted_df = self._with_shift(self._factors(self.path), df)
        return shifted_df.withColumn(
            output_col, F.col("baseline") + weight * F.col("shift")
        ).drop("shift")

    def _factors(self, path: str, prior_scale: float = 1.0) -> FactorModel:
        layers = [
            [replace(term, prior=term.prior * prior_scale) for term in terms]
            for terms in self.layers
        ]
        return FactorModel(path, layers)

    def _with_shift(self, model: FactorModel, df: DataFrame) -> DataFrame:
        capped_rate = F.least(F.coalesce("shift", "baseline"), F.lit(self.ceiling))
        return model.predict(df, "shift").withColumn(
            "shift", capped_rate - F.col("baseline")
        )

    def _trial(
        self,
        train_df: DataFrame,
        val_df: DataFrame,
        label_col: str,
        trials_dir: str,
        prior_scale: float,
    ) -> _Trial:
        """Regress the baseline's residuals on the model's shifts. The slope is the optimal blend weight."""
        model = self._factors(f"{trials_dir}/{prior_scale}", prior_scale)
        model.fit(train_df, label_col)
        shift = F.col("shift")
        cross_term = shift * (F.col(label_col).cast("double") - F.col("baseline"))
        scored_df = self._with_shift(model, self.with_baseline(train_df, val_df))
        std_error_expr = F.try_divide(F.stddev(cross_term), F.sqrt(F.count("*")))
        mean_cross, std_error, mean_square = scored_df.agg(
            F.avg(cross_term), std_error_expr, F.avg(shift * shift)
        ).first()
        if std_error is None or mean_cross <= _SIGNIFICANT_GAIN_Z * std_error:
            return _Trial()
        weight = min(mean_cross / mean_square, 1.0)
        return _Trial(
            weight * (2 * mean_cross - weight * mean_square), prior_scale, weight
        )
