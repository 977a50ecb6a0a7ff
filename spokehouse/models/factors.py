"""A multiplicative rate model whose factors shrink towards 1 where data is sparse.

A term has one factor per key value: the observed total divided by the total expected from earlier terms,
with `prior` added to both. This is the posterior mean of a Poisson rate under a gamma prior. Terms are fitted
from coarse to fine, so a station with little history falls back to the network-wide estimates.

Per-station factors grow with the size of the network, so the model is stored in Parquet tables and
applied with joins.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.operators.relational import broadcast_if_small
from spokehouse.sources.tables import scan_table, store

_BASE_RATE_SCHEMA = schemas.schema(rate=schemas.DOUBLE)


@dataclass(frozen=True)
class Term:
    """Factors grouped by the non-null columns `keys`. At `prior` expected events, a factor shrinks halfway to 1."""

    keys: tuple[str, ...]
    prior: float

    @property
    def name(self) -> str:
        """Name of the column that stores the factors."""
        return "by_" + "_".join(self.keys)


@dataclass(frozen=True)
class FactorModel:
    """A factor model stored at `path`. All terms in a layer are fitted in a single pass over the training data."""

    path: str
    layers: Sequence[Sequence[Term]]

    def fit(self, train_df: DataFrame, label_col: str) -> None:
        """Fit the model to predict the mean of `label_col`, and save it."""
        observed = F.col(label_col).cast("double")
        store(train_df.agg(F.avg(observed).alias("rate")), f"{self.path}/base_rate")
        for layer_index, terms in enumerate(self.layers):
            predictions_df = FactorModel(self.path, self.layers[:layer_index]).predict(
                train_df, "expected"
            )
            totals_df = predictions_df.groupBy(*_distinct_keys(terms)).agg(
                F.sum(observed).alias("observed"), F.sum("expected").alias("expected")
            )
            for term in terms:
                window = Window.partitionBy(*term.keys)
                factor = (F.sum("observed").over(window) + term.prior) / (
                    F.sum("expected").over(window) + term.prior
                )
                totals_df = totals_df.withColumn(term.name, factor)
                totals_df = totals_df.withColumn(
                    "expected", F.col("expected") * F.col(term.name)
                )
            store(totals_df, f"{self.path}/layer_{layer_index}")

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the saved model's predicted rate as `output_col`. It is null only if the training set was empty."""
        spark = df.sparkSession
        scored_df = df.withColumn(
            output_col,
            scan_table(spark, f"{self.path}/base_rate", _BASE_RATE_SCHEMA).scalar(),
        )
        for layer_index, terms in enumerate(self.layers):
            schema = schemas.schema(
                df.select(*_distinct_keys(terms)).schema,
                **{t.name: schemas.DOUBLE for t in terms},
            )
            layer_df = broadcast_if_small(
                scan_table(spark, f"{self.path}/layer_{layer_index}", schema)
            )
            for term in terms:
                factors_df = layer_df.groupBy(*term.keys).agg(
                    F.max(term.name).alias("factor")
                )
                scored_df = scored_df.join(factors_df, list(term.keys), "left")
                scored_df = scored_df.withColumn(
                    output_col, F.col(output_col) * F.coalesce("factor", F.lit(1.0))
                ).drop("factor")
        return scored_df.select(*df.columns, output_col)


def _distinct_keys(terms: Sequence[Term]) -> list[str]:
    return list(dict.fromkeys(key for term in terms for key in term.keys))


def mean_squared_errors(
    scored_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row with the example count and the mean squared errors of the model and the `baseline`."""
    observed = F.col(label_col).cast("double")
    return scored_df.agg(
        F.count("*").alias("examples"),
        F.avg(F.pow(F.col(prediction_col) - observed, 2)).alias("model_mse"),
        F.avg(F.pow(F.col("baseline") - observed, 2)).alias("baseline_mse"),
    )
