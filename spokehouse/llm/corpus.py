"""Corpus table readers and column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.relational import broadcast_if_small
from spokehouse.sources.catalog import raw_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(raw_path(data_dir, name))


def repartition_if_single_file(df: DataFrame) -> DataFrame:
    """Repartition a single-file table across all cores. A file with one row group would otherwise run as one task."""
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_partitions) if len(df.inputFiles()) == 1 else df


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(column: str) -> Column:
    """Make a text column safe for Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(column)).alias(column)


def text_hash() -> Column:
    """Hash the `text` column. Used alongside `doc_id` to distinguish rows with duplicate or null ids."""
    return F.xxhash64(null_to_empty("text")).alias("text_hash")


def select_keyed_texts(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `doc_id`, `text_hash`, any `extra_columns`, and the sanitized `text`."""
    return documents.select(
        "doc_id", text_hash(), *extra_columns, sanitize_utf8("text")
    )


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join documents with the materialized `excluded_df` on `doc_id` and `text_hash`, keeping all columns."""
    excluded_keys = broadcast_if_small(excluded_df.select("doc_id", "text_hash")).alias(
        "dropped"
    )
    condition = F.col("kept.doc_id").eqNullSafe(F.col("dropped.doc_id")) & (
        text_hash() == F.col("dropped.text_hash")
    )
    return documents.alias("kept").join(excluded_keys, condition, "left_anti")


def null_safe_left_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Left join on `join_keys` using null-safe equality."""
    conditions = [
        F.col(f"one.{key}").eqNullSafe(F.col(f"other.{key}")) for key in join_keys
    ]
    right_columns = [
        f"other.{name}" for name in right_df.columns if name not in join_keys
    ]
    return (
        left_df.alias("one")
        .join(right_df.alias("other"), conditions, "left")
        .select("one.*", *right_columns)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Used directly in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def runs(items: Column, starts_run: Callable[[Column, Column], Column]) -> Column:
    """Split an array into (`start`, `items`) structs, starting a new run where `starts_run(item, previous)` is true."""

    def split_into_runs(array: Column) -> Column:
        boundaries = F.transform(
            array,
            lambda item, i: F.when((i == 0) | starts_run(item, F.get(array, i - 1)), i),
        )

        def build_run(starts: Column, start: Column, run_idx: Column) -> Column:
            end = F.coalesce(F.get(starts, run_idx + 1), F.size(array))
            return F.struct(
                start.alias("start"),
                F.slice(array, start + 1, end - start).alias("items"),
            )

        run_starts = F.filter(boundaries, lambda pos: pos.isNotNull())
        return let(
            run_starts,
            lambda starts: F.transform(
                starts, lambda start, i: build_run(starts, start, i)
            ),
        )

    return let(items, split_into_runs)
