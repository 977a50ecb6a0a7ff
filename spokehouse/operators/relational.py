"""General-purpose DataFrame operations that tolerate key skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from spokehouse.session import get_initial_shuffle_partitions

_COPIES_PER_CHUNK = 10_000
_VARIABLE_SIZE_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

# Bit width of a dictionary code, excluding its sign. This leaves six bits of a bigint free for the caller.
_CODE_BITS = 57
_CODE_BUCKETS = 2**20
_MIN_DICTIONARY_TASKS = 16
_PARTITIONS_PER_DICTIONARY_TASK = 8


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Each task keeps only its local first row per key before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def count_in_slots(
    df: DataFrame, keys: Sequence[str], slots: int, **conditions: Column
) -> DataFrame:
    """Count rows per key and `slot`, both in total (`count`) and for each of `conditions`.

    The `slot` column holds integers below `slots`. All slots of a key are aggregated and shuffled as one row.
    """

    def count_slot(slot: int) -> Column:
        in_slot = F.col("slot") == slot
        condition_counts = (
            F.count_if(in_slot & condition).alias(name)
            for name, condition in conditions.items()
        )
        return F.struct(
            F.lit(slot).alias("slot"),
            F.count_if(in_slot).alias("count"),
            *condition_counts,
        )

    slot_counts = df.groupBy(*keys).agg(
        F.array(*map(count_slot, range(slots))).alias("_slots")
    )
    return slot_counts.select(*keys, F.inline("_slots")).filter(F.col("count") > 0)


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = 200_000,
    max_bytes: int = 32 << 20,
    otherwise: str | None = None,
) -> DataFrame:
    """Measure `df`, which should be cheap to scan, and mark it for broadcast if it is small.

    Intended for joins on low-cardinality keys, such as batch times, where a shuffle would be skewed. It does not
    rely on the session's broadcast threshold. `max_bytes` limits the total size of variable-length values, measured
    as strings. A larger DataFrame gets the join hint `otherwise`, if given, or is returned unchanged.
    """
    variable_cols = [
        df[field.name]
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_SIZE_TYPES)
    ]
    row_count, *sizes = df.agg(
        F.count("*"),
        *(F.sum(F.octet_length(col.cast("string"))) for col in variable_cols),
    ).first()
    if row_count <= max_rows and sum(filter(None, sizes)) <= max_bytes:
        return F.broadcast(df)
    return df.hint(otherwise) if otherwise else df


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that match a row of `keys_df` on all its columns, using null-safe equality."""
    return _null_safe_join(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` with no null-safe match in `keys_df`, the complement of `semi_join`."""
    return _null_safe_join(df, keys_df, "left_anti")


def _null_safe_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    join_keys = keys_df.columns
    condition = [F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in join_keys]
    return df.join(
        keys_df.toDF(*(f"_key_{name}" for name in join_keys)), condition, how
    )


def dictionary_encode(
    df: DataFrame, names: Sequence[str], agg_expr: Column
) -> tuple[DataFrame, DataFrame]:
    """Replace the columns `names` with an integer `code`, and return the encoded DataFrame and its dictionary.

    The dictionary holds each code's original values and `agg_expr` aggregated over its rows.

    A code is a hash of the values, so `df` is not shuffled and the dictionary is not broadcast. The rare hash
    collisions get a negative code instead, and only those need a lookup. Rows therefore share a code if and only
    if their values are equal, including nulls. `df` is scanned twice and must return the same rows both times.
    """
    # Any task may see every distinct value, so with one task per split the shuffle would grow as splits times values.
    # But a task holds every value it sees, so scale the task count with the shuffle partitions to bound its input.
    spark = df.sparkSession
    scaled_tasks = (
        get_initial_shuffle_partitions(spark) // _PARTITIONS_PER_DICTIONARY_TASK
    )
    num_tasks = max(
        scaled_tasks, 2 * spark.sparkContext.defaultParallelism, _MIN_DICTIONARY_TASKS
    )
    entries = (
        df.coalesce(num_tasks)
        .groupBy(*names)
        .agg(agg_expr)
        .select(_hash(names).alias("code"), "*")
    )
    code = F.col("code")
    # Sorting by every column gives both uses of the dictionary the same plan, so Spark scans `df` only once for them.
    bucket_window = Window.partitionBy(code % _CODE_BUCKETS).orderBy(*entries.columns)
    fallback_code = (
        code % _CODE_BUCKETS
        - F.row_number().over(bucket_window).cast("bigint") * _CODE_BUCKETS
    )
    dictionary = entries.withColumn(
        "code",
        F.when(F.lag(code).over(bucket_window) == code, fallback_code).otherwise(code),
    )

    collisions = dictionary.filter(code < 0).select(
        F.struct(*names).alias("_values"), code
    )
    joined = df.join(
        F.broadcast(collisions), F.struct(*names) == F.col("_values"), "left"
    )
    return (
        joined.withColumn("code", F.coalesce(code, _hash(names))).drop(
            "_values", *names
        ),
        dictionary,
    )


def _hash(names: Sequence[str]) -> Column:
    """Hash the columns together with their null flags, because Spark's hash functions skip nulls."""
    return F.shiftrightunsigned(
        F.xxhash64(*names, *map(F.isnull, names)), 64 - _CODE_BITS
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union all batches by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def repeat_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Repeat each row `num_copies` times, numbering the copies from 1 in `index_col`.

    Large counts are split into chunks, which are repartitioned across the cluster before being exploded.
    """
    with_counts = df.withColumn("_times", num_copies.cast("bigint")).filter(
        F.col("_times") > 0
    )
    chunk_starts = F.sequence(
        F.lit(1).cast("bigint"), "_times", F.lit(_COPIES_PER_CHUNK).cast("bigint")
    )
    chunks = with_counts.withColumn("_start", F.explode(chunk_starts)).repartition(
        get_shuffle_partitions(df)
    )
    chunk_end = F.least(F.col("_start") + (_COPIES_PER_CHUNK - 1), "_times")
    return chunks.withColumn(
        index_col, F.explode(F.sequence("_start", chunk_end))
    ).drop("_times", "_start")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it to `repartition` stops Spark from coalescing partitions that are small in bytes but expensive
    to process.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_runs(
    df: DataFrame, keys: Sequence[str], time: str, continues_run: Column
) -> DataFrame:
    """Add `run_no`, which counts from 1 per key and increments at each row where `continues_run` is not true.

    All rows of a key are sorted in one partition, so reduce the input to one row per key and time first.
    """
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(time)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    flagged = df.withColumn("_starts_run", F.when(continues_run, 0).otherwise(1))
    return flagged.withColumn("run_no", F.sum("_starts_run").over(running_window)).drop(
        "_starts_run"
    )
