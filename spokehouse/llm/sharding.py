"""Sharding by jump consistent hashing, using only DataFrame functions.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm", 2014. Each key seeds a pseudorandom sequence
of increasing shard numbers and is assigned to the last one in range. Growing from n to m shards therefore moves a
fraction 1 - n/m of the keys, all to the new shards, and requires no lookup table.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators.relational import get_shuffle_partitions

# The paper's linear congruential generator (LCG): state = state * multiplier + 1, modulo 2^64.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = (1 << 32) - 1

# A key needs about ln(num_shards) jumps. Exceeding this limit raises an error, but has a probability below 10^-50.
_MAX_JUMPS = 128

_SLICES_PER_PARTITION = 16
_MAX_BROADCAST_SLICES = 1_000_000


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard number for a non-null 64-bit `key`."""
    if not 0 < num_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer.")

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            target.alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_lcg_state(state["high"], state["low"])
        target = F.floor(
            (state["target"] + 1) * (float(1 << 31) / (F.shiftright(high, 1) + 1))
        )
        return F.when(
            state["target"] < num_shards, make_state(high, low, state["target"], target)
        ).otherwise(state)

    def get_final_shard(state: Column) -> Column:
        return F.when(state["target"] >= num_shards, state["shard"]).otherwise(
            F.raise_error("A key did not settle.")
        )

    zero = F.lit(0).cast("bigint")
    initial = make_state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_BITS_MASK), zero, zero
    )
    return F.aggregate(
        F.array_repeat(zero, min(num_shards, _MAX_JUMPS)),
        initial,
        jump,
        get_final_shard,
    ).cast("int")


def _next_lcg_state(high: Column, low: Column) -> tuple[Column, Column]:
    """Advance the LCG by one step, using 32-bit halves because Spark raises on integer overflow instead of wrapping.

    The multiplier's low half is treated as negative, which keeps every product below 2^63.
    """
    factor_high = (_LCG_MULTIPLIER >> 32) + 1
    factor_low = (_LCG_MULTIPLIER & _LOW_32_BITS_MASK) - (1 << 32)
    product = low * factor_low + 1
    cross_terms = (high * factor_low).bitwiseAND(_LOW_32_BITS_MASK) + (
        low * factor_high
    ).bitwiseAND(_LOW_32_BITS_MASK)
    return (F.shiftright(product, 32) + cross_terms).bitwiseAND(
        _LOW_32_BITS_MASK
    ), product.bitwiseAND(_LOW_32_BITS_MASK)


def shard_for_key(key: str, num_shards: int) -> Column:
    """Return the shard for column `key`. Keys are hashed as strings, so widening their type keeps the same shards."""
    return jump_hash(F.xxhash64(F.col(key).cast("string")), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", row_id: str = "doc_id"
) -> DataFrame:
    """Add each row's `shard`, determined only by `key`, and its `slot`, a contiguous zero-based index in that shard.

    Slots are ordered by a hash of `row_id`, giving each shard a deterministic pseudorandom order. To avoid numbering a
    whole shard in one task, shards are split into slices by that hash. Each slice is numbered independently and offset
    by the row count of the preceding slices. This also spreads skewed keys across tasks.

    Null is a regular key. Rows with the same id get adjacent slots in arbitrary order. Existing `shard` and `slot`
    columns are replaced, and all other columns are preserved. Empty input produces an empty result.
    """
    shard = shard_for_key(key, num_shards)
    num_slices = math.ceil(
        _SLICES_PER_PARTITION * get_shuffle_partitions(df) / num_shards
    )
    sort_key = F.xxhash64(F.lit("slot"), F.col(row_id).cast("string"))
    slice_number = F.shiftright(
        F.shiftright(sort_key, 32) * num_slices + (num_slices << 31), 32
    )
    data_cols = [df[f"`{name}`"] for name in df.drop("shard", "slot").columns]
    sharded = df.select(
        F.struct(*data_cols).alias("row"),
        shard.alias("shard"),
        slice_number.alias("slice"),
        sort_key.alias("order"),
    )
    slice_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("slice")
    ) - F.col("count")
    offsets = (
        sharded.groupBy("shard", "slice")
        .count()
        .select("shard", "slice", slice_offset.alias("offset"))
    )
    if num_shards * num_slices <= _MAX_BROADCAST_SLICES:
        offsets = F.broadcast(offsets)
    slice_window = Window.partitionBy("shard", "slice").orderBy(
        "order", F.col("row")[row_id]
    )
    numbered = sharded.withColumn("place", F.row_number().over(slice_window) - 1).join(
        offsets, ["shard", "slice"], "left"
    )
    return numbered.select(
        "row.*", "shard", (F.col("offset") + F.col("place")).alias("slot")
    )


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that must move when the shard count changes, with their `shard` and `new_shard`."""
    sharded = df.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "new_shard": shard_for_key(key, new_num_shards),
        }
    )
    return sharded.filter(F.col("shard") != F.col("new_shard"))


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)
