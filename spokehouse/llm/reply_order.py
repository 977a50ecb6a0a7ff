"""Compute the depth-first order of reply trees without loading a whole conversation into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.corpus import null_safe_left_join
from spokehouse.operators.relational import union_batches
from spokehouse.scratch import materialize

_BLOCK_BITS = 10
_HOPS_PER_PASS = 3


def with_previous_turn(
    df: DataFrame, keys: Sequence[str], condition: Column, output_col: str
) -> DataFrame:
    """Add `output_col` with the latest earlier `turn` among rows that have the same `keys` and satisfy `condition`.

    Each key's rows are sorted in blocks of 1,024 turns, and only one value per block is carried forward.
    """
    blocks = df.withColumns(
        {
            "block": F.shiftright("turn", _BLOCK_BITS),
            "offer": F.when(condition, F.col("turn")),
        }
    )
    earlier_turns = (
        Window.partitionBy(*keys, "block")
        .orderBy("turn")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    earlier_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_maxima = blocks.groupBy(*keys, "block").agg(F.max("offer").alias("offer"))
    carried_forward = block_maxima.select(
        *keys, "block", F.max("offer").over(earlier_blocks).alias("carried")
    )
    within_block = blocks.withColumn("near", F.max("offer").over(earlier_turns))
    joined = null_safe_left_join(
        within_block, carried_forward.dropna(subset="carried"), [*keys, "block"]
    )
    return joined.select(*df.columns, F.coalesce("near", "carried").alias(output_col))


def compute_reply_order(messages: DataFrame) -> DataFrame:
    """Compute each message's position in a preorder traversal of its reply tree, visiting older replies first.

    `messages` must be materialized and unique on `conv_id` and `turn`, and `parent_turn` must be an earlier turn or
    null. Returns `conv_id`, `turn`, the tree's `root_turn`, and the zero-based `depth` and `position`.

    An Euler tour enters and exits each message once, and every step points to its predecessor. Pointer jumping
    computes prefix sums over that linked list in a logarithmic number of passes (Tarjan and Vishkin, 1985).
    Steps that have reached their root are no longer updated, so one long conversation adds no passes for the others.
    """
    finished = []
    active = materialize(_build_euler_tour(messages))
    while not active.filter(F.col("step.enters") & F.isnotnull("before")).isEmpty():
        tour = union_batches(*finished, active)
        steps = active.filter(F.isnotnull("before"))
        for _ in range(_HOPS_PER_PASS):
            steps = _jump_pointers(steps, tour)
        finished.append(active.filter(F.isnull("before")))
        active = materialize(steps)
    return (
        union_batches(*finished, active)
        .filter("step.enters")
        .select(
            "step.conv_id",
            "step.turn",
            "root_turn",
            (F.col("entered") - F.col("left") - 1).alias("depth"),
            (F.col("entered") - 1).alias("position"),
        )
    )


def _tour_step(turn_col: str, is_entry: bool) -> Column:
    return F.when(
        F.isnotnull(turn_col),
        F.struct(
            "conv_id", F.col(turn_col).alias("turn"), F.lit(is_entry).alias("enters")
        ),
    )


def _build_euler_tour(messages: DataFrame) -> DataFrame:
    """Return each `step`, its predecessor `before`, and the number of messages `entered` and `left` since then."""
    replies = messages.select("conv_id", "turn", "parent_turn").dropna(
        subset="parent_turn"
    )
    siblings = with_previous_turn(
        replies, ["conv_id", "parent_turn"], F.lit(True), "sibling"
    )
    roots = messages.filter(F.isnull("parent_turn")).select(*replies.columns)
    last_replies = replies.groupBy("conv_id", F.col("parent_turn").alias("turn")).agg(
        F.max("turn").alias("last_reply")
    )

    def build_steps(df: DataFrame, is_entry: bool, predecessor: Column) -> DataFrame:
        return df.select(
            _tour_step("turn", is_entry).alias("step"),
            predecessor.alias("before"),
            F.lit(int(is_entry)).cast("bigint").alias("entered"),
            F.lit(int(not is_entry)).cast("bigint").alias("left"),
            F.col("turn").alias("root_turn"),
        )

    entries = siblings.unionByName(roots, allowMissingColumns=True)
    exits = null_safe_left_join(
        messages.select("conv_id", "turn"), last_replies, ["conv_id", "turn"]
    )
    return build_steps(
        entries,
        True,
        F.coalesce(_tour_step("sibling", False), _tour_step("parent_turn", True)),
    ).union(
        build_steps(
            exits,
            False,
            F.coalesce(_tour_step("last_reply", False), _tour_step("turn", True)),
        )
    )


def _jump_pointers(steps: DataFrame, tour: DataFrame) -> DataFrame:
    """Jump each step past its predecessor, adding its counts. Finished steps self-join to avoid null-key skew."""
    is_active = F.col("near.before").isNotNull()
    joined = steps.alias("near").join(
        tour.alias("far"), F.coalesce("near.before", "near.step") == F.col("far.step")
    )
    sums = [
        F.col(f"near.{n}") + F.when(is_active, F.col(f"far.{n}")).otherwise(0)
        for n in ("entered", "left")
    ]
    return joined.select(
        "near.step",
        F.when(is_active, F.col("far.before")),
        *sums,
        F.when(is_active, F.col("far.root_turn")).otherwise(F.col("near.root_turn")),
    ).toDF(*tour.columns)
