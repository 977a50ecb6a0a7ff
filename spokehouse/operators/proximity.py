"""Exact distance joins that avoid all-pairs comparisons in dense areas.

Space is partitioned into boxes, which are compared before their points. A box pair is pruned if it is
out of range, expanded into point pairs if it holds few points, and otherwise subdivided for the next pass.
This is the dual-tree method (Gray and Moore, "N-body problems in statistical learning", 2000), run
breadth first, so that every pass is a few equi-joins. Uniformly distributed points need a single pass.

Points are rows with one double column per axis. In the output, the `here` and `there` structs hold all
columns of the left and right point respectively.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators.relational import union_batches
from spokehouse.scratch import materialize

# A box pair is expanded into point pairs when that takes at most this many comparisons.
MAX_COMPARISONS = 4096

# Relative tolerance for widening bounds, so that floating-point error never affects the result.
DISTANCE_TOLERANCE = 1e-9


def box_id_of(coordinates: Sequence[Column], side: float) -> Column:
    """Return the id of the box containing `coordinates`. Boxes nest exactly when sides are powers of two."""
    return F.array(*(F.floor(coordinate / side) for coordinate in coordinates))


def floor_power_of_two(length: float) -> float:
    """Return the largest power of two that does not exceed `length`."""
    return 2.0 ** math.floor(math.log2(length))


def _euclidean_norm(components: Sequence[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))


def _explode_nearby_boxes(
    df: DataFrame, bounds: Sequence[tuple[Column, Column]], reach: float, side: float
) -> DataFrame:
    """Explode each row into one row per `box` within `reach` of its lower and upper `bounds`."""
    index_cols = [f"_step_{axis}" for axis in range(len(bounds))]
    for index_col, (low, high) in zip(index_cols, bounds):
        index_range = F.sequence(
            F.floor((low - reach) / side), F.floor((high + reach) / side)
        )
        df = df.withColumn(index_col, F.explode(index_range))
    return df.withColumn("box", F.array(*index_cols)).drop(*index_cols)


def pairs_within(
    left: DataFrame, right: DataFrame, axes: Sequence[str], reach: float
) -> DataFrame:
    """Return all point pairs at most `reach` apart. Use this when the pairs themselves are the output."""
    reach *= 1 + DISTANCE_TOLERANCE
    side = 2 * reach
    origins = left.select(F.struct("*").alias("here"))
    probes = _explode_nearby_boxes(
        origins, [(F.col("here")[axis],) * 2 for axis in axes], reach, side
    )
    targets = right.select(
        F.struct("*").alias("there"), box_id_of([*map(F.col, axes)], side).alias("box")
    )
    distance = _euclidean_norm(
        [F.col("here")[axis] - F.col("there")[axis] for axis in axes]
    )
    return probes.join(targets, "box").filter(distance <= reach).drop("box")


@dataclass(frozen=True)
class BoxPass:
    """The result of one pass of `compare_boxes`.

    `pairs` holds the box summaries `here_box` and `there_box`, and the action to take in `fate`. `here` and
    `there` hold the remaining points, each as a struct of the same name along with its `box` id.
    """

    side: float
    pairs: DataFrame
    here: DataFrame
    there: DataFrame

    def with_fate(self, action: str) -> DataFrame:
        """Return the box pairs whose `fate` column equals `action`."""
        return self.pairs.filter(F.col("fate") == action)

    def opened_pairs(self) -> DataFrame:
        """Expand the box pairs marked `open` into point pairs."""
        box_pairs = self.with_fate("open").select(
            F.col("here_box.id").alias("box"), "there_box.id"
        )
        with_left_points = box_pairs.join(self.here, "box").select(
            "here", F.col("id").alias("box")
        )
        return with_left_points.join(self.there, "box").drop("box")


def compare_boxes(
    left: DataFrame,
    right: DataFrame,
    axes: Sequence[str],
    reach: float,
    classify_pairs: Callable[[DataFrame, float], DataFrame],
    max_comparisons: int = MAX_COMPARISONS,
) -> Iterator[BoxPass]:
    """Yield passes over progressively smaller boxes until every point pair within `reach` is resolved.

    `classify_pairs` receives the box pairs, with the `least` and `greatest` distance between their points,
    and the box side length. It may prune pairs and must add a `fate` column, which is null unless it
    handles the pair itself. A box's `weight` is the sum of its points' `weight` column, if present.
    """
    reach *= 1 + DISTANCE_TOLERANCE
    side = 4 * floor_power_of_two(reach)
    parents, parent_side = None, side
    coordinates = [F.col(axis) for axis in axes]
    left_box = F.col("here_box")
    right_box = F.col("there_box")
    axis_gaps = [
        (
            left_box[f"low_{a}"] - right_box[f"high_{a}"],
            right_box[f"low_{a}"] - left_box[f"high_{a}"],
        )
        for a in axes
    ]
    pair_metrics = {
        "least": _euclidean_norm([F.greatest(*gaps, F.lit(0.0)) for gaps in axis_gaps]),
        "greatest": _euclidean_norm([F.least(*gaps) for gaps in axis_gaps]),
        "extent": F.greatest(
            *(
                box[f"high_{a}"] - box[f"low_{a}"]
                for box in (left_box, right_box)
                for a in axes
            )
        ),
    }
    is_small = (
        left_box["points"].cast("double") * right_box["points"] <= max_comparisons
    ) | (F.col("extent") == 0)
    action = F.coalesce("fate", F.when(is_small, "open").otherwise("split"))

    while True:
        left_boxes = _summarize_boxes(left, axes, side, parent_side, "here")
        right_boxes = _summarize_boxes(right, axes, side, parent_side, "there")
        if parents is None:
            bounds = [
                (left_box[f"low_{axis}"], left_box[f"high_{axis}"]) for axis in axes
            ]
            probes = _explode_nearby_boxes(left_boxes, bounds, reach, side)
            pairs = probes.join(right_boxes, F.col("box") == right_box["id"])
        else:
            pairs = parents.join(left_boxes, "here_parent").join(
                right_boxes, "there_parent"
            )
        pairs_in_range = (
            pairs.select(left_box, right_box)
            .withColumns(pair_metrics)
            .filter(F.col("least") <= reach)
        )
        box_pass = BoxPass(
            side,
            materialize(
                classify_pairs(pairs_in_range, side).withColumn("fate", action)
            ),
            left.select(
                F.struct("*").alias("here"), box_id_of(coordinates, side).alias("box")
            ),
            right.select(
                F.struct("*").alias("there"), box_id_of(coordinates, side).alias("box")
            ),
        )
        yield box_pass

        pairs_to_split = box_pass.with_fate("split")
        max_extent = pairs_to_split.agg(F.max("extent")).first()[0]
        if max_extent is None:
            return
        parents = pairs_to_split.select(
            left_box["id"].alias("here_parent"), right_box["id"].alias("there_parent")
        )
        left = materialize(
            left.join(
                parents,
                box_id_of(coordinates, side) == F.col("here_parent"),
                "left_semi",
            )
        )
        right = materialize(
            right.join(
                parents,
                box_id_of(coordinates, side) == F.col("there_parent"),
                "left_semi",
            )
        )
        parent_side = side
        side = min(side / 2, floor_power_of_two(max_extent))


def _summarize_boxes(
    points: DataFrame, axes: Sequence[str], side: float, parent_side: float, prefix: str
) -> DataFrame:
    """Return one row per non-empty box: its parent id and a summary with the bounding box of its points."""
    coordinates = [F.col(axis) for axis in axes]
    parent_id = box_id_of(coordinates, parent_side).alias(f"{prefix}_parent")
    boxes = points.groupBy(parent_id, box_id_of(coordinates, side).alias("id")).agg(
        F.count("*").alias("points"),
        F.sum("weight" if "weight" in points.columns else F.lit(1)).alias("weight"),
        *(F.min(axis).alias(f"low_{axis}") for axis in axes),
        *(F.max(axis).alias(f"high_{axis}") for axis in axes),
    )
    return boxes.select(
        f"{prefix}_parent", F.struct(*boxes.columns[1:]).alias(f"{prefix}_box")
    )


def find_nearest_candidates(
    left: DataFrame,
    right: DataFrame,
    axes: Sequence[str],
    reach: float,
    max_comparisons: int = MAX_COMPARISONS,
) -> DataFrame:
    """Return a small set of candidate pairs for each point in `left`, for the caller to rank.

    The candidates include all of the point's nearest neighbours within `reach`, including ties. This still
    holds if the caller excludes one neighbour at the point's own coordinates, such as the point itself.
    """

    def prune_dominated_pairs(pairs: DataFrame, side: float) -> DataFrame:
        has_other_point = (F.col("least") > 0) | (F.col("there_box.points") > 1)
        upper_bound = F.min(F.when(has_other_point, F.col("greatest"))).over(
            Window.partitionBy("here_box.id")
        )
        with_bound = pairs.withColumn(
            "bound", F.coalesce(upper_bound * (1 + DISTANCE_TOLERANCE), F.lit(math.inf))
        )
        return with_bound.filter(F.col("least") <= F.col("bound")).withColumn(
            "fate", F.lit(None).cast("string")
        )

    passes = compare_boxes(
        left, right, axes, reach, prune_dominated_pairs, max_comparisons
    )
    return union_batches(*(box_pass.opened_pairs() for box_pass in passes))
