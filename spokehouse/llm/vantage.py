"""Exact search for close pairs among 64-bit fingerprints, using vantage-point trees.

Each node partitions its fingerprints into shells by Hamming distance to a vantage point (Yianilos, "Data structures
and algorithms for nearest neighbor search in general metric spaces", 1993). By the triangle inequality, fingerprints
that are s shells apart differ in at least s bits, so the search can prune distant shells.

Over all 64 bits, distances concentrate around 32 and that bound would prune almost nothing. Instead, each level
measures distance on a separate group of four bits. The per-level bounds are additive, and a branch is pruned once their
sum exceeds the radius. Search cost is polynomial in the tree depth rather than in the number of fingerprints.

A single tree would have to allow the full radius from its first level. The search therefore uses radius + 1 trees (at
most one per level), each starting at a different offset in the ring of levels. For at least one offset, a close pair's
cumulative distance stays within a proportional share of the radius (Qin and Xiao, "Pigeonring: a principle for faster
thresholded similarity search", 2018). Each tree can thus raise its radius budget gradually with depth, and prunes far
more near its root.

The top levels of a tree partition the fingerprints into shards. Each fingerprint is routed to its home shard and
replicated, with the `guest` flag set, to the shards that overlap its search radius. A task builds the rest of the tree
for a shard and streams the replicas through it as queries.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import expand_ranges, slices_by_weight
from spokehouse.operators.relational import get_shuffle_partitions
from spokehouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Fingerprint bits are uniformly distributed, so any constant works. Each level uses a separate group of its bits.
_VANTAGE_POINT = 0x5A3C96E1D2780FB4
_LEVEL_BITS = 4
_LEVELS = 64 // _LEVEL_BITS
_SHELLS = _LEVEL_BITS + 1

_MIN_SHARD_DEPTH = 4
_LEAF_SIZE = 16
_STEP_SIZE = 1 << 15
_ROUTED_PER_BATCH = 1 << 21

_Pairs = tuple[np.ndarray, np.ndarray]
_Queries = Iterator[tuple[np.ndarray, bool]]


@dataclass(frozen=True)
class _VantagePointTree:
    children: (
        np.ndarray
    )  # Child index for each node and shell, or -1 if there is none. Node 0 is the root.

    def reachable_leaves(
        self, points: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of indices into `points`, candidate leaves, and whether each is the point's home leaf.

        A search can only leave a point's own path through an outer shell, so two points in different leaves are
        compared in only one direction.
        """
        distances = _vantage_distances(points)
        is_leaf = (self.children < 0).all(axis=1)
        slack_table = _remaining_radius_table(radius)
        all_indices = np.arange(len(points), dtype=np.int32)
        min_slack = radius - _radius_budgets(radius)
        stack = [
            (
                0,
                all_indices,
                np.zeros_like(all_indices),
                np.full(len(points), radius, np.int8),
            )
        ]
        while stack:
            level, point_idx, node, slack = stack.pop()
            if (at_leaf := is_leaf.take(node)).any():
                yield point_idx[at_leaf], node[at_leaf], slack[at_leaf] == radius
                point_idx = point_idx[~at_leaf]
                node = node[~at_leaf]
                slack = slack[~at_leaf]
            for start in range(0, len(point_idx), _STEP_SIZE):
                chunk = slice(start, start + _STEP_SIZE)
                table_idx = slack[chunk].astype(np.intp) * _SHELLS + distances[
                    level
                ].take(point_idx[chunk])
                child_slack = slack_table.take(table_idx, axis=0)
                child_nodes = self.children.take(node[chunk], axis=0)
                reachable = np.flatnonzero(
                    (child_slack >= min_slack[level]) & (child_nodes >= 0)
                )
                stack.append(
                    (
                        level + 1,
                        point_idx[chunk].take(reachable // _SHELLS),
                        child_nodes.take(reachable),
                        child_slack.take(reachable),
                    )
                )


def _rotation_offsets(radius: int) -> list[int]:
    """Return the number of bits by which each tree rotates the fingerprints. Rotation preserves Hamming distance."""
    num_trees = min(radius + 1, _LEVELS)
    return [tree * (_LEVELS // num_trees) * _LEVEL_BITS for tree in range(num_trees)]


def _radius_budgets(radius: int) -> np.ndarray:
    """Return the maximum cumulative distance allowed after each level."""
    rotations = _rotation_offsets(radius)
    return (
        np.searchsorted(rotations, np.arange(_LEVELS) * _LEVEL_BITS, "right")
        * radius
        // len(rotations)
    )


def _rotate_bits(points: np.ndarray, bits: int) -> np.ndarray:
    """Rotate each point right by `bits`, or left if `bits` is negative."""
    unsigned = points.view(np.uint64)
    return (unsigned >> np.uint64(bits % 64) | unsigned << np.uint64(-bits % 64)).view(
        np.int64
    )


def _popcount_by_level(values: np.ndarray) -> np.ndarray:
    masks = np.array(
        [((1 << _LEVEL_BITS) - 1) << (_LEVEL_BITS * level) for level in range(_LEVELS)],
        np.uint64,
    )
    return np.stack([np.bitwise_count(values.view(np.uint64) & mask) for mask in masks])


def _vantage_distances(points: np.ndarray) -> np.ndarray:
    """Return each point's Hamming distance to the vantage point at each level."""
    return _popcount_by_level(points ^ _VANTAGE_POINT)


def _reporting_rotation(diff_bits: np.ndarray, radius: int) -> np.ndarray:
    """Given the XOR of each close pair, return the rotation of the first tree guaranteed to find that pair."""
    rotations = _rotation_offsets(radius)
    budgets = _radius_budgets(radius)[:, None]
    prefix_distances = (
        _popcount_by_level(_rotate_bits(diff_bits, rotation)).cumsum(
            axis=0, dtype=np.uint8
        )
        for rotation in rotations
    )
    return np.take(
        rotations,
        np.argmax(
            [(distances <= budgets).all(axis=0) for distances in prefix_distances],
            axis=0,
        ),
    )


def _remaining_radius_table(radius: int) -> np.ndarray:
    """Tabulate the radius remaining in each shell by current slack and vantage distance. Negative means pruned."""
    slack, distance, shell = np.indices((radius + 1, _SHELLS, _SHELLS))
    branches_inward = (slack == radius) & (shell < distance)
    return (
        np.where(branches_inward, -1, slack - np.abs(shell - distance))
        .reshape(-1, _SHELLS)
        .astype(np.int8)
    )


class _Shard:
    """Vantage-point tree index over the fingerprints in one shard."""

    def __init__(self, points: np.ndarray):
        node = np.zeros(len(points), np.int64)
        children = np.full((1, _SHELLS), -1, np.int32)
        for distances in _vantage_distances(points):
            if not (needs_split := np.bincount(node)[node] > _LEAF_SIZE).any():
                break
            slots, child = np.unique(
                node[needs_split] * _SHELLS + distances[needs_split],
                return_inverse=True,
            )
            node[needs_split] = len(children) + child
            children.flat[slots] = len(children) + np.arange(len(slots))
            children = np.vstack(
                [children, np.full((len(slots), _SHELLS), -1, np.int32)]
            )
        self.points = points[np.argsort(node)]
        self._tree = _VantagePointTree(children)
        self._sizes = np.bincount(node, minlength=len(children))
        self._starts = np.cumsum(self._sizes) - self._sizes

    def neighbours(
        self, queries: np.ndarray, are_replicas: bool, radius: int
    ) -> Iterator[_Pairs]:
        """Yield bounded batches of index pairs for `queries` and shard points that are at most `radius` apart."""
        for query_idx, leaf, is_home_leaf in self._tree.reachable_leaves(
            queries, radius
        ):
            leaf_sizes = self._sizes.take(leaf)
            for chunk in slices_by_weight(leaf_sizes, 4 * _STEP_SIZE):
                sizes = leaf_sizes[chunk]
                point_idx = expand_ranges(self._starts.take(leaf[chunk]), sizes)
                diff_bits = np.repeat(
                    queries.take(query_idx[chunk]), sizes
                ) ^ self.points.take(point_idx)
                matches = np.flatnonzero(
                    np.bitwise_count(diff_bits.view(np.uint64)) <= radius
                )
                if len(matches):
                    visit_idx = chunk.start + np.searchsorted(
                        np.cumsum(sizes), matches, "right"
                    )
                    dedup_mask = (
                        are_replicas
                        | ~is_home_leaf[visit_idx]
                        | (
                            queries[query_idx[visit_idx]]
                            < self.points[point_idx[matches]]
                        )
                    )
                    yield query_idx[visit_idx[dedup_mask]], point_idx[
                        matches[dedup_mask]
                    ]


def find_close_pairs(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int = 500_000,
    spanning: bool = False,
) -> DataFrame:
    """Return all pairs of `fingerprint` values within Hamming distance `radius`, as `node` and `neighbour`.

    The input must be materialized, with distinct, non-null fingerprints. Each task holds one shard at a time, and
    shards are split until they contain at most `shard_size` fingerprints or reach the maximum tree depth.

    A dense cluster has quadratically many pairs. If `spanning` is true, they are replaced by a linear number of edges
    that form the same connected components.
    """
    if not 0 <= radius <= 64:
        raise ValueError("The radius must be between 0 and 64 bits.")
    rotated_points = _explode_rotations(fingerprints, radius)
    routing_tree = _build_routing_tree(rotated_points, shard_size)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        visits = (
            np.stack(
                [
                    2 * (64 * shard.astype(np.int64) + rotations[point_idx])
                    + ~is_home_shard,
                    points[point_idx],
                ],
                axis=1,
            )
            for rotations, points in (
                (batch["turn"].to_numpy(), batch["point"].to_numpy())
                for batch in batches
            )
            for point_idx, shard, is_home_shard in routing_tree.reachable_leaves(
                points, radius
            )
        )
        return map(_pack_shard_points, _rebatch_arrays(visits, _ROUTED_PER_BATCH))

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in _rebatch_arrays(
            _find_edges(batches, radius, spanning), _STEP_SIZE
        ):
            yield pa.record_batch(
                {"node": edges[:, 0].copy(), "neighbour": edges[:, 1].copy()}
            )

    routed = rotated_points.mapInArrow(
        route_to_shards, "shard bigint, guest boolean, points array<bigint>"
    )
    by_shard = routed.repartition(
        get_shuffle_partitions(routed), "shard"
    ).sortWithinPartitions("shard", "guest")
    return by_shard.mapInArrow(search_shards, "node bigint, neighbour bigint")


def _explode_rotations(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Explode each fingerprint into one row per tree, with the rotation offset `turn` and the rotated `point`."""

    def rotate(rotation: int) -> Column:
        point = F.shiftrightunsigned("fingerprint", rotation).bitwiseOR(
            F.shiftleft("fingerprint", -rotation % 64)
        )
        return F.struct(F.lit(rotation).alias("turn"), point.alias("point"))

    return fingerprints.select(
        F.inline(F.array(*map(rotate, _rotation_offsets(radius))))
    )


def _build_routing_tree(
    rotated_points: DataFrame, shard_size: int
) -> _VantagePointTree:
    """Build the top levels shared by all trees. Only the paths of oversized nodes are collected to the driver."""
    children, nodes, path = [[-1] * _SHELLS], {0: 0}, F.lit(0).cast("bigint")
    diff_bits = F.col("point").bitwiseXOR(_VANTAGE_POINT)
    for level in range(_LEVELS):
        if level >= _MIN_SHARD_DEPTH:
            oversized = (
                rotated_points.groupBy("turn", path.alias("path"))
                .count()
                .filter(F.col("count") > shard_size)
            )
            nodes = {row.path: nodes[row.path] for row in oversized.collect()}
        if not nodes:
            break
        parents, nodes = nodes, {}
        for parent_path, parent in sorted(parents.items()):
            for shell in range(_SHELLS):
                children[parent][shell] = nodes[parent_path * _SHELLS + shell] = len(
                    children
                )
                children.append([-1] * _SHELLS)
        bits = F.shiftrightunsigned(diff_bits, _LEVEL_BITS * level).bitwiseAND(
            (1 << _LEVEL_BITS) - 1
        )
        path = path * _SHELLS + F.bit_count(bits)
    return _VantagePointTree(np.array(children, np.int32))


def _rebatch_arrays(
    arrays: Iterable[np.ndarray], min_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate arrays into batches of at least `min_rows` rows. The last batch may be smaller."""
    buffer, num_rows = [], 0
    for array in arrays:
        buffer.append(array)
        num_rows += len(array)
        if num_rows >= min_rows:
            yield np.concatenate(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _pack_shard_points(visits: np.ndarray) -> pa.RecordBatch:
    """Pack points into one row per `shard` and `guest` flag, so each point adds only 8 bytes to the shuffle."""
    routing_keys, points = visits[np.argsort(visits[:, 0])].T
    distinct_keys, starts = np.unique(routing_keys, return_index=True)
    point_lists = pa.ListArray.from_arrays(
        np.append(starts, len(points)), np.ascontiguousarray(points)
    )
    return pa.record_batch(
        {
            "shard": distinct_keys // 2,
            "guest": distinct_keys % 2 == 1,
            "points": point_lists,
        }
    )


def _find_edges(
    batches: Iterator[pa.RecordBatch], radius: int, spanning: bool
) -> Iterator[np.ndarray]:
    """Yield arrays of fingerprint pairs. Pairs found by multiple trees are deduplicated unless `spanning` is true."""
    for rotation, shard, queries in _iter_shards_and_queries(batches):
        for endpoints in (_find_spanning_edges if spanning else _find_all_edges)(
            shard, queries, radius
        ):
            edges = _rotate_bits(np.stack(endpoints, axis=1), -rotation)
            yield (
                edges
                if spanning
                else edges[
                    _reporting_rotation(edges[:, 0] ^ edges[:, 1], radius) == rotation
                ]
            )


def _iter_shards_and_queries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, _Shard, _Queries]]:
    """Yield (rotation, shard, queries) from sorted batches. Queries are the shard's points, then batched replicas."""
    rows = (
        (shard, is_replica, points.values.to_numpy())
        for batch in batches
        for shard, is_replica, points in zip(
            batch["shard"].to_pylist(), batch["guest"].to_pylist(), batch["points"]
        )
    )
    for shard_id, shard_rows in groupby(rows, key=itemgetter(0)):
        groups = groupby(shard_rows, key=itemgetter(1))
        has_only_replicas, home_rows = next(groups)
        if not has_only_replicas:
            shard = _Shard(np.concatenate([points for *_, points in home_rows]))
            replicas = _rebatch_arrays(
                (points for _, group in groups for *_, points in group), _STEP_SIZE
            )
            yield shard_id % 64, shard, chain(
                [(shard.points, False)], ((points, True) for points in replicas)
            )


def _find_all_edges(shard: _Shard, queries: _Queries, radius: int) -> Iterator[_Pairs]:
    for points, are_replicas in queries:
        for query_idx, neighbour_idx in shard.neighbours(points, are_replicas, radius):
            yield points[query_idx], shard.points[neighbour_idx]


def _find_spanning_edges(
    shard: _Shard, queries: _Queries, radius: int
) -> Iterator[_Pairs]:
    """Link each query to one of its neighbours, and merge the components of all its neighbours."""
    roots = np.arange(len(shard.points))
    for points, are_replicas in queries:
        representative = np.full(len(points), -1)
        for query_idx, neighbour_idx in shard.neighbours(points, are_replicas, radius):
            is_unassigned = representative[query_idx] < 0
            representative[query_idx[is_unassigned]] = neighbour_idx[is_unassigned]
            _merge_groups(roots, representative[query_idx], neighbour_idx)
        yield points[representative >= 0], shard.points[
            representative[representative >= 0]
        ]
    is_merged = roots != np.arange(len(roots))
    yield shard.points[is_merged], shard.points[roots[is_merged]]


def _merge_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply union-find in place. On entry and exit, `roots` maps each point to the smallest index in its component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (ancestors := roots[roots])).any():
            roots[:] = ancestors
