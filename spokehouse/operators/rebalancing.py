"""Plan bike moves from surplus stations to deficit stations, nearest pairs first.

The result equals a single greedy matching over all pairs, but no task ever processes them all. Each iteration
partitions the map into tiles and matches every tile independently. A move is committed only if all earlier pairs
of both its stations are resolved; the rest are deferred to the next iteration, which uses a shifted tiling.

Three optimizations limit the pairs per tile in dense areas without changing the result. Short distances are
fully processed before the search radius grows. Two clusters whose pairs all have the same rounded distance,
with no other candidate as close, are allocated FIFO in station ID order without generating pairs. And among
stations with identical coordinates, only the head of the queue is matched in each iteration.
"""

from collections.abc import Iterator
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from spokehouse import schemas
from spokehouse.functions.sphere import EARTH_RADIUS_M, haversine_distance
from spokehouse.operators.neighbourhoods import (
    AXES,
    SITE_KEY,
    with_cartesian_coordinates,
)
from spokehouse.operators.proximity import box_id_of, pairs_within
from spokehouse.operators.queues import allocate_fifo
from spokehouse.operators.relational import union_batches
from spokehouse.scratch import materialize, scratch_space
from spokehouse.session import register_pickle_by_value
from spokehouse.sources.tables import no_rows

register_pickle_by_value(__name__)

MOVES_SCHEMA = schemas.schema(
    from_station_id=schemas.TEXT,
    to_station_id=schemas.TEXT,
    distance_m=schemas.INT,
    bikes=schemas.INT,
)
_MOVES_ARROW_SCHEMA = to_arrow_schema(MOVES_SCHEMA)

# Tile width as a multiple of the maximum pair distance. A pair can then cross a tile boundary in at most one
# of the shifted tilings per axis, so one tiling in every cycle puts both its stations in the same tile.
_TILE_WIDTH = 8
_NUM_TILINGS = len(AXES) + 1

# Box size for cluster detection. A cluster one metre across fits in a single box in at least one tiling.
_CLUSTER_BOX_M = 4.0
_ROUNDING_TOLERANCE_M = 1e-6


def compute_station_balances(stations: DataFrame, batch: DataFrame) -> DataFrame:
    """Add `balance` to the output of `filter_geolocated_stations`: bikes minus half the racks, negative for a deficit."""
    valid_readings = batch.where((F.col("bike_cnt") >= 0) & (F.col("rack_cnt") > 0))
    max_reading = F.max(F.struct("bike_cnt", "rack_cnt"))
    balance = max_reading["bike_cnt"] - F.floor(max_reading["rack_cnt"] / 2)
    return stations.join(
        valid_readings.groupBy("station_id").agg(balance.alias("balance")), "station_id"
    )


def plan_rebalancing_moves(
    balances: DataFrame,
    max_distance_m: int = 1000,
    queue_head: int = 300,
    pairs_per_box: int = 100_000,
) -> DataFrame:
    """Return one row per pair of stations between which bikes are moved.

    Pairs are processed by distance in whole metres, then by station IDs. Each moves the smaller of the remaining
    surplus and deficit. `queue_head` and `pairs_per_box` only control the amount of work per iteration.
    """
    spark = balances.sparkSession
    moves = [no_rows(spark, MOVES_SCHEMA)]
    with scratch_space(spark) as retain:
        pending = materialize(
            with_cartesian_coordinates(balances.where(F.col("balance") != 0))
        )
        radius = _next_radius(pending, -1, max_distance_m, pairs_per_box)
        tiling_counter, dense_tilings = count(), list(range(_NUM_TILINGS + 1))
        while True:
            dense_tilings = dense_tilings and _find_dense_tilings(pending, queue_head)
            if (
                dense_tilings
                and not (
                    cluster_pairs := materialize(
                        _find_cluster_pairs(pending, dense_tilings, radius, queue_head)
                    )
                ).isEmpty()
            ):
                moves.append(
                    materialize(_allocate_cluster_moves(pending, cluster_pairs))
                )
                pending = materialize(_apply_moves(pending, moves[-1]))
            elif not (
                pairs := materialize(_find_candidate_pairs(pending, radius, queue_head))
            ).isEmpty():
                moves.append(
                    materialize(
                        _match_within_tiles(pairs, radius, next(tiling_counter))
                    )
                )
                pending = materialize(_apply_moves(pending, moves[-1]))
            elif radius < max_distance_m:
                radius = _next_radius(pending, radius, max_distance_m, pairs_per_box)
            else:
                return retain(union_batches(*moves))


def _next_radius(
    pending: DataFrame, prev_radius: int, max_radius: int, pairs_per_box: int
) -> int:
    """Return the largest candidate radius above `prev_radius` with no box over `pairs_per_box`, else the smallest."""
    radii = [
        radius
        for radius in (
            max_radius >> 2 * step for step in range(max_radius.bit_length() + 1)
        )
        if radius > prev_radius
    ]
    box_id = box_id_of([F.col(axis) / (F.col("radius") + 1) for axis in AXES], 2)
    pair_count = F.count_if(F.col("balance") > 0).cast("double") * F.count_if(
        F.col("balance") < 0
    )
    by_box = pending.withColumn("radius", F.explode(F.lit(sorted(set(radii))))).groupBy(
        "radius", box_id
    )
    dense_boxes = by_box.agg(pair_count.alias("pairs")).where(
        F.col("pairs") > pairs_per_box
    )
    upper_bound = dense_boxes.agg(F.min("radius")).first()[0]
    return max(
        (radius for radius in radii if upper_bound is None or radius < upper_bound),
        default=min(radii),
    )


def _find_candidate_pairs(
    pending: DataFrame, radius: int, queue_head: int
) -> DataFrame:
    """Pair sources (`here`) with targets (`there`) within `radius`. One station represents each queue's tail."""
    queue_window = Window.partitionBy(*SITE_KEY, F.col("balance") > 0).orderBy(
        "station_id"
    )
    heads = pending.withColumn("place", F.row_number().over(queue_window)).where(
        F.col("place") <= queue_head + 1
    )
    heads = heads.withColumn("is_tail", F.col("place") > queue_head).drop("place")
    sources = heads.where(F.col("balance") > 0)
    targets = heads.where(F.col("balance") < 0)
    distance = F.round(haversine_distance(F.col("here"), F.col("there"))).cast("int")
    pairs = pairs_within(sources, targets, AXES, radius + 0.5).withColumn(
        "distance_m", distance
    )
    return pairs.where(F.col("distance_m") <= radius)


def _assign_clusters(pending: DataFrame) -> DataFrame:
    """Explode each station into one row per cluster (`crowd`): its box in every tiling, plus its exact position."""
    offsets = (_CLUSTER_BOX_M * tiling / _NUM_TILINGS for tiling in range(_NUM_TILINGS))
    box_ids = [
        box_id_of([F.col(axis) + offset for axis in AXES], _CLUSTER_BOX_M).cast(
            "array<double>"
        )
        for offset in offsets
    ]
    exploded = pending.select(
        "*", F.posexplode(F.array(*box_ids, F.array(*AXES))).alias("tiling", "place")
    )
    return exploded.withColumn(
        "crowd", F.struct("tiling", "place", (F.col("balance") > 0).alias("gives"))
    )


def _find_dense_tilings(pending: DataFrame, queue_head: int) -> list[int]:
    """Return the tilings that have both source and target clusters of more than `queue_head` stations."""
    large_clusters = (
        _assign_clusters(pending)
        .groupBy("crowd")
        .count()
        .where(F.col("count") > queue_head)
    )
    side_counts = large_clusters.groupBy("crowd.tiling").agg(
        F.count_distinct("crowd.gives")
    )
    return [tiling for tiling, num_sides in side_counts.collect() if num_sides == 2]


def _find_cluster_pairs(
    pending: DataFrame, tilings: list[int], radius: int, queue_head: int
) -> DataFrame:
    """Find pairs of large source (`givers`) and target (`takers`) clusters, all from a single tiling.

    All their station pairs must have the same `distance_m`, and neither cluster may have another candidate as close.
    """
    members = _assign_clusters(pending).where(F.col("tiling").isin(tilings))
    midpoint = F.struct(
        *(((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in AXES)
    )
    by_cluster = members.join(
        members.groupBy("crowd").agg(midpoint.alias("centre")), "crowd"
    ).groupBy("crowd", "centre")
    spread = F.max(_chord_length(F.struct(*AXES), F.col("centre"))).alias("spread")
    clusters = materialize(
        by_cluster.agg(spread, (F.count("*") > queue_head).alias("is_long")).select(
            "*", "centre.*"
        )
    )

    source, target = F.col("here"), F.col("there")
    sources = clusters.where("crowd.gives")
    targets = clusters.where("NOT crowd.gives")
    search_radius = radius + 2 * _CLUSTER_BOX_M
    nearby_pairs = pairs_within(
        sources.where("is_long"), targets, AXES, search_radius
    ).union(
        pairs_within(
            sources.where("NOT is_long"), targets.where("is_long"), AXES, search_radius
        )
    )
    centre_distance = _chord_length(source, target)
    margin = source["spread"] + target["spread"] + _ROUNDING_TOLERANCE_M
    min_distance, max_distance = (
        _chord_to_rounded_metres(chord)
        for chord in (centre_distance - margin, centre_distance + margin)
    )
    candidates = nearby_pairs.where(
        (F.col("here.crowd.tiling") == F.col("there.crowd.tiling"))
        & (min_distance <= radius)
    ).select(
        source["crowd"].alias("givers"),
        target["crowd"].alias("takers"),
        min_distance.alias("distance_m"),
        (source["is_long"] & target["is_long"] & (min_distance == max_distance)).alias(
            "are_queues"
        ),
    )
    partner_counts = [
        F.count("*").over(Window.partitionBy(side).orderBy("distance_m"))
        for side in ("givers", "takers")
    ]
    cluster_pairs = materialize(
        candidates.withColumn("partners", F.greatest(*partner_counts)).where(
            "are_queues AND partners = 1"
        )
    )
    return cluster_pairs.where(
        F.col("givers.tiling") == cluster_pairs.agg(F.min("givers.tiling")).scalar()
    )


def _chord_length(point_a: Column, point_b: Column) -> Column:
    return F.sqrt(sum(F.pow(point_a[axis] - point_b[axis], 2) for axis in AXES))


def _chord_to_rounded_metres(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, rounded to whole metres."""
    sin_half_angle = F.least(
        F.greatest(chord / (2 * EARTH_RADIUS_M), F.lit(0.0)), F.lit(1.0)
    )
    return F.round(2 * EARTH_RADIUS_M * F.asin(sin_half_angle)).cast("int")


def _allocate_cluster_moves(pending: DataFrame, cluster_pairs: DataFrame) -> DataFrame:
    def get_queue_members(side: str) -> DataFrame:
        queues = cluster_pairs.select(
            F.col(side).alias("crowd"), F.struct("givers", "distance_m").alias("queue")
        )
        stations = _assign_clusters(pending).join(queues, "crowd")
        return stations.select(
            "queue",
            F.col("station_id").alias("member"),
            F.abs("balance").alias("amount"),
        )

    allocations = allocate_fifo(
        get_queue_members("givers"), get_queue_members("takers")
    )
    return allocations.select(
        "giver", "taker", "queue.distance_m", F.col("amount").cast("int")
    ).toDF(*MOVES_SCHEMA.names)


def _match_within_tiles(pairs: DataFrame, radius: int, tiling: int) -> DataFrame:
    """Return the moves that each tile can resolve independently. A pair that crosses a boundary goes to both tiles."""
    tile_size = _TILE_WIDTH * (radius + 1)
    offset = tile_size * (tiling % _NUM_TILINGS) / _NUM_TILINGS
    source, target = F.col("here"), F.col("there")
    source_tile, target_tile = (
        F.xxhash64(box_id_of([station[axis] + offset for axis in AXES], tile_size))
        for station in (source, target)
    )
    tiled_pairs = pairs.select(
        F.explode(F.array_distinct(F.array(source_tile, target_tile))).alias("tile"),
        "distance_m",
        source["station_id"].alias("giver"),
        target["station_id"].alias("taker"),
        source["balance"].alias("surplus"),
        (-target["balance"]).alias("shortage"),
        ((source_tile == target_tile) & ~source["is_tail"] & ~target["is_tail"]).alias(
            "is_local"
        ),
    )
    sorted_pairs = tiled_pairs.repartition("tile").sortWithinPartitions(
        "tile", "distance_m", "giver", "taker"
    )
    return sorted_pairs.mapInArrow(_match_partition, MOVES_SCHEMA)


def _match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
    for _, tile_pairs in groupby(pairs, key=itemgetter(0)):
        moves = [
            dict(zip(_MOVES_ARROW_SCHEMA.names, move))
            for move in _match_greedily(tile_pairs)
        ]
        yield pa.RecordBatch.from_pylist(moves, _MOVES_ARROW_SCHEMA)


def _match_greedily(pairs: Iterator[tuple]) -> Iterator[tuple]:
    remaining: dict[str, int] = {}
    deferred: set[str] = set()
    for _, distance, source_id, target_id, surplus, shortage, is_local in pairs:
        surplus = remaining.get(source_id, surplus)
        shortage = remaining.get(target_id, shortage)
        bikes = min(surplus, shortage)
        if bikes == 0:
            continue
        if is_local and source_id not in deferred and target_id not in deferred:
            remaining[source_id], remaining[target_id] = (
                surplus - bikes,
                shortage - bikes,
            )
            yield source_id, target_id, distance, bikes
        else:
            deferred.update((source_id, target_id))


def _apply_moves(pending: DataFrame, moves: DataFrame) -> DataFrame:
    changes = union_batches(
        moves.select(
            F.col("from_station_id").alias("station_id"),
            (-F.col("bikes")).alias("change"),
        ),
        moves.select(
            F.col("to_station_id").alias("station_id"), F.col("bikes").alias("change")
        ),
    )
    net_changes = changes.groupBy("station_id").agg(F.sum("change").alias("change"))
    balance = F.col("balance") + F.coalesce("change", F.lit(0))
    updated = pending.join(net_changes, "station_id", "left").withColumn(
        "balance", balance
    )
    return updated.where(F.col("balance") != 0).drop("change")
