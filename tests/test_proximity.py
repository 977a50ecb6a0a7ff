"""Validate the proximity searches against brute-force pairwise implementations."""

import math
from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.functions.sphere import EARTH_RADIUS_M
from spokehouse.operators import rebalancing
from spokehouse.operators.components import connected_components
from spokehouse.operators.geography import find_nearest_forecast_cell
from spokehouse.operators.neighbourhoods import (
    find_nearest_with_bikes,
    find_walk_groups,
)
from spokehouse.operators.proximity import find_nearest_candidates, pairs_within
from spokehouse.operators.queues import allocate_fifo
from spokehouse.operators.rebalancing import (
    plan_rebalancing_moves,
    compute_station_balances,
)
from spokehouse.plans import geography
from spokehouse.plans.geography_sql import LATEST_BATCH_SQL, GEOLOCATED_STATIONS_SQL
from tests.builders import make_df, make_reading, values
from tests.comparison import run_sql

CELLS = schemas.schema(station_id=schemas.TEXT, nx=schemas.INT, ny=schemas.INT)


def distance(origin, destination):
    lat1 = math.radians(origin["latitude"])
    lat2 = math.radians(destination["latitude"])
    delta_lon = math.radians(destination["longitude"] - origin["longitude"])
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin(delta_lon / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(haversine))


def generate_synthetic_city(seed):
    """Generate readings covering a dense cluster, co-located stations, suburbs, a long street, the antimeridian and a pole."""
    rng = Random(seed)

    def sample_positions(latitude, longitude, stddev_degrees, count):
        return [
            (rng.gauss(latitude, stddev_degrees), rng.gauss(longitude, stddev_degrees))
            for _ in range(count)
        ]

    positions = [
        *sample_positions(37.5665, 126.978, 0.002, 80),
        *sample_positions(37.57, 126.975, 1e-7, 10),
        *[(37.5645, 126.98)] * 25,
        *sample_positions(37.5665, 126.978, 0.02, 120),
        *[(37.7 + 0.004 * step + rng.gauss(0, 1e-5), 127.0) for step in range(30)],
        *[
            (10.0, 179.999),
            (10.0, -179.9985),
            (89.999, 10.0),
            (89.9985, -170.0),
            (-45.0, 0.0),
        ],
    ]
    rng.shuffle(positions)
    return [
        make_reading(
            f"ST-{index}",
            "10:00",
            rng.choice([0, 0, 1, 4, 5, 7, 30]),
            latitude=lat,
            longitude=lon,
        )
        for index, (lat, lon) in enumerate(positions)
    ]


def make_positions_and_batch(spark, stations):
    batch_df = make_df(spark, stations)
    return batch_df.select("station_id", "latitude", "longitude"), batch_df


def reference_greedy_moves(stations):
    balances = {
        station["station_id"]: station["bike_cnt"] - station["rack_cnt"] // 2
        for station in stations
    }
    pairs = sorted(
        (
            math.floor(distance(source, target) + 0.5),
            source["station_id"],
            target["station_id"],
        )
        for source in stations
        if balances[source["station_id"]] > 0
        for target in stations
        if balances[target["station_id"]] < 0
    )
    moves = []
    for distance_m, source_id, target_id in pairs:
        bikes = min(balances[source_id], -balances[target_id])
        if distance_m <= 1000 and bikes > 0:
            balances[source_id] -= bikes
            balances[target_id] += bikes
            moves.append((source_id, target_id, distance_m, bikes))
    return sorted(moves)


@pytest.mark.parametrize("max_comparisons", [10**6, 20])
def test_nearest_station_with_bikes(spark, max_comparisons):
    stations = generate_synthetic_city(1)
    expected = []
    for station in stations:
        candidates = (
            other
            for other in stations
            if other is not station and other["bike_cnt"] > 0
        )
        distance_m, nearest_id = min(
            (distance(station, other), other["station_id"]) for other in candidates
        )
        expected.append(
            (
                station["station_id"],
                *(
                    (nearest_id, pytest.approx(distance_m))
                    if distance_m <= 1000
                    else (None, None)
                ),
            )
        )
    result = find_nearest_with_bikes(
        *make_positions_and_batch(spark, stations), max_comparisons=max_comparisons
    )
    assert values(result, "station_id", "nearest_id", "distance_m") == sorted(expected)


@pytest.mark.parametrize("max_comparisons", [10**6, 20])
def test_walk_groups(spark, max_comparisons):
    stations = generate_synthetic_city(2)
    adjacency = {
        station["station_id"]: {
            other["station_id"] for other in stations if distance(station, other) <= 500
        }
        for station in stations
    }
    expected = []
    for station_id, neighbours in adjacency.items():
        group = neighbours
        while (
            expanded_group := set().union(*(adjacency[member] for member in group))
        ) != group:
            group = expanded_group
        expected.append((station_id, min(group), len(group), len(neighbours) - 1))
    positions_df, _ = make_positions_and_batch(spark, stations)
    assert values(
        find_walk_groups(positions_df, max_comparisons=max_comparisons)
    ) == sorted(expected)


@pytest.mark.parametrize("limits", [{}, {"queue_head": 4, "pairs_per_box": 50}])
def test_rebalancing_matches_greedy_reference(spark, limits):
    stations = generate_synthetic_city(3)
    moves_df = plan_rebalancing_moves(
        compute_station_balances(*make_positions_and_batch(spark, stations)), **limits
    )
    assert values(moves_df) == reference_greedy_moves(stations)


def test_rebalancing_many_colocated_stations_matches_greedy_reference(spark):
    rng = Random(7)
    bikes_by_latitude = {
        37.5: [0, 3, 9, 60],
        37.502: [6, 8],
        37.5051: [0, 4],
        37.5051001: [1],
        37.511: [7, 300],
    }
    latitudes = rng.choices(list(bikes_by_latitude), [5, 5, 8, 1, 3], k=200)
    stations = [
        make_reading(
            f"ST-{index}", "10:00", rng.choice(bikes_by_latitude[lat]), latitude=lat
        )
        for index, lat in enumerate(latitudes)
    ]
    moves_df = plan_rebalancing_moves(
        compute_station_balances(*make_positions_and_batch(spark, stations)),
        queue_head=12,
    )
    assert values(moves_df) == reference_greedy_moves(stations)


def test_rebalancing_dense_clusters_avoids_all_pairs_join(spark, monkeypatch):
    rng, stations, pair_counts = Random(8), [], []
    for index in range(3600):
        lat, bikes = (37.5, rng.choice([0, 3, 8, 12])) if index % 6 else (37.5009, 0)
        position = {
            "latitude": lat + rng.uniform(0, 2e-6),
            "longitude": 127 + rng.uniform(0, 2e-6),
        }
        stations.append(make_reading(f"ST-{index}", "10:00", bikes, **position))

    def pairs_within_spy(*args):
        pair_counts.append((pairs_df := pairs_within(*args)).count())
        return pairs_df

    monkeypatch.setattr(rebalancing, "pairs_within", pairs_within_spy)
    moves = values(
        plan_rebalancing_moves(
            compute_station_balances(*make_positions_and_batch(spark, stations))
        )
    )
    assert moves == reference_greedy_moves(stations) and {
        move[2] for move in moves
    } == {0, 100}
    assert sum(pair_counts) < len(stations)


def test_fifo_allocation_preserves_order_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    members_df = session.range(300).select(
        F.lit("only").alias("queue"), F.col("id").alias("member")
    )
    supply_df, demand_df = (
        members_df.withColumn("amount", F.col("member") % max_amount + 1)
        for max_amount in (7, 40)
    )
    supply_units, demand_units = (
        [member for member in range(300) for _ in range(member % max_amount + 1)]
        for max_amount in (7, 40)
    )
    expected = [
        (*pair, amount)
        for pair, amount in Counter(zip(supply_units, demand_units)).items()
    ]
    assert (
        values(allocate_fifo(supply_df, demand_df), "giver", "taker", "amount")
        == expected
    )


@pytest.mark.parametrize("data", ["larger_data", "odd_data", "empty_data"])
def test_rebalancing_query_matches_greedy_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    stations_sql = f"""
    SELECT DISTINCT ON (station_id) placed.*, bike_cnt, rack_cnt
    FROM ({GEOLOCATED_STATIONS_SQL}) placed JOIN ({LATEST_BATCH_SQL}) USING (station_id)
    WHERE bike_cnt >= 0 AND rack_cnt > 0
    ORDER BY bike_cnt DESC, rack_cnt DESC
    """
    assert values(
        geography.rebalancing_moves(spark, data_dir)
    ) == reference_greedy_moves(run_sql(stations_sql, data_dir).to_pylist())


def test_nearest_cell_has_no_distance_limit_and_breaks_ties_by_lowest_coordinates(
    spark,
):
    rng = Random(4)
    candidates = {
        (rng.randrange(0, 60, 2), rng.randrange(0, 60, 2)) for _ in range(80)
    } | {(2**31 - 1, 0)}
    station_cells = [
        (rng.randrange(-20, 80), rng.randrange(-20, 80)) for _ in range(150)
    ] + [(-9000, 40_000)]
    stations_df = make_df(
        spark, [{"nx": nx, "ny": ny} for nx, ny in station_cells], CELLS
    )
    cells_df = make_df(
        spark, [{"nx": nx, "ny": ny} for nx, ny in candidates], CELLS
    ).drop("station_id")
    expected = [
        (
            x,
            y,
            *min(((nx - x) ** 2 + (ny - y) ** 2, nx, ny) for nx, ny in candidates)[1:],
        )
        for x, y in station_cells
    ]
    result = find_nearest_forecast_cell(stations_df, cells_df, max_comparisons=100)
    assert values(result, "nx", "ny", "forecast_nx", "forecast_ny") == sorted(expected)


def test_nearest_candidates_avoids_all_pairs_join_for_dense_points(spark):
    points_df = spark.range(10_000).select(
        (F.col("id") % 100 * 1.0).alias("x"), F.floor(F.col("id") / 100).alias("y")
    )
    assert (
        find_nearest_candidates(points_df, points_df, ["x", "y"], reach=1000).count()
        < 10_000**2 / 5
    )


def test_long_chain_forms_single_connected_component(spark):
    nodes = list(range(300))
    Random(6).shuffle(nodes)
    edges = [*pairwise(nodes[:200]), *((nodes[200], leaf) for leaf in nodes[201:])]
    edge_schema = schemas.schema(node=schemas.INT, neighbour=schemas.INT)
    components_df = connected_components(
        make_df(
            spark, [dict(zip(edge_schema.names, edge)) for edge in edges], edge_schema
        )
    )
    groups_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert values(groups_df, "nodes") == sorted(
        [sorted(nodes[:200]), sorted(nodes[200:])]
    )
