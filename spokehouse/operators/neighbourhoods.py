"""Find stations within walking distance of each other.

Stations with identical coordinates are grouped into a site, and searches run over sites. Placeholder
coordinates shared by many stations therefore collapse to a single point.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.sphere import (
    chord_length,
    haversine_distance,
    is_valid_position,
    cartesian_coordinates,
)
from spokehouse.operators.components import connected_components
from spokehouse.operators.proximity import (
    MAX_COMPARISONS,
    DISTANCE_TOLERANCE,
    BoxPass,
    box_id_of,
    compare_boxes,
    find_nearest_candidates,
    floor_power_of_two,
)
from spokehouse.operators.relational import union_batches
from spokehouse.scratch import materialize, scratch_space

SITE_KEY = ["latitude", "longitude"]
AXES = ("x", "y", "z")


def filter_geolocated_stations(station_dim: DataFrame) -> DataFrame:
    """Return the stations with a non-null id and valid coordinates."""
    is_geolocated = F.col("station_id").isNotNull() & is_valid_position(
        F.col("latitude"), F.col("longitude")
    )
    return station_dim.filter(is_geolocated).select("station_id", *SITE_KEY)


def get_latest_batch(history: DataFrame) -> DataFrame:
    """Return the raw rows with the latest batch time."""
    return history.filter(
        F.col("execution_date") == history.agg(F.max("execution_date")).scalar()
    )


def with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Add Cartesian coordinates (`AXES`) derived from each row's latitude and longitude."""
    return df.withColumns(cartesian_coordinates(F.col("latitude"), F.col("longitude")))


def find_nearest_with_bikes(
    stations: DataFrame,
    batch: DataFrame,
    radius_m: float = 1000,
    max_comparisons: int = MAX_COMPARISONS,
) -> DataFrame:
    """For each geolocated station with a count in `batch`, find the nearest other station with a bike."""
    bike_counts = (
        batch.groupBy("station_id").agg(F.max("bike_cnt").alias("bike_count")).dropna()
    )
    with scratch_space(stations.sparkSession) as persist_result:
        station_counts = materialize(stations.join(bike_counts, "station_id"))
        sites = materialize(
            with_cartesian_coordinates(_available_stations_by_site(station_counts))
        )
        candidates = station_counts.join(
            materialize(_with_nearest_available_site(sites, radius_m, max_comparisons)),
            SITE_KEY,
        )

        is_first = F.col("station_id") == F.col("first.nearest_id")
        same_site_station = F.when(is_first, F.col("second")).otherwise(F.col("first"))
        same_site_match = F.when(
            same_site_station.isNotNull(),
            F.struct(F.lit(0.0).alias("distance_m"), same_site_station.alias("offer")),
        )
        best_matches = candidates.withColumn(
            "best", F.least(same_site_match, "elsewhere")
        )
        return persist_result(
            best_matches.select(
                "station_id", "bike_count", "best.offer.*", "best.distance_m"
            )
        )


def _available_stations_by_site(station_counts: DataFrame) -> DataFrame:
    """Return each site's `first` station with bikes, plus a `second` because the first cannot match itself."""
    has_bikes = F.col("bike_count") > 0
    candidate = F.struct(
        F.col("station_id").alias("nearest_id"),
        F.col("bike_count").alias("nearest_bikes"),
    )
    rank = F.row_number().over(
        Window.partitionBy(*SITE_KEY).orderBy(~has_bikes, "station_id")
    )
    top_two = station_counts.withColumn("place", rank).filter(F.col("place") <= 2)
    return top_two.groupBy(*SITE_KEY).agg(
        F.max(F.when(has_bikes & (F.col("place") == 1), candidate)).alias("first"),
        F.max(F.when(has_bikes & (F.col("place") == 2), candidate)).alias("second"),
    )


def _with_nearest_available_site(
    sites: DataFrame, radius_m: float, max_comparisons: int
) -> DataFrame:
    """Add `elsewhere`: the distance to the nearest other site with bikes, and its first station."""
    origin, target = F.col("here"), F.col("there")
    distance = haversine_distance(origin, target)
    is_other_site = (origin["latitude"] != target["latitude"]) | (
        origin["longitude"] != target["longitude"]
    )
    nearest = (
        find_nearest_candidates(
            sites,
            sites.filter(F.isnotnull("first")),
            AXES,
            chord_length(radius_m),
            max_comparisons,
        )
        .filter(is_other_site & (distance <= radius_m))
        .groupBy("here.latitude", "here.longitude")
        .agg(
            F.min(
                F.struct(distance.alias("distance_m"), target["first"].alias("offer"))
            ).alias("elsewhere")
        )
    )
    return sites.join(nearest, SITE_KEY, "left")


def find_walk_groups(
    stations: DataFrame, radius_m: float = 500, max_comparisons: int = MAX_COMPARISONS
) -> DataFrame:
    """Cluster geolocated stations connected by walks of at most `radius_m`, and count their neighbours.

    A block is a box small enough that all its stations are within the radius of each other. Blocks are the
    graph's nodes, so a dense area adds only a few edges instead of one per pair of stations.
    """
    chord_radius = chord_length(radius_m)
    block_side = floor_power_of_two(
        chord_radius * (1 - DISTANCE_TOLERANCE) / math.sqrt(len(AXES))
    )

    def flag_fully_connected(pairs: DataFrame, side: float) -> DataFrame:
        is_fully_connected = F.lit(side <= block_side) & (
            F.col("greatest") <= chord_radius * (1 - DISTANCE_TOLERANCE)
        )
        return pairs.withColumn("fate", F.when(is_fully_connected, "whole"))

    with scratch_space(stations.sparkSession) as persist_result:
        station_locations = materialize(stations)
        sites = materialize(
            with_cartesian_coordinates(
                station_locations.groupBy(*SITE_KEY).agg(F.count("*").alias("weight"))
            )
        )
        passes = compare_boxes(
            sites, sites, AXES, chord_radius, flag_fully_connected, max_comparisons
        )
        edges = materialize(
            union_batches(
                *(
                    _count_reachable_stations(box_pass, radius_m, block_side)
                    for box_pass in passes
                )
            )
            .groupBy(*SITE_KEY, "node", "neighbour")
            .agg(F.sum("weight").alias("weight"))
        )
        components = connected_components(edges)
        neighbour_counts = edges.groupBy(*SITE_KEY, "node").agg(
            (F.sum("weight") - 1).alias("neighbours")
        )
        component = F.coalesce("component", "node").alias("component")
        site_components = neighbour_counts.join(components, "node", "left").select(
            *SITE_KEY, component, "neighbours"
        )
        station_components = materialize(
            station_locations.join(materialize(site_components), SITE_KEY)
        )
        groups = station_components.groupBy("component").agg(
            F.min("station_id").alias("group_id"), F.count("*").alias("group_size")
        )
        station_groups = station_components.join(materialize(groups), "component")
        return persist_result(
            station_groups.select("station_id", "group_id", "group_size", "neighbours")
        )


def _count_reachable_stations(
    box_pass: BoxPass, radius_m: float, block_side: float
) -> DataFrame:
    """Return one pass's edges: a site, its block, a neighbouring block and the count of reachable stations in it."""

    def get_block_id(struct_col: str, prefix: str = "") -> Column:
        return box_id_of(
            [F.col(struct_col)[prefix + axis] for axis in AXES], block_side
        )

    point_matches = (
        box_pass.opened_pairs()
        .filter(haversine_distance(F.col("here"), F.col("there")) <= radius_m)
        .select("here", get_block_id("there").alias("neighbour"), "there.weight")
    )
    box_matches = (
        box_pass.with_fate("whole")
        .groupBy(
            F.col("here_box.id").alias("box"),
            get_block_id("there_box", "low_").alias("neighbour"),
        )
        .agg(F.sum("there_box.weight").alias("weight"))
        .join(box_pass.here, "box")
        .drop("box")
    )
    matches = point_matches.unionByName(box_matches)
    return matches.select(
        "here.latitude",
        "here.longitude",
        get_block_id("here").alias("node"),
        "neighbour",
        "weight",
    )
