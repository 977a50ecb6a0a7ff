"""Spherical geometry helpers. Distances are in metres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions.grid import EARTH_RADIUS_KM

EARTH_RADIUS_M = EARTH_RADIUS_KM * 1000


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Return whether the coordinates are in range and not (0, 0), the feed's sentinel for an unknown position."""
    in_bounds = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_bounds & ((latitude != 0) | (longitude != 0))


def cartesian_coordinates(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Return geocentric `x`, `y` and `z` coordinates, which are continuous at the poles and the antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_M * F.cos(lat_rad) * F.cos(lon_rad),
        "y": EARTH_RADIUS_M * F.cos(lat_rad) * F.sin(lon_rad),
        "z": EARTH_RADIUS_M * F.sin(lat_rad),
    }


def haversine_distance(point_a: Column, point_b: Column) -> Column:
    """Return the haversine distance between two structs with `latitude` and `longitude` fields."""
    sin_half_dlat = F.sin(F.radians(point_b["latitude"] - point_a["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(point_b["longitude"] - point_a["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(point_a["latitude"])) * F.cos(
        F.radians(point_b["latitude"])
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(
            F.least(
                F.sqrt(
                    sin_half_dlat * sin_half_dlat
                    + cos_lat_product * sin_half_dlon * sin_half_dlon
                ),
                F.lit(1.0),
            )
        )
    )


def chord_length(distance_m: float) -> float:
    """Convert the great-circle distance `distance_m` to a straight-line chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(min(distance_m / EARTH_RADIUS_M, math.pi) / 2)
