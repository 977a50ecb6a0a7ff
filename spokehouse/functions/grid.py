"""Coordinate conversions for the forecast grid, a spherical Lambert conformal conic projection.

See J. P. Snyder, "Map Projections: A Working Manual", USGS Professional Paper 1395, chapter 15. The
formulas use isometric latitude, in terms of which the projected radius of a parallel decays
exponentially towards the pole.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Projection parameters of the forecast provider's grid.
EARTH_RADIUS_KM = 6371.00877
CELL_KM = 5.0
STANDARD_PARALLELS = (30.0, 60.0)
ORIGIN_LATITUDE, ORIGIN_LONGITUDE = 38.0, 126.0
ORIGIN_NX, ORIGIN_NY = 43, 136

# The projection degenerates near the poles, beyond this latitude.
MAX_LATITUDE = 89

_SOUTH, _NORTH = map(math.radians, STANDARD_PARALLELS)


def _isometric_latitude(latitude: float) -> float:
    return math.asinh(math.tan(latitude))


_CONE_CONSTANT = math.log(math.cos(_SOUTH) / math.cos(_NORTH)) / (
    _isometric_latitude(_NORTH) - _isometric_latitude(_SOUTH)
)
_EQUATOR_RADIUS = (
    EARTH_RADIUS_KM
    / CELL_KM
    * math.cos(_SOUTH)
    / _CONE_CONSTANT
    * math.exp(_CONE_CONSTANT * _isometric_latitude(_SOUTH))
)
_POLE_NY = ORIGIN_NY + _EQUATOR_RADIUS * math.exp(
    -_CONE_CONSTANT * _isometric_latitude(math.radians(ORIGIN_LATITUDE))
)


def grid_cell(latitude: Column, longitude: Column) -> tuple[Column, Column]:
    """Convert coordinates to grid indices `nx` and `ny`. Both are null for missing or out-of-range coordinates.

    Indices are rounded by adding 0.5 and truncating toward zero, to match the forecast provider.
    """
    radius = _EQUATOR_RADIUS * F.exp(
        -_CONE_CONSTANT * F.asinh(F.tan(F.radians(latitude)))
    )
    delta_lon = longitude - ORIGIN_LONGITUDE
    theta = _CONE_CONSTANT * F.radians(
        F.when(delta_lon < -180, delta_lon + 360).otherwise(delta_lon)
    )
    in_bounds = latitude.between(-MAX_LATITUDE, MAX_LATITUDE) & longitude.between(
        -180, 180
    )
    nx = ORIGIN_NX + radius * F.sin(theta)
    ny = _POLE_NY - radius * F.cos(theta)
    return F.when(in_bounds, (nx + 0.5).cast("int")), F.when(
        in_bounds, (ny + 0.5).cast("int")
    )


def cell_center(nx: Column, ny: Column) -> tuple[Column, Column]:
    """Return the latitude and longitude of a grid cell's centre."""
    east_offset = nx.cast("double") - ORIGIN_NX
    south_offset = _POLE_NY - ny
    isometric_lat = (
        F.log(_EQUATOR_RADIUS / F.hypot(east_offset, south_offset)) / _CONE_CONSTANT
    )
    return (
        F.degrees(F.atan(F.sinh(isometric_lat))),
        ORIGIN_LONGITUDE
        + F.degrees(F.atan2(east_offset, south_offset)) / _CONE_CONSTANT,
    )
