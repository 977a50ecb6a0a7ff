"""DuckDB SQL for forecast grid mapping and station proximity. Distance searches use a full cross join."""

from spokehouse.plans.feeds_sql import due_issue
from spokehouse.plans.inputs_sql import (
    STATION_BATCHES_SQL,
    STATION_CELLS_SQL,
    STATION_DIMENSION_SQL,
    with_grid_cell,
)

FORECAST_CELLS_SQL = "SELECT DISTINCT nx, ny FROM weather_realtime WHERE nx IS NOT NULL AND ny IS NOT NULL"

STATION_GRID_CELLS_SQL = with_grid_cell(
    "(SELECT DISTINCT station_id, latitude, longitude FROM bike_realtime)"
)

GRID_CELL_CENTERS_SQL = f"""
SELECT nx, ny, degrees(2 * atan(pow(k / sqrt(x * x + y * y), 1 / n))) - 90 AS lat,
    126 + degrees(atan2(x, y)) / n AS lng
FROM (
    SELECT *, ln(cos(radians(30)) / cos(radians(60))) / ln(tan(radians(75)) / tan(radians(60))) AS n,
        6371.00877 / 5 * cos(radians(30)) * pow(tan(radians(60)), n) / n AS k,
        nx::DOUBLE - 43 AS x, k / pow(tan(radians(64)), n) + 136 - ny AS y
    FROM ({FORECAST_CELLS_SQL})
)
"""

NEAREST_FORECAST_CELL_SQL = f"""
SELECT station_id, station.nx, station.ny, other.nx AS forecast_nx, other.ny AS forecast_ny,
    5 * sqrt((other.nx::DOUBLE - station.nx) ** 2 + (other.ny::DOUBLE - station.ny) ** 2) AS distance_km
FROM ({STATION_CELLS_SQL}) station LEFT JOIN ({FORECAST_CELLS_SQL}) other ON true
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_km, forecast_nx, forecast_ny) = 1
"""

FORECAST_BACKFILL_PLAN_SQL = f"""
SELECT * FROM (
    SELECT nx, ny, strftime({due_issue("execution_date")}, '%Y%m%d') AS base_date,
        strftime({due_issue("execution_date")}, '%H%M') AS base_time,
        count(DISTINCT station_id) AS stations, count(DISTINCT execution_date) AS batches
    FROM ({STATION_BATCHES_SQL}) JOIN ({STATION_CELLS_SQL}) USING (station_id)
    GROUP BY ALL
) ANTI JOIN weather_realtime USING (nx, ny, base_date, base_time)
"""

GEOLOCATED_STATIONS_SQL = f"""
SELECT station_id, latitude, longitude
FROM ({STATION_DIMENSION_SQL})
WHERE station_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0)
"""

STATION_DISTANCES_SQL = f"""
SELECT one.station_id, other.station_id AS other_id, 2 * 6371008.77 * asin(least(1, sqrt(
        sin(radians(other.latitude - one.latitude) / 2) ** 2
        + cos(radians(one.latitude)) * cos(radians(other.latitude))
            * sin(radians(other.longitude - one.longitude) / 2) ** 2
    ))) AS distance_m
FROM ({GEOLOCATED_STATIONS_SQL}) one, ({GEOLOCATED_STATIONS_SQL}) other
"""

LATEST_BATCH_SQL = (
    "SELECT * FROM bike_realtime QUALIFY execution_date = max(execution_date) OVER ()"
)

NEAREST_STATION_WITH_BIKES_SQL = f"""
WITH counts AS (
    SELECT station_id, max(bike_cnt) AS bike_count
    FROM ({LATEST_BATCH_SQL}) SEMI JOIN ({GEOLOCATED_STATIONS_SQL}) USING (station_id)
    WHERE bike_cnt IS NOT NULL
    GROUP BY station_id
), nearest AS (
    SELECT DISTINCT ON (pair.station_id)
        pair.station_id, other_id AS nearest_id, bike_count AS nearest_bikes, distance_m
    FROM ({STATION_DISTANCES_SQL}) pair JOIN counts ON counts.station_id = other_id
    WHERE pair.station_id <> other_id AND bike_count > 0 AND distance_m <= 1000
    ORDER BY distance_m, other_id
)
SELECT * FROM counts LEFT JOIN nearest USING (station_id)
"""

STATION_WALK_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT station_id, other_id FROM ({STATION_DISTANCES_SQL}) WHERE distance_m <= 500
), reachable AS (
    FROM links
    UNION
    SELECT reachable.station_id, links.other_id FROM reachable JOIN links ON links.station_id = reachable.other_id
)
SELECT * FROM (SELECT station_id, min(other_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL)
JOIN (SELECT station_id, count(*) - 1 AS neighbours FROM links GROUP BY ALL) USING (station_id)
"""
