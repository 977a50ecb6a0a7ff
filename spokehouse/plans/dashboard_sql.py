"""DuckDB reference SQL for the monitoring dashboard panels."""

from spokehouse.plans.inputs_sql import (
    AS_OF,
    IN_HOME_CELL,
    STATION_DIMENSION_SQL,
    STATUS_FACT_SQL,
    condition_label,
    try_cast_decimal,
    forecast_time,
    try_cast_integer,
)
from spokehouse.plans.marts_sql import HOURLY_USAGE_WEATHER_SQL, RELATION_COUNTS_SQL

FRESHNESS_SQL = f"""
SELECT max(created_at) AS last_update, floor(epoch({AS_OF} - last_update))::BIGINT AS age_seconds,
    (age_seconds % 86400 + 86400) % 86400 // 60 AS minutes_ago, minutes_ago < 20 AS is_fresh
FROM ({STATUS_FACT_SQL})
"""

LAST_UPDATE_SQL = f"SELECT last_update FROM ({FRESHNESS_SQL})"

LATEST_SNAPSHOT_SQL = (
    f"SELECT * FROM ({STATUS_FACT_SQL}) QUALIFY created_at = max(created_at) OVER ()"
)

SNAPSHOT_KPIS_SQL = f"""
SELECT count(*) AS total_rows, avg(load_rate) AS avg_load_rate, sum(bike_count)::BIGINT AS total_bikes
FROM ({LATEST_SNAPSHOT_SQL})
"""

SNAPSHOT_KPI_HISTORY_SQL = f"""
SELECT created_at AS execution_date, count(*) AS total_rows, count(DISTINCT station_id) AS stations,
    sum(bike_count)::BIGINT AS total_bikes, avg(load_rate) AS avg_load_rate,
    total_bikes - lag(total_bikes) OVER (ORDER BY created_at) AS bikes_change
FROM ({STATUS_FACT_SQL})
WHERE created_at IS NOT NULL
GROUP BY created_at
"""

STATION_MAP_SQL = f"""
SELECT station_id, station_name, latitude, longitude, bike_count, load_rate
FROM ({LATEST_SNAPSHOT_SQL}) JOIN ({STATION_DIMENSION_SQL}) USING (station_id)
"""

STATION_COUNT_SQL = f"SELECT count(*) AS station_count FROM ({STATION_MAP_SQL})"

TOP_LOADED_STATIONS_SQL = f"""
SELECT (row_number() OVER (ORDER BY load_rate DESC NULLS LAST, station_id, bike_count))::INTEGER AS place, *
FROM ({STATION_MAP_SQL})
QUALIFY place <= 20
"""

STATION_PREVIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY station_id, bike_count, load_rate))::INTEGER AS place, *
FROM ({STATION_MAP_SQL})
QUALIFY place <= 100
"""

TRAILING_DAY_CHART_SQL = f"""
SELECT datum_hour, (row_number() OVER (ORDER BY datum_hour))::INTEGER AS place, avg_utilization_rate, temp,
    rain_type, coalesce(rain_type > 0, false) AS is_wet
FROM ({HOURLY_USAGE_WEATHER_SQL})
WHERE datum_hour >= {AS_OF} - INTERVAL 1 DAY
"""

ORDERED_SERIES_SQL = (
    f"SELECT * FROM ({HOURLY_USAGE_WEATHER_SQL}) ORDER BY datum_hour DESC NULLS FIRST"
)

NEWEST_ISSUE_SQL = f"""
SELECT base_date, base_time FROM weather_realtime
WHERE {IN_HOME_CELL}
ORDER BY base_date DESC NULLS FIRST, base_time DESC NULLS FIRST
LIMIT 1
"""

LATEST_ISSUE_ROWS_SQL = f"""
SELECT * FROM weather_realtime
WHERE {IN_HOME_CELL}
QUALIFY rank() OVER (ORDER BY base_date DESC NULLS FIRST, base_time DESC NULLS FIRST) = 1
    AND base_date IS NOT NULL AND base_time IS NOT NULL
"""

CURRENT_WEATHER_SQL = f"""
SELECT base_date, base_time, max(fcst_value) FILTER (category = 'TMP') AS current_temp,
    max(fcst_value) FILTER (category = 'PTY') AS precip_type
FROM ({LATEST_ISSUE_ROWS_SQL})
GROUP BY ALL
"""

DASHBOARD_HEADER_SQL = f"""
SELECT * FROM ({FRESHNESS_SQL})
POSITIONAL JOIN ({SNAPSHOT_KPIS_SQL})
POSITIONAL JOIN (
    SELECT *, {condition_label(try_cast_integer("coalesce(nullif(trim(precip_type), ''), '0')"))} AS condition_label
    FROM ({CURRENT_WEATHER_SQL})
)
"""

CURRENT_WEATHER_BY_CELL_SQL = f"""
WITH first_hours AS (
    SELECT *, {forecast_time("fcst_date", "fcst_time")} AS fcst_timestamp, {try_cast_decimal("fcst_value")} AS number
    FROM weather_realtime
    WHERE COLUMNS('nx|ny|base_date|base_time') IS NOT NULL AND fcst_timestamp IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY nx, ny ORDER BY base_date DESC, base_time DESC, fcst_timestamp) = 1
)
SELECT nx, ny, base_date, base_time, fcst_timestamp, max(number) FILTER (category = 'TMP') AS temp,
    max(number) FILTER (category = 'PTY') AS rain_type,
    {condition_label("coalesce(rain_type, 0)")} AS condition_label
FROM first_hours
GROUP BY nx, ny, base_date, base_time, fcst_timestamp
"""

PUBLISHED_PANELS_SQL = f"""
SELECT 'table' AS panel, relation_name AS table_name, row_count FROM ({RELATION_COUNTS_SQL}) WHERE kind = 'table'
UNION ALL BY NAME SELECT 'table' AS panel, 'weather_realtime' AS table_name, count(*) AS row_count FROM weather_realtime
UNION ALL BY NAME SELECT 'map' AS panel, * FROM ({STATION_MAP_SQL})
UNION ALL BY NAME SELECT 'chart' AS panel, * EXCLUDE (place, is_wet) FROM ({TRAILING_DAY_CHART_SQL})
UNION ALL BY NAME SELECT 'weather' AS panel, max(COLUMNS(*)) FROM ({CURRENT_WEATHER_SQL})
"""
