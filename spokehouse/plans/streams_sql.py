"""DuckDB SQL for the final tables of the streaming jobs that have no equivalent batch query."""

from spokehouse.plans.feeds_sql import LOADED_STATIONS_SQL
from spokehouse.plans.inputs_sql import (
    AS_OF,
    HOME_WEATHER_SQL,
    LEVELS_SQL,
    LOCAL_OFFSET,
    STAGED_READINGS_SQL,
)
from spokehouse.plans.marts_sql import HOURLY_UTILIZATION_SQL, hourly_mart

STREAMED_HOURLY_MART_SQL = hourly_mart(f"({LOADED_STATIONS_SQL})")

STATION_STATE_SQL = """
SELECT DISTINCT ON (station_id) station_id, execution_date AS last_seen, bike_cnt AS bike_count,
    rack_cnt AS rack_count, if(rack_cnt = 0, 0, bike_cnt / rack_cnt * 100) AS load_rate
FROM bike_realtime
WHERE station_id IS NOT NULL AND execution_date IS NOT NULL
ORDER BY execution_date DESC, bike_cnt DESC NULLS LAST, rack_cnt DESC NULLS LAST
"""

UTILIZATION_WEATHER_SQL = f"""
SELECT * EXCLUDE (fcst_timestamp)
FROM ({HOURLY_UTILIZATION_SQL})
LEFT JOIN ({HOME_WEATHER_SQL}) ON fcst_timestamp = datum_hour + {LOCAL_OFFSET}
WHERE datum_hour IS NOT NULL
"""

ROLLING_AVAILABILITY_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, created_at) - to_minutes(minutes) AS window_start,
    count(*) AS readings, avg(if(bike_count <= 0, 1, 0)) AS empty_share,
    avg(if(rack_count > 0 AND bike_count >= rack_count, 1, 0)) AS full_share
FROM (SELECT *, unnest(range(0, 60, 10)) AS minutes FROM ({STAGED_READINGS_SQL}))
WHERE created_at IS NOT NULL AND bike_count IS NOT NULL
GROUP BY window_start
"""

BATCH_CHECKS_SQL = f"""
SELECT created_at AS execution_date, count(*) AS readings,
    count(DISTINCT bike_status_id) FILTER (sharing_key > 1) AS duplicate_keys,
    count(*) FILTER (station_id IS NULL) AS null_ids, count(*) FILTER (rack_count < 0) AS negative_racks,
    coalesce(created_at > {AS_OF} + INTERVAL 10 MINUTE, false) AS is_future,
    created_at IS NOT NULL AND NOT is_future AND duplicate_keys + null_ids + negative_racks = 0 AS passed
FROM (SELECT *, count(*) OVER (PARTITION BY bike_status_id) AS sharing_key FROM ({STAGED_READINGS_SQL}))
GROUP BY created_at
"""

EMPTY_ALERTS_SQL = f"""
WITH cleared AS (
    SELECT *, min(execution_date) FILTER (bike_count > 0) OVER (
        PARTITION BY station_id ORDER BY execution_date DESC
    ) AS cleared_at
    FROM ({LEVELS_SQL})
), spells AS (
    SELECT *, min(execution_date) OVER (PARTITION BY station_id, cleared_at) AS empty_since
    FROM cleared
    WHERE bike_count <= 0
)
SELECT station_id, empty_since, min(execution_date) AS alert_at, cleared_at
FROM spells
WHERE execution_date >= empty_since + INTERVAL 30 MINUTE
GROUP BY station_id, empty_since, cleared_at
"""
