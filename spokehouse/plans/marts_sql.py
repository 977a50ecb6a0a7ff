"""DuckDB SQL for the staging layer and data marts."""

from spokehouse.plans.inputs_sql import (
    CELL_WEATHER_SQL,
    HOME_WEATHER_SQL,
    IN_HOME_CELL,
    LATEST_FORECASTS_SQL,
    LOCAL_OFFSET,
    STAGED_READINGS_SQL,
    STATION_CELLS_SQL,
    STATION_DIMENSION_SQL,
    STATUS_FACT_SQL,
    staged,
)


def reading_usage(history: str) -> str:
    """Return SQL that adds the hour, utilization and rentals to each reading in the `history` relation."""
    return f"""
    SELECT *, greatest(prev_bike_cnt::BIGINT - bike_count, 0) AS rentals
    FROM (
        SELECT *, time_bucket(INTERVAL 1 HOUR, created_at) AS datum_hour,
            if(rack_count > 0, bike_count / rack_count * 100, 0) AS utilization,
            lag(bike_count) OVER (PARTITION BY station_id ORDER BY created_at, bike_count) AS prev_bike_cnt
        FROM ({staged(history)})
    )
    """


def hourly_mart(history: str, offset: str = "INTERVAL 0 HOUR") -> str:
    """Return SQL for the hourly mart of the `history` relation, joining weather on the usage hour plus `offset`."""
    return f"""
    SELECT * EXCLUDE (fcst_timestamp)
    FROM (
        SELECT datum_hour, avg(utilization) AS avg_utilization_rate, sum(rentals)::BIGINT AS estimated_rentals
        FROM ({reading_usage(history)})
        GROUP BY datum_hour
    )
    LEFT JOIN ({HOME_WEATHER_SQL}) ON fcst_timestamp = datum_hour + {offset}
    """


READING_USAGE_SQL = reading_usage("bike_realtime")
HOURLY_USAGE_WEATHER_SQL = hourly_mart("bike_realtime")
HOURLY_USAGE_WEATHER_LOCAL_SQL = hourly_mart("bike_realtime", LOCAL_OFFSET)

READING_CHANGES_SQL = f"""
SELECT station_id, created_at, bike_count, prev_bike_cnt, rentals FROM ({READING_USAGE_SQL})
"""

HOURLY_UTILIZATION_SQL = f"""
SELECT datum_hour, count(*) AS readings, avg(utilization) AS avg_utilization_rate
FROM ({READING_USAGE_SQL})
GROUP BY datum_hour
"""

ESTIMATED_RENTALS_SQL = (
    f"SELECT datum_hour, estimated_rentals FROM ({HOURLY_USAGE_WEATHER_SQL})"
)

CELL_HOURLY_USAGE_WEATHER_SQL = f"""
SELECT usage.*, temp, rain_type, rain_prob, humidity
FROM (
    SELECT nx, ny, datum_hour, count(DISTINCT station_id) AS stations,
        avg(utilization) AS avg_utilization_rate, sum(rentals)::BIGINT AS estimated_rentals
    FROM ({READING_USAGE_SQL}) JOIN ({STATION_CELLS_SQL}) USING (station_id)
    WHERE datum_hour IS NOT NULL
    GROUP BY nx, ny, datum_hour
) usage
LEFT JOIN ({CELL_WEATHER_SQL}) weather
    ON weather.nx = usage.nx AND weather.ny = usage.ny AND fcst_timestamp = datum_hour + {LOCAL_OFFSET}
"""

STATION_VERSIONS_SQL = """
WITH identities AS (
    SELECT station_id, execution_date, station_name, latitude, longitude
    FROM bike_realtime
    WHERE COLUMNS('station_id|execution_date|station_name|latitude|longitude') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, execution_date ORDER BY station_name, latitude, longitude
    ) = 1
), changes AS (
    FROM identities
    QUALIFY (station_name, latitude, longitude) IS DISTINCT FROM
        lag((station_name, latitude, longitude)) OVER (PARTITION BY station_id ORDER BY execution_date)
)
SELECT station_id, (row_number() OVER station)::INTEGER AS version_no, station_name, latitude, longitude,
    execution_date AS valid_from, lead(execution_date) OVER station AS valid_to
FROM changes
WINDOW station AS (PARTITION BY station_id ORDER BY execution_date)
"""

RELATION_COUNTS_SQL = f"""
SELECT 'stg_bike_realtime' AS relation_name, 'view' AS kind, count(*) AS row_count
FROM ({STAGED_READINGS_SQL})
UNION ALL SELECT 'stg_weather', 'view', count(*) FROM ({LATEST_FORECASTS_SQL}) WHERE {IN_HOME_CELL}
UNION ALL SELECT 'dim_station', 'table', count(*) FROM ({STATION_DIMENSION_SQL})
UNION ALL SELECT 'fct_bike_status', 'table', count(*) FROM ({STATUS_FACT_SQL})
UNION ALL SELECT 'fct_bike_weather_hourly', 'table', count(*) FROM ({HOURLY_USAGE_WEATHER_SQL})
"""
