"""DuckDB SQL for the relations and expressions shared across queries."""

AS_OF = "TIMESTAMP '2024-03-03 00:00:00'"
LOCAL_OFFSET = "INTERVAL 9 HOUR"
IN_HOME_CELL = "nx = 60 AND ny = 127"


def try_cast_integer(expr: str, sql_type: str = "INTEGER") -> str:
    """Return SQL that casts the string `expr` to an integer, or NULL if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}) AS {sql_type}) END"


def try_cast_decimal(expr: str) -> str:
    """Return SQL that casts the decimal string `expr` to DOUBLE, or NULL if it is invalid."""
    pattern = " *[+-]?[0-9]+([.][0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(trim({expr}) AS DOUBLE) END"


def forecast_time(date_col: str, time_col: str) -> str:
    """Return SQL that parses a forecast's date and time into a timestamp, or NULL if either is invalid."""
    return f"""CASE WHEN regexp_full_match({date_col} || ' ' || {time_col}, '[0-9]{{8}} ([01][0-9]|2[0-3])[0-5][0-9]')
        THEN try_strptime({date_col} || {time_col}, '%Y%m%d%H%M') END"""


def condition_label(code: str) -> str:
    """Return SQL that maps a precipitation code to its label."""
    return f"""CASE {code} WHEN 0 THEN 'clear' WHEN 1 THEN 'rain' WHEN 2 THEN 'sleet' WHEN 3 THEN 'snow'
        WHEN 4 THEN 'shower' ELSE 'unknown' END"""


def staged(history: str) -> str:
    """Return SQL for the staged, deduplicated readings of the `history` relation."""
    return f"""
    SELECT DISTINCT station_id || '-' || execution_date::VARCHAR AS bike_status_id, station_id, station_name,
        rack_cnt AS rack_count, bike_cnt AS bike_count, shared AS shared_count, latitude, longitude,
        execution_date AS created_at
    FROM {history}
    """


def with_grid_cell(positions: str) -> str:
    """Return SQL that adds the grid cell (`nx`, `ny`) to each row of the `positions` relation."""
    return f"""
    SELECT * EXCLUDE (n, k, r, a),
        trunc(r * sin(a) + 43.5)::INTEGER AS nx,
        trunc(k / pow(tan(radians(64)), n) - r * cos(a) + 136.5)::INTEGER AS ny
    FROM (
        SELECT *,
            ln(cos(radians(30)) / cos(radians(60))) / ln(tan(radians(75)) / tan(radians(60))) AS n,
            6371.00877 / 5 * cos(radians(30)) * pow(tan(radians(60)), n) / n AS k,
            CASE WHEN latitude BETWEEN -89 AND 89 AND longitude BETWEEN -180 AND 180
                THEN k / pow(tan(radians(45 + latitude / 2)), n) END AS r,
            n * radians(longitude - 126 + if(longitude - 126 < -180, 360, 0)) AS a
        FROM {positions}
    )
    """


STAGED_READINGS_SQL = staged("bike_realtime")

STATION_DIMENSION_SQL = """
SELECT station_id, station_name, latitude, longitude
FROM bike_realtime
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY execution_date DESC NULLS FIRST, station_name, latitude, longitude
) = 1
"""

STATUS_FACT_SQL = f"""
SELECT created_at, station_id, rack_count, bike_count,
    CASE WHEN rack_count = 0 THEN 0 ELSE bike_count / rack_count * 100 END AS load_rate
FROM ({STAGED_READINGS_SQL})
WHERE station_id IS NOT NULL
"""

STATION_CELLS_SQL = f"""
SELECT station_id, nx, ny
FROM ({with_grid_cell(f"({STATION_DIMENSION_SQL})")})
WHERE station_id IS NOT NULL AND nx IS NOT NULL
"""

STATION_BATCHES_SQL = """
SELECT DISTINCT station_id, execution_date
FROM bike_realtime
WHERE station_id IS NOT NULL AND execution_date IS NOT NULL
"""

LEVELS_SQL = """
SELECT station_id, execution_date, max(bike_cnt) AS bike_count
FROM bike_realtime
WHERE station_id IS NOT NULL AND execution_date IS NOT NULL AND bike_cnt IS NOT NULL
GROUP BY ALL
"""

LEVEL_CHANGES_SQL = f"""
SELECT *, (execution_date + {LOCAL_OFFSET})::DATE AS local_date,
    coalesce(bike_count::BIGINT - lag(bike_count) OVER station, 0) AS change,
    execution_date - lag(execution_date) OVER station AS elapsed
FROM ({LEVELS_SQL})
WINDOW station AS (PARTITION BY station_id ORDER BY execution_date)
"""

LATEST_FORECASTS_SQL = f"""
SELECT nx, ny, fcst_date, fcst_time, category, base_date, base_time,
    {forecast_time("fcst_date", "fcst_time")} AS fcst_timestamp, fcst_value
FROM weather_realtime
QUALIFY row_number() OVER (
    PARTITION BY nx, ny, fcst_date, fcst_time, category
    ORDER BY base_date DESC NULLS FIRST, base_time DESC NULLS FIRST, fcst_value
) = 1
"""

CELL_WEATHER_SQL = f"""
SELECT nx, ny, fcst_timestamp,
    any_value(number) FILTER (category = 'TMP') AS temp,
    any_value(number) FILTER (category = 'PTY') AS rain_type,
    any_value(number) FILTER (category = 'POP') AS rain_prob,
    any_value(number) FILTER (category = 'REH') AS humidity
FROM (SELECT *, {try_cast_decimal("fcst_value")} AS number FROM ({LATEST_FORECASTS_SQL}))
WHERE nx IS NOT NULL AND ny IS NOT NULL AND fcst_timestamp IS NOT NULL
GROUP BY nx, ny, fcst_timestamp
"""

HOME_WEATHER_SQL = (
    f"SELECT * EXCLUDE (nx, ny) FROM ({CELL_WEATHER_SQL}) WHERE {IN_HOME_CELL}"
)
