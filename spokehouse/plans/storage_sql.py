"""DuckDB SQL for the output tables of the storage jobs."""

from spokehouse.plans.inputs_sql import (
    AS_OF,
    try_cast_decimal,
    try_cast_integer,
    staged,
)
from spokehouse.plans.marts_sql import hourly_mart

CAST_EXPRS = {
    "rack_cnt": try_cast_integer("rack_cnt"),
    "bike_cnt": try_cast_integer("bike_cnt"),
    "shared": try_cast_integer("shared"),
    "latitude": try_cast_decimal("latitude"),
    "longitude": try_cast_decimal("longitude"),
}


def cast_numeric_columns(relation: str) -> str:
    """Build a query that casts the numeric string columns, dropping rows where a non-empty value fails to cast."""
    casts = ", ".join(f"{expr} AS {name}" for name, expr in CAST_EXPRS.items())
    validity_checks = (
        f"(coalesce({name}, '') = '' OR {expr} IS NOT NULL)"
        for name, expr in CAST_EXPRS.items()
    )
    return f"SELECT * REPLACE ({casts}) FROM (FROM {relation} WHERE {' AND '.join(validity_checks)})"


MONTHLY_INVENTORY_SQL = """
SELECT if(year(execution_date) BETWEEN 2024 AND 2026, strftime(execution_date, '%Y-%m'), 'rejected')
        AS batch_month,
    count(*) AS row_count, count(DISTINCT execution_date) AS batches,
    min(execution_date) AS first_batch, max(execution_date) AS last_batch
FROM bike_realtime
GROUP BY batch_month
"""

HISTORY_RANGE_SQL = """
SELECT * FROM bike_realtime
WHERE execution_date >= TIMESTAMP '2024-03-01 00:00:00' AND execution_date < TIMESTAMP '2024-03-02 12:00:00'
"""

MIGRATED_HISTORY_SQL = f"""
SELECT *, {AS_OF} AS created_at, strftime(execution_date, '%Y-%m') AS batch_month
FROM ({cast_numeric_columns("bike_realtime_text")})
WHERE year(execution_date) BETWEEN 2024 AND 2026
"""

MIXED_READINGS_SQL = staged(
    f"(FROM bike_realtime UNION ALL BY NAME {cast_numeric_columns('bike_realtime_text')})"
)

LATEST_LOADS_SQL = """
FROM bike_incoming QUALIFY created_at = max(created_at) OVER (PARTITION BY execution_date)
"""

REPLACED_HISTORY_SQL = f"""
SELECT * FROM bike_realtime ANTI JOIN bike_incoming USING (execution_date)
UNION ALL ({LATEST_LOADS_SQL})
"""

UPDATED_HOURLY_MART_SQL = hourly_mart(f"({REPLACED_HISTORY_SQL})")

RELOAD_CHANGES_SQL = f"""
WITH fresh AS (SELECT * EXCLUDE (created_at) FROM ({LATEST_LOADS_SQL})),
    kept AS (SELECT * EXCLUDE (created_at) FROM bike_realtime),
    events AS (
        SELECT execution_date, 'added' AS event FROM (FROM fresh EXCEPT FROM kept)
        UNION ALL SELECT execution_date, 'removed' FROM (FROM kept EXCEPT FROM fresh)
        UNION ALL SELECT execution_date, 'unchanged' FROM (FROM kept INTERSECT FROM fresh)
        UNION ALL SELECT execution_date, 'lost' FROM (
            SELECT execution_date, station_id FROM kept WHERE station_id IS NOT NULL
            EXCEPT SELECT execution_date, station_id FROM fresh
        )
        UNION ALL SELECT execution_date, 'load' FROM bike_incoming GROUP BY execution_date, created_at
    )
SELECT execution_date, count(*) FILTER (event = 'load') AS loads, count(*) FILTER (event = 'added') AS added,
    count(*) FILTER (event = 'removed') AS removed, count(*) FILTER (event = 'unchanged') AS unchanged,
    count(*) FILTER (event = 'lost') AS lost_stations
FROM events
GROUP BY execution_date
HAVING loads > 0
"""

UPSERTED_STATIONS_SQL = """
WITH entries AS (
    SELECT station_id, station_name, latitude, longitude, execution_date AS last_seen, is_new
    FROM (
        SELECT * REPLACE (NULL AS created_at), false AS is_new FROM bike_realtime
        UNION ALL SELECT *, true FROM bike_incoming
    )
    WHERE station_id IS NOT NULL AND execution_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, is_new
        ORDER BY execution_date DESC, created_at DESC, station_name, latitude, longitude
    ) = 1
)
SELECT final.* EXCLUDE (is_new),
    CASE WHEN earlier.station_id IS NULL THEN 'inserted'
        WHEN (earlier.station_name, earlier.latitude, earlier.longitude)
            IS DISTINCT FROM (final.station_name, final.latitude, final.longitude) THEN 'changed'
        ELSE 'kept' END AS action
FROM (SELECT DISTINCT ON (station_id) * FROM entries ORDER BY last_seen DESC, is_new DESC) final
LEFT JOIN (FROM entries WHERE NOT is_new) earlier ON earlier.station_id = final.station_id
"""

IMPORTED_ROWS_SQL = f"""
SELECT * EXCLUDE (created_at, batch_month), created_at
FROM (
    SELECT 'bike_realtime' AS table_name, * FROM bike_realtime
    UNION ALL BY NAME
    SELECT 'bike_realtime' AS table_name, * FROM ({MIGRATED_HISTORY_SQL}) ANTI JOIN bike_realtime USING (execution_date)
    UNION ALL BY NAME SELECT 'weather_realtime' AS table_name, * FROM weather_realtime
)
"""
