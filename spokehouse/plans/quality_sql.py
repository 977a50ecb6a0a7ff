"""DuckDB SQL for the data quality and coverage plans."""

from spokehouse.plans.inputs_sql import (
    AS_OF,
    IN_HOME_CELL,
    LATEST_FORECASTS_SQL,
    LEVEL_CHANGES_SQL,
    STATION_BATCHES_SQL,
    STAGED_READINGS_SQL,
    STATION_DIMENSION_SQL,
    STATUS_FACT_SQL,
    try_cast_decimal,
    forecast_time,
)
from spokehouse.plans.marts_sql import HOURLY_USAGE_WEATHER_SQL
from spokehouse.plans.storage_sql import CAST_EXPRS

_ROW_CHECKS = {
    ("not_null", "bike_status_id"): "bike_status_id IS NULL",
    ("not_null", "station_id"): "station_id IS NULL",
    ("non_negative", "rack_count"): "rack_count < 0",
    ("not_future", "created_at"): f"created_at > {AS_OF} + INTERVAL 10 MINUTE",
}


def _build_row_checks_sql(select_list: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{check}' AS check_name, '{column}' AS column_name, {select_list}
        FROM ({STAGED_READINGS_SQL}) WHERE {failure_predicate}"""
        for (check, column), failure_predicate in _ROW_CHECKS.items()
    )


QUALITY_VIOLATIONS_SQL = _build_row_checks_sql("*")

DUPLICATE_STATUS_KEYS_SQL = f"""
SELECT bike_status_id, count(*) AS readings
FROM ({STAGED_READINGS_SQL})
WHERE bike_status_id IS NOT NULL
GROUP BY bike_status_id
HAVING readings > 1
"""

QUALITY_REPORT_SQL = f"""
SELECT *, failures = 0 AS passed
FROM (
    {_build_row_checks_sql("count(*) AS failures")}
    UNION ALL SELECT 'unique', 'bike_status_id', count(*) FROM ({DUPLICATE_STATUS_KEYS_SQL})
)
"""

TEXT_CAST_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) FILTER ({name} IS NULL) AS null_values,
        count(*) FILTER ({name} = '') AS empty_values, count({cast_expr}) AS valid_values,
        count(*) - null_values - empty_values - valid_values AS invalid_values,
        (
            SELECT {name} FROM bike_realtime_text WHERE {name} <> '' AND {cast_expr} IS NULL
            GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1
        ) AS top_invalid
    FROM bike_realtime_text
    """ for name, cast_expr in CAST_EXPRS.items())

FORECAST_QUALITY_REPORT_SQL = f"""
WITH checked AS (
    SELECT *, {try_cast_decimal("fcst_value")} AS number,
        nx || ' ' || ny || base_date || base_time || fcst_date || fcst_time || category IS NULL AS lacks_key
    FROM weather_realtime
), counted AS (
    SELECT 'null_key' AS check_name, count(*) AS failures FROM checked WHERE lacks_key
    UNION ALL SELECT 'bad_target', count(*) FROM checked
    WHERE fcst_date || fcst_time IS NOT NULL AND {forecast_time("fcst_date", "fcst_time")} IS NULL
    UNION ALL SELECT 'not_numeric', count(*) FROM checked
    WHERE category IN ('TMP', 'PTY', 'POP', 'REH') AND number IS NULL
    UNION ALL SELECT 'bad_percent', count(*) FROM checked
    WHERE category IN ('POP', 'REH') AND (number < 0 OR number > 100)
    UNION ALL SELECT 'conflicting_values', count(*) FROM (
        SELECT 1 FROM checked WHERE NOT lacks_key
        GROUP BY nx, ny, base_date, base_time, fcst_date, fcst_time, category
        HAVING count(DISTINCT fcst_value) > 1
    )
)
SELECT *, failures = 0 AS passed FROM counted
"""

MISSING_BATCHES_SQL = """
SELECT execution_date + INTERVAL 10 MINUTE AS first_missing,
    lead(execution_date) OVER (ORDER BY execution_date) - INTERVAL 10 MINUTE AS last_missing,
    date_diff('minute', first_missing, last_missing) // 10 + 1 AS missing
FROM (SELECT DISTINCT execution_date FROM bike_realtime WHERE epoch_us(execution_date) % 600000000 = 0)
QUALIFY missing > 0
"""

INCOMPLETE_BATCHES_SQL = f"""
WITH sightings AS ({STATION_BATCHES_SQL})
SELECT execution_date, count(*) AS expected, reported, reported / expected AS coverage
FROM (SELECT execution_date, count(*) AS reported FROM sightings GROUP BY execution_date)
JOIN (SELECT min(execution_date) AS opened, max(execution_date) AS closed FROM sightings GROUP BY station_id)
    ON execution_date BETWEEN opened AND closed
GROUP BY execution_date, reported
HAVING reported < expected
"""

STATION_OUTAGES_SQL = f"""
WITH sightings AS ({STATION_BATCHES_SQL}), steps AS (
    SELECT station_id, execution_date AS last_seen,
        lead(execution_date) OVER (PARTITION BY station_id ORDER BY execution_date) AS back_at
    FROM sightings
)
SELECT station_id, last_seen, back_at, count(*) AS missed_batches
FROM steps
JOIN (SELECT DISTINCT execution_date FROM sightings)
    ON execution_date > last_seen AND execution_date < coalesce(back_at, 'infinity'::TIMESTAMP)
GROUP BY ALL
"""

STATION_FRESHNESS_SQL = f"""
SELECT station_id, last_update, floor(epoch({AS_OF} - last_update))::BIGINT AS age_seconds,
    coalesce(age_seconds < 1200, false) AS is_fresh,
    CASE WHEN last_update IS NOT NULL THEN (
        SELECT count(*) FROM (SELECT DISTINCT execution_date FROM bike_realtime)
        WHERE execution_date > last_update AND execution_date <= {AS_OF}
    ) END AS missed_batches
FROM (
    SELECT station_id, max(execution_date) FILTER (execution_date <= {AS_OF}) AS last_update
    FROM bike_realtime
    WHERE station_id IS NOT NULL
    GROUP BY station_id
)
"""

LOAD_DELAY_BY_DAY_SQL = """
SELECT execution_date::DATE AS batch_date, count(*) AS batches, count(*) FILTER (loads > 1) AS reloaded,
    count(*) FILTER (delay >= 1200) AS late, median(delay) AS median_delay_s, max(delay) AS max_delay_s
FROM (
    SELECT execution_date, count(DISTINCT created_at) AS loads,
        (epoch_us(min(created_at)) - epoch_us(execution_date)) / 1000000 AS delay
    FROM bike_realtime
    WHERE execution_date IS NOT NULL AND created_at IS NOT NULL
    GROUP BY execution_date
)
GROUP BY batch_date
"""

STUCK_STATIONS_SQL = f"""
SELECT station_id, min(execution_date) AS first_seen, max(execution_date) AS last_seen, bike_count,
    count(*) AS levels
FROM (
    SELECT *, sum(abs(change)) OVER (PARTITION BY station_id ORDER BY execution_date) AS moved
    FROM ({LEVEL_CHANGES_SQL})
)
GROUP BY station_id, moved, bike_count
HAVING last_seen >= first_seen + INTERVAL 24 HOUR
"""

_FAILURE_COUNT_EXPRS = {
    "unique": "count(DISTINCT value) FILTER (copies > 1)",
    "not_null": "count(*) - count(value)",
    "non_negative": "count(*) FILTER (value < 0)",
    "not_future": f"count(*) FILTER (value > {AS_OF} + INTERVAL 10 MINUTE)",
}


def _build_column_checks_sql(
    table: str, source_sql: str, **columns_by_check: list[str]
) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name,
            count(*) AS checked_rows, {_FAILURE_COUNT_EXPRS[check]} AS failures, failures = 0 AS passed
        FROM (SELECT {column} AS value, count(*) OVER (PARTITION BY {column}) AS copies FROM ({source_sql}))"""
        for check, columns in columns_by_check.items()
        for column in columns
    )


DECLARED_CHECKS_SQL = " UNION ALL ".join(
    [
        _build_column_checks_sql(
            "stg_bike_realtime",
            STAGED_READINGS_SQL,
            unique=["bike_status_id"],
            not_null=["bike_status_id", "station_id"],
            non_negative=["rack_count", "bike_count"],
            not_future=["created_at"],
        ),
        _build_column_checks_sql(
            "stg_weather",
            f"FROM ({LATEST_FORECASTS_SQL}) WHERE {IN_HOME_CELL}",
            not_null=["fcst_timestamp"],
        ),
        _build_column_checks_sql(
            "dim_station",
            STATION_DIMENSION_SQL,
            unique=["station_id", "station_name"],
            not_null=["station_id"],
        ),
        _build_column_checks_sql(
            "fct_bike_status", STATUS_FACT_SQL, non_negative=["load_rate"]
        ),
        _build_column_checks_sql(
            "fct_bike_weather_hourly",
            HOURLY_USAGE_WEATHER_SQL,
            unique=["datum_hour"],
            not_future=["datum_hour"],
            not_null=["temp"],
        ),
    ]
)
