"""DuckDB SQL for fetching, inspecting and loading the feeds."""

from spokehouse.functions.payloads import FORECAST_FIELDS, STATION_FIELDS
from spokehouse.plans.inputs_sql import AS_OF, STATION_CELLS_SQL, try_cast_integer
from spokehouse.plans.marts_sql import hourly_mart
from spokehouse.plans.storage_sql import cast_numeric_columns

_JSON_DOCUMENT = "CASE WHEN json_valid(body) THEN body END"
_BATCH_TIME = (
    "coalesce(make_timestamp(epoch_us(try_cast(logical_time AS TIMESTAMPTZ))), run_at)"
)
_KNOWN_STATION_FIELDS = tuple(STATION_FIELDS.values())
_IS_FINAL = "coalesce(http_status NOT IN (429, 500, 502, 503, 504), false)"
_OUTCOME = """CASE WHEN attempts IS NULL THEN 'unanswered' WHEN http_status = 200 AND json_valid(body) THEN 'ok'
    ELSE 'failed' END"""


def due_issue(timestamp_expr: str) -> str:
    """Return SQL for the latest forecast issue time at or before `timestamp_expr`."""
    return f"time_bucket(INTERVAL 3 HOUR, {timestamp_expr}, TIMESTAMP '2000-01-01 02:00:00')"


def _json_columns(fields: dict[str, str]) -> str:
    return ", ".join(
        f"element ->> '{field}' AS {column}" for column, field in fields.items()
    )


def _json_array_at(path: str) -> str:
    return f"CASE WHEN json_type(document, '{path}') = 'ARRAY' THEN json_extract(document, '{path}[*]') END"


STATION_RESPONSES_SQL = f"""
SELECT *, document ->> '$.RESULT.CODE' AS code, document ->> '$.RESULT.MESSAGE' AS message,
    coalesce(json_type(document, '$.rentBikeStatus') = 'OBJECT', false) AS has_envelope,
    coalesce({try_cast_integer("(document ->> '$.rentBikeStatus.list_total_count')", "BIGINT")}, 0) AS total,
    {_json_array_at("$.rentBikeStatus.row")} AS elements
FROM (SELECT DISTINCT *, {_JSON_DOCUMENT} AS document FROM station_pages)
"""

STATION_ELEMENTS_SQL = f"""
SELECT response_id, feed_id, run_at, generate_subscripts(elements, 1)::INTEGER AS item_no,
    unnest(elements) AS element
FROM ({STATION_RESPONSES_SQL})
"""

STATION_RESPONSE_STATUS_SQL = f"""
SELECT response_id,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error' WHEN document IS NULL THEN 'invalid_json'
        WHEN code <> 'INFO-000' THEN 'api_error' WHEN NOT has_envelope THEN 'no_envelope'
        WHEN elements IS NULL THEN 'no_rows' ELSE 'ok' END AS status,
    code, message, total, coalesce(len(elements), 0) AS row_count
FROM ({STATION_RESPONSES_SQL})
"""

STATION_FIELD_VALUES_SQL = f"""
SELECT *, element ->> ('$."' || field_name || '"') AS value
FROM (SELECT *, unnest(json_keys(element)) AS field_name FROM ({STATION_ELEMENTS_SQL}))
"""

STATION_ARCHIVE_SQL = f"""
SELECT response_id, item_no, {_json_columns(STATION_FIELDS)}, coalesce(listed, '') AS extra_fields
FROM ({STATION_ELEMENTS_SQL})
LEFT JOIN (
    SELECT response_id, item_no, string_agg(field_name || '=' || value, ';' ORDER BY field_name) AS listed
    FROM ({STATION_FIELD_VALUES_SQL})
    WHERE field_name NOT IN {_KNOWN_STATION_FIELDS}
    GROUP BY response_id, item_no
) USING (response_id, item_no)
"""

FEED_FIELD_DRIFT_SQL = f"""
SELECT feed_id, field_name, count(*) AS present, count(*) FILTER (coalesce(value, '') = '') AS blank,
    total - count(*) AS absent, min(run_at) AS first_seen, max(run_at) AS last_seen,
    field_name IN {_KNOWN_STATION_FIELDS} AS is_known
FROM ({STATION_FIELD_VALUES_SQL})
JOIN (SELECT feed_id, count(*) AS total FROM ({STATION_ELEMENTS_SQL}) GROUP BY feed_id) USING (feed_id)
GROUP BY feed_id, field_name, total
"""


def _loaded_stations_sql(condition: str) -> str:
    return f"""
    WITH counted AS (
        SELECT *, {_BATCH_TIME} AS batch
        FROM ({STATION_RESPONSES_SQL})
        WHERE {condition}
        QUALIFY response_id = max(response_id) OVER (PARTITION BY feed_id, logical_time, run_at, start_index)
    ), sound_runs AS (
        SELECT feed_id, batch, run_at, max(response_id) AS last_response, flatten(list(elements)) AS listed
        FROM counted
        GROUP BY feed_id, logical_time, run_at, batch
        HAVING bool_and(http_status IS NOT DISTINCT FROM 200 AND document IS NOT NULL)
            AND bool_or(start_index = 1 AND has_envelope) AND len(listed) > 0
    ), winners AS (
        SELECT DISTINCT ON (feed_id, batch) * FROM sound_runs ORDER BY run_at DESC, last_response DESC
    ), texts AS (
        SELECT feed_id, {_json_columns(STATION_FIELDS)}, batch AS execution_date, run_at AS created_at
        FROM (SELECT feed_id, batch, run_at, unnest(listed) AS element FROM winners)
    )
    SELECT feed_id, rack_cnt, station_name, bike_cnt, shared, latitude, longitude, station_id,
        execution_date, created_at
    FROM ({cast_numeric_columns("texts")})
    """


LOADED_STATIONS_SQL = _loaded_stations_sql("true")

APPENDED_BATCHES_SQL = f"""
SELECT execution_date, count(*) AS row_count, count(feed_id) AS appended_rows,
    sum(bike_cnt)::BIGINT AS total_bikes
FROM (FROM bike_realtime UNION ALL BY NAME FROM ({_loaded_stations_sql("logical_time IS NULL")}))
GROUP BY execution_date
"""

CYCLE_HOURLY_MART_SQL = hourly_mart(f"""(
    WITH loaded AS ({LOADED_STATIONS_SQL})
    FROM bike_realtime ANTI JOIN loaded USING (execution_date) UNION ALL BY NAME FROM loaded
)""")

_HAS_MISSING_FIELD = " OR ".join(
    f"list_count(json_extract_string(document, '$.response.body.items.item[*].{field}')) = 0"
    for field in FORECAST_FIELDS.values()
)

FORECAST_POLLS_SQL = f"""
SELECT *, {_json_array_at("$.response.body.items.item")} AS items,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error' WHEN document IS NULL THEN 'invalid_json'
        WHEN items IS NULL THEN 'no_items' WHEN len(items) = 0 THEN 'empty'
        WHEN {_HAS_MISSING_FIELD} THEN 'missing_field' ELSE 'ok' END AS status,
    strftime({due_issue("polled_at")}, '%Y%m%d') AS due_date,
    strftime({due_issue("polled_at")}, '%H%M') AS due_time
FROM (SELECT *, {_JSON_DOCUMENT} AS document FROM forecast_pages)
"""

FORECAST_RESPONSE_STATUS_SQL = f"""
SELECT poll_id, status, if(status <> 'http_error', len(items), NULL) AS item_count, due_date, due_time,
    CASE WHEN status = 'ok' THEN
        coalesce({try_cast_integer("(document ->> '$.response.body.totalCount')", "BIGINT")} > len(items), false)
    END AS is_truncated,
    CASE WHEN status = 'ok' THEN
        coalesce((items[1] ->> 'baseDate') = due_date AND (items[1] ->> 'baseTime') = due_time, false)
    END AS is_due_issue
FROM ({FORECAST_POLLS_SQL})
"""

FORECAST_ITEMS_SQL = f"""
SELECT * REPLACE ({try_cast_integer("nx")} AS nx, {try_cast_integer("ny")} AS ny)
FROM (
    SELECT poll_id, {_json_columns(FORECAST_FIELDS)}, polled_at AS created_at
    FROM (SELECT poll_id, polled_at, unnest(items) AS element FROM ({FORECAST_POLLS_SQL}) WHERE status = 'ok')
)
"""


def _latest_polls_sql(condition: str) -> str:
    return f"""
    SELECT DISTINCT ON (issue) poll_id, issue
    FROM (
        SELECT poll_id, polled_at, (
            items[1] ->> 'baseDate', items[1] ->> 'baseTime',
            {try_cast_integer("(items[1] ->> 'nx')")}, {try_cast_integer("(items[1] ->> 'ny')")}
        ) AS issue
        FROM ({FORECAST_POLLS_SQL})
        WHERE status = 'ok' AND {condition}
    )
    ORDER BY polled_at DESC, poll_id DESC
    """


def _loaded_forecasts_sql(condition: str) -> str:
    return f"""
    SELECT * EXCLUDE (poll_id) FROM ({FORECAST_ITEMS_SQL}) SEMI JOIN ({_latest_polls_sql(condition)}) USING (poll_id)
    """


def _replaced_forecasts_sql(condition: str) -> str:
    return f"""
    SELECT * FROM weather_realtime
    ANTI JOIN ({_latest_polls_sql(condition)}) ON issue IS NOT DISTINCT FROM (base_date, base_time, nx, ny)
    UNION ALL ({_loaded_forecasts_sql(condition)})
    """


def _in_period(column: str) -> str:
    return f"{column} >= TIMESTAMP '2024-03-02 23:30:00' AND {column} < TIMESTAMP '2024-03-03 02:30:00'"


LOADED_FORECASTS_SQL = _loaded_forecasts_sql("true")
REPLACED_FORECASTS_SQL = _replaced_forecasts_sql("true")

BATCHES_AFTER_RANGE_LOAD_SQL = f"""
WITH loaded AS (FROM ({LOADED_STATIONS_SQL}) WHERE {_in_period("execution_date")})
SELECT table_name, execution_date, base_date, base_time, nx, ny, count(*) AS row_count,
    max(created_at) AS last_loaded, sum(bike_cnt)::BIGINT AS total_bikes
FROM (
    SELECT 'bike_realtime' AS table_name, * FROM bike_realtime ANTI JOIN loaded USING (execution_date)
    UNION ALL BY NAME SELECT 'bike_realtime' AS table_name, * FROM loaded
    UNION ALL BY NAME SELECT 'weather_realtime' AS table_name, * FROM ({_replaced_forecasts_sql(_in_period("polled_at"))})
)
GROUP BY ALL
"""

RUN_OUTCOMES_SQL = f"""
WITH counted AS (
    SELECT *, {_BATCH_TIME} AS execution_date
    FROM ({STATION_RESPONSES_SQL})
    QUALIFY response_id = max(response_id) OVER (PARTITION BY feed_id, logical_time, run_at, start_index)
), texts AS (
    SELECT response_id, {_json_columns(STATION_FIELDS)} FROM ({STATION_ELEMENTS_SQL})
), runs AS (
    SELECT feed_id, logical_time, run_at, execution_date, max(response_id) AS last_response, count(*) AS pages,
        coalesce(sum(len(elements)), 0)::BIGINT AS listed, coalesce(sum(sound), 0)::BIGINT AS converted,
        CASE WHEN bool_or(http_status IS DISTINCT FROM 200) THEN 'http_error'
            WHEN bool_or(document IS NULL) THEN 'invalid_json' WHEN NOT bool_or(start_index = 1) THEN 'no_first_page'
            WHEN NOT bool_or(start_index = 1 AND has_envelope) THEN 'no_envelope' WHEN listed = 0 THEN 'no_rows'
        END AS fault
    FROM counted
    LEFT JOIN (SELECT response_id, count(*) AS sound FROM ({cast_numeric_columns("texts")}) GROUP BY ALL) USING (response_id)
    GROUP BY feed_id, logical_time, run_at, execution_date
), judged AS (
    SELECT *, coalesce(fault, if(row_number() OVER batch = 1, 'newest', 'superseded')) AS reason,
        first(if(fault IS NULL, run_at, NULL)) OVER batch AS winner_run_at
    FROM runs
    WINDOW batch AS (PARTITION BY feed_id, execution_date ORDER BY fault NULLS FIRST, run_at DESC, last_response DESC)
)
SELECT feed_id, logical_time, run_at, execution_date,
    CASE WHEN reason = 'newest' THEN 'won' WHEN reason IN ('no_rows', 'superseded') THEN 'lost' ELSE 'dropped' END
        AS outcome,
    reason, pages, listed AS elements, if(outcome = 'won', converted, 0) AS loaded_rows,
    if(outcome = 'won', listed - converted, 0) AS quarantined_rows, winner_run_at
FROM judged
"""

FEED_ALERTS_SQL = f"""
WITH tasks AS (
    SELECT 'stations' AS feed, feed_id, NULL::INTEGER AS nx, NULL::INTEGER AS ny, execution_date AS task_time,
        list(run_at ORDER BY run_at, logical_time)[:2] AS times,
        list(if(reason IN ('http_error', 'invalid_json'), reason, NULL) ORDER BY run_at, logical_time)[:2] AS faults
    FROM ({RUN_OUTCOMES_SQL})
    WHERE logical_time IS NOT NULL
    GROUP BY feed_id, task_time
    UNION ALL
    SELECT 'forecasts', NULL, nx, ny, time_bucket(INTERVAL 1 HOUR, polled_at) AS task_time,
        list(polled_at ORDER BY polled_at, poll_id)[:2],
        list(if(status IN ('ok', 'empty'), NULL, status) ORDER BY polled_at, poll_id)[:2]
    FROM ({FORECAST_POLLS_SQL})
    GROUP BY nx, ny, task_time
)
SELECT * EXCLUDE (times, faults), times[-1] AS failed_at, faults[-1] AS reason
FROM tasks
WHERE list_count(faults) = len(faults)
"""

_HOURLY_DELIVERIES = f"""
SELECT DISTINCT ON (nx, ny, due_at) poll_id
FROM (
    SELECT *, time_bucket(INTERVAL 1 HOUR, polled_at) AS due_at,
        row_number() OVER (PARTITION BY nx, ny, due_at ORDER BY polled_at, poll_id) AS attempts
    FROM forecast_pages SEMI JOIN ({STATION_CELLS_SQL}) USING (nx, ny)
)
WHERE attempts <= 4
ORDER BY {_IS_FINAL} DESC, if({_IS_FINAL}, attempts, -attempts)
"""

CYCLE_FORECASTS_SQL = _replaced_forecasts_sql(
    f"""poll_id IN ({_HOURLY_DELIVERIES})
    AND poll_id IN (SELECT poll_id FROM ({FORECAST_RESPONSE_STATUS_SQL}) WHERE NOT is_truncated)"""
)

STATION_FETCH_LOG_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY feed_id, logical_time, run_at, start_index ORDER BY response_id
    )::INTEGER AS attempts
    FROM ({STATION_RESPONSES_SQL})
), answers AS (
    SELECT DISTINCT ON (feed_id, logical_time, run_at, start_index) * EXCLUDE (end_index)
    FROM numbered
    WHERE attempts <= 4
    ORDER BY {_IS_FINAL} DESC, if({_IS_FINAL}, attempts, -attempts)
), runs AS (
    SELECT opener.feed_id, opener.logical_time, opener.run_at,
        if(opener.end_index < 1, 1000, opener.end_index)::BIGINT AS size,
        if(answers.http_status = 200, answers.total, 0) AS claimed,
        if(claimed < 2147483648, greatest(claimed, size), size) AS last_index
    FROM numbered opener
    JOIN answers ON (opener.feed_id, opener.logical_time, opener.run_at, 1)
        IS NOT DISTINCT FROM (answers.feed_id, answers.logical_time, answers.run_at, answers.start_index)
    WHERE opener.start_index = 1 AND opener.attempts = 1
), planned AS (
    SELECT *, unnest(generate_series(1, last_index, size))::INTEGER AS start_index FROM runs
)
SELECT planned.feed_id, planned.logical_time, planned.run_at, planned.start_index,
    least(planned.start_index + size - 1, last_index)::INTEGER AS end_index,
    coalesce(answers.attempts, 0) AS attempts, if(claimed > last_index, 'failed', {_OUTCOME}) AS outcome,
    response_id, strlen(body) AS body_bytes
FROM planned
LEFT JOIN answers ON (planned.feed_id, planned.logical_time, planned.run_at, planned.start_index)
    IS NOT DISTINCT FROM (answers.feed_id, answers.logical_time, answers.run_at, answers.start_index)
"""

HISTORY_AFTER_ONE_FETCH_SQL = f"""
WITH last_runs AS (
    SELECT DISTINCT ON (feed_id) (feed_id, logical_time, run_at) AS run
    FROM station_pages
    WHERE start_index = 1 AND run_at <= {AS_OF}
    ORDER BY run_at DESC, response_id DESC
), used AS (
    SELECT response_id
    FROM ({STATION_FETCH_LOG_SQL}) SEMI JOIN last_runs ON run IS NOT DISTINCT FROM (feed_id, logical_time, run_at)
    QUALIFY bool_and(outcome = 'ok') OVER (PARTITION BY feed_id)
), texts AS (
    SELECT {_json_columns(STATION_FIELDS)}, {AS_OF} AS execution_date, {AS_OF} AS created_at
    FROM ({STATION_ELEMENTS_SQL}) SEMI JOIN used USING (response_id)
)
FROM bike_realtime UNION ALL BY NAME ({cast_numeric_columns("texts")})
"""

FORECAST_FETCH_LOG_SQL = f"""
WITH numbered AS (
    SELECT *, due_date AS base_date, due_time AS base_time,
        row_number() OVER (PARTITION BY nx, ny, due_date, due_time ORDER BY polled_at, poll_id) AS attempts
    FROM ({FORECAST_POLLS_SQL})
), answers AS (
    SELECT DISTINCT ON (nx, ny, base_date, base_time) *
    FROM numbered
    WHERE attempts <= 4
    ORDER BY {_IS_FINAL} DESC, if({_IS_FINAL}, attempts, -attempts)
)
SELECT nx, ny, base_date, base_time, coalesce(answers.attempts, 0)::INTEGER AS attempts,
    {_OUTCOME} AS outcome, poll_id, strlen(body) AS body_bytes
FROM (
    FROM (SELECT DISTINCT nx, ny FROM ({STATION_CELLS_SQL})),
        (SELECT DISTINCT base_date, base_time FROM numbered)
)
LEFT JOIN answers USING (nx, ny, base_date, base_time)
"""
