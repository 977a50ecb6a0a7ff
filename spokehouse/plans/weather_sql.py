"""DuckDB SQL for the forecast and weather effect plans."""

from spokehouse.plans.demand_sql import STATION_HOURLY_FLOW_SQL
from spokehouse.plans.inputs_sql import (
    CELL_WEATHER_SQL,
    HOME_WEATHER_SQL,
    LEVELS_SQL,
    LOCAL_OFFSET,
    STATION_CELLS_SQL,
    condition_label,
    try_cast_decimal,
    forecast_time,
)
from spokehouse.plans.marts_sql import (
    CELL_HOURLY_USAGE_WEATHER_SQL,
    HOURLY_USAGE_WEATHER_LOCAL_SQL,
    HOURLY_USAGE_WEATHER_SQL,
)

USAGE_BY_CONDITION_SQL = f"""
SELECT {condition_label("rain_type")} AS condition_label, (floor(temp / 5) * 5)::BIGINT AS temp_band,
    count(*) AS hours, avg(estimated_rentals) AS avg_rentals, avg(avg_utilization_rate) AS avg_utilization_rate
FROM ({HOURLY_USAGE_WEATHER_LOCAL_SQL})
WHERE temp IS NOT NULL AND rain_type IS NOT NULL
GROUP BY ALL
"""

WEATHER_USAGE_CORRELATION_SQL = f"""
WITH combinations AS (
    FROM (SELECT unnest(range(-12, 13))::INTEGER AS shift_hours),
        (SELECT unnest(['estimated_rentals', 'avg_utilization_rate']) AS usage_measure),
        (SELECT unnest(['temp', 'rain_prob', 'humidity']) AS weather_measure)
), paired AS (
    SELECT combinations.*,
        if(usage_measure = 'estimated_rentals', estimated_rentals, avg_utilization_rate) AS x,
        CASE weather_measure WHEN 'temp' THEN weather.temp WHEN 'rain_prob' THEN weather.rain_prob
            ELSE weather.humidity END AS y
    FROM combinations, ({HOURLY_USAGE_WEATHER_SQL}), ({HOME_WEATHER_SQL}) weather
    WHERE fcst_timestamp = datum_hour + to_hours(shift_hours) AND x IS NOT NULL AND y IS NOT NULL
)
SELECT shift_hours, usage_measure, weather_measure, count(x) AS pairs,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM combinations LEFT JOIN paired USING (shift_hours, usage_measure, weather_measure)
GROUP BY ALL
"""

FORECAST_STATION_HOURS_SQL = f"""
SELECT flow.*, rain_type
FROM ({STATION_HOURLY_FLOW_SQL}) flow
JOIN ({STATION_CELLS_SQL}) USING (station_id)
JOIN ({CELL_WEATHER_SQL}) USING (nx, ny)
WHERE fcst_timestamp = datum_hour + {LOCAL_OFFSET} AND rain_type IS NOT NULL
"""

STATION_RAIN_EFFECT_SQL = f"""
SELECT station_id, count(*) FILTER (rain_type > 0) AS wet_hours, count(*) FILTER (rain_type <= 0) AS dry_hours,
    avg(rentals) FILTER (rain_type > 0) AS wet_rentals, avg(rentals) FILTER (rain_type <= 0) AS dry_rentals,
    wet_rentals / nullif(dry_rentals, 0) AS wet_ratio
FROM ({FORECAST_STATION_HOURS_SQL})
GROUP BY station_id
"""

LEVELS_WITH_KNOWN_FORECAST_SQL = f"""
WITH winners AS (
    SELECT DISTINCT ON (station_id, execution_date, category)
        station_id, execution_date, bike_count, category, {try_cast_decimal("fcst_value")} AS number
    FROM ({LEVELS_SQL})
    LEFT JOIN ({STATION_CELLS_SQL}) cell USING (station_id)
    LEFT JOIN (FROM weather_realtime WHERE category IN ('TMP', 'PTY') AND base_date || base_time IS NOT NULL) known
        ON known.nx = cell.nx AND known.ny = cell.ny AND created_at <= execution_date
        AND fcst_date = strftime(execution_date + {LOCAL_OFFSET}, '%Y%m%d')
        AND fcst_time = strftime(execution_date + {LOCAL_OFFSET}, '%H00')
    ORDER BY base_date DESC, base_time DESC, created_at DESC, fcst_value
)
SELECT station_id, execution_date, bike_count, max(number) FILTER (category = 'TMP') AS temp,
    max(number) FILTER (category = 'PTY') AS rain_type
FROM winners
GROUP BY ALL
"""

FORECAST_REVISION_BY_LEAD_SQL = f"""
WITH versions AS (
    SELECT nx, ny, category, {forecast_time("fcst_date", "fcst_time")} AS target,
        {forecast_time("base_date", "base_time")} AS issued, max({try_cast_decimal("fcst_value")}) AS value
    FROM weather_realtime
    WHERE category IN ('TMP', 'POP', 'REH')
    GROUP BY ALL
), revisions AS (
    SELECT category, floor(epoch(target - issued) / 3600)::INTEGER AS lead_hours,
        value - arg_max(value, issued) OVER forecast AS revision
    FROM versions
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW forecast AS (PARTITION BY nx, ny, category, target)
    QUALIFY issued < max(issued) OVER forecast
)
SELECT category, lead_hours, count(*) AS versions, avg(revision) AS mean_revision,
    avg(abs(revision)) AS mean_abs_revision
FROM revisions
GROUP BY ALL
"""

RAIN_EPISODES_SQL = f"""
WITH usage AS (
    SELECT nx, ny, datum_hour + {LOCAL_OFFSET} AS local_hour, estimated_rentals
    FROM ({CELL_HOURLY_USAGE_WEATHER_SQL})
), episodes AS (
    SELECT nx, ny, min(fcst_timestamp) AS first_hour, max(fcst_timestamp) AS last_hour, count(*) AS hours
    FROM (
        SELECT *,
            fcst_timestamp - to_hours(row_number() OVER (PARTITION BY nx, ny ORDER BY fcst_timestamp)) AS island
        FROM ({CELL_WEATHER_SQL})
        WHERE rain_type > 0 AND minute(fcst_timestamp) = 0
    )
    GROUP BY nx, ny, island
)
SELECT nx, ny, first_hour, last_hour, hours,
    (sum(estimated_rentals) FILTER (local_hour BETWEEN first_hour AND last_hour))::BIGINT AS rentals,
    (sum(estimated_rentals) FILTER (local_hour + INTERVAL 1 DAY BETWEEN first_hour AND last_hour))::BIGINT
        AS rentals_day_before
FROM episodes LEFT JOIN usage USING (nx, ny)
GROUP BY ALL
"""

WEATHER_DEMAND_REGRESSION_SQL = f"""
WITH moments AS (
    SELECT nx, ny, count(*) AS hours, avg(y) FILTER (w = 0) AS dry_y, avg(t) FILTER (w = 0) AS dry_t,
        var_pop(y) AS yy, var_pop(t) AS tt, var_pop(w) AS ww,
        covar_pop(t, w) AS tw, covar_pop(t, y) AS ty, covar_pop(w, y) AS wy,
        CASE WHEN count(DISTINCT w) = 2 AND count(DISTINCT (t, w)) > 2 THEN tt * ww - tw * tw END AS determinant
    FROM (
        SELECT nx, ny, estimated_rentals AS y, temp AS t, if(rain_type > 0, 1, 0) AS w
        FROM ({CELL_HOURLY_USAGE_WEATHER_SQL})
        WHERE temp IS NOT NULL AND rain_type IS NOT NULL
    )
    GROUP BY nx, ny
)
SELECT nx, ny, hours, dry_y - temp_effect * dry_t AS intercept, temp_effect,
    wet_effect, (temp_effect * ty + wet_effect * wy) / nullif(yy, 0) AS r_squared
FROM (
    SELECT *, (ty * ww - wy * tw) / determinant AS temp_effect, (wy * tt - ty * tw) / determinant AS wet_effect
    FROM moments
)
"""
