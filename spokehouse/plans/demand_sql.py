"""DuckDB reference SQL for per-station rentals and availability."""

from spokehouse.plans.inputs_sql import LEVEL_CHANGES_SQL, LEVELS_SQL, LOCAL_OFFSET

STATION_HOURLY_FLOW_SQL = f"""
SELECT station_id, time_bucket(INTERVAL 1 HOUR, execution_date) AS datum_hour, count(*) AS levels,
    avg(bike_count) AS avg_bikes, sum(greatest(-change, 0))::BIGINT AS rentals,
    sum(greatest(change, 0))::BIGINT AS returned
FROM ({LEVEL_CHANGES_SQL})
GROUP BY ALL
"""

STATION_WEEKLY_PROFILE_SQL = f"""
SELECT station_id, isodow(execution_date + {LOCAL_OFFSET})::INTEGER AS weekday,
    hour(execution_date + {LOCAL_OFFSET})::INTEGER AS local_hour, count(*) AS levels,
    avg(bike_count) AS avg_bikes, median(bike_count::DOUBLE) AS median_bikes,
    avg(if(bike_count <= 0, 1, 0)) AS empty_share
FROM ({LEVELS_SQL})
GROUP BY ALL
"""

RENTAL_ROLLUP_SQL = f"""
SELECT station_id, coalesce(day, month, 'all') AS period, sum(greatest(-change, 0))::BIGINT AS rentals,
    count(*) AS levels, count(DISTINCT station_id) AS stations
FROM (SELECT *, local_date::VARCHAR AS day, strftime(local_date, '%Y-%m') AS month FROM ({LEVEL_CHANGES_SQL}))
GROUP BY ROLLUP (station_id), ROLLUP (month, day)
HAVING levels > 0
"""

DAILY_TOP_STATIONS_SQL = f"""
WITH ranked AS (
    SELECT *, rentals / nullif(sum(rentals) OVER (PARTITION BY local_date), 0) AS share,
        (row_number() OVER (PARTITION BY local_date ORDER BY rentals DESC, station_id))::INTEGER AS place
    FROM (
        SELECT local_date, station_id, sum(greatest(-change, 0))::BIGINT AS rentals
        FROM ({LEVEL_CHANGES_SQL})
        GROUP BY ALL
    )
)
SELECT today.local_date, today.place, today.station_id, today.rentals, today.share,
    yesterday.place AS previous_place
FROM ranked today
LEFT JOIN ranked yesterday
    ON yesterday.station_id = today.station_id AND yesterday.local_date = today.local_date - 1
WHERE today.place <= 20
"""

EMPTY_FULL_SPELLS_SQL = """
WITH states AS (
    SELECT DISTINCT ON (station_id, execution_date) station_id, execution_date,
        CASE WHEN bike_cnt <= 0 THEN 'empty' WHEN rack_cnt > 0 AND bike_cnt >= rack_cnt THEN 'full' END AS state
    FROM bike_realtime
    WHERE station_id IS NOT NULL AND execution_date IS NOT NULL AND bike_cnt IS NOT NULL
    ORDER BY bike_cnt DESC, rack_cnt DESC NULLS LAST
), starts AS (
    SELECT *, if(
        state = lag(state) OVER station AND execution_date < lag(execution_date) OVER station + INTERVAL 20 MINUTE,
        NULL, execution_date
    ) AS start
    FROM states
    WINDOW station AS (PARTITION BY station_id ORDER BY execution_date)
)
SELECT station_id, first_seen, max(execution_date) AS last_seen, state, count(*) AS levels
FROM (SELECT *, max(start) OVER (PARTITION BY station_id ORDER BY execution_date) AS first_seen FROM starts)
WHERE state IS NOT NULL
GROUP BY ALL
"""

REGULAR_LEVEL_SERIES_SQL = f"""
SELECT station_id, slot_time, arg_max(bike_count, execution_date) AS bike_count,
    max(execution_date) AS observed_at, observed_at < slot_time AS is_carried
FROM (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, execution_date) + to_minutes(unnest(range(0, 70, 10))) AS slot_time
    FROM ({LEVELS_SQL})
)
WHERE slot_time >= execution_date AND slot_time < execution_date + INTERVAL 1 HOUR
GROUP BY station_id, slot_time
"""

TRUCK_MOVES_SQL = f"""
SELECT station_id, local_date, count(*) FILTER (by_truck) AS moves,
    sum(if(by_truck AND change < 0, -change, 0))::BIGINT AS bikes_removed,
    sum(if(by_truck AND change > 0, change, 0))::BIGINT AS bikes_added,
    sum(if(NOT by_truck AND change < 0, -change, 0))::BIGINT AS ride_rentals
FROM (SELECT *, abs(change) >= 10 AND elapsed < INTERVAL 20 MINUTE AS by_truck FROM ({LEVEL_CHANGES_SQL}))
GROUP BY ALL
"""

DEMAND_ANOMALIES_SQL = f"""
SELECT station_id, datum_hour, rentals, usual,
    median(abs(rentals - usual)) OVER (PARTITION BY station_id, hour(datum_hour)) AS spread,
    (rentals - usual) / greatest(spread, 1) AS score
FROM (
    SELECT *, median(rentals::DOUBLE) OVER (PARTITION BY station_id, hour(datum_hour)) AS usual
    FROM ({STATION_HOURLY_FLOW_SQL})
)
QUALIFY abs(score) > 5
"""
