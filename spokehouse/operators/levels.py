"""Per-station bike count time series, run detection and weekly profiles.

A level is one bike count per station and batch time. The history is first deduplicated to levels using
partial aggregation on both columns. A station's window partition then holds one row per snapshot,
regardless of how many rows were reported under its id.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokehouse.functions.occupancy import is_empty, is_full
from spokehouse.functions.times import HOUR, to_local_time, mark_at_or_before
from spokehouse.network import BATCH_INTERVAL, LOCAL_ZONE, STALE_AFTER
from spokehouse.operators.relational import number_runs
from spokehouse.operators.stations import drop_null_keys


def station_window() -> WindowSpec:
    """Return a window partitioned by station and ordered by batch time."""
    return Window.partitionBy("station_id").orderBy("execution_date")


def time_since_previous() -> Column:
    """Return the interval since the station's previous level, or null for its first."""
    return F.col("execution_date") - F.lag("execution_date").over(station_window())


def _drop_incomplete_readings(history: DataFrame) -> DataFrame:
    return drop_null_keys(history).filter(F.col("bike_cnt").isNotNull())


def get_station_levels(history: DataFrame) -> DataFrame:
    """Return the maximum `bike_count` per `station_id` and `execution_date`, where all three are non-null."""
    per_batch = _drop_incomplete_readings(history).groupBy(
        "station_id", "execution_date"
    )
    return per_batch.agg(F.max("bike_cnt").alias("bike_count"))


def _aggregate_runs(
    levels: DataFrame, value_col: str, condition: Column | bool = True
) -> DataFrame:
    """Return one row per run of a station's consecutive levels that share `value_col` and satisfy `condition`."""
    continues_run = (
        F.col(value_col) == F.lag(value_col).over(station_window())
    ) & condition
    numbered = number_runs(levels, ["station_id"], "execution_date", continues_run)
    runs = numbered.groupBy("station_id", "run_no", value_col).agg(
        F.min("execution_date").alias("first_seen"),
        F.max("execution_date").alias("last_seen"),
        F.count("*").alias("levels"),
    )
    return runs.select("station_id", "first_seen", "last_seen", value_col, "levels")


def find_stuck_stations(
    levels: DataFrame, min_duration: timedelta = timedelta(days=1)
) -> DataFrame:
    """Find runs where the bike count is unchanged for at least `min_duration`, suggesting a stuck counter."""
    return _aggregate_runs(levels, "bike_count").filter(
        F.col("last_seen") - F.col("first_seen") >= F.lit(min_duration)
    )


def find_empty_full_periods(
    history: DataFrame, max_gap: timedelta = STALE_AFTER
) -> DataFrame:
    """Find periods when a station was `empty` or `full`. A gap of `max_gap` or more ends a period."""
    # Pack both counts into one integer to keep this a hash aggregation. Null and negative rack counts become 0.
    packed_counts = F.shiftleft(F.col("bike_cnt").cast("bigint"), 32) + F.greatest(
        "rack_cnt", F.lit(0)
    )
    max_counts = (
        _drop_incomplete_readings(history)
        .groupBy("station_id", "execution_date")
        .agg(F.max(packed_counts).alias("counts"))
    )
    bikes = F.shiftright("counts", 32)
    racks = F.col("counts").bitwiseAND(2**32 - 1)
    state = F.when(is_empty(bikes), "empty").when(is_full(bikes, racks), "full")
    states = max_counts.select("station_id", "execution_date", state.alias("state"))
    return _aggregate_runs(
        states, "state", time_since_previous() < F.lit(max_gap)
    ).filter(F.col("state").isNotNull())


def find_empty_periods(levels: DataFrame, alert_after: timedelta) -> DataFrame:
    """Find every run of empty levels, ignoring gaps in the data.

    `alert_at` is the first batch time at least `alert_after` into the run, or null for shorter runs.
    `cleared_at` is the batch time when bikes were available again, or null if the station is still empty.
    """
    batch_time = F.col("execution_date")
    is_station_empty = is_empty(F.col("bike_count"))
    with_boundaries = levels.withColumns(
        {
            "start": F.when(
                is_station_empty
                & ~F.lag(is_station_empty, default=False).over(station_window()),
                batch_time,
            ),
            "cleared_at": F.lead(F.when(~is_station_empty, batch_time)).over(
                station_window()
            ),
        }
    )
    empty_levels = with_boundaries.filter(is_station_empty).withColumn(
        "empty_since", F.max("start").over(station_window())
    )
    return empty_levels.groupBy("station_id", "empty_since").agg(
        F.min(
            F.when(batch_time - F.col("empty_since") >= F.lit(alert_after), batch_time)
        ).alias("alert_at"),
        F.max("cleared_at").alias("cleared_at"),
    )


def resample_levels(
    levels: DataFrame, interval: timedelta = BATCH_INTERVAL, max_age: timedelta = HOUR
) -> DataFrame:
    """Resample levels to a fixed `interval`, forward-filling each while its age is below `max_age`."""
    batch_time = F.col("execution_date")
    slot_time = F.col("slot_time")
    step_size = F.lit(interval)
    validity_periods = levels.withColumns(
        {
            "mark": mark_at_or_before(batch_time, interval),
            "until": F.least(
                F.lead(batch_time).over(station_window()), batch_time + F.lit(max_age)
            ),
        }
    )
    last_step = F.floor(
        (F.col("until") - F.col("mark")).cast("bigint") / interval.total_seconds()
    )
    steps = validity_periods.withColumn(
        "step", F.explode(F.sequence(F.lit(0), last_step))
    )
    slots = steps.withColumn("slot_time", F.col("mark") + step_size * F.col("step"))
    return slots.filter(
        (slot_time >= batch_time) & (slot_time < F.col("until"))
    ).select(
        "station_id",
        slot_time,
        "bike_count",
        batch_time.alias("observed_at"),
        (batch_time < slot_time).alias("is_carried"),
    )


def build_weekly_profile(levels: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Aggregate bike counts and the share of empty levels by station, local weekday (1 is Monday) and hour."""
    local_time = to_local_time(F.col("execution_date"), zone)
    time_keys = [
        (F.weekday(local_time) + 1).alias("weekday"),
        F.hour(local_time).alias("local_hour"),
    ]
    return levels.groupBy("station_id", *time_keys).agg(
        F.count("*").alias("levels"),
        F.avg("bike_count").alias("avg_bikes"),
        F.median("bike_count").alias("median_bikes"),
        F.avg(is_empty(F.col("bike_count")).cast("int")).alias("empty_share"),
    )
