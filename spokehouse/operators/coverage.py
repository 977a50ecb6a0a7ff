"""Completeness and freshness checks on the history: missing batches, station outages and late loads."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.times import (
    mark_at_or_before,
    timestamp_ntz_literal,
    seconds_between,
)
from spokehouse.network import BATCH_INTERVAL, STALE_AFTER
from spokehouse.operators.relational import broadcast_if_small, union_batches
from spokehouse.operators.stations import drop_null_keys
from spokehouse.operators.timeline import previous_value, running_total


def _distinct_station_batches(history_df: DataFrame) -> DataFrame:
    """Return the distinct (station, batch) pairs."""
    return drop_null_keys(history_df).select("station_id", "execution_date").distinct()


def _build_batch_calendar(history_df: DataFrame) -> DataFrame:
    """Build a lookup table mapping each batch time to its number of `later_batches`."""
    batches_df = history_df.select("execution_date").distinct()
    numbered_df = running_total(batches_df, "execution_date", F.lit(1), "batch_no")
    later_batches = numbered_df.agg(F.count("*")).scalar() - F.col("batch_no")
    return broadcast_if_small(numbered_df).select(
        "execution_date", later_batches.alias("later_batches")
    )


def missing_batches(
    history_df: DataFrame, interval: timedelta = BATCH_INTERVAL
) -> DataFrame:
    """Return the ranges of scheduled batches that are missing between stored snapshots."""
    batch_time = F.col("execution_date")
    prev_time = F.col("before")
    step = F.lit(interval)
    batches_df = history_df.groupBy("execution_date").agg(
        F.max(batch_time).alias("time")
    )
    scheduled_df = batches_df.filter(
        batch_time == mark_at_or_before(F.col("time"), interval)
    )
    gaps_df = previous_value(
        scheduled_df, "execution_date", batch_time, "before"
    ).filter(batch_time - prev_time > step)
    return gaps_df.select(
        (prev_time + step).alias("first_missing"),
        (batch_time - step).alias("last_missing"),
        (seconds_between(prev_time, batch_time) / interval.total_seconds() - 1)
        .cast("bigint")
        .alias("missing"),
    )


def find_incomplete_batches(history_df: DataFrame) -> DataFrame:
    """Return batches missing a station that reported both before and after them.

    The expected station count is a running total of stations entering and leaving the feed, which avoids
    a cross join of stations and batches.
    """
    lifetimes_df = (
        drop_null_keys(history_df)
        .groupBy("station_id")
        .agg(
            F.min("execution_date").alias("first"),
            F.max("execution_date").alias("last"),
        )
    )
    events_df = union_batches(
        _distinct_station_batches(history_df).select(
            "execution_date", F.lit("seen").alias("event")
        ),
        lifetimes_df.unpivot([], ["first", "last"], "event", "execution_date"),
    )
    batches_df = events_df.groupBy("execution_date").agg(
        F.count_if(F.col("event") == "seen").alias("reported"),
        F.count_if(F.col("event") == "first").alias("arrivals"),
        F.count_if(F.col("event") == "last").alias("departures"),
    )
    counts_df = running_total(
        batches_df, "execution_date", F.col("arrivals") - F.col("departures"), "staying"
    )
    expected = F.col("staying") + F.col("departures")
    reported = F.col("reported")
    return counts_df.filter(reported < expected).select(
        "execution_date",
        expected.alias("expected"),
        reported,
        (reported / expected).alias("coverage"),
    )


def find_station_outages(history_df: DataFrame) -> DataFrame:
    """Return each run of batches a station missed after first reporting. `back_at` is null if it never recovered."""
    reports_df = _distinct_station_batches(history_df).join(
        _build_batch_calendar(drop_null_keys(history_df)), "execution_date"
    )
    window = Window.partitionBy("station_id").orderBy("execution_date")
    missed_batches = (
        F.col("later_batches") - F.lead("later_batches", default=-1).over(window) - 1
    )
    gaps_df = reports_df.select(
        "station_id",
        F.col("execution_date").alias("last_seen"),
        F.lead("execution_date").over(window).alias("back_at"),
        missed_batches.alias("missed_batches"),
    )
    return gaps_df.filter(F.col("missed_batches") > 0)


def compute_station_freshness(history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each station's data age at `as_of` and the number of batches missed since its last update."""
    is_past = F.col("execution_date") <= timestamp_ntz_literal(as_of)
    last_updates_df = (
        history_df.filter(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.max(F.when(is_past, F.col("execution_date"))).alias("execution_date"))
    )
    age_seconds = F.floor(
        seconds_between(F.col("execution_date"), timestamp_ntz_literal(as_of))
    ).cast("bigint")
    return last_updates_df.join(
        _build_batch_calendar(history_df.filter(is_past)), "execution_date", "left"
    ).select(
        "station_id",
        F.col("execution_date").alias("last_update"),
        age_seconds.alias("age_seconds"),
        F.coalesce(age_seconds < STALE_AFTER.total_seconds(), F.lit(False)).alias(
            "is_fresh"
        ),
        F.col("later_batches").alias("missed_batches"),
    )


def compute_daily_load_delay(history_df: DataFrame) -> DataFrame:
    """Summarize initial load delays and count late and reloaded batches per UTC day."""
    loaded_df = history_df.filter(
        F.col("execution_date").isNotNull() & F.col("created_at").isNotNull()
    )
    batches_df = loaded_df.groupBy("execution_date").agg(
        seconds_between(F.col("execution_date"), F.min("created_at"))
        .cast("double")
        .alias("delay"),
        (F.min("created_at") < F.max("created_at")).alias("is_reloaded"),
    )
    return batches_df.groupBy(
        F.col("execution_date").cast("date").alias("batch_date")
    ).agg(
        F.count("*").alias("batches"),
        F.count_if("is_reloaded").alias("reloaded"),
        F.count_if(F.col("delay") >= STALE_AFTER.total_seconds()).alias("late"),
        F.median("delay").alias("median_delay_s"),
        F.max("delay").alias("max_delay_s"),
    )
