"""Approximate statistics from fixed-size, mergeable sketches built in a single pass."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.times import day_label, month_label
from spokehouse.operators.stations import drop_null_keys

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 registers give a standard error of 0.8 percent.
_HLL_LOG_REGISTERS = 14

# A frequent-items sketch that tracks m items has a count error of at most this factor times total rows / m.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_load_rate_quantiles(
    fact: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate load rate quantiles for each UTC day and overall (`all`)."""
    valid_readings = fact.filter(
        F.col("created_at").isNotNull() & F.col("load_rate").isNotNull()
    )
    estimates = F.approx_percentile(
        "load_rate", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    period_stats = (
        valid_readings.withColumn("day", F.col("created_at").cast("date"))
        .rollup("day")
        .agg(F.count("*").alias("readings"), estimates.alias("estimates"))
    )
    return period_stats.select(
        F.coalesce(day_label(F.col("day")), F.lit("all")).alias("period"),
        "readings",
        *(
            F.col("estimates")[index].alias(name)
            for index, name in enumerate(QUANTILES)
        ),
    )


def build_daily_coverage_sketches(history: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of stations and status keys for each UTC day."""
    by_day = drop_null_keys(history).groupBy(
        F.col("execution_date").cast("date").alias("day")
    )
    return by_day.agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("station_id"), _HLL_LOG_REGISTERS).alias(
            "stations"
        ),
        F.hll_sketch_agg(
            F.xxhash64("station_id", "execution_date"), _HLL_LOG_REGISTERS
        ).alias("status_keys"),
    )


def estimate_coverage_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into row counts and distinct station and status key estimates by day, month and `all`."""
    period = F.explode(
        F.array(day_label(F.col("day")), month_label(F.col("day")), F.lit("all"))
    )
    distinct_counts = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("stations", "status_keys")
    ]
    by_period = daily_sketches.withColumn("period", period).groupBy("period")
    return by_period.agg(F.sum("row_count").alias("row_count"), *distinct_counts)


def find_heavy_hitter_stations(
    history: DataFrame, min_share: float = 0.05, tolerance: float = 0.01
) -> DataFrame:
    """Return all station IDs with at least `min_share` of the rows, and none below `min_share - tolerance`.

    Each task emits one small sketch, regardless of ID cardinality. The sketch is sized for an error of
    a quarter of the tolerance, and the threshold is the midpoint of the tolerance interval.
    """
    threshold = min_share - tolerance / 2
    k = math.ceil(1 / (min_share - tolerance))
    max_items_tracked = max(k, math.ceil(_FREQUENT_ITEMS_ERROR / (tolerance / 4)))
    top_k = F.call_function(
        "approx_top_k", F.col("station_id"), F.lit(k), F.lit(max_items_tracked)
    )
    valid_rows = history.filter(F.col("station_id").isNotNull())
    candidates = valid_rows.agg(
        top_k.alias("top"), F.count("*").alias("total_rows")
    ).select(F.inline("top").alias("station_id", "estimated_rows"), "total_rows")
    return candidates.filter(F.col("estimated_rows") >= threshold * F.col("total_rows"))
