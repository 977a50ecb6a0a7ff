"""Running aggregates over a time series with one row per timestamp, without a single-partition sort.

The window is partitioned by month. Earlier months contribute one aggregate value each, passed to every
task through a scalar subquery. The series is read twice, so it is materialized first.
Null timestamps sort last.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.scratch import materialize

_MAX_MONTH_SENTINEL = 2**31 - 1


def running_total(series: DataFrame, time: str, amount: Column, name: str) -> DataFrame:
    """Add column `name` with the cumulative sum of the non-null `amount` through the current row."""
    return _scan(
        series, time, amount.cast("bigint"), name, F.sum, lambda acc, x: acc + x, 0
    )


def running_max(series: DataFrame, time: str, value: Column, name: str) -> DataFrame:
    """Add column `name` with the cumulative maximum of `value` through the current row."""
    return _scan(series, time, value, name, F.max, F.greatest, 0)


def previous_value(series: DataFrame, time: str, value: Column, name: str) -> DataFrame:
    """Add column `name` with `value` lagged by one row, or null for the first row."""
    timestamped_value = F.struct(F.col(time).alias("time"), value.alias("value"))
    return _scan(
        series, time, timestamped_value, name, F.max, F.greatest, -1
    ).withColumn(name, F.col(name)["value"])


def _scan(
    series: DataFrame,
    time: str,
    value: Column,
    name: str,
    agg_func: Callable[[str], Column],
    combine_func: Callable[[Column, Column], Column],
    frame_end: int,
) -> DataFrame:
    month_index = F.coalesce(
        F.year(time) * 12 + F.month(time), F.lit(_MAX_MONTH_SENTINEL)
    )
    df = materialize(series.withColumns({"_month": month_index, "_value": value}))
    monthly_aggs = df.groupBy("_month").agg(agg_func("_value").alias("_value"))
    monthly_subquery = monthly_aggs.agg(
        F.collect_list(F.struct("_month", "_value"))
    ).scalar()
    month_window = Window.partitionBy("_month").orderBy(F.asc_nulls_last(time))
    partial_aggs = df.withColumn(
        name,
        agg_func("_value").over(
            month_window.rowsBetween(Window.unboundedPreceding, frame_end)
        ),
    ).withColumn("_months", monthly_subquery)
    prior_months = F.filter("_months", lambda x: x["_month"] < F.col("_month"))
    running_value = F.aggregate(
        prior_months, F.col(name), lambda acc, x: combine_func(acc, x["_value"])
    )
    return partial_aggs.withColumn(name, running_value).drop(
        "_month", "_value", "_months"
    )
