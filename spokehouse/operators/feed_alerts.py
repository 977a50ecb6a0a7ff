"""Alerts for scheduled fetches that failed and did not recover on their single retry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.times import hour_start
from spokehouse.operators.forecast_feed import read_polls
from spokehouse.operators.relational import union_batches
from spokehouse.operators.station_feed import RUN_KEY, parse_latest_pages, page_error

TASK_KEY = ("feed", "feed_id", "nx", "ny", "task_time")


def evaluate_tasks(
    station_pages_df: DataFrame, forecast_pages_df: DataFrame
) -> DataFrame:
    """Return one row per `TASK_KEY`, with `failed_at` and `reason` if it failed and its retry failed or is missing.

    A station task groups one feed's runs for a logical time, and fails on an HTTP error or malformed JSON. A forecast
    task groups one cell's polls within an hour, and fails on any status other than `ok` or `empty`.
    """
    runs = parse_latest_pages(station_pages_df.dropna(subset="logical_time")).groupBy(
        *RUN_KEY, "execution_date"
    )
    runs = runs.agg(F.min(page_error()).alias("reason")).withColumns(
        {"feed": F.lit("stations"), "task_time": F.col("execution_date")}
    )
    polls = read_polls(forecast_pages_df).withColumns(
        {
            "feed": F.lit("forecasts"),
            "task_time": hour_start(F.col("polled_at")),
            "reason": F.when(~F.col("status").isin("ok", "empty"), F.col("status")),
        }
    )
    return union_batches(
        _evaluate_attempts(
            runs, ["feed", "feed_id", "task_time"], ["run_at", "logical_time"]
        ),
        _evaluate_attempts(
            polls, ["feed", "nx", "ny", "task_time"], ["polled_at", "poll_id"]
        ),
    )


def _evaluate_attempts(
    attempts_df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    numbered_df = attempts_df.withColumn(
        "try_no",
        F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols)),
    )
    all_failed = F.count("reason") == F.count("*")
    return (
        numbered_df.filter(F.col("try_no") <= 2)
        .groupBy(*key_cols)
        .agg(
            F.when(all_failed, F.max(order_cols[0])).alias("failed_at"),
            F.when(all_failed, F.max_by("reason", "try_no")).alias("reason"),
        )
    )
