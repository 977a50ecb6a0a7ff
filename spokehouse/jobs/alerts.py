"""Maintain the table of failed-fetch alerts consumed by a downstream notifier."""

from pyspark.sql import DataFrame

from spokehouse.operators.feed_alerts import TASK_KEY, evaluate_tasks
from spokehouse.scratch import materialize, scratch_space
from spokehouse.sources.catalog import Warehouse


def write_feed_alerts(
    warehouse: Warehouse, station_pages_df: DataFrame, forecast_pages_df: DataFrame
) -> None:
    """Replace the alerts for all tasks in the given responses. A later successful retry clears the task's alert."""
    with scratch_space(warehouse.spark):
        tasks_df = materialize(evaluate_tasks(station_pages_df, forecast_pages_df))
        warehouse.feed_alerts.replace(
            tasks_df.dropna(subset="reason"), tasks_df.select(*TASK_KEY)
        )
