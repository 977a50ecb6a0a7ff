"""Landing tables for feed responses, partitioned by day so that a load reads only the days it needs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.functions.times import Period
from spokehouse.operators.station_feed import batch_time
from spokehouse.sources.tables import (
    PartitionedTable,
    by_day,
    read_time_range,
    scan_table,
)


def station_landing(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the station landing table, partitioned by batch date to colocate late replays with their original run."""
    return PartitionedTable(
        spark, path, schemas.STATION_PAGES, by_day(batch_time(), "run_at")
    )


def forecast_landing(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the forecast landing table, partitioned by poll date."""
    return PartitionedTable(
        spark, path, schemas.FORECAST_PAGES, by_day(F.col("polled_at"), "polled_at")
    )


def read_station_pages(
    spark: SparkSession, source: str, period: Period | None = None
) -> DataFrame:
    """Read station pages from `source`, optionally filtered to batch times in `period`."""
    return _read_landing(station_landing(spark, source), batch_time(), period)


def read_forecast_pages(
    spark: SparkSession, source: str, period: Period | None = None
) -> DataFrame:
    """Read forecast responses from `source`, optionally filtered to poll times in `period`."""
    return _read_landing(forecast_landing(spark, source), F.col("polled_at"), period)


def _read_landing(
    landing: PartitionedTable, time_col: Column, period: Period | None
) -> DataFrame:
    """Read landed responses with partition pruning. Unpartitioned files or directories are scanned and filtered."""
    if period and landing.partitions() and not landing.has_loose_files():
        return read_time_range(landing, time_col, *period)
    responses = scan_table(landing.spark, landing.path, landing.schema, recursive=True)
    return responses.filter(period.holds(time_col)) if period else responses
