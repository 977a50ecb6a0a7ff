"""Table catalog for the raw inputs in a data directory and the tables managed by a warehouse."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokehouse import schemas
from spokehouse.functions.weather import parse_forecast_day
from spokehouse.session import configure_task_sizes, scale_shuffle_partitions
from spokehouse.sources.files import FileSystemClient
from spokehouse.sources.tables import (
    PartitionLayout,
    PartitionedTable,
    Table,
    by_bucket,
    by_day,
    by_month,
    scan_table,
)

# Bucket count for new tables with one row per station. Use roughly one bucket per million stations.
BUCKETS_CONF_KEY = "spark.spokehouse.stationBuckets"

# Parquet dictionary-encodes names and coordinates only if they repeat within a few thousand rows. In a large network
# they do not when a file is sorted by time, so tables of full readings are clustered by these columns.
STATION_SORT_COLUMNS = ("station_id", "station_name")

RAW_SCHEMAS = {
    "bike_realtime": schemas.HISTORY,
    "bike_incoming": schemas.HISTORY,
    "bike_realtime_text": schemas.TEXT_HISTORY,
    "weather_realtime": schemas.FORECASTS,
    "station_pages": schemas.STATION_PAGES,
    "forecast_pages": schemas.FORECAST_PAGES,
}


def raw_path(data_dir: str, name: str) -> str:
    """Return the path of the raw table `name` in `data_dir`, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def configure_task_sizes_for_table(spark: SparkSession, path: str) -> None:
    """Configure the session's input task sizes and shuffle partitions for the raw table at `path`."""
    configure_task_sizes(spark)
    scale_shuffle_partitions(spark, FileSystemClient(spark).size(path))


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the `RAW_SCHEMAS` tables from `data_dir`."""
    configure_task_sizes_for_table(spark, raw_path(data_dir, name))
    return scan_table(spark, raw_path(data_dir, name), RAW_SCHEMAS[name])


class Warehouse:
    """The tables that the jobs maintain under one root directory. Each is created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        configure_task_sizes(spark)

    def path(self, name: str) -> str:
        """Return the directory of the table `name`."""
        return f"{self.root}/{name}"

    def table(self, name: str, schema: StructType) -> Table:
        """Return an unpartitioned table that is always written in full."""
        return Table(self.spark, self.path(name), schema)

    def partitioned(
        self, name: str, schema: StructType, layout: PartitionLayout
    ) -> PartitionedTable:
        """Return a table that is updated by partition."""
        return PartitionedTable(self.spark, self.path(name), schema, layout)

    def daily(
        self,
        name: str,
        schema: StructType,
        time_col: str,
        together: tuple[str, ...] = (),
    ) -> PartitionedTable:
        """Return a table partitioned by the month and day of `time_col` and sorted by `together`, then `time_col`."""
        return self.partitioned(
            name, schema, by_day(F.col(time_col), time_col, together=together)
        )

    def monthly(self, name: str, schema: StructType, time_col: str) -> PartitionedTable:
        """Return a table partitioned by the month of `time_col` and sorted by that column."""
        return self.partitioned(name, schema, by_month(F.col(time_col), time_col))

    def per_station(self, name: str, schema: StructType) -> PartitionedTable:
        """Return a table bucketed by station. `BUCKETS_CONF_KEY` fixes the bucket count at the first write."""
        bucket_dirs = FileSystemClient(self.spark).find(self.path(name), "bucket_of_*")
        num_buckets = (
            re.search(r"\d+", bucket_dirs[0])[0]
            if bucket_dirs
            else self.spark.conf.get(BUCKETS_CONF_KEY, "8")
        )
        return self.partitioned(name, schema, by_bucket("station_id", int(num_buckets)))

    @property
    def station_landing(self) -> str:
        """The landing directory for station pages."""
        return self.path("landing/station_pages")

    @property
    def forecast_landing(self) -> str:
        """The landing directory for forecast responses."""
        return self.path("landing/forecast_pages")

    @property
    def forecast_parts(self) -> PartitionedTable:
        """Landed forecast responses that contain only part of a forecast issue."""
        parts_schema = schemas.schema(schemas.FORECAST_PAGES, page_no=schemas.INT)
        return self.daily("landing/forecast_parts", parts_schema, "polled_at")

    @property
    def history(self) -> PartitionedTable:
        """All stored station snapshots."""
        return self.daily(
            "raw/bike_realtime",
            schemas.FEED_HISTORY,
            "execution_date",
            STATION_SORT_COLUMNS,
        )

    @property
    def forecasts(self) -> PartitionedTable:
        """All stored forecast issues."""
        layout = by_day(parse_forecast_day(F.col("issue_date")), "issue_nx", "issue_ny")
        return self.partitioned(
            "raw/weather_realtime", schemas.DELIVERED_FORECASTS, layout
        )

    @property
    def dropped_runs(self) -> PartitionedTable:
        """Station feed runs that loaded no rows."""
        return self.monthly(
            "rejects/dropped_runs", schemas.DROPPED_RUNS, "execution_date"
        )

    @property
    def quarantined_elements(self) -> PartitionedTable:
        """Station records from loaded runs that were quarantined for an invalid numeric value."""
        return self.monthly(
            "rejects/quarantined_elements",
            schemas.QUARANTINED_ELEMENTS,
            "execution_date",
        )

    @property
    def rejected_polls(self) -> PartitionedTable:
        """Forecast feed polls that were rejected as unusable."""
        return self.monthly(
            "rejects/rejected_polls", schemas.REJECTED_POLLS, "polled_at"
        )

    @property
    def failed_polls(self) -> PartitionedTable:
        """Scheduled polls of the forecast cycle that returned no data."""
        return self.monthly("rejects/failed_polls", schemas.FAILED_POLLS, "due_at")

    @property
    def quarantined_text(self) -> Table:
        """Rows of the untyped history that could not be migrated."""
        return self.table("rejects/quarantined_text", schemas.QUARANTINED_TEXT)

    @property
    def rejected_history(self) -> Table:
        """Imported rows whose timestamp is not in an accepted month."""
        return self.table(
            "rejects/rejected_history",
            schemas.schema(schemas.HISTORY, reason=schemas.TEXT),
        )

    @property
    def skipped_history(self) -> Table:
        """Converted rows of the untyped history that were skipped because their batch was already stored."""
        return self.table("rejects/skipped_history", self.rejected_history.schema)

    @property
    def dim_station(self) -> Table:
        """The latest name and coordinates of each station."""
        return self.table("marts/dim_station", schemas.STATION_DIMENSION)

    @property
    def station_entries(self) -> PartitionedTable:
        """The incremental version of the station dimension, which is upserted instead of rebuilt."""
        return self.per_station("marts/station_entries", schemas.STATION_ENTRIES)

    @property
    def status_fact(self) -> PartitionedTable:
        """Every reading of a known station, with its load rate."""
        return self.daily(
            "marts/fct_bike_status",
            schemas.STATUS_FACT,
            "created_at",
            together=("station_id",),
        )

    @property
    def hourly_mart(self) -> PartitionedTable:
        """City-wide usage and weather by hour."""
        return self.monthly(
            "marts/fct_bike_weather_hourly", schemas.HOURLY_MART, "datum_hour"
        )

    @property
    def cell_hourly_mart(self) -> PartitionedTable:
        """Usage and weather by grid cell and hour."""
        return self.monthly(
            "marts/fct_cell_weather_hourly", schemas.CELL_HOURLY_MART, "datum_hour"
        )

    @property
    def quality_report(self) -> Table:
        """Data quality check results from the latest refresh."""
        return self.table("reports/quality_report", schemas.QUALITY_REPORT)

    @property
    def check_report(self) -> Table:
        """Results of the declared checks."""
        return self.table("reports/declared_checks", schemas.CHECK_REPORT)

    @property
    def feed_alerts(self) -> PartitionedTable:
        """Scheduled fetches that failed twice."""
        return self.monthly("reports/feed_alerts", schemas.FEED_ALERTS, "task_time")

    @property
    def day_spans(self) -> PartitionedTable:
        """The first and last bike count per station and day."""
        return self.daily("summaries/day_spans", schemas.COUNT_SPANS, "first_seen")

    @property
    def day_entries(self) -> PartitionedTable:
        """The latest name and coordinates per station and day."""
        return self.daily("summaries/day_entries", schemas.STATION_ENTRIES, "last_seen")

    @property
    def batch_faults(self) -> PartitionedTable:
        """Data quality metrics per batch time, used to build the quality report."""
        return self.monthly(
            "summaries/batch_faults", schemas.BATCH_QUALITY_METRICS, "execution_date"
        )

    @property
    def changed_batches(self) -> Table:
        """The batch times whose history rows have changed since the last incremental refresh."""
        return self.table(
            "summaries/changed_batches", schemas.schema(execution_date=schemas.TIME)
        )
