"""Parquet tables with explicit schemas, updated by overwriting individual partitions.

Tables are plain directories that any Parquet reader can use. Each supports only one writer at a time.
"""

import secrets
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from spokehouse import schemas
from spokehouse.functions.times import Period, day_label, month_label, to_naive_utc
from spokehouse.operators.relational import broadcast_if_small, semi_join, anti_join
from spokehouse.session import cached
from spokehouse.sources.files import FileSystemClient

# Partition value for rows with a null timestamp.
UNDATED = "undated"

# zstd compresses response bodies and station names much better than Snappy.
_COMPRESSION = "zstd"

# Spark sizes read tasks by bytes and file count. A row can compress to a single byte, so cap the rows per file.
_MAX_ROWS_PER_FILE = 500_000

# Thresholds for writing without a shuffle: the minimum average rows per file and the maximum rows in any task.
_MIN_ROWS_PER_FILE = 10_000
_MAX_ROWS_PER_TASK = 5_000_000


def scan_table(
    spark: SparkSession, path: str, schema: StructType, recursive: bool = False
) -> DataFrame:
    """Read the `schema` columns from an existing Parquet file or directory. `recursive` includes all subdirectories."""
    return (
        spark.read.schema(schema)
        .parquet(path, recursiveFileLookup=recursive)
        .select(*schema.names)
    )


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(null_cols).filter(F.lit(False))


class Table:
    """A directory of Parquet files. Reads return an empty DataFrame until the first write.

    Pass `gathered=True` to skip the shuffle on write when each task already holds rows for only a few partitions.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._files = FileSystemClient(spark)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._files.exists(self.path)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._scan([self.path] if self.exists() else [])

    def append(self, rows: DataFrame, gathered: bool = False) -> None:
        """Append `rows` without modifying existing data."""
        # Hadoop commits all finished tasks under a job's attempt ID, and Spark always uses 0. A random ID
        # prevents this write from committing task output left behind by a killed job.
        writer = self._writer(rows, gathered).option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").parquet(self.path)

    def overwrite(self, rows: DataFrame, gathered: bool = False) -> None:
        """Overwrite the whole table with `rows`. Use only for tables that can be rebuilt if the write fails."""
        self._writer(rows, gathered).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)

    def clear(self) -> None:
        """Truncate the table if it exists."""
        if self.exists():
            self.overwrite(no_rows(self.spark, self.schema))

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return no_rows(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _writer(self, rows: DataFrame, gathered: bool) -> DataFrameWriter:
        return self._conformed(rows).write


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and return a DataFrame that reads them back."""
    table = Table(rows.sparkSession, path, rows.schema)
    table.overwrite(rows)
    return table.read()


@dataclass(frozen=True)
class PartitionLayout:
    """A table's derived partition columns and the sort order within its files.

    Rows in each file are clustered by the `together` columns, then sorted by `sort_by`.
    """

    levels: Mapping[str, Column]
    sort_by: tuple[str, ...]
    together: tuple[str, ...] = ()

    @property
    def partition(self) -> Column:
        """A row's partition path, relative to the table root."""
        return F.concat_ws(
            "/",
            *(
                F.concat(F.lit(f"{name}="), value)
                for name, value in self.levels.items()
            ),
        )


def by_month(time_col: Column, *sort_by: str) -> PartitionLayout:
    """Partition by calendar month."""
    return PartitionLayout(
        {"batch_month": F.coalesce(month_label(time_col), F.lit(UNDATED))}, sort_by
    )


def by_day(
    time_col: Column, *sort_by: str, together: tuple[str, ...] = ()
) -> PartitionLayout:
    """Partition by calendar month and day, so that a correction rewrites only the affected day."""
    day = F.coalesce(day_label(time_col), F.lit(UNDATED))
    return PartitionLayout(
        {**by_month(time_col).levels, "batch_day": day}, sort_by, together
    )


def by_bucket(key: str, num_buckets: int) -> PartitionLayout:
    """Hash-partition by `key`, for tables without a time column. Directory names encode the fixed bucket count."""
    return PartitionLayout(
        {
            f"bucket_of_{num_buckets}": F.pmod(
                F.xxhash64(key), F.lit(num_buckets)
            ).cast("string")
        },
        (key,),
    )


class PartitionedTable(Table):
    """A table whose partitions can be read and replaced independently.

    Spark overwrites a partition by deleting it and moving new files in, so a job that fails between those
    steps would lose rows it was meant to preserve. New data is therefore staged in a redo directory
    inside the table. While that directory is marked as pending, readers use its partitions,
    and the next writer completes the overwrite before doing anything else.

    Any `keys` argument must include the columns that the partition layout uses.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: PartitionLayout,
    ):
        super().__init__(spark, path, schema)
        self.layout = layout

    def partitions(self) -> set[str]:
        """Return the existing partitions."""
        return set(self._folders())

    def has_loose_files(self) -> bool:
        """Return whether another writer has left unpartitioned data files in the table root."""
        return bool(self._files.find(self.path, "*.parquet"))

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the partitions that `rows` belong to. The result is bounded by the date range or bucket count."""
        return {
            row[0] for row in rows.select(self.layout.partition).distinct().collect()
        }

    def are_gathered(self, keys: DataFrame) -> bool:
        """Return whether the tasks reading `keys` (one per row) would write well-sized files without a shuffle."""
        counts = (
            keys.withColumn("task", F.spark_partition_id())
            .groupBy("task", *keys.columns)
            .count()
        )
        task_stats = counts.groupBy("task").agg(
            F.size(F.collect_set(self.layout.partition)).alias("files"),
            F.sum("count").alias("rows"),
        )
        within_limits = (F.sum("rows") >= F.sum("files") * _MIN_ROWS_PER_FILE) & (
            F.max("rows") <= _MAX_ROWS_PER_TASK
        )
        return bool(task_stats.agg(within_limits).first()[0])

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read `partitions`, or the whole table by default. Files in other partitions are not listed."""
        partition_paths = self._folders()
        selected = (
            partition_paths.keys()
            if partitions is None
            else partition_paths.keys() & set(partitions)
        )
        return self._scan(
            [partition_paths[partition] for partition in sorted(selected)]
        )

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read the partitions of `keys`, filtered to the keys' min/max range on the first sort column.

        Predicate pushdown skips files outside that range, such as those added by other snapshots on the same day.
        """
        if not self.partitions():
            return self.read()
        partitions, in_range = self._extent(keys)
        return self.read(partitions).filter(in_range)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the existing rows that match `keys`."""
        return (
            semi_join(self.read_around(keys), broadcast_if_small(keys))
            if self.partitions()
            else self.read()
        )

    def append(self, rows: DataFrame, gathered: bool = False) -> None:
        self._finish_pending()
        super().append(rows, gathered)

    def replace(self, rows: DataFrame, keys: DataFrame) -> None:
        """Delete the existing rows that match `keys` and insert `rows`, which must all match `keys` too.

        If no existing rows match, as is typical for a new snapshot, this is a plain append. Otherwise, the
        retained rows in the affected partitions are copied without rebalancing.
        """
        if not self.partitions():
            self.append(rows)
            return
        with cached(keys.distinct()) as distinct_keys:
            partitions, in_range = self._extent(distinct_keys)
            if not partitions:
                return
            keys = broadcast_if_small(distinct_keys)
            if semi_join(self.read(partitions).filter(in_range), keys).isEmpty():
                self.append(rows)
            else:
                self._rewrite(
                    partitions,
                    lambda existing: self._placed(anti_join(existing, keys)).union(
                        self._balanced(rows)
                    ),
                )

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions that `rows` belong to with `merge_fn(existing, rows)`."""
        if not self.partitions():
            self.append(merge_fn(self.read(), rows))
            return
        with cached(rows):
            self.rewrite(
                self.partitions_of(rows), lambda existing: merge_fn(existing, rows)
            )

    def rewrite(
        self, partitions: set[str], transform_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite `partitions` with `transform_fn(existing)`. All output rows must belong to those partitions."""
        if partitions:
            self._rewrite(
                partitions, lambda existing: self._balanced(transform_fn(existing))
            )

    def _extent(self, keys: DataFrame) -> tuple[set[str], Column]:
        """Return the partitions of `keys` and a predicate on the first sort column that all matching rows satisfy."""
        sort_col = self.layout.sort_by[0]
        if sort_col not in keys.columns:
            return self.partitions_of(keys), F.lit(True)
        # Collect the bounds as strings because not every value round-trips losslessly through Python's types.
        ranges = keys.groupBy(self.layout.partition).agg(
            F.min(sort_col).cast("string"), F.max(sort_col).cast("string")
        )
        stats = ranges.collect()
        bounds = F.lit([bound for row in stats for bound in row[1:]]).cast(
            ArrayType(self.schema[sort_col].dataType)
        )
        return {row[0] for row in stats}, F.isnull(sort_col) | F.col(sort_col).between(
            F.array_min(bounds), F.array_max(bounds)
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        return self._conformed(rows).withColumns(dict(self.layout.levels))

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance `rows` to write few files per partition and spread large partitions across tasks."""
        return self._placed(rows).hint("rebalance", *self.layout.levels)

    def _writer(self, rows: DataFrame, gathered: bool) -> DataFrameWriter:
        return self._sorted_writer(
            self._placed(rows) if gathered else self._balanced(rows)
        )

    def _sorted_writer(self, df: DataFrame) -> DataFrameWriter:
        partition_cols = list(self.layout.levels)
        sort_cols = [*partition_cols, *self.layout.together, *self.layout.sort_by]
        writer = df.sortWithinPartitions(*sort_cols).write.partitionBy(*partition_cols)
        return writer.options(
            compression=_COMPRESSION, maxRecordsPerFile=_MAX_ROWS_PER_FILE
        )

    def _rewrite(
        self, partitions: set[str], transform_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._finish_pending()
        existing = partitions & self.partitions()
        redo_dir = self._files.new_folder(f"{self.path}/_redo", "rewrite")
        try:
            self._sorted_writer(transform_fn(self.read(existing))).parquet(
                f"{redo_dir.path}/rows"
            )
            staged = set(self._partitions_in(f"{redo_dir.path}/rows"))
            if not staged <= partitions:
                raise ValueError(
                    f"Rows for partitions that are not being rewritten: {sorted(staged - partitions)}"
                )
            for partition in staged - existing:
                self._files.rename(
                    f"{redo_dir.path}/rows/{partition}", f"{self.path}/{partition}"
                )
        except BaseException:
            redo_dir.remove()
            raise
        if existing:
            self._files.write_text(
                f"{redo_dir.path}/pending", "\n".join(sorted(existing))
            )
            self._finish_pending()
        redo_dir.remove()

    def _partitions_in(self, base_dir: str) -> dict[str, str]:
        """Map each partition under `base_dir` to its path."""
        pattern = "/".join(f"{name}=*" for name in self.layout.levels)
        return {
            partition: f"{base_dir}/{partition}"
            for partition in self._files.find(base_dir, pattern)
        }

    def _pending(self) -> dict[str, list[str]]:
        """Map each pending redo directory to the partitions it replaces."""
        markers = [
            f"{self.path}/{marker}"
            for marker in self._files.find(self.path, "_redo/*/pending")
        ]
        return {
            marker.removesuffix("/pending"): self._files.read_text(marker).split()
            for marker in markers
        }

    def _folders(self) -> dict[str, str]:
        """Map each partition to the directory that holds its current data."""
        paths = self._partitions_in(self.path)
        for redo_dir, replaced in self._pending().items():
            paths = {
                partition: path
                for partition, path in paths.items()
                if partition not in replaced
            }
            paths |= self._partitions_in(f"{redo_dir}/rows")
        return paths

    def _finish_pending(self) -> None:
        for redo_dir, replaced in self._pending().items():
            self._overwrite_partitions(f"{redo_dir}/rows", replaced)
            self._files.rename(f"{redo_dir}/pending", f"{redo_dir}/applied")

    def _overwrite_partitions(self, source: str, partitions: list[str]) -> None:
        partitioned_schema = schemas.schema(
            self.schema, **dict.fromkeys(self.layout.levels, schemas.TEXT)
        )
        writer = self._sorted_writer(scan_table(self.spark, source, partitioned_schema))
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        # Dynamic overwrite skips partitions with no incoming rows, so truncate those explicitly.
        for empty_partition in set(partitions) - set(self._partitions_in(source)):
            Table(self.spark, f"{self.path}/{empty_partition}", self.schema).clear()


def read_time_range(
    table: PartitionedTable,
    time_col: Column | str,
    start: datetime,
    end: datetime = datetime.max,
) -> DataFrame:
    """Read the rows from `start` (inclusive) to `end` (exclusive) of a table partitioned with `by_day`."""
    first_day = to_naive_utc(start).date().isoformat()
    last_day = (to_naive_utc(end) - timedelta(microseconds=1)).date().isoformat()
    days = [
        partition
        for partition in table.partitions()
        if first_day <= get_partition_day(partition) <= last_day
    ]
    return table.read(days).filter(
        Period(start, end).holds(
            F.col(time_col) if isinstance(time_col, str) else time_col
        )
    )


def read_latest_day(table: PartitionedTable) -> DataFrame:
    """Read the latest non-empty day of a table partitioned with `by_day`."""
    dated_partitions = sorted(
        (
            partition
            for partition in table.partitions()
            if get_partition_day(partition) != UNDATED
        ),
        reverse=True,
    )
    daily_dfs = (table.read([partition]) for partition in dated_partitions)
    return next((df for df in daily_dfs if not df.isEmpty()), table.read([]))


def get_partition_day(partition: str) -> str:
    """Return the date of a `by_day` partition as `yyyy-MM-dd`."""
    return partition.rpartition("=")[2]
