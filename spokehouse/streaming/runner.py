"""Helpers for streaming files from the landing zone and running `foreachBatch` jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spokehouse.scratch import scratch_space
from spokehouse.sources.catalog import Warehouse
from spokehouse.sources.files import FileSystemClient, escape_glob


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet stream from `path`, which is either a directory (scanned recursively) or a single file."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if FileSystemClient(spark).is_file(path):
        # The file source rejects a plain file path but accepts a glob that matches only that file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{escape_glob(parent_dir)}{separator}{{{escape_glob(file_name)}}}"
    return reader.parquet(path).select(*schema.names)


def start_job(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch, checkpointed in the warehouse under `name`.

    `every` is a trigger interval such as `10 minutes`. Without it, the job processes all available data and
    stops. In both modes, a restarted job resumes from its checkpoint.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(warehouse.spark):
            process_batch(batch_df)

    return (
        stream.writeStream.foreachBatch(run_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.path(f"checkpoints/{name}"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
