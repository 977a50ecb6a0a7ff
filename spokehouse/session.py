"""Spark session utilities and the shared directory for intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh generates about 400 classes. With the default cache size of 100, they would be recompiled every time.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Snapshots and responses are about 40x larger in memory than on disk, and also compress well in a shuffle.
# With Spark's default partition sizes, a task gets more data than it can sort without spilling.
_TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

# AQE coalesces an aggregation's small partitions but never splits large ones, so a shuffle starts with one partition
# per this many bytes of a raw table. The library records the count it set, to distinguish it from a user override.
_BYTES_PER_PARTITION = 8 << 20
_INITIAL_PARTITIONS_CONF_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_MANAGED_INITIAL_PARTITIONS_CONF_KEY = "spark.spokehouse.initialPartitionNum"

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Snapshots compress to a few bytes per row, so a file costs far more to process than its size suggests.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.sources.fileCompressionFactor": "5",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A landed page can be about 250 KB, and a task holds a whole batch of them in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # The large aggregations have almost as many keys as rows, so lookups in the small first-level hash map just miss.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session, applying this library's tuning defaults to settings the cluster has not configured.

    The tuning does not affect results, so any other session works too.
    """
    builder = SparkSession.builder.appName("spokehouse").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key in _DEFAULT_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, _DEFAULT_SETTINGS[key])
    return spark


def configure_task_sizes(spark: SparkSession) -> None:
    """Reduce the session's partition sizes to suit the warehouse tables, unless they are already configured."""
    for key, size in _TASK_SIZE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)


def scale_shuffle_partitions(spark: SparkSession, table_bytes: int) -> None:
    """Scale up the initial shuffle partition count with table size to bound task size, unless the user has set it."""
    current = spark.conf.get(_INITIAL_PARTITIONS_CONF_KEY, None)
    if current != spark.conf.get(_MANAGED_INITIAL_PARTITIONS_CONF_KEY, None):
        return
    num_partitions = table_bytes // _BYTES_PER_PARTITION
    if num_partitions > get_initial_shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS_CONF_KEY, num_partitions)
        spark.conf.set(_MANAGED_INITIAL_PARTITIONS_CONF_KEY, num_partitions)


def get_initial_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces the small ones."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session falls back to a temporary directory."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return local_folder()
    raise RuntimeError(
        f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors share."
    )


@cache
def local_folder() -> str:
    """Return this process's local temporary directory. It is not shared across a cluster."""
    return tempfile.mkdtemp(prefix="spokehouse-")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` and unpersist it on exit. Lost cache blocks are recomputed from their lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that small stages do not leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
