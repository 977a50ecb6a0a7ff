"""Intermediate results, materialized as tables in the shared directory so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from spokehouse.session import get_shared_dir
from spokehouse.sources.files import FileSystemClient

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to the shared directory and return a DataFrame that reads it back.

    Like a checkpoint, this truncates the lineage. Unlike a checkpoint, it replaces Spark's size estimate with
    the actual size, so a later join broadcasts the table if it is small. Otherwise the join reshuffles it,
    which lets adaptive query execution (AQE) split a skewed key on the other side of the join.
    """
    return _write_and_reload(_scratch_folder.get(), df)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch space and delete all tables materialized in it on exit.

    Yields a function that materializes a result in the enclosing scope, so that it remains usable after exit.
    """
    outer_dir = _scratch_folder.get()
    with FileSystemClient(spark).new_folder(
        get_shared_dir(spark), "scratch"
    ) as scratch_dir:
        token = _scratch_folder.set(scratch_dir.path)
        try:
            yield lambda result: _write_and_reload(outer_dir, result)
        finally:
            _scratch_folder.reset(token)


def self_contained(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to run in a scratch space, so only its result stays in the shared directory."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        with scratch_space(df.sparkSession) as materialize_result:
            return materialize_result(operator(df, *args, **kwargs))

    return wrapper


def _write_and_reload(base_dir: str | None, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    path = f"{base_dir or get_shared_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
