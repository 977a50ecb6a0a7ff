"""Helpers for tasks that work on Arrow batches with numpy."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from spokehouse.session import register_pickle_by_value

register_pickle_by_value(__name__)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that `column` holds about `size` bytes or elements in each. A row is never split."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        for part in slices_by_weight(lengths.fill_null(0).to_numpy() + 1, size):
            yield batch[part]


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices, each of which weighs at most `limit` without its first element."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(weights, dtype=np.int64) // limit, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(weights)]))


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges from each start, `counts` long, one after another."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all `strings`, and the place where each begins followed by the end of the last."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def replace_column_in_schema(rows: DataFrame, column: str, added: str) -> StructType:
    """The schema of `rows` without `column`, followed by the columns that the DDL text `added` declares."""
    return StructType(
        rows.drop(column).schema.fields + StructType.fromDDL(added).fields
    )


def replace_column_in_batch(
    batch: pa.RecordBatch, column: str, **added: pa.Array
) -> pa.RecordBatch:
    """The batch without `column`, followed by the `added` columns."""
    return pa.record_batch(
        {name: batch[name] for name in batch.schema.names if name != column} | added
    )
