"""A content-addressed archive of WARC records.

The `payloads` table stores deduplicated, compressed payloads keyed by SHA-256. The `headers` table stores every
record's header byte for byte, with its payload's content address. Joining the two reconstructs the original records.
"""

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.batches import (
    split_batches,
    replace_column_in_batch,
    replace_column_in_schema,
    slices_by_weight,
)
from spokehouse.operators.relational import first_per_key
from spokehouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

_CHUNK_BYTES = 1 << 20


def write_archive(records: DataFrame, path: str) -> None:
    """Write records with `record_no`, `header` and `payload` columns to a new archive directory at `path`.

    Payloads are compressed and deduplicated within each task before the shuffle, so a heavily duplicated payload
    does not cause skew. Headers are written last, so once they exist, every payload they reference also exists.

    Null headers and payloads are stored as empty bytes. All rows are kept, even with a duplicate or null `record_no`.
    Other columns are ignored, and empty input produces an empty archive.
    """
    filled = records.select(
        "record_no",
        *(F.coalesce(name, F.lit(b"")).alias(name) for name in ("header", "payload")),
    )
    hashed = filled.withColumn("address", F.unhex(F.sha2("payload", 256)))

    first_record = F.col("record_no").alias("first_record")
    size = F.length("payload").alias("size")
    raw_payloads = hashed.select("address", first_record, size, "payload")
    compressed = raw_payloads.mapInArrow(
        _compress_payloads,
        replace_column_in_schema(raw_payloads, "payload", "compressed binary"),
    )
    payloads = first_per_key(
        compressed, ["address"], [F.asc_nulls_last("first_record")]
    )
    payloads.write.parquet(f"{path}/payloads", compression="none")

    checksum = F.crc32(F.concat("header", "payload")).alias("checksum")
    hashed.select("record_no", "header", "address", checksum).write.parquet(
        f"{path}/headers", compression="zstd"
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read every archived record as `record_no`, `record_type`, `refers_to`, original `header` and full `payload`.

    Among records that share a payload, those with the lowest `record_no` (including ties) have type 'response'.
    The rest have type 'revisit' and refer to that record number. Nulls sort last.

    Each payload is verified against its content address, and each reconstructed record against the original's
    checksum, which also detects hash collisions. Missing or corrupt data raises an error.
    """
    headers, payloads = (
        spark.read.parquet(f"{path}/{table}") for table in ("headers", "payloads")
    )
    is_revisit = ~F.col("record_no").eqNullSafe(F.col("first_record"))
    # Both sides are plain table scans, so AQE can split header partitions skewed by a heavily duplicated payload.
    joined = headers.join(payloads, "address", "left").select(
        "record_no",
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(is_revisit, F.col("first_record")).alias("refers_to"),
        "header",
        "address",
        "checksum",
        "size",
        "compressed",
    )
    records = joined.mapInArrow(
        _decompress_payloads,
        replace_column_in_schema(joined, "compressed", "payload binary"),
    )
    return records.drop("address", "checksum", "size")


def _compress_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "payload", _CHUNK_BYTES):
        payloads = chunk["payload"].to_pylist()
        compressed = {payload: zlib.compress(payload, 1) for payload in set(payloads)}
        yield replace_column_in_batch(
            chunk,
            "payload",
            compressed=pa.array(map(compressed.get, payloads), pa.binary()),
        )


def _decompress_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices_by_weight(
            batch["size"].fill_null(0).to_numpy(), _CHUNK_BYTES
        ):
            payloads = pa.array(
                map(_decompress_and_verify, batch[row_slice].to_pylist()), pa.binary()
            )
            yield replace_column_in_batch(
                batch[row_slice], "compressed", payload=payloads
            )


def _decompress_and_verify(record: dict) -> bytes:
    if record["compressed"] is None:
        raise ValueError(f"The payload of record {record['record_no']} is missing.")
    payload = zlib.decompress(record["compressed"])
    checksum = zlib.crc32(payload, zlib.crc32(record["header"]))
    if (
        hashlib.sha256(payload).digest() != record["address"]
        or checksum != record["checksum"]
    ):
        raise ValueError(f"Record {record['record_no']} is damaged.")
    return payload
