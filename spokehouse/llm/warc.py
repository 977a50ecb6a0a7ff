"""Build, read and write WARC records (ISO 28500) as DataFrames.

Each record is a row with binary `header` and `payload` columns. The header contains everything before the payload,
including the HTTP header if present. In a file, each record is terminated by two CRLFs.
"""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.corpus import null_to_empty
from spokehouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_RECORD_END = "\r\n\r\n"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_WARC_HEADER = (
    "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:%s>\r\nWARC-Date: %s\r\nWARC-Target-URI: %s\r\n"
    "WARC-Payload-Digest: sha1:%s\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: %d\r\n\r\n"
)
_RECORDS_PER_BATCH = 256


def base32(sha1: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to the base32 encoding used in WARC headers."""
    groups = [
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def build_response_records(
    pages: DataFrame, captured_at: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build a WARC response record from each row's `page_id`, `url` and `html`, using the page id as `record_no`.

    Null HTML becomes an empty payload, and a null URL becomes `about:blank`. Control characters are stripped from URLs
    to prevent header injection. Record ids are derived from the content, so reruns produce identical bytes and
    duplicate rows produce identical records. Other columns are ignored.
    """
    url = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x1F\x7F]", ""
    )
    responses = pages.select(
        "page_id",
        url.alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    responses = responses.withColumns(
        {
            "sha1": F.sha1("payload"),
            "http": F.format_string(_HTTP_HEADER, F.length("payload")),
        }
    )
    record_hash = F.md5(F.concat_ws(" ", "page_id", "url", "sha1"))
    record_id = F.regexp_replace(
        record_hash, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    content_length = F.length("http") + F.length("payload")
    header = F.format_string(
        _WARC_HEADER,
        record_id,
        F.lit(captured_at),
        "url",
        base32(F.col("sha1")),
        content_length,
    )
    return responses.select(
        F.col("page_id").alias("record_no"),
        F.concat(header, "http").cast("binary").alias("header"),
        "payload",
    )


def write_warc(
    records: DataFrame,
    output_dir: str,
    records_per_file: int = 10_000,
    compression: str = "gzip",
) -> None:
    """Write records to WARC files in a new directory, using whole-file compression unless `compression` is 'none'.

    Spark's text writer passes the bytes through and commits the files, so a failed task leaves no partial archive.
    """
    lines = records.select(F.concat("header", "payload").cast("string"))
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, compression=compression, lineSep=_RECORD_END
    )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all plain or gzipped WARC files in `input_dir`. `record_no` combines the file path and the record index.

    Each task holds one compressed file at a time, which Spark limits to 2 GB. A malformed file raises an error.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                records = _parse_records(
                    gzip.open(stream)
                    if stream.peek(2).startswith(b"\x1f\x8b")
                    else stream
                )
                for chunk in batched(enumerate(records), _RECORDS_PER_BATCH):
                    rows = [
                        {"record_no": f"{path}#{record_idx:010}", **record}
                        for record_idx, record in chunk
                    ]
                    yield pa.RecordBatch.from_pylist(rows)

    files = spark.read.format("binaryFile").load(input_dir).select("path", "content")
    return files.mapInArrow(
        parse_files, "record_no string, header binary, payload binary"
    )


def _parse_records(stream: BinaryIO) -> Iterator[dict[str, bytes]]:
    while header := stream.readline():
        while (
            header.startswith(b"WARC/")
            and not header.endswith(b"\r\n\r\n")
            and (line := stream.readline())
        ):
            header += line
        length_match = re.search(rb"(?im)^Content-Length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else None
        if block is None or stream.read(len(_RECORD_END)) != _RECORD_END.encode():
            raise ValueError(f"Malformed WARC record: {header[:200]!r}")
        is_http = re.search(rb"(?im)^Content-Type:[ \t]*application/http", header)
        payload_start = re.search(rb"\r?\n\r?\n|\Z", block).end() if is_http else 0
        yield {
            "header": header + block[:payload_start],
            "payload": block[payload_start:],
        }
