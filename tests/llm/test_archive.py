"""Tests for WARC records, WARC files and the content-addressed archive. All pages are synthetic."""

import base64
import gzip
import hashlib
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from spokehouse.llm.archive import read_archive, write_archive
from spokehouse.llm.queries import archived_pages
from spokehouse.llm.queries_sql import ARCHIVED_PAGES_SQL
from spokehouse.llm.warc import read_warc, build_response_records, write_warc
from spokehouse.sources.catalog import raw_path
from tests.builders import values
from tests.comparison import assert_same_table
from tests.llm.builders import (
    read_input_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

PAGE_COLUMNS = "page_id bigint, url string, html string"
RECORD_COLUMNS = ("record_no", "header", "payload")
PAGES = [
    (5, "https://a.invalid/", "<p>é漢</p>"),
    (3, "https://b.invalid/é", "<p>é漢</p>"),
    (3, "https://b.invalid/é", "<p>é漢</p>"),
    (None, "https://c.invalid/", "<p>é漢</p>"),
    (7, None, None),
    (8, "https://d.invalid/\r\nContent-Length: 1", ""),
    (
        9,
        "https://e.invalid/%s",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + generate_text(1, 100_000),
    ),
]


@pytest.fixture
def records(spark):
    return build_response_records(
        with_conflicting_columns(table(spark, PAGES, PAGE_COLUMNS))
    )


def test_headers_have_correct_content_length_and_digest(records):
    for _, header, payload in values(records):
        warc_header, http_header, _ = header.split(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in warc_header.split(b"\r\n")[1:])
        assert int(fields[b"Content-Length"]) == len(http_header) + 4 + len(payload)
        assert fields[b"WARC-Payload-Digest"] == b"sha1:" + base64.b32encode(
            hashlib.sha1(payload).digest()
        )
        assert re.fullmatch(
            rb"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields[b"WARC-Record-ID"]
        )


def test_archive_deduplicates_payloads_and_round_trips_records(
    spark, records, tmp_path
):
    write_archive(with_conflicting_columns(records), str(tmp_path))
    restored_df = read_archive(spark, str(tmp_path))
    assert values(restored_df, *RECORD_COLUMNS) == values(records)
    assert spark.read.parquet(str(tmp_path / "payloads")).count() == 3
    assert values(
        restored_df.filter("record_type = 'revisit'"), "record_no", "refers_to"
    ) == [(5, 3), (8, 7), (None, 3)]


def test_empty_input_produces_empty_archive(spark, records, tmp_path):
    write_archive(records.limit(0), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("part", "damage", "message"),
    [
        ("payloads", lambda df: df.filter("first_record != 9"), "missing"),
        (
            "payloads",
            lambda df: df.withColumn("compressed", F.lit(df.first().compressed)),
            "damaged",
        ),
        (
            "headers",
            lambda df: df.withColumn("header", F.lit(b"WARC/1.1\r\n\r\n")),
            "damaged",
        ),
    ],
)
def test_read_archive_detects_corruption(
    spark, records, tmp_path, part, damage, message
):
    write_archive(records, f"{tmp_path}/sound")
    for name in ("payloads", "headers"):
        df = spark.read.parquet(f"{tmp_path}/sound/{name}")
        (damage(df) if name == part else df).write.parquet(f"{tmp_path}/damaged/{name}")
    with pytest.raises(Exception, match=message):
        read_archive(spark, f"{tmp_path}/damaged").collect()


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_warc_files_round_trip_arbitrary_bytes(spark, records, tmp_path, compression):
    header = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 256\r\n\r\n"
    all_bytes_df = table(
        spark,
        [(0, header, bytes(range(256)))],
        "record_no bigint, header binary, payload binary",
    )
    records = records.union(all_bytes_df)
    write_warc(records, f"{tmp_path}/warc", records_per_file=3, compression=compression)
    assert values(read_warc(spark, f"{tmp_path}/warc"), *RECORD_COLUMNS[1:]) == values(
        records, *RECORD_COLUMNS[1:]
    )


def test_read_warc_supports_multi_member_gzip_and_rejects_truncated_files(
    spark, records, tmp_path
):
    serialized_records = [
        header + payload + b"\r\n\r\n" for _, header, payload in values(records)
    ]
    (tmp_path / "whole.warc.gz").write_bytes(
        b"".join(map(gzip.compress, serialized_records))
    )
    assert values(read_warc(spark, str(tmp_path)), *RECORD_COLUMNS[1:]) == values(
        records, *RECORD_COLUMNS[1:]
    )
    (tmp_path / "cut.warc").write_bytes(serialized_records[0][:-6])
    with pytest.raises(Exception, match="Malformed"):
        read_warc(spark, str(tmp_path)).collect()


def test_archived_pages_matches_reference_sql(spark, sample_data, tmp_path):
    sample_pages = read_input_rows(sample_data, "pages", "page_id", "url", "html")
    duplicates = [
        (-1, None, sample_pages[0][2]),
        (1001, None, sample_pages[1][2]),
        (1002, None, None),
        (1003, None, ""),
    ]
    table(spark, sample_pages + duplicates, PAGE_COLUMNS).write.parquet(
        path := raw_path(str(tmp_path), "pages")
    )
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{path}/*.parquet'")
        expected = connection.sql(ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_table(archived_pages(spark, str(tmp_path)).toArrow(), expected)
