"""Tests for row replacement in partitioned tables, including recovery from interrupted jobs."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.sources.catalog import BUCKETS_CONF_KEY, Warehouse
from spokehouse.sources.tables import PartitionedTable, read_latest_day, read_time_range
from tests.builders import (
    parse_timestamp,
    list_data_files,
    make_df,
    make_reading,
    values,
)

STORED_READINGS = [
    make_reading("A", "2024-01-31 23:40", 1),
    make_reading("B", "2024-01-31 23:40", 2),
    make_reading("A", "2024-01-31 23:59:59.999999", 3),
    make_reading("A", "2024-02-01 00:00", 4),
    make_reading("A", None, 5),
]
JANUARY_31_PARTITION = "batch_month=2024-01/batch_day=2024-01-31"


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.daily("history", schemas.HISTORY, "execution_date")
    table.overwrite(make_df(spark, STORED_READINGS))
    return table


def replace(table, *rows):
    incoming_df = make_df(table.spark, list(rows))
    table.replace(incoming_df, incoming_df.select("execution_date"))


def test_unwritten_table_reads_as_empty(warehouse):
    assert warehouse.history.read().schema == schemas.FEED_HISTORY
    assert warehouse.history.read().isEmpty() and warehouse.dim_station.read().isEmpty()


def test_replace_preserves_other_batches_and_rewrites_only_affected_partition(
    spark, table
):
    files_before = list_data_files(table.path)
    replace(table, make_reading("A", "2024-01-31 23:40", 9))
    assert values(table.read(), "bike_cnt") == [3, 4, 5, 9]
    assert values(spark.read.parquet(table.path), "bike_cnt") == [3, 4, 5, 9]
    assert all(
        JANUARY_31_PARTITION in file
        for file in files_before ^ list_data_files(table.path)
    )


def test_replace_appends_new_batch_without_rewriting_partition(table):
    files_before = list_data_files(table.path)
    replace(table, make_reading("A", "2024-01-31 23:50", 9))
    assert values(table.read(), "bike_cnt") == [1, 2, 3, 4, 5, 9]
    assert files_before < list_data_files(table.path)


def test_replace_with_no_keys_is_noop(table):
    files_before = list_data_files(table.path)
    replace(table)
    assert list_data_files(table.path) == files_before


def test_replace_can_delete_all_rows_in_partition(spark, table):
    table.replace(
        make_df(spark, []), make_df(spark, STORED_READINGS[3:]).select("execution_date")
    )
    assert values(table.read(), "bike_cnt") == [1, 2, 3]
    assert values(read_latest_day(table), "bike_cnt") == [1, 2, 3]


def test_failed_write_preserves_existing_rows(spark, table):
    incoming_df = make_df(spark, STORED_READINGS[:1]).repartition(2)
    failing_df = incoming_df.withColumn("shared", F.raise_error("made-up failure"))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(failing_df, incoming_df.select("execution_date"))
    assert values(table.read(), "bike_cnt") == [1, 2, 3, 4, 5]


def test_append_does_not_commit_task_output_from_killed_job(table):
    stale_output_dir = Path(
        table.path,
        "_temporary/0/task_202401010000000000000000000000000_0001_m_000000",
        JANUARY_31_PARTITION,
    )
    shutil.copytree(
        Path(table.path, JANUARY_31_PARTITION),
        stale_output_dir,
        ignore=shutil.ignore_patterns(".*"),
    )
    next(stale_output_dir.iterdir()).rename(
        stale_output_dir / "part-of-a-killed-job.parquet"
    )
    replace(table, make_reading("A", "2024-01-31 23:50", 9))
    assert values(table.read(), "bike_cnt") == [1, 2, 3, 4, 5, 9]


def test_interrupted_partition_overwrite_recovers_without_data_loss(
    spark, table, monkeypatch
):
    def delete_partition_and_fail(self, source, partitions):
        shutil.rmtree(Path(self.path, JANUARY_31_PARTITION))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            PartitionedTable, "_overwrite_partitions", delete_partition_and_fail
        )
        replace(table, make_reading("A", "2024-01-31 23:40", 9))
    assert values(table.read(), "bike_cnt") == [3, 4, 5, 9]

    replace(table, make_reading("A", "2024-01-31 23:50", 8))
    assert values(spark.read.parquet(table.path), "bike_cnt") == [3, 4, 5, 8, 9]


def test_rewrite_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="2024-02-01"):
        table.rewrite(
            {JANUARY_31_PARTITION},
            lambda existing_df: make_df(spark, STORED_READINGS[:4]),
        )
    assert values(table.read(), "bike_cnt") == [1, 2, 3, 4, 5]


def test_adjacent_time_ranges_are_disjoint_and_prune_partitions(table):
    january_df = read_time_range(
        table,
        "execution_date",
        parse_timestamp("2024-01-31 23:50"),
        parse_timestamp("2024-02-01"),
    )
    february_df = read_time_range(
        table,
        "execution_date",
        parse_timestamp("2024-02-01"),
        parse_timestamp("2024-03-01"),
    )
    assert (values(january_df, "bike_cnt"), values(february_df, "bike_cnt")) == (
        [3],
        [4],
    )
    assert all(JANUARY_31_PARTITION in file for file in january_df.inputFiles())


def test_station_table_preserves_original_bucket_count(spark, warehouse):
    session = spark.newSession()
    session.conf.set(BUCKETS_CONF_KEY, "20")
    entries_df = make_df(
        session,
        [{"station_id": str(station_id)} for station_id in range(300)],
        schemas.STATION_ENTRIES,
    )
    Warehouse(session, warehouse.root).station_entries.overwrite(entries_df)
    replacement_df = make_df(spark, [{"station_id": "7"}], schemas.STATION_ENTRIES)
    warehouse.station_entries.replace(
        replacement_df, replacement_df.select("station_id")
    )
    assert (
        len(warehouse.station_entries.partitions()),
        warehouse.station_entries.read().count(),
    ) == (20, 300)
