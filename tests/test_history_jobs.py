"""Tests for history migration, history merges and incremental mart refreshes."""

from pathlib import Path

import pytest

from spokehouse import schemas
from spokehouse.jobs import history, marts, refresh
from spokehouse.operators.quality import quality_report
from spokehouse.operators.staging import to_readings, stage_stations
from spokehouse.operators.stations import build_station_dimension, status_fact
from spokehouse.operators.usage import (
    find_affected_hours,
    build_batch_spans,
    build_hourly_usage_weather,
)
from spokehouse.plans.inputs import DEFAULT_AS_OF, Inputs
from spokehouse.sources.tables import PartitionedTable
from tests.builders import (
    parse_timestamp,
    list_data_files,
    get_partition_days,
    make_forecast,
    make_df,
    make_reading,
    values,
    write_rows,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def text_table(tmp_path):
    rows = [
        {"bike_cnt": "07", "execution_date": parse_timestamp("2024-12-31 23:59:59")},
        {"bike_cnt": "", "execution_date": parse_timestamp("2025-01-01 00:00")},
        {"bike_cnt": "1,200", "execution_date": parse_timestamp("2025-01-01 00:00")},
        {"bike_cnt": "1", "execution_date": parse_timestamp("2027-01-01 00:00")},
        {"bike_cnt": "1", "execution_date": None},
    ]
    return write_rows(tmp_path / "old.parquet", rows, schemas.TEXT_HISTORY)


def assert_marts_match_full_rebuild(warehouse, forecasts_df):
    staged_df = stage_stations(warehouse.history.read())
    assert_same_rows(
        warehouse.hourly_mart.read(),
        build_hourly_usage_weather(staged_df, forecasts_df),
    )
    assert_same_rows(warehouse.dim_station.read(), build_station_dimension(staged_df))
    assert_same_rows(warehouse.status_fact.read(), status_fact(staged_df))
    assert_same_rows(
        warehouse.quality_report.read(), quality_report(staged_df, DEFAULT_AS_OF)
    )


def merge_and_refresh(warehouse, incoming_df, forecasts_df):
    history.replace_snapshot(warehouse, incoming_df)
    refresh.refresh_marts(warehouse, forecasts_df, DEFAULT_AS_OF)


def test_migration_is_idempotent_and_leaves_source_unchanged(
    spark, warehouse, text_table
):
    original_bytes = Path(text_table).read_bytes()
    for _ in range(2):
        history.migrate_history(spark, text_table, warehouse.root, DEFAULT_AS_OF)
    assert values(
        spark.read.parquet(warehouse.history.path), "batch_month", "bike_cnt"
    ) == [
        ("2024-12", 7),
        ("2025-01", None),
    ]
    assert values(warehouse.quarantined_text.read(), "reason") == [
        "invalid_bike_cnt",
        "no_time",
        "time_out_of_range",
    ]
    assert Path(text_table).read_bytes() == original_bytes


def test_migration_preserves_existing_batches_and_inserts_new_ones(
    spark, warehouse, text_table
):
    history.write_monthly(
        warehouse, make_df(spark, [make_reading("typed", "2025-01-01 00:00", 3)])
    )
    history.migrate_history(spark, text_table, warehouse.root, DEFAULT_AS_OF)
    assert values(warehouse.history.read(), "station_id", "bike_cnt") == [
        ("typed", 3),
        (None, 7),
    ]
    assert values(warehouse.skipped_history.read(), "execution_date") == [
        parse_timestamp("2025-01-01 00:00")
    ]


def test_migration_publishes_nothing_on_row_count_mismatch(
    spark, warehouse, text_table, monkeypatch
):
    write_monthly = history.write_monthly
    monkeypatch.setattr(
        history,
        "write_monthly",
        lambda staging, df: write_monthly(staging, df.limit(1)),
    )
    with pytest.raises(history.RowCountMismatch):
        history.migrate_history(spark, text_table, warehouse.root, DEFAULT_AS_OF)
    assert list(Path(warehouse.root).iterdir()) == []


def test_full_rebuild_overwrites_previous_build(spark, warehouse):
    forecasts_df = make_df(spark, [], schemas.FORECASTS)
    for row in (
        make_reading("A", "2023-05-01 10:00", 1),
        make_reading("B", "10:00", 1),
    ):
        marts.materialize_marts(make_df(spark, [row]), forecasts_df, warehouse.root)
    assert values(marts.relation_counts(warehouse), "row_count") == [0, 1, 1, 1, 1]
    assert values(spark.sql("SELECT station_id FROM stg_bike_realtime")) == ["B"]


def test_affected_hours_include_changed_hour_and_next_reading_per_station(spark):
    regular_readings = [
        make_reading("A", f"{hour:02}:{minute}0", 1)
        for hour in range(8, 20)
        for minute in range(6)
    ]
    sparse_readings = [
        make_reading("B", "08:00", 9),
        make_reading("B", "17:30", 1),
        make_reading("B", "18:30", 1),
    ]
    spans_df = build_batch_spans(
        to_readings(make_df(spark, regular_readings + sparse_readings))
    )
    assert values(
        find_affected_hours(spans_df, make_df(spark, [make_reading("A", "10:20", 1)]))
    ) == [parse_timestamp("10:00"), parse_timestamp("17:00")]


def test_refresh_propagates_deletion_to_next_reading_weeks_later(
    spark, warehouse, monkeypatch
):
    forecasts_df = make_df(spark, [], schemas.FORECASTS)
    existing_rows = [
        make_reading("A", "2024-01-01 10:00", 20),
        make_reading("A", "2024-01-15 10:00", 9),
        make_reading("A", "2024-02-20 10:00", 4),
        make_reading("B", "2024-01-01 10:00", 3, station_name="old name"),
        make_reading("B", "2024-01-15 10:00", 8, station_name="withdrawn name"),
        make_reading("C", "2024-01-15 10:00", 8),
        make_reading("C", None, 2),
    ]
    history.write_monthly(warehouse, make_df(spark, existing_rows))
    refresh.refresh_marts(warehouse, forecasts_df, DEFAULT_AS_OF)
    assert values(warehouse.hourly_mart.read(), "estimated_rentals") == [0, 5, 6, 11]

    correction_df = make_df(spark, [make_reading("D", "2024-01-15 10:00", 1)])
    original_rewrite = PartitionedTable.rewrite

    def fail_on_hourly_mart(table, *args):
        if table.path == warehouse.hourly_mart.path:
            raise InterruptedError
        original_rewrite(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "rewrite", fail_on_hourly_mart)
        merge_and_refresh(warehouse, correction_df, forecasts_df)
    merge_and_refresh(warehouse, correction_df, forecasts_df)

    assert values(warehouse.hourly_mart.read(), "estimated_rentals") == [0, 0, 0, 16]
    assert_marts_match_full_rebuild(warehouse, forecasts_df)


def test_incremental_refresh_matches_full_rebuild_on_edge_cases(
    spark, warehouse, odd_data
):
    inputs = Inputs(spark, odd_data)
    history.write_monthly(warehouse, inputs.history)
    for load_filter in ("hour(created_at) < 5", "hour(created_at) >= 5"):
        merge_and_refresh(
            warehouse, inputs.raw("bike_incoming").filter(load_filter), inputs.forecasts
        )
        assert_marts_match_full_rebuild(warehouse, inputs.forecasts)


def test_refresh_after_full_rebuild_ignores_stale_summaries(spark, warehouse):
    forecasts_df = make_df(spark, [], schemas.FORECASTS)
    merge_and_refresh(
        warehouse,
        make_df(spark, [make_reading("A", "2024-01-01 10:00", 20)]),
        forecasts_df,
    )
    history.replace_snapshot(
        warehouse, make_df(spark, [make_reading("A", "2024-01-01 10:00", 7)])
    )
    marts.write_marts(warehouse, warehouse.history.read(), forecasts_df)
    merge_and_refresh(
        warehouse,
        make_df(spark, [make_reading("A", "2024-01-02 10:00", 5)]),
        forecasts_df,
    )
    assert values(warehouse.hourly_mart.read(), "estimated_rentals") == [0, 2]


def test_refresh_after_import_discards_previous_history(spark, warehouse):
    forecasts_df = make_df(spark, [], schemas.FORECASTS)
    for row in (
        make_reading("A", "2023-05-01 10:00", 9, racks=-1),
        make_reading("A", "10:00", 1),
    ):
        history.write_monthly(warehouse, make_df(spark, [row]))
        refresh.refresh_marts(warehouse, forecasts_df, DEFAULT_AS_OF)
    assert_marts_match_full_rebuild(warehouse, forecasts_df)


@pytest.fixture
def three_months(spark, warehouse):
    """Write three months of history in which station B has no readings after January 1."""
    days = [f"2024-{month:02}-{day:02} 10:00" for month in (1, 2, 3) for day in (1, 15)]
    rows = [
        make_reading("B", days[0], 9),
        *(make_reading("A", day, 20 - i) for i, day in enumerate(days)),
    ]
    history.write_monthly(warehouse, make_df(spark, rows))


def list_earlier_partition_files(warehouse):
    return {
        file
        for file in list_data_files(warehouse.root)
        if "batch_month=2024-01" in file or "=2024-02" in file
    }


def test_new_batch_reads_only_its_daily_history_partition(
    spark, warehouse, three_months, opened_folders
):
    forecasts_df = make_df(spark, [], schemas.FORECASTS)
    incoming_df = make_df(spark, [make_reading("B", "2024-03-15 10:10", 2)])
    refresh.initialize_hourly_mart(warehouse, forecasts_df)
    files_before = list_earlier_partition_files(warehouse)
    opened_folders.clear()
    history.replace_snapshot(warehouse, incoming_df)
    refresh.refresh_hourly_mart(warehouse, incoming_df, forecasts_df)

    assert get_partition_days(
        {folder for folder in opened_folders if "/raw/" in folder}
    ) == {"2024-03-15"}
    assert list_earlier_partition_files(warehouse) == files_before
    rebuilt_df = build_hourly_usage_weather(
        stage_stations(warehouse.history.read()), forecasts_df
    )
    assert_same_rows(warehouse.hourly_mart.read(), rebuilt_df)


def test_incremental_refresh_skips_old_partitions_and_handles_late_batches(
    spark, warehouse, three_months, opened_folders
):
    forecasts_df = make_df(spark, [], schemas.FORECASTS)
    refresh.refresh_marts(warehouse, forecasts_df, DEFAULT_AS_OF)
    merge_and_refresh(
        warehouse,
        make_df(spark, [make_reading("A", "2024-03-15 10:10", 7)]),
        forecasts_df,
    )
    files_before = list_earlier_partition_files(warehouse)
    for time, expected_days in (
        ("00:00", {"2024-03-15", "2024-03-16"}),
        ("00:10", {"2024-03-16"}),
    ):
        opened_folders.clear()
        merge_and_refresh(
            warehouse,
            make_df(spark, [make_reading("B", f"2024-03-16 {time}", 2)]),
            forecasts_df,
        )
        assert get_partition_days(opened_folders) == expected_days
    assert list_earlier_partition_files(warehouse) == files_before
    assert_marts_match_full_rebuild(warehouse, forecasts_df)

    forecasts_df = make_df(
        spark, [make_forecast("0200", "1000", "TMP", "4")], schemas.FORECASTS
    )
    merge_and_refresh(
        warehouse,
        make_df(spark, [make_reading("B", "2024-02-15 10:00", 30)]),
        forecasts_df,
    )
    assert_marts_match_full_rebuild(warehouse, forecasts_df)


def test_failed_initial_refresh_preserves_published_marts(
    spark, warehouse, three_months, monkeypatch
):
    forecasts_df = make_df(spark, [], schemas.FORECASTS)
    marts.write_marts(warehouse, warehouse.history.read(), forecasts_df)
    monkeypatch.setattr(PartitionedTable, "_rewrite", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        refresh.refresh_marts(warehouse, forecasts_df, DEFAULT_AS_OF)
    assert (
        warehouse.status_fact.read().count(),
        warehouse.hourly_mart.read().count(),
    ) == (7, 6)
