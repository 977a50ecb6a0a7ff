"""End-to-end CLI tests, from raw table ingestion to dashboard output."""

import pytest

from spokehouse import schemas
from spokehouse.cli import main
from spokehouse.plans import dashboard_sql, feeds_sql, quality_sql, storage_sql
from spokehouse.sources.catalog import raw_path
from tests.builders import parse_timestamp, values
from tests.comparison import assert_matches_sql

AS_OF_ARGS = ["--as-of", "2024-03-03T09:00:00+09:00"]


@pytest.fixture
def run(warehouse, sample_data):
    def run_command(command, table=None, *options):
        source_args = ["--source", raw_path(sample_data, table)] if table else []
        main([command, "--warehouse", warehouse.root, *source_args, *options])

    return run_command


@pytest.fixture
def imported(run):
    run("import-history", "bike_realtime")
    run("import-forecasts", "weather_realtime")


@pytest.mark.parametrize("command", ["load-stations", "follow-stations"])
def test_station_pages_are_loaded(warehouse, sample_data, run, command):
    run(command, "station_pages")
    assert_matches_sql(
        warehouse.history.read(), feeds_sql.LOADED_STATIONS_SQL, sample_data
    )


@pytest.mark.parametrize("command", ["load-forecasts", "follow-forecasts"])
def test_forecast_responses_are_loaded(warehouse, sample_data, run, command):
    run(command, "forecast_pages")
    stored_df = warehouse.forecasts.read().select(*schemas.FORECASTS.names)
    assert_matches_sql(stored_df, feeds_sql.LOADED_FORECASTS_SQL, sample_data)


def test_strict_check_exits_with_failed_check_name(run, imported):
    with pytest.raises(SystemExit, match=r"not_future\(created_at\)"):
        run("check", None, "--strict", *AS_OF_ARGS)


def test_rebuild_check_and_dashboard(
    spark, warehouse, sample_data, run, imported, capsys
):
    run("rebuild")
    run("check", None, *AS_OF_ARGS)
    run("dashboard", None, *AS_OF_ARGS)
    assert "not_future" in capsys.readouterr().out
    for panel, sql in {
        "header": dashboard_sql.DASHBOARD_HEADER_SQL,
        "station_map": dashboard_sql.STATION_MAP_SQL,
        "top_loaded_stations": dashboard_sql.TOP_LOADED_STATIONS_SQL,
        "station_preview": dashboard_sql.STATION_PREVIEW_SQL,
        "trailing_day_chart": dashboard_sql.TRAILING_DAY_CHART_SQL,
    }.items():
        assert_matches_sql(
            spark.read.parquet(warehouse.path(f"dashboard/{panel}")), sql, sample_data
        )


def test_cycle_loads_new_pages_into_hourly_mart(warehouse, sample_data, run, imported):
    run("cycle", "station_pages")
    assert_matches_sql(
        warehouse.hourly_mart.read(), feeds_sql.CYCLE_HOURLY_MART_SQL, sample_data
    )


def test_refresh_updates_hourly_mart_with_merged_snapshots(
    warehouse, sample_data, run, imported
):
    run("refresh")
    run("merge-snapshots", "bike_incoming")
    run("refresh")
    assert_matches_sql(
        warehouse.hourly_mart.read(), storage_sql.UPDATED_HOURLY_MART_SQL, sample_data
    )


@pytest.mark.parametrize("command", ["migrate", "load-stations", "follow-stations"])
def test_jobs_after_import_do_not_drop_or_duplicate_batches(
    warehouse, sample_data, run, command
):
    run("import-history", "bike_realtime")
    if command == "migrate":
        run(command, "bike_realtime_text", *AS_OF_ARGS)
        preferred = "bike_realtime"
        fallback = f"({storage_sql.MIGRATED_HISTORY_SQL})"
    else:
        run(command, "station_pages")
        preferred = f"({feeds_sql.LOADED_STATIONS_SQL})"
        fallback = "bike_realtime"
    merged_sql = f"FROM {preferred} UNION ALL BY NAME FROM {fallback} ANTI JOIN {preferred} USING (execution_date)"
    columns = ", ".join(schemas.HISTORY.names)
    assert_matches_sql(
        warehouse.history.read().drop("feed_id"),
        f"SELECT {columns} FROM ({merged_sql})",
        sample_data,
    )


def test_cycle_for_single_timestamp_loads_only_that_batch(warehouse, run):
    run("cycle", "station_pages", "--start", "2024-03-03T08:50:00+09:00")
    assert set(values(warehouse.history.read(), "execution_date")) == {
        parse_timestamp("2024-03-02 23:50")
    }


def test_runs_declared_check_and_lists_failing_rows(warehouse, run, tmp_path, capsys):
    run("import-history", "bike_realtime")
    (tmp_path / "checks.toml").write_text(
        '[stg_bike_realtime]\nlatitude = ["not_null", "not_null"]'
    )
    with pytest.raises(SystemExit, match=r"not_null\(latitude\)"):
        run(
            "check-declared",
            None,
            "--checks",
            str(tmp_path / "checks.toml"),
            "--strict",
        )
    assert warehouse.check_report.read().count() == 1
    run("failures", None, "--of", "stg_bike_realtime", "latitude", "not_null")
    assert "NULL" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("declaration", "message"),
    [
        ("nowhere.station_id = ['unique']", "Unknown table"),
        ("dim_station.nothing = ['unique']", "Unknown column"),
        ("dim_station.station_id = ['pretty']", "Unknown check"),
        ("dim_station.station_id = ['non_negative']", "does not apply"),
    ],
)
def test_rejects_invalid_check_declaration(
    warehouse, run, tmp_path, declaration, message
):
    (tmp_path / "checks.toml").write_text(declaration)
    with pytest.raises(ValueError, match=message):
        run("check-declared", None, "--checks", str(tmp_path / "checks.toml"))
    assert not warehouse.check_report.exists()


def test_named_query_writes_result(spark, sample_data, tmp_path):
    output_path = str(tmp_path / "gaps")
    main(
        [
            "query",
            "--name",
            "missing_batches",
            "--data",
            sample_data,
            "--output",
            output_path,
        ]
    )
    assert_matches_sql(
        spark.read.parquet(output_path), quality_sql.MISSING_BATCHES_SQL, sample_data
    )
