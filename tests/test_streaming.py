"""Check that streaming jobs converge to the batch result regardless of row order, batching, duplicates or replays."""

from pathlib import Path
from random import Random

import pytest

from spokehouse import schemas
from spokehouse.plans import streams
from spokehouse.plans.inputs import Inputs
from spokehouse.session import get_shared_dir
from spokehouse.sources.catalog import RAW_SCHEMAS, raw_path
from spokehouse.sources.tables import UNDATED
from spokehouse.streaming.alerts import alerts_table, stream_empty_alerts
from spokehouse.streaming.runner import read_landing_stream
from spokehouse.streaming.serving import staged_table, stream_staged_readings
from tests.builders import (
    parse_timestamp,
    get_partition_days,
    make_forecast,
    make_reading,
    make_station_body,
    make_station_element,
    make_station_page,
    values,
    write_rows,
)


class LandingSimulator:
    """Simulate a landing directory where each delivery appends one file to every raw table."""

    def __init__(self, folder: Path):
        self.folder, self._deliveries = str(folder), 0

    def deliver(self, **tables: list[dict]) -> None:
        self._deliveries += 1
        for name, schema in RAW_SCHEMAS.items():
            write_rows(
                f"{raw_path(self.folder, name)}/{self._deliveries}.parquet",
                tables.get(name, []),
                schema,
            )


@pytest.fixture
def landing(tmp_path):
    return LandingSimulator(tmp_path / "landing")


def delete_last_commit(warehouse):
    """Delete the last checkpoint commit to simulate a crash after writing and force a micro-batch replay."""
    (commits_dir,) = Path(warehouse.path("checkpoints")).glob("*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_late_failure_falls_back_to_last_successful_run(spark, warehouse, landing):
    def ingest_and_get_stations(*pages):
        landing.deliver(station_pages=list(pages))
        return values(
            streams.stream_station_load(spark, landing.folder, warehouse.root),
            "station_id",
        )

    old_run, new_run = ({"run_at": time} for time in ("10:10", "15:00"))
    failed_page = {"body": None, "start_index": 3, "http_status": 503}
    assert ingest_and_get_stations(
        make_station_page(3, make_station_body(make_station_element("new")), **new_run)
    ) == ["new"]
    assert ingest_and_get_stations(
        make_station_page(1, make_station_body(make_station_element("old")), **old_run)
    ) == ["new"]
    assert ingest_and_get_stations(make_station_page(4, **new_run, **failed_page)) == [
        "old"
    ]
    assert ingest_and_get_stations(make_station_page(2, **old_run, **failed_page)) == []
    assert values(warehouse.dropped_runs.read(), "reason") == ["http_error"] * 2


def test_late_rows_create_update_and_retract_alerts(spark, warehouse, landing):
    def ingest_and_get_alerts(*levels):
        landing.deliver(
            bike_realtime=[make_reading("A", time, bikes) for time, bikes in levels]
        )
        alerts_df = streams.stream_empty_alerts(spark, landing.folder, warehouse.root)
        return values(alerts_df, "empty_since", "alert_at", "cleared_at")

    empty_since = "2023-12-31 23:50"
    restocked_at = "2024-01-01 00:10"
    alert_at = "2024-01-01 00:20"
    cleared_at = "2024-01-09 08:00"
    assert ingest_and_get_alerts((empty_since, 0)) == []
    assert ingest_and_get_alerts((alert_at, 0)) == [
        (parse_timestamp(empty_since), parse_timestamp(alert_at), None)
    ]
    assert ingest_and_get_alerts((cleared_at, 3)) == [
        (
            parse_timestamp(empty_since),
            parse_timestamp(alert_at),
            parse_timestamp(cleared_at),
        )
    ]
    assert ingest_and_get_alerts((restocked_at, 1)) == []


def test_in_order_alert_batch_skips_historical_partitions(
    spark, warehouse, landing, opened_folders
):
    daily_levels = [("08:00", 0), ("09:00", 0), ("10:00", 5), ("23:00", 0)]
    landing.deliver(
        bike_realtime=[
            make_reading("A", f"2024-01-0{day} {time}", bikes)
            for day in (1, 2)
            for time, bikes in daily_levels
        ]
    )
    streams.stream_empty_alerts(spark, landing.folder, warehouse.root)
    landing.deliver(bike_realtime=[make_reading("A", "2024-01-03 00:00", 0)])
    opened_folders.clear()
    stream_empty_alerts(
        Inputs(spark, landing.folder).stream("bike_realtime"), warehouse
    ).awaitTermination()
    assert get_partition_days(opened_folders) == {"2024-01-03", UNDATED}
    assert alerts_table(warehouse).read().count() == 3


def test_new_forecasts_backfill_earlier_hours_on_next_load(spark, warehouse, landing):
    body = make_station_body(make_station_element("A"))
    landing.deliver(station_pages=[make_station_page(1, body)])
    streams.stream_mart_refresh(spark, landing.folder, warehouse.root)
    landing.deliver(
        station_pages=[make_station_page(2, body, time="2024-02-01 10:00")],
        weather_realtime=[make_forecast("0200", "1000", "TMP", "4")],
    )
    assert values(
        streams.stream_mart_refresh(spark, landing.folder, warehouse.root), "temp"
    ) == [4.0, None]


def test_running_query_picks_up_new_files_and_cleans_up_temp_files(
    spark, warehouse, landing
):
    landing.deliver(bike_realtime=[make_reading("A", "10:00", 1)])
    paths_before = set(Path(get_shared_dir(spark)).iterdir())
    stream_df = read_landing_stream(
        spark,
        raw_path(landing.folder, "bike_realtime"),
        schemas.HISTORY,
        files_per_batch=1,
    )
    query = stream_staged_readings(stream_df, warehouse, every="1 second")
    try:
        query.processAllAvailable()
        landing.deliver(
            bike_realtime=[
                make_reading("A", "10:00", 1, created_at=parse_timestamp("23:00")),
                make_reading("A", "10:00", 2),
            ]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(staged_table(warehouse).read(), "bike_count") == [1, 2]
    assert set(Path(get_shared_dir(spark)).iterdir()) == paths_before
