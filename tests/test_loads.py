"""Tests for loading responses from the landing zone and running the station cycle."""

import pytest

from spokehouse import schemas
from spokehouse.functions.times import Period
from spokehouse.jobs import cycle, loads
from spokehouse.jobs.alerts import write_feed_alerts
from spokehouse.jobs.history import write_monthly
from spokehouse.operators.station_feed import classify_responses, run_outcomes
from spokehouse.sources.landing import read_station_pages, station_landing
from tests.builders import (
    parse_timestamp,
    make_forecast_body,
    make_forecast_item,
    make_forecast_page,
    make_df,
    make_reading,
    make_station_body,
    make_station_element,
    make_station_page,
    values,
    write_rows,
)


def make_station_list_body(*station_ids, bikes="5"):
    return make_station_body(
        *(make_station_element(station_id, bikes) for station_id in station_ids)
    )


@pytest.fixture
def load_stations(spark, warehouse, tmp_path_factory):
    def load(*pages, job=loads.load_station_feed):
        source_path = write_rows(
            tmp_path_factory.mktemp("pages") / "pages.parquet",
            list(pages),
            schemas.STATION_PAGES,
        )
        return job(spark, source_path, warehouse.root).history.read()

    return load


@pytest.fixture
def load_forecasts(spark, warehouse, tmp_path_factory):
    def load(*pages):
        source_path = write_rows(
            tmp_path_factory.mktemp("polls") / "polls.parquet",
            list(pages),
            schemas.FORECAST_PAGES,
        )
        return loads.load_forecast_feed(
            spark, source_path, warehouse.root
        ).forecasts.read()

    return load


def test_rerun_replaces_only_matching_feed_and_batch(load_stations):
    load_stations(
        make_station_page(1, make_station_list_body("A", "B")),
        make_station_page(2, make_station_list_body("C"), feed_id=2),
        make_station_page(3, make_station_list_body("D"), time="10:10"),
    )
    history_df = load_stations(
        make_station_page(4, make_station_list_body("A", bikes="9"), run_at="15:00")
    )
    assert values(history_df, "station_id", "bike_cnt") == [
        ("A", 9),
        ("C", 5),
        ("D", 5),
    ]


def test_empty_and_failed_runs_leave_history_unchanged_and_are_recorded_once(
    load_stations, warehouse
):
    load_stations(make_station_page(1, make_station_list_body("A")))
    invalid_run_pages = [
        make_station_page(2, make_station_list_body(), run_at="11:00"),
        make_station_page(3, make_station_list_body("B"), run_at="12:00"),
        make_station_page(4, None, run_at="12:00", start_index=3, http_status=503),
        make_station_page(5, make_station_list_body("B")[:-5], run_at="13:00"),
        make_station_page(6, "{}", run_at="14:00"),
        make_station_page(
            7, make_station_list_body("B"), run_at="15:00", start_index=3
        ),
    ]
    load_stations(*invalid_run_pages)
    assert values(load_stations(*invalid_run_pages), "station_id") == ["A"]
    reasons = [
        reason
        for _, reason in values(warehouse.dropped_runs.read(), "run_at", "reason")
    ]
    assert reasons == [
        "no_rows",
        "http_error",
        "invalid_json",
        "no_envelope",
        "no_first_page",
    ]


def test_retry_recovers_page_and_only_invalid_element_is_quarantined(
    load_stations, warehouse
):
    retry_page = make_station_page(
        2,
        make_station_body(
            make_station_element("A", " 07 "), make_station_element("B", "5.0")
        ),
    )
    history_df = load_stations(
        make_station_page(1, None, http_status=None), retry_page, retry_page
    )
    assert values(history_df, "station_id", "bike_cnt", "execution_date") == [
        ("A", 7, parse_timestamp("10:00"))
    ]
    assert values(warehouse.quarantined_elements.read(), "bike_cnt", "reason") == [
        ("5.0", "invalid_bike_cnt")
    ]


def test_manual_runs_use_start_time_and_append_without_deduplication(load_stations):
    pages = make_station_page(
        1, make_station_list_body("A"), time=None, run_at="10:03:07.5"
    ), make_station_page(2, make_station_list_body("B"))
    load_stations(*pages, job=loads.append_snapshot)
    history_df = load_stations(*pages, job=loads.append_snapshot)
    assert (
        values(history_df, "station_id", "execution_date")
        == [("A", parse_timestamp("10:03:07.5"))] * 2
    )


def test_archive_preserves_unknown_fields_and_quarantines_malformed_json(
    spark, warehouse
):
    element = make_station_element("A", 5, zone=4, Dock="QR", unused=None)
    pages = [
        make_station_page(1, make_station_body(element)),
        make_station_page(2, "<made-up error page>"),
    ]
    archive_df = loads.archive_station_pages(
        warehouse, make_df(spark, pages, schemas.STATION_PAGES)
    )
    assert values(archive_df, "bike_cnt", "extra_fields") == [("5", "Dock=QR;zone=4")]
    assert values(
        spark.read.parquet(warehouse.path("rejects/invalid_responses")), "body"
    ) == [pages[1]["body"]]


def test_poll_with_fewer_items_replaces_only_matching_issue_and_cell(load_forecasts):
    load_forecasts(
        make_forecast_page(
            1,
            make_forecast_body(
                make_forecast_item("1"), make_forecast_item("2", baseDate=None)
            ),
        ),
        make_forecast_page(2, make_forecast_body(make_forecast_item("3", nx=61))),
        make_forecast_page(
            3, make_forecast_body(make_forecast_item("4", baseTime="0500"))
        ),
    )
    forecasts_df = load_forecasts(
        make_forecast_page(4, make_forecast_body(make_forecast_item("9")))
    )
    assert values(forecasts_df, "fcst_value", "base_time") == [
        ("3", "0200"),
        ("4", "0500"),
        ("9", "0200"),
    ]


def test_invalid_polls_leave_forecasts_unchanged_and_are_recorded_once(
    load_forecasts, warehouse
):
    load_forecasts(make_forecast_page(1, make_forecast_body(make_forecast_item("1"))))
    invalid_polls = [
        make_forecast_page(
            2, make_forecast_body(make_forecast_item("2")), http_status=500
        ),
        make_forecast_page(3, "<made-up error page>"),
        make_forecast_page(4, "{}"),
        make_forecast_page(5, make_forecast_body()),
        make_forecast_page(6, make_forecast_body(make_forecast_item(None))),
    ]
    load_forecasts(*invalid_polls)
    assert values(load_forecasts(*invalid_polls), "fcst_value") == ["1"]
    reasons = [
        reason
        for _, reason in values(warehouse.rejected_polls.read(), "poll_id", "reason")
    ]
    assert reasons == [
        "http_error",
        "invalid_json",
        "no_items",
        "empty",
        "missing_field",
    ]


def test_cycle_aborts_on_failed_step_but_not_on_failed_quality_check(
    spark, warehouse, monkeypatch
):
    pages = [
        make_station_page(1, make_station_list_body("A", None)),
        make_station_page(2, make_station_list_body("A", bikes="2"), time="10:10"),
    ]
    inputs = (
        make_df(spark, pages, schemas.STATION_PAGES),
        make_df(spark, [], schemas.FORECASTS),
        parse_timestamp("11:00"),
    )
    failures = []
    with monkeypatch.context() as patch, pytest.raises(
        cycle.CycleError, match="rebuild"
    ):
        patch.setattr(cycle, "write_marts", lambda *args: 1 / 0)
        cycle.run_station_cycle(warehouse, *inputs, on_failure=failures.append)
    assert [(failure.step, type(failure.__cause__)) for failure in failures] == [
        ("rebuild", ZeroDivisionError)
    ]
    assert not warehouse.quality_report.exists()

    cycle.run_station_cycle(warehouse, *inputs)
    assert warehouse.history.read().count() == 3
    assert values(warehouse.dim_station.read(), "station_id") == ["A", None]
    assert values(warehouse.status_fact.read(), "bike_count") == [2, 5]
    assert values(warehouse.hourly_mart.read(), "estimated_rentals") == [3]
    assert values(warehouse.quality_report.read(), "failures") == [0, 0, 0, 1, 1]


@pytest.mark.parametrize(
    ("feed_id", "stations"), [(None, ["new"]), (1, ["new"]), (2, ["imported", "new"])]
)
def test_load_replaces_imported_rows_but_preserves_other_feeds(
    spark, warehouse, load_stations, feed_id, stations
):
    write_monthly(
        warehouse,
        make_df(spark, [make_reading("imported", "10:00", 1)]),
        feed_id=feed_id,
    )
    assert (
        values(
            load_stations(make_station_page(1, make_station_list_body("new"))),
            "station_id",
        )
        == stations
    )


def test_period_filter_prunes_landing_partitions_and_includes_late_replays(
    spark, warehouse
):
    pages = [
        make_station_page(1, None, time="2024-01-14 23:50"),
        make_station_page(2, None, logical_time="2024-01-16T08:50:00+09:00"),
        make_station_page(3, None, time="23:50", run_at="2024-01-20 12:00"),
        make_station_page(4, None, time="23:40"),
        make_station_page(5, None, time="2024-01-16 00:00"),
    ]
    station_landing(spark, warehouse.station_landing).append(
        make_df(spark, pages, schemas.STATION_PAGES)
    )
    period = Period(parse_timestamp("23:50"), parse_timestamp("2024-01-16 00:00"))
    filtered_df = read_station_pages(spark, warehouse.station_landing, period)
    assert values(filtered_df, "response_id") == [2, 3]
    assert all("batch_day=2024-01-15" in file for file in filtered_df.inputFiles())

    write_rows(
        f"{warehouse.station_landing}/loose.parquet",
        [make_station_page(6, None, "23:50")],
        schemas.STATION_PAGES,
    )
    assert values(
        read_station_pages(spark, warehouse.station_landing, period), "response_id"
    ) == [2, 3, 6]


def test_run_outcomes_reports_every_run(spark):
    pages = [
        make_station_page(1, make_station_list_body("A"), run_at="10:10"),
        make_station_page(
            2,
            make_station_body(
                make_station_element("A"), make_station_element("B", "x")
            ),
            run_at="10:20",
        ),
        make_station_page(
            3, make_station_list_body("C"), run_at="10:20", start_index=3
        ),
        make_station_page(
            4, make_station_list_body("A"), run_at="10:30", http_status=500
        ),
        make_station_page(5, make_station_list_body(), time="11:00", run_at="11:10"),
    ]
    outcomes_df = run_outcomes(make_df(spark, pages, schemas.STATION_PAGES)).drop(
        *schemas.RUN_KEY.names
    )
    assert values(outcomes_df) == [
        ("dropped", "http_error", 1, 1, 0, 0, parse_timestamp("10:20")),
        ("lost", "no_rows", 1, 0, 0, 0, None),
        ("lost", "superseded", 1, 1, 0, 0, parse_timestamp("10:20")),
        ("won", "newest", 2, 3, 2, 1, parse_timestamp("10:20")),
    ]


def test_only_first_retry_can_clear_alert(spark, warehouse):
    def write_and_read_alerts(*statuses):
        pages = [
            make_station_page(n, "{}", run_at=f"10:1{n}", http_status=status)
            for n, status in enumerate(statuses)
        ]
        polls_df = make_df(spark, [make_forecast_page(1, "{}")], schemas.FORECAST_PAGES)
        write_feed_alerts(
            warehouse, make_df(spark, pages, schemas.STATION_PAGES), polls_df
        )
        return values(warehouse.feed_alerts.read(), "failed_at", "reason")

    forecast_alert = parse_timestamp("03:00"), "no_items"
    assert write_and_read_alerts(500, 500, 200) == [
        forecast_alert,
        (parse_timestamp("10:11"), "http_error"),
    ]
    assert write_and_read_alerts(500, 200) == [forecast_alert]
