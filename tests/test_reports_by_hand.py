"""Validate reports on small inputs against hand-computed results."""

from datetime import date
from functools import partial

import pytest

from spokehouse.plans import (
    dashboard,
    demand,
    feeds,
    geography,
    marts,
    quality,
    weather,
)
from tests.builders import (
    parse_timestamp,
    make_forecast,
    make_reading,
    make_station_body,
    make_station_page,
    values,
    write_data_folder,
)

# Station A has 0, 4 and 1 rentals at 09:00, 10:00 and 11:00 local time. It rains in the last of these hours.
MORNING_TABLES = {
    "bike_realtime": [
        make_reading("A", "00:00", 9),
        make_reading("A", "01:00", 5),
        make_reading("A", "02:00", 4),
    ],
    "weather_realtime": [
        make_forecast("0200", target, category, value)
        for target, *pair in [
            ("0900", "-1", "0"),
            ("1000", "-5", "0"),
            ("1100", "-2", "1"),
        ]
        for category, value in zip(("TMP", "PTY"), pair)
    ],
}


@pytest.fixture
def folder(tmp_path):
    return partial(write_data_folder, tmp_path)


def test_reverting_station_name_creates_new_version(spark, folder):
    names = {
        "10:00": "old",
        "10:10": "old",
        "10:20": None,
        "10:30": "new",
        "10:40": "old",
    }
    data_dir = folder(
        bike_realtime=[
            make_reading("A", time, 1, station_name=name)
            for time, name in names.items()
        ]
    )
    assert values(
        marts.station_versions(spark, data_dir),
        "version_no",
        "station_name",
        "valid_from",
        "valid_to",
    ) == [
        (1, "old", parse_timestamp("10:00"), parse_timestamp("10:30")),
        (2, "new", parse_timestamp("10:30"), parse_timestamp("10:40")),
        (3, "old", parse_timestamp("10:40"), None),
    ]


def test_weekly_profile_uses_local_weekday_and_hour(spark, folder):
    levels = [("15:00", 0), ("15:10", 1), ("15:10", 2), ("15:20", 3), ("15:30", 11)]
    data_dir = folder(bike_realtime=[make_reading("A", *level) for level in levels])
    assert values(demand.station_weekly_profile(spark, data_dir)) == [
        ("A", 2, 0, 4, 4.0, 2.5, 0.25)
    ]


def test_rentals_roll_up_by_local_day_and_month(spark, folder):
    levels = [("A", "14:50", 9), ("A", "15:00", 6), ("B", "15:00", 1)]
    data_dir = folder(
        bike_realtime=[
            make_reading(station, f"2024-01-31 {time}", bikes)
            for station, time, bikes in levels
        ]
    )
    assert values(
        demand.rental_rollup(spark, data_dir)
        .filter("station_id IS NULL")
        .drop("station_id")
    ) == [
        ("2024-01", 0, 1, 1),
        ("2024-01-31", 0, 1, 1),
        ("2024-02", 3, 2, 2),
        ("2024-02-01", 3, 2, 2),
        ("all", 3, 3, 2),
    ]


def test_anomaly_score_uses_median_absolute_deviation(spark, folder):
    bike_counts = [90, 88, 84, 78, 48]
    data_dir = folder(
        bike_realtime=[
            make_reading("A", f"2024-01-0{day} 10:00", bikes)
            for day, bikes in enumerate(bike_counts, 1)
        ]
    )
    assert values(demand.demand_anomalies(spark, data_dir)) == [
        ("A", parse_timestamp("2024-01-05 10:00"), 30, 4.0, 2.0, 13.0)
    ]


def test_usage_by_condition_and_station_rain_effect(spark, folder):
    data_dir = folder(**MORNING_TABLES)
    assert values(weather.usage_by_condition(spark, data_dir)) == [
        ("clear", -5, 2, 2.0, 70.0),
        ("rain", -5, 1, 1.0, 40.0),
    ]
    assert values(weather.station_rain_effect(spark, data_dir)) == [
        ("A", 1, 2, 1.0, 2.0, 0.5)
    ]


def test_correlation_uses_all_hours_only_at_correct_utc_offset(spark, folder):
    result = weather.weather_usage_correlation(spark, folder(**MORNING_TABLES))
    rentals_vs_temp_df = result.filter(
        "usage_measure = 'estimated_rentals' AND weather_measure = 'temp' AND pairs > 0"
    )
    expected = [(7, 1, None), (8, 2, 1), (9, 3, -1), (10, 2, 1), (11, 1, None)]
    assert values(rentals_vs_temp_df, "shift_hours", "pairs", "correlation") == [
        pytest.approx(row) for row in expected
    ]


def test_revisions_are_measured_against_latest_forecast(spark, folder):
    versions = [
        ("0200", "7", 60),
        ("0500", "4", 60),
        ("0800", "5", 60),
        ("0200", "-3", 61),
        ("0800", "1", 61),
    ]
    data_dir = folder(
        weather_realtime=[
            make_forecast(issue_time, "1000", "TMP", value, nx=nx)
            for issue_time, value, nx in versions
        ]
    )
    revisions = values(weather.forecast_revision_by_lead(spark, data_dir))
    assert revisions == [("TMP", 5, 1, -1.0, 1.0), ("TMP", 8, 2, -1.0, 3.0)]


def test_backfill_uses_last_forecast_of_previous_day_for_readings_before_2am(
    spark, folder
):
    assert values(
        geography.forecast_backfill_plan(spark, folder(**MORNING_TABLES))
    ) == [(60, 127, "20240114", "2300", 1, 2)]


def test_forecast_quality_counts_violations_per_row_and_conflicts_per_key(
    spark, folder
):
    rows = [
        make_forecast(None, "2400", "TMP", "-"),
        *(make_forecast("0200", "1000", "POP", v) for v in ("101", "101", "100")),
    ]
    assert dict(
        values(
            quality.forecast_quality_report(spark, folder(weather_realtime=rows)).drop(
                "passed"
            )
        )
    ) == {
        "null_key": 1,
        "bad_target": 1,
        "not_numeric": 1,
        "bad_percent": 2,
        "conflicting_values": 1,
    }


def test_batch_delay_uses_earliest_load_time(spark, folder):
    loads = [("10:00", "10:10"), ("10:00", "18:00"), ("10:10", "10:30")]
    data_dir = folder(
        bike_realtime=[
            make_reading("A", time, 1, created_at=parse_timestamp(loaded_at))
            for time, loaded_at in loads
        ]
    )
    assert values(quality.load_delay_by_day(spark, data_dir)) == [
        (date(2024, 1, 15), 2, 1, 1, 900.0, 1200.0)
    ]


def test_schema_drift_reports_first_run_of_new_field(spark, folder):
    later_page = make_station_page(
        2,
        make_station_body({"stationId": "A", "zone": None}, {"zone": "4"}),
        run_at="11:00",
    )
    data_dir = folder(
        station_pages=[
            make_station_page(1, make_station_body({"stationId": ""})),
            later_page,
            later_page,
        ]
    )
    assert values(feeds.feed_field_drift(spark, data_dir)) == [
        (
            1,
            "stationId",
            2,
            1,
            1,
            parse_timestamp("10:10"),
            parse_timestamp("11:00"),
            True,
        ),
        (1, "zone", 2, 1, 1, parse_timestamp("11:00"), parse_timestamp("11:00"), False),
    ]


def test_cast_audit_counts_null_empty_valid_and_invalid_values(spark, folder):
    data_dir = folder(
        bike_realtime_text=[
            {"bike_cnt": text} for text in (None, "", " 7 ", "+3", "5.0", "5.0", " ")
        ]
    )
    audit_df = quality.text_cast_audit(spark, data_dir).filter(
        "column_name = 'bike_cnt'"
    )
    assert values(audit_df) == [("bike_cnt", 1, 1, 2, 3, "5.0")]


def test_snapshot_kpis_count_distinct_readings_and_ignore_duplicates(spark, folder):
    rows = [
        make_reading("A", "10:00", 2),
        make_reading("A", "10:00", 2),
        make_reading("A", "10:00", 4),
        make_reading("B", "10:10", 5, 0),
    ]
    assert values(
        dashboard.snapshot_kpi_history(spark, folder(bike_realtime=rows))
    ) == [
        (parse_timestamp("10:00"), 2, 1, 6, 30.0, None),
        (parse_timestamp("10:10"), 1, 1, 5, 0.0, -1),
    ]


def test_current_weather_uses_first_hour_of_latest_forecast_and_compares_numerically(
    spark, folder
):
    latest_forecasts = [
        ("0500", "0600", "TMP", "9"),
        ("0500", "0600", "TMP", "10"),
        ("0500", "0700", "PTY", "1"),
    ]
    data_dir = folder(
        weather_realtime=[
            make_forecast(*row)
            for row in [("0200", "0600", "PTY", "3"), *latest_forecasts]
        ]
    )
    assert values(dashboard.current_weather_by_cell(spark, data_dir)) == [
        (60, 127, "20240115", "0500", parse_timestamp("06:00"), 10.0, None, "clear")
    ]
