"""Tests for staging, marts, data quality checks and the dashboard against a hand-computed example."""

import pytest

from spokehouse import schemas
from spokehouse.operators import forecasts, quality, stations, usage
from spokehouse.operators.staging import stage_stations
from tests.builders import parse_timestamp, make_forecast, make_df, make_reading, values

HISTORY = [
    make_reading("A", "09:40", 8),
    make_reading("A", "09:50", 5),
    make_reading("A", "09:50", 5, created_at=parse_timestamp("12:00")),
    make_reading("A", "10:00", 12),
    make_reading("A", "10:10", 11),
    make_reading("B", "09:50", 4, racks=0),
    make_reading("B", "10:10", 1, racks=0),
    make_reading("C", "10:10", 3, racks=None),
    make_reading("D", "09:40", 10, racks=20),
    make_reading("D", "09:50", None, racks=20),
    make_reading("D", "10:10", 6, racks=20),
]

FORECASTS = [
    make_forecast("0200", "0900", "TMP", "7"),
    make_forecast("0200", "0900", "PTY", "0"),
    make_forecast("0200", "0900", "REH", "60"),
    make_forecast("0500", "0900", "TMP", "9"),
    make_forecast("0500", "0900", "PTY", "1"),
    make_forecast("0500", "0900", "POP", "70"),
    make_forecast("0500", "0900", "PCP", "none"),
    make_forecast("0500", "1100", "TMP", "10"),
]


@pytest.fixture
def staged(spark):
    return stage_stations(make_df(spark, HISTORY))


@pytest.fixture
def weather(spark):
    return make_df(spark, FORECASTS, schemas.FORECASTS)


def make_text_history(spark, *bike_counts):
    rows = [
        {
            "station_id": "A",
            "bike_cnt": bikes,
            "execution_date": parse_timestamp("10:00:00.25"),
        }
        for bikes in bike_counts
    ]
    return make_df(spark, rows, schemas.TEXT_HISTORY)


def test_forecast_timezone_shifts_only_weather_columns(staged, weather):
    mart_df = usage.build_hourly_usage_weather(staged, weather, forecast_tz="+01:00")
    assert values(mart_df, "datum_hour", "estimated_rentals", "temp") == [
        (parse_timestamp("09:00"), 3, None),
        (parse_timestamp("10:00"), 4, 10.0),
    ]


def test_staging_deduplicates_string_counts_by_numeric_value(spark):
    staged_df = stage_stations(make_text_history(spark, "5", "05"))
    assert values(staged_df, "bike_status_id", "bike_count") == [
        ("A-2024-01-15 10:00:00.25", 5)
    ]


def test_readings_with_same_timestamp_are_ordered_by_bike_count(spark):
    tied_readings = [
        make_reading("A", "10:00", bikes, station_name=str(n))
        for n, bikes in enumerate([7, 3, 3, None])
    ]
    history_df = make_df(
        spark,
        [
            make_reading("A", "09:50", 9),
            *tied_readings,
            make_reading("A", "10:10", 1),
            make_reading("A", None, 0),
        ],
    )
    changes = values(
        usage.with_previous_count(stage_stations(history_df)),
        "bike_count",
        "prev_bike_cnt",
        "rentals",
    )
    assert changes == [
        (0, 1, 1),
        (1, None, 0),
        (3, 3, 0),
        (3, 9, 6),
        (7, 3, 0),
        (9, None, 0),
        (None, 7, 0),
    ]


def test_station_dimension_prefers_reading_with_null_timestamp(spark):
    history_df = make_df(
        spark,
        [
            make_reading("A", "10:00", 1),
            make_reading("A", None, 1, station_name="undated", latitude=None),
        ],
    )
    assert values(stations.build_station_dimension(stage_stations(history_df))) == [
        ("A", "undated", None, 126.978)
    ]


def test_latest_forecasts_deduplicate_across_cells_unless_by_cell_is_set(spark):
    forecasts_df = make_df(
        spark,
        [make_forecast("0200", "0900", "TMP", "1", nx=nx) for nx in (60, 61)],
        schemas.FORECASTS,
    )
    assert forecasts.get_latest_forecasts(forecasts_df).count() == 1
    assert forecasts.get_latest_forecasts(forecasts_df, by_cell=True).count() == 2


def test_current_weather_uses_lexicographic_max_or_nearest_hour(spark):
    forecasts_df = make_df(
        spark,
        [*FORECASTS, make_forecast("0500", "0600", "TMP", "-2")],
        schemas.FORECASTS,
    )
    assert values(forecasts.get_current_weather(forecasts_df)) == [
        ("20240115", "0500", "9", "1")
    ]
    assert values(forecasts.get_current_weather(forecasts_df, "nearest")) == [
        ("20240115", "0500", "-2", None)
    ]
    with pytest.raises(ValueError, match="Unknown mode"):
        forecasts.get_current_weather(forecasts_df, "mean")


def test_valid_data_passes_all_quality_checks(staged):
    assert (
        values(
            quality.quality_report(staged, parse_timestamp("10:00")),
            "failures",
            "passed",
        )
        == [(0, True)] * 5
    )


def test_quality_checks_detect_violations_and_match_report(spark):
    invalid_rows = [
        make_reading("A", "09:40", 7),
        make_reading("A", "09:40", 6),
        make_reading(None, "09:40", 1),
        make_reading("E", None, 1),
        make_reading("E", "09:40", 1, racks=-1),
        make_reading("E", "10:10:01", 1),
    ]
    staged_df = stage_stations(make_df(spark, HISTORY + invalid_rows))
    as_of = parse_timestamp("10:00")
    assert values(quality.check_unique(staged_df, "bike_status_id")) == [
        ("A-2024-01-15 09:40:00", 3)
    ]
    assert quality.check_not_null(staged_df, "bike_status_id").count() == 2
    assert quality.check_not_null(staged_df, "station_id").count() == 1
    assert values(
        quality.check_non_negative(staged_df, "rack_count"), "rack_count"
    ) == [-1]
    assert values(
        quality.check_not_future(staged_df, "created_at", as_of), "created_at"
    ) == [parse_timestamp("10:10:01")]
    assert values(quality.quality_report(staged_df, as_of)) == [
        ("non_negative", "rack_count", 1, False),
        ("not_future", "created_at", 1, False),
        ("not_null", "bike_status_id", 2, False),
        ("not_null", "station_id", 1, False),
        ("unique", "bike_status_id", 1, False),
    ]
