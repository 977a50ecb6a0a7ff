"""Tests for column expressions against hand-computed values."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from spokehouse.functions import (
    grid,
    numbers,
    occupancy,
    payloads,
    sphere,
    times,
    weather,
)
from tests.builders import parse_timestamp


@pytest.fixture
def evaluate(spark):
    def evaluate_columns(*columns):
        row = spark.range(1).select(*columns).first()
        return row[0] if len(row) == 1 else tuple(row)

    return evaluate_columns


def timestamp_literal(text):
    return times.timestamp_ntz_literal(parse_timestamp(text))


@pytest.mark.parametrize(
    ("text", "kind", "number"),
    [
        ("07", "int", 7),
        (" +3 ", "int", 3),
        ("-2147483648", "int", -(2**31)),
        ("2147483648", "int", None),
        ("2147483648", "bigint", 2**31),
        ("5.0", "int", None),
        ("１２", "int", None),
        ("7\n", "int", None),
        ("\t7", "int", None),
        (" 37.51 ", "double", 37.51),
        ("37,51", "double", None),
        ("1e3", "double", None),
        ("1.5d", "double", None),
        ("NaN", "double", None),
    ],
)
def test_parse_number_accepts_only_plain_decimal_notation(evaluate, text, kind, number):
    assert evaluate(numbers.parse_number(F.lit(text), kind)) == number
    assert evaluate(numbers.is_invalid_number(F.lit(text), kind)) == (number is None)


def test_empty_string_is_missing_but_whitespace_is_invalid(evaluate):
    invalid_flags = evaluate(
        *(numbers.is_invalid_number(F.lit(text), "int") for text in (None, "", " "))
    )
    assert invalid_flags == (False, False, True)


@pytest.mark.parametrize(
    ("bikes", "racks", "load_rate", "utilization"),
    [
        (15, 10, 150, 150),
        (None, 10, None, None),
        (None, 0, 0, 0),
        (5, None, None, 0),
        (5, -10, -50, 0),
    ],
)
def test_load_rate_and_utilization_differ_for_null_and_negative_racks(
    evaluate, bikes, racks, load_rate, utilization
):
    counts = F.lit(bikes).cast("int"), F.lit(racks).cast("int")
    assert evaluate(occupancy.load_rate(*counts), occupancy.utilization(*counts)) == (
        load_rate,
        utilization,
    )


def test_count_decrease_does_not_overflow(evaluate):
    assert (
        evaluate(occupancy.count_decrease(F.lit(2**31 - 1), F.lit(-(2**31))))
        == 2**32 - 1
    )


def test_time_functions_ignore_session_timezone_dst_gap(evaluate):
    dst_gap_ts = timestamp_literal("2024-03-10 02:39:59.5")
    assert evaluate(times.hour_start(dst_gap_ts)) == parse_timestamp("2024-03-10 02:00")
    assert evaluate(times.mark_at_or_before(dst_gap_ts)) == parse_timestamp(
        "2024-03-10 02:30"
    )
    assert (
        evaluate(
            times.seconds_between(
                timestamp_literal("2024-03-10 01:00"),
                timestamp_literal("2024-03-10 04:00"),
            )
        )
        == 3 * 3600
    )
    assert evaluate(*weather.issue_time(dst_gap_ts)) == ("20240310", "0200")


def test_hour_start_rounds_down_before_epoch(evaluate):
    assert evaluate(
        times.hour_start(timestamp_literal("1969-12-31 23:30"))
    ) == parse_timestamp("1969-12-31 23:00")


def test_timezone_aware_datetime_is_converted_to_utc(evaluate):
    assert evaluate(
        times.timestamp_ntz_literal(
            datetime(2024, 1, 15, 9, tzinfo=timezone(timedelta(hours=9)))
        )
    ) == parse_timestamp("00:00")


@pytest.mark.parametrize(
    ("zone", "local"),
    [("+09:00", "21:00"), ("-03:30", "08:30"), ("Europe/Paris", "13:00")],
)
def test_to_local_time_accepts_offsets_and_region_ids(evaluate, zone, local):
    assert evaluate(
        times.to_local_time(timestamp_literal("12:00"), zone)
    ) == parse_timestamp(local)


@pytest.mark.parametrize(
    ("text", "utc"),
    [
        ("2024-01-15T09:10:00+09:00", "00:10"),
        ("2024-01-15T00:10:00.25Z", "00:10:00.25"),
        ("2024-01-15T00:10:00-0130", "01:40"),
        ("2024-01-15 00:10", "00:10"),
        ("2024-02-30T00:10:00+00:00", None),
        ("2024-01-15T00:10:00+99:00", None),
        ("now", None),
    ],
)
def test_iso_timestamps_are_parsed_to_utc(evaluate, text, utc):
    assert evaluate(times.parse_iso_time(F.lit(text))) == parse_timestamp(utc)


@pytest.mark.parametrize(
    ("moment", "issue"),
    [
        ("2024-03-01 01:59", ("20240229", "2300")),
        ("2024-03-01 02:00", ("20240301", "0200")),
        ("2024-03-01 04:59", ("20240301", "0200")),
        ("2024-03-01 23:00", ("20240301", "2300")),
    ],
)
def test_issue_time_returns_latest_published_issue(evaluate, moment, issue):
    assert evaluate(*weather.issue_time(timestamp_literal(moment))) == issue


@pytest.mark.parametrize(
    ("date", "clock", "target"),
    [
        ("20240115", "0930", "09:30"),
        ("20240115", "2400", None),
        ("20240230", "0900", None),
        ("2024011", "50900", None),
    ],
)
def test_forecast_timestamp_requires_valid_date_and_time(evaluate, date, clock, target):
    assert evaluate(
        weather.parse_forecast_timestamp(F.lit(date), F.lit(clock))
    ) == parse_timestamp(target)


def test_precipitation_codes_map_to_labels(evaluate):
    labels = evaluate(
        *(
            weather.precip_text_label(F.lit(code))
            for code in (None, "", " 4 ", "5", "1.0", "-")
        )
    )
    assert labels == ("clear", "clear", "shower", "unknown", "unknown", "unknown")
    assert evaluate(weather.precip_label(F.lit(1.0), {1: "Regen"})) == "Regen"


@pytest.mark.parametrize(
    ("position", "cell"),
    [
        ((37.5665, 126.978), (60, 127)),
        ((38.0, 126.0), (43, 136)),
        ((35.1796, 129.0756), (98, 76)),
        ((33.4996, 126.5312), (53, 38)),
        ((30.0, 120.0), (-71, -34)),
        ((38.0, -170.0), (1023, 550)),
        ((126.978, 37.5665), (None, None)),
        ((float("nan"), 126.0), (None, None)),
    ],
)
def test_coordinates_map_to_grid_cells(evaluate, position, cell):
    assert evaluate(*grid.grid_cell(*map(F.lit, position))) == cell


@pytest.mark.parametrize(
    ("cell", "centre"),
    [
        ((60, 127), (37.579871, 126.989352)),
        ((43, 100), (36.341340, 126.0)),
        ((1, 1), (31.794423, 123.761264)),
    ],
)
def test_grid_cells_map_to_center_coordinates(evaluate, cell, centre):
    assert evaluate(*grid.cell_center(*map(F.lit, cell))) == pytest.approx(
        centre, abs=1e-6
    )


def test_all_published_grid_cells_round_trip(spark):
    nx = F.col("id") % 149 + 1
    ny = F.floor(F.col("id") / 149) + 1
    round_trip_nx, round_trip_ny = grid.grid_cell(*grid.cell_center(nx, ny))
    assert (
        spark.range(149 * 253)
        .filter((round_trip_nx == nx) & (round_trip_ny == ny))
        .count()
        == 149 * 253
    )


def test_haversine_distance_handles_antimeridian(evaluate):
    east, west = (
        F.struct(F.lit(0.0).alias("latitude"), F.lit(lon).alias("longitude"))
        for lon in (179.5, -179.5)
    )
    assert evaluate(sphere.haversine_distance(east, west)) == pytest.approx(
        111_195.08, abs=0.01
    )


# Synthetic, deliberately malformed response bodies.
@pytest.mark.parametrize(
    "body",
    [
        None,
        "",
        " ",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        "{'a': 1}",
        '{"a": 01.5}',
        "NaN",
    ],
)
def test_malformed_json_is_not_marked_complete(evaluate, body):
    assert (
        evaluate(
            payloads.parse_json_body(F.lit(body).cast("string"), "struct<a: string>")
        )[1]
        is None
    )


@pytest.mark.parametrize("body", ["[]", "5", "null", ' {"a": []} '])
def test_valid_json_with_schema_mismatch_is_marked_complete(evaluate, body):
    assert (
        evaluate(payloads.parse_json_body(F.lit(body), "struct<a: struct<b: string>>"))[
            1
        ]
        is True
    )


def test_unquoted_json_numbers_preserve_original_formatting(evaluate):
    body = r'{"text": "a \"b\": 1.50", "a": 37.50, "b": -0.00001, "c": 12, "d": 1e3}'
    parsed, _ = evaluate(payloads.parse_json_body(F.lit(body), "map<string, string>"))
    assert parsed == {
        "text": 'a "b": 1.50',
        "a": "37.50",
        "b": "-0.00001",
        "c": "12",
        "d": "1e3",
    }
