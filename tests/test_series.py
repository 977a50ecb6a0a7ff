"""Validate boundary cases for time series gaps, periods, flows and as-of joins against hand-computed results."""

import pytest

from spokehouse import schemas
from spokehouse.operators import coverage, demand, forecasts, levels, weather_effects
from spokehouse.operators.geography import get_station_cells
from tests.builders import parse_timestamp, make_forecast, make_df, make_reading, values


@pytest.fixture
def history(spark):
    return lambda *rows: make_df(spark, [make_reading(*row) for row in rows])


@pytest.fixture
def series(history):
    return lambda *points: levels.get_station_levels(
        history(*(("A", *point) for point in points))
    )


def test_manual_run_does_not_fill_schedule_gap(history):
    times = [
        "2024-01-31 23:40",
        "2024-01-31 23:50:00.5",
        "2024-02-01 00:20",
        "2024-02-01 00:30",
        None,
    ]
    gaps_df = coverage.missing_batches(history(*(("A", time, 1) for time in times)))
    assert values(gaps_df) == [
        (parse_timestamp("2024-01-31 23:50"), parse_timestamp("2024-02-01 00:10"), 3)
    ]


def test_station_outage_makes_batch_incomplete_but_retirement_does_not(history):
    slots_by_station = {"steady": "0125", "paused": "05", "retired": "0", "new": "25"}
    history_df = history(
        *(
            (station, f"10:{slot}0", 1)
            for station, slots in slots_by_station.items()
            for slot in slots
        )
    )
    assert values(coverage.find_incomplete_batches(history_df)) == [
        (parse_timestamp("10:10"), 2, 1, 1 / 2),
        (parse_timestamp("10:20"), 3, 2, 2 / 3),
    ]
    assert values(coverage.find_station_outages(history_df)) == [
        ("paused", parse_timestamp("10:00"), parse_timestamp("10:50"), 2),
        ("retired", parse_timestamp("10:00"), None, 3),
    ]


def test_freshness_ignores_future_readings_and_counts_batches_with_null_ids(history):
    history_df = history(
        ("A", "10:00", 1),
        ("A", "11:00", 1),
        (None, "10:10", 1),
        ("B", "10:00:00.5", 1),
        ("C", "11:00", 1),
    )
    assert values(
        coverage.compute_station_freshness(history_df, parse_timestamp("10:20"))
    ) == [
        ("A", parse_timestamp("10:00"), 1200, False, 2),
        ("B", parse_timestamp("10:00:00.5"), 1199, True, 1),
        ("C", None, None, False, None),
    ]


def test_resampling_forward_fills_for_less_than_one_hour(series):
    slots = values(
        levels.resample_levels(series(("08:00", 1), ("10:05", 2))),
        "slot_time",
        "bike_count",
        "is_carried",
    )
    assert slots == [
        *((parse_timestamp(f"08:{slot}0"), 1, slot > 0) for slot in range(6)),
        *(
            (parse_timestamp(time), 2, True)
            for time in ("10:10", "10:20", "10:30", "10:40", "10:50", "11:00")
        ),
    ]


def test_missing_snapshot_ends_empty_or_full_period(history):
    history_df = history(
        ("A", "10:00", 0),
        ("A", "10:19:59", -1),
        ("A", "10:39:59", 0),
        ("A", "10:40", 10),
    )
    assert values(
        levels.find_empty_full_periods(history_df), "first_seen", "state", "levels"
    ) == [
        (parse_timestamp("10:00"), "empty", 2),
        (parse_timestamp("10:39:59"), "empty", 1),
        (parse_timestamp("10:40"), "full", 1),
    ]


def test_station_is_stuck_after_exactly_one_day_without_change(series):
    levels_df = series(
        ("2024-01-01", 4),
        ("2024-01-02", 4),
        ("2024-01-03", 5),
        ("2024-01-03 23:59:59", 5),
    )
    assert values(levels.find_stuck_stations(levels_df)) == [
        ("A", parse_timestamp("2024-01-01"), parse_timestamp("2024-01-02"), 4, 2)
    ]


def test_truck_move_requires_large_change_within_short_interval(series):
    levels_df = series(
        ("10:00", 50), ("10:10", 40), ("10:20", 31), ("10:40", 11), ("10:50", 23)
    )
    moves = values(
        demand.detect_truck_moves(levels_df),
        "moves",
        "bikes_removed",
        "bikes_added",
        "ride_rentals",
    )
    assert moves == [(2, 10, 12, 9 + 20)]


def test_top_stations_report_previous_rank_outside_top_k(history):
    counts_by_station = {"A": (9, 4, 4), "B": (9, 8, 8), "C": (9, 8, 0)}
    times = ("2024-01-15 10:00", "2024-01-15 14:50", "2024-01-15 15:00")
    history_df = history(
        *(
            (station, *point)
            for station, bikes in counts_by_station.items()
            for point in zip(times, bikes)
        )
    )
    top_stations_df = demand.daily_top_stations(
        levels.get_station_levels(history_df), k=1
    )
    assert values(top_stations_df, "station_id", "share", "previous_place") == [
        ("A", 5 / 7, None),
        ("C", 1.0, 3),
    ]


def test_as_of_join_uses_only_forecasts_loaded_by_reading_time(spark, history, series):
    forecast_rows = [
        make_forecast("1100", "1900", "TMP", "1", created_at=parse_timestamp("05:00")),
        make_forecast("1700", "1900", "TMP", "2", created_at=parse_timestamp("10:10")),
        make_forecast("1400", "1900", "TMP", "3", created_at=parse_timestamp("10:15")),
        make_forecast("2000", "1900", "TMP", "-", created_at=parse_timestamp("10:25")),
    ]
    levels_df = series(*((f"10:{slot}0", 1) for slot in range(4)))
    joined_df = weather_effects.join_forecast_as_of(
        levels_df,
        get_station_cells(history(("A", "10:00", 1))),
        make_df(spark, forecast_rows, schemas.FORECASTS),
    )
    assert [temp for _, temp in values(joined_df, "execution_date", "temp")] == [
        1,
        2,
        2,
        None,
    ]


def test_missing_hour_ends_rain_episode(spark):
    rain_forecasts = [
        make_forecast("0200", target, "PTY", "1")
        for target in ("0900", "0930", "1000", "1200")
    ]
    weather_df = forecasts.build_hourly_weather_by_cell(
        make_df(spark, rain_forecasts, schemas.FORECASTS)
    )
    rentals = {
        "2024-01-15 00:00": 1,
        "2024-01-15 01:00": 2,
        "2024-01-15 02:00": 4,
        "2024-01-14 01:00": 8,
    }
    usage_rows = [
        {
            "nx": 60,
            "ny": 127,
            "datum_hour": parse_timestamp(hour),
            "estimated_rentals": n,
        }
        for hour, n in rentals.items()
    ]
    assert values(
        weather_effects.find_rain_episodes(
            weather_df, make_df(spark, usage_rows, schemas.CELL_HOURLY_MART)
        )
    ) == [
        (60, 127, parse_timestamp("09:00"), parse_timestamp("10:00"), 2, 3, 8),
        (60, 127, parse_timestamp("12:00"), parse_timestamp("12:00"), 1, None, None),
    ]


@pytest.mark.parametrize(
    ("hours", "fit"),
    [
        ([(0, 0, 3), (2, 0, 7), (1, 1, 1)], (3, 2, -4, 1)),
        ([(0, 0, 5), (2, 0, 5), (1, 1, 5)], (5, 0, 0, None)),
        ([(0, 0, 3), (2, 0, 7), (3, 0, 1)], (None,) * 4),
        ([(0.1, 0, 3), (0.1, 0, 7), (0.1, 0, 2), (0.7, 1, 1)], (None,) * 4),
    ],
    ids=["exact", "constant rentals", "never wet", "temperature follows rain"],
)
def test_regression_returns_coefficients_only_for_unique_solution(spark, hours, fit):
    rows = [
        dict(zip(("temp", "rain_type", "estimated_rentals"), hour)) for hour in hours
    ]
    (actual,) = values(
        weather_effects.fit_demand_regression(
            make_df(spark, rows, schemas.CELL_HOURLY_MART)
        )
    )
    assert actual[3:] == pytest.approx(fit)
