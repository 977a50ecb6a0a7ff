"""Synthetic raw tables with nulls, duplicates, ties, extreme values and malformed JSON.

Values are sampled from short lists so that keys collide and every tie-breaker is exercised.
"""

from datetime import datetime, timedelta
from random import Random

from tests.builders import (
    parse_timestamp,
    make_forecast,
    make_forecast_body,
    make_forecast_item,
    make_forecast_page,
    make_reading,
    make_station_body,
    make_station_element,
    make_station_page,
)

STATIONS = ["ST-0"] * 4 + [
    "ST-1",
    "ST-2",
    "ST-10",
    "st-1",
    "ST-1 ",
    "",
    "정류장",
    "ＳＴ",
    "🚲",
]
NAMES = ["Gate", "gate", "Gate ", "Café", "Café", ""]
COUNTS = [0, 0, 0, 1, 2, 5, 10, 10, 25, -1, 2**31 - 1, -(2**31)]
POSITIONS = [(37.5665, 126.978)] * 4 + [
    (37.5685, 126.978),
    (37.5725, 126.979),
    (37.58, 127.04),
    (0.0, 0.0),
    (126.978, 37.5665),
    (-89.5, -179.9999),
    (38.0, -170.0),
]
NUMBER_TEXTS = [
    "",
    " ",
    " 7 ",
    "07",
    "+3",
    "5.0",
    "1,200",
    "1e3",
    "１２",
    "2147483648",
    "NaN",
    "7\n",
    "1.5d",
]
FORECAST_VALUES = [
    "0",
    "0",
    "1",
    "1",
    "3",
    "5",
    "9",
    "10",
    "-1.5",
    " 4 ",
    "101",
    "-999",
    "",
    "-",
    "none",
]

# Synthetic response bodies that are deliberately malformed or do not match the expected schema.
BROKEN_BODIES = [
    None,
    "",
    "<html>busy</html>",
    "{}",
    "{} trailing",
    "[]",
    "null",
    "{'single': 'quotes'}",
    '{"RESULT": {"CODE": "ERROR-1", "MESSAGE": "made-up refusal"}}',
    '{"RESULT": "text", "rentBikeStatus": [], "response": 1}',
    '{"rentBikeStatus": {"list_total_count": "4"}, "response": {"body": {"items": ""}}}',
    '{"rentBikeStatus": {"list_total_count": 4.0, "row": {}}, "response": {"body": {"items": {"item": {}}}}}',
    '{"rentBikeStatus": {"row": []}, "response": {"body": {"items": {"item": []}}}}',
]


def _make_time_range(start: str, periods: int) -> list[datetime]:
    return [
        parse_timestamp(start) + timedelta(minutes=10 * step) for step in range(periods)
    ]


TIMES = [
    *_make_time_range("2023-12-31 23:40", 4),
    *_make_time_range("2024-02-29 14:00", 15),
    *_make_time_range("2024-02-29 23:00", 20),
    *_make_time_range("2024-03-01 14:30", 6),
    *_make_time_range("2024-03-02 23:20", 7),
    # Spans the daylight saving time gap in the test session's time zone.
    *_make_time_range("2024-03-10 01:50", 8),
    parse_timestamp("2024-02-29 23:59:59.999999"),
    parse_timestamp("2024-03-01 00:13:07.25"),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all six raw tables, keyed by table name."""
    rng = Random(seed)
    history = _generate_readings(rng, TIMES)
    return {
        "bike_realtime": _inject_nulls_and_duplicates(rng, history),
        "bike_incoming": _inject_nulls_and_duplicates(
            rng, _generate_incoming_readings(rng), keep=("execution_date", "created_at")
        ),
        "bike_realtime_text": _inject_nulls_and_duplicates(
            rng, [_stringify_numbers(rng, row) for row in history[:200]]
        ),
        "weather_realtime": _inject_nulls_and_duplicates(
            rng, _generate_forecasts(rng), null_share=0.004
        ),
        "station_pages": _inject_nulls_and_duplicates(
            rng, _generate_station_pages(rng), null_share=0
        ),
        "forecast_pages": _generate_forecast_pages(rng),
    }


def _inject_nulls_and_duplicates(
    rng: Random, rows: list[dict], keep: tuple[str, ...] = (), null_share: float = 0.03
) -> list[dict]:
    """Return the rows in random order, with exact duplicates added and random nulls in columns not in `keep`."""
    dirty_rows = [
        {
            name: None if name not in keep and rng.random() < null_share else value
            for name, value in row.items()
        }
        for row in rows
    ]
    dirty_rows += rng.choices(dirty_rows, k=len(dirty_rows) // 8)
    rng.shuffle(dirty_rows)
    return dirty_rows


def _generate_readings(
    rng: Random, times: list[datetime], stations: list[str] = STATIONS
) -> list[dict]:
    rows, bike_counts = [], {}
    for time in times:
        for station in rng.sample(stations, len(stations) - rng.randrange(4)):
            if station not in bike_counts or rng.random() < 0.3:
                bike_counts[station] = rng.choice(COUNTS)
            latitude, longitude = rng.choice(POSITIONS)
            attributes = {
                "station_name": rng.choice(NAMES),
                "latitude": latitude,
                "longitude": longitude,
            }
            rows.append(
                make_reading(
                    station,
                    time,
                    bike_counts[station],
                    rng.choice([10, 10, 20, 0, -5]),
                    **attributes,
                )
            )
    return rows


def _generate_incoming_readings(rng: Random) -> list[dict]:
    times = (
        rng.choices(TIMES, k=6)
        + [
            parse_timestamp("2024-02-15 12:00"),
            parse_timestamp("2024-04-01 00:00"),
            max(TIMES),
        ]
        * 2
    )
    return [
        row
        | {"created_at": parse_timestamp("2024-04-02") + timedelta(hours=load_index)}
        for load_index, time in enumerate(times)
        for row in _generate_readings(rng, [time], [*rng.sample(STATIONS, 6), "ST-new"])
    ]


def _stringify_numbers(rng: Random, row: dict) -> dict:
    numeric_columns = ("rack_cnt", "bike_cnt", "shared", "latitude", "longitude")
    return row | {
        name: rng.choice(NUMBER_TEXTS) if rng.random() < 0.1 else str(row[name])
        for name in numeric_columns
    }


def _generate_forecasts(rng: Random) -> list[dict]:
    hours = {time.replace(minute=0, second=0, microsecond=0) for time in TIMES}
    target_times = sorted(hours | {hour + timedelta(hours=9) for hour in hours})
    rows = []
    for target_time in rng.choices(target_times, k=2500):
        issued_at = target_time - timedelta(minutes=rng.choice([-90, 60, 60, 240, 450]))
        nx, ny = rng.choice([(60, 127), (60, 127), (61, 127), (59, 127), (-3, 2000)])
        row = make_forecast(
            f"{issued_at:%H%M}",
            rng.choice([f"{target_time:%H%M}"] * 30 + ["2400", "0930", "900"]),
            rng.choice(["TMP", "TMP", "PTY", "PTY", "POP", "REH", "PCP", "tmp"]),
            rng.choice(FORECAST_VALUES),
            base_date=f"{issued_at:%Y%m%d}",
            fcst_date=rng.choice([f"{target_time:%Y%m%d}"] * 40 + ["20240230"]),
            created_at=target_time
            - timedelta(hours=9, minutes=rng.choice([-30, -10, 0, 120])),
        )
        rows.append(row | {"nx": nx, "ny": ny})
    return rows


def _generate_response(rng: Random, valid_body: str) -> dict:
    body = rng.choices(
        [valid_body, valid_body[:-9], rng.choice(BROKEN_BODIES)], [16, 1, 3]
    )[0]
    return {
        "body": body,
        "http_status": rng.choices([200, 503, 404, None], [18, 2, 1, 1])[0],
    }


def _generate_station_element(rng: Random) -> object:
    element = make_station_element(
        rng.choice(STATIONS), rng.choice([*map(str, COUNTS), 3, None, 2.5])
    )
    element |= rng.choice(
        [
            {},
            {},
            {"dock": "QR", "Zone": 4},
            {"dock": ""},
            {"dock": None, "stationid": "x"},
        ]
    )
    if rng.random() < 0.2:
        element[rng.choice(["rackTotCnt", "stationLatitude"])] = rng.choice(
            NUMBER_TEXTS
        )
    if rng.random() < 0.1:
        del element[rng.choice(list(element))]
    return rng.choices([element, None, 7], [40, 1, 1])[0]


def _generate_station_pages(rng: Random) -> list[dict]:
    pages = []
    for _ in range(70):
        time = rng.choice(TIMES[20:30] + TIMES[-6:])
        local_time = time + timedelta(hours=9)
        run_metadata = {
            "feed_id": rng.choice([1, 1, 2]),
            "logical_time": rng.choice(
                [f"{time.isoformat()}+00:00", f"{local_time.isoformat()}+09:00"] * 3
                + [None, "yesterday"]
            ),
            "run_at": time + timedelta(minutes=rng.choice([0, 10, 10, 300])),
        }
        for start in rng.choice([[1, 3, 5], [1, 3], [1, 3], [1], [3]]):
            for _ in range(rng.choices([1, 2, 5], [12, 3, 1])[0]):
                body = make_station_body(
                    _generate_station_element(rng),
                    _generate_station_element(rng),
                    total=rng.choice([2, 4, "5", "many"]),
                )
                page_range = {
                    "start_index": start,
                    "end_index": rng.choices([start + 1, 0], [20, 1])[0],
                }
                pages.append(
                    make_station_page(len(pages), None)
                    | run_metadata
                    | page_range
                    | _generate_response(rng, body)
                )
    return pages


def _generate_forecast_pages(rng: Random) -> list[dict]:
    pages = []
    for poll_id in rng.sample(range(1000), 90):
        polled_at = rng.choice(TIMES[20:30] + TIMES[-6:])
        issue_fields = {
            "baseDate": rng.choice(["20240229", "20240301"]),
            "baseTime": rng.choice(["2300", "0200"]),
        }
        nx = rng.choice([60, 60, 61])
        items = [
            make_forecast_item(
                rng.choice([*FORECAST_VALUES, 7, None]), nx=nx, **issue_fields
            )
            for _ in range(3)
        ]
        rng.choice(items).update(
            rng.choice([{}, {}, {}, {"nx": "east"}, {"baseDate": None}, {"ny": "127"}])
        )
        body = make_forecast_body(
            *items[: rng.randint(1, 3)], total=rng.choice([None, 3, "3", "all"])
        )
        pages.append(
            make_forecast_page(poll_id, None, polled_at, nx=nx)
            | _generate_response(rng, body)
        )
    return pages
