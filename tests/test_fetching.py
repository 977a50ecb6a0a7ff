"""Tests for feed fetching and polling. Live services use a stub transport, so no network is needed."""

import io
import json
import re
import subprocess
import sys
import urllib.error
import urllib.request
from dataclasses import replace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.functions.times import HOUR, to_naive_utc
from spokehouse.jobs.fetch import (
    fetch_and_append,
    fetch_station_pages,
    run_forecast_cycle,
)
from spokehouse.jobs.history import write_forecasts
from spokehouse.jobs.loads import load_forecast_feed, load_station_feed
from spokehouse.plans.feeds import live_feed_polling
from spokehouse.sources import feeds
from spokehouse.sources.catalog import Warehouse
from spokehouse.sources.http_client import HttpClient, http_get
from spokehouse.sources.landing import station_landing
from spokehouse.streaming.polling import FeedPoller
from tests.builders import (
    parse_timestamp,
    make_forecast,
    make_forecast_item,
    make_df,
    make_reading,
    make_station_body,
    make_station_page,
    values,
)
from tests.comparison import run_sql

# Dummy API key and endpoint.
API_KEY = "made-up/key"
URL = "https://feed.invalid"

RUNS = schemas.schema(
    feed_id=schemas.LONG,
    logical_time=schemas.TEXT,
    run_at=schemas.TIME,
    page_size=schemas.INT,
)
TICKS = schemas.schema(tick=schemas.TIME)


def make_stub_transport(total, statuses=()):
    """Build a transport that returns `statuses` in order for each URL, then a page echoing the URL on later calls."""
    call_counts = {}

    def transport(url, timeout):
        attempt = call_counts[url] = call_counts.get(url, 0) + 1
        if attempt <= len(statuses):
            return statuses[attempt - 1], None
        return 200, json.dumps(
            {"rentBikeStatus": {"list_total_count": total, "row": [{"stationId": url}]}}
        )

    return transport


def fetch(warehouse, transport):
    runs_df = make_df(
        warehouse.spark,
        [{"feed_id": 1, "run_at": parse_timestamp("10:00"), "page_size": 1000}],
        RUNS,
    )
    service = feeds.live_station_service(
        URL, API_KEY, transport=transport, backoff_s=0, connections=2
    )
    return fetch_station_pages(runs_df, service, warehouse.station_landing)


@pytest.mark.parametrize(
    ("total", "pages"),
    [
        (None, [(1, 1000)]),
        (1000, [(1, 1000)]),
        ("2731", [(1, 1000), (1001, 2000), (2001, 2731)]),
    ],
)
def test_paginates_using_total_from_first_page(warehouse, total, pages):
    assert (
        values(fetch(warehouse, make_stub_transport(total)), "start_index", "end_index")
        == pages
    )


@pytest.mark.parametrize(
    ("statuses", "result"),
    [
        ([503, None, 429], (4, "ok")),
        ([500] * 4, (4, "failed")),
        ([502, 404], (2, "failed")),
    ],
)
def test_retries_only_transient_failures_up_to_three_times(warehouse, statuses, result):
    assert values(
        fetch(warehouse, make_stub_transport(0, statuses)), "attempts", "outcome"
    ) == [result]


def test_all_responses_are_landed_with_api_key_redacted_and_are_loadable(
    spark, warehouse
):
    fetch(warehouse, make_stub_transport(1500, [503]))
    assert values(spark.read.parquet(warehouse.station_landing), "http_status") == [
        200,
        200,
        503,
        503,
    ]
    history_df = load_station_feed(
        spark, warehouse.station_landing, warehouse.root
    ).history.read()
    assert values(history_df, "station_id") == [
        f"{URL}/***/json/bikeList/{page_range}/"
        for page_range in ("1/1000", "1001/1500")
    ]


def test_api_key_is_redacted_from_errors(warehouse):
    def transport(url, timeout):
        raise ValueError(f"cannot open {url}")

    with pytest.raises(Exception, match="cannot open") as exc_info:
        fetch(warehouse, transport)
    assert "made-up" not in str(exc_info.value) + repr(
        feeds.live_station_service(URL, API_KEY)
    )


def test_http_get_returns_response_on_http_error_and_none_on_timeout(monkeypatch):
    errors = [
        urllib.error.HTTPError(URL, 503, "busy", None, io.BytesIO(b"later")),
        TimeoutError(),
    ]

    def failing_urlopen(url, timeout):
        raise errors.pop(0)

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert [http_get(URL, 1), http_get(URL, 1)] == [(503, "later"), (None, None)]


def test_pickled_client_runs_without_spokehouse_installed():
    script = "import pickle, sys; sys.modules['spokehouse'] = None; list(pickle.load(sys.stdin.buffer).attempts({}))"
    pickled_client = cloudpickle.dumps(HttpClient(URL, API_KEY, make_stub_transport(1)))
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_client, check=True, timeout=60
    )


def test_recorded_service_replays_responses_until_exhausted(spark, warehouse):
    recorded_pages = [
        make_station_page(1, None, http_status=503),
        make_station_page(2, make_station_body(total=5)),
        make_station_page(3, make_station_body(total=99)),
        make_station_page(4, None, start_index=3, http_status=None),
    ]
    pages_df = make_df(
        spark, recorded_pages + recorded_pages[:1], schemas.STATION_PAGES
    )
    service = feeds.recorded_station_service(pages_df)
    log_df = fetch_station_pages(
        feeds.recorded_runs(pages_df), service, warehouse.station_landing
    )
    assert values(
        log_df, "start_index", "end_index", "attempts", "outcome", "response_id"
    ) == [
        (1, 2, 2, "ok", 2),
        (3, 4, 1, "failed", 4),
        (5, 5, 0, "unanswered", None),
    ]


@pytest.fixture
def poller(spark, warehouse):
    options = {"transport": make_stub_transport(1), "connections": 2}
    return FeedPoller(
        warehouse,
        spark.range(2).select(
            F.col("id").alias("feed_id"), F.lit(10).alias("page_size")
        ),
        lambda: spark.range(3).select(
            (F.col("id") + 60).cast("int").alias("nx"), F.lit(127).alias("ny")
        ),
        feeds.live_station_service(URL, API_KEY, **options),
        feeds.live_forecast_service(URL, API_KEY, **options),
    )


def test_polls_stations_every_ten_minutes_and_forecasts_hourly(
    spark, warehouse, poller
):
    for tick in ("10:40:01", "10:44", "10:50:02", "11:00:01"):
        poller.poll(make_df(spark, [{"tick": parse_timestamp(tick)}], TICKS))
    assert values(poller.log.read(), "feed", "due_at", "succeeded") == [
        ("forecasts", parse_timestamp("10:00"), 3),
        ("forecasts", parse_timestamp("11:00"), 3),
        ("stations", parse_timestamp("10:40"), 2),
        ("stations", parse_timestamp("10:50"), 2),
        ("stations", parse_timestamp("11:00"), 2),
    ]
    assert (
        values(spark.read.parquet(warehouse.station_landing), "logical_time")[0]
        == "2024-01-15T10:40:00+00:00"
    )
    assert (
        "base_time=0800&nx=60&ny=127"
        in values(spark.read.parquet(warehouse.forecast_landing), "body")[0]
    )


def test_poll_log_is_independent_of_tick_batching(spark, poller, tmp_path):
    ticks = [
        {"tick": parse_timestamp(tick)} for tick in ("08:00:01", "08:05", "09:00:02")
    ]
    batch_poller = replace(
        poller, warehouse=Warehouse(spark, str(tmp_path / "together"))
    )
    batch_poller.poll(make_df(spark, ticks, TICKS))
    for tick in ticks:
        poller.poll(make_df(spark, [tick], TICKS))
    assert values(batch_poller.log.read()) == values(poller.log.read())
    assert values(batch_poller.log.read().where("feed = 'forecasts'"), "due_at") == [
        parse_timestamp("08:00"),
        parse_timestamp("09:00"),
    ]


@pytest.mark.parametrize("data", ["sample_data", "empty_data"])
def test_polling_covers_every_recorded_hour(spark, warehouse, request, data):
    data_dir = request.getfixturevalue(data)
    log_pdf = (
        live_feed_polling(spark, data_dir, warehouse.root)
        .toArrow()
        .to_pandas()
        .set_index("feed")
    )
    recorded_hours = run_sql(
        "SELECT DISTINCT time_bucket(INTERVAL 1 HOUR, polled_at) FROM forecast_pages",
        data_dir,
    )
    forecast_polls, station_polls = (
        log_pdf[log_pdf.index == feed] for feed in ("forecasts", "stations")
    )
    assert forecast_polls.due_at.is_unique and set(forecast_polls.due_at) >= set(
        recorded_hours[0].to_pylist()
    )
    landed_count = station_landing(spark, warehouse.station_landing).read().count()
    assert landed_count == station_polls.responses.sum() and (landed_count > 0) == (
        data == "sample_data"
    )


def test_out_of_range_total_fails_without_paginating(warehouse):
    assert values(
        fetch(warehouse, make_stub_transport(2**31)), "outcome", "reason"
    ) == [("failed", "impossible_total")]


def test_manual_fetch_appends_complete_feeds_and_records_dropped_runs(spark, warehouse):
    def transport(url, timeout):
        return (
            (404, "")
            if "/feed1/" in url and "/11/" in url
            else stub_transport(url, timeout)
        )

    stub_transport = make_stub_transport(15)
    service = feeds.live_station_service(
        URL + "/feed{feed_id}", API_KEY, transport=transport, connections=2
    )
    fetch_and_append(
        warehouse,
        spark.range(2).toDF("feed_id").withColumn("page_size", F.lit(10)),
        service,
    )
    first, second = values(
        warehouse.history.read(), "feed_id", "execution_date", "created_at"
    )
    assert (
        first == second
        and first[:2] == (0, first[2])
        and to_naive_utc() - first[1] < HOUR
    )
    assert values(warehouse.dropped_runs.read(), "feed_id", "reason") == [
        (1, "http_error")
    ]


@pytest.mark.parametrize("failing_page", [None, 2])
def test_paginated_forecast_issue_is_stored_only_when_complete(
    spark, warehouse, failing_page
):
    items = [make_forecast_item(f"{i:04}") for i in range(2500)]

    def transport(url, timeout):
        page, size = map(int, re.search(r"pageNo=(\d+)&numOfRows=(\d+)", url).groups())
        body = {
            "items": {"item": items[(page - 1) * size : page * size]},
            "totalCount": len(items),
        }
        return (
            (404, "")
            if page == failing_page
            else (200, json.dumps({"response": {"body": body}}))
        )

    write_forecasts(
        warehouse,
        make_df(
            spark, [make_forecast("0200", "0900", "TMP", "old")], schemas.FORECASTS
        ),
    )
    hours_df = make_df(spark, [{"tick": parse_timestamp("03:00")}], TICKS).toDF(
        "due_at"
    )
    service = feeds.live_forecast_service(
        URL, API_KEY, transport=transport, connections=2
    )
    run_forecast_cycle(
        warehouse, make_df(spark, [make_reading("A", "01:00", 1)]), hours_df, service
    )
    expected = ["old"] if failing_page else [item["fcstValue"] for item in items]
    assert values(warehouse.forecasts.read(), "fcst_value") == expected
    assert values(warehouse.failed_polls.read(), "reason") == (
        ["cut_short"] if failing_page else []
    )
    assert values(warehouse.forecast_parts.read(), "page_no") == [1, 2, 3]

    load_forecast_feed(spark, warehouse.forecast_landing, warehouse.root)
    assert values(warehouse.forecasts.read(), "fcst_value") == expected


def test_streaming_query_triggers_polling(poller):
    query = poller.start()
    try:
        while query.lastProgress is None:
            query.awaitTermination(1)
    finally:
        query.stop()
    assert set(values(poller.log.read(), "feed")) == {"forecasts", "stations"}
