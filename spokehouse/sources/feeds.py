"""Station and forecast feed sources: request building, pagination and fetch outcomes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.numbers import parse_number
from spokehouse.functions.payloads import (
    FORECAST_ENVELOPE_SCHEMA,
    response_error_reason,
    parse_json_body,
)
from spokehouse.functions.times import (
    format_iso_time,
    hour_start,
    timestamp_ntz_literal,
)
from spokehouse.operators.forecasts import CELL_KEY, ISSUE_KEY, with_due_issue
from spokehouse.operators.relational import (
    broadcast_if_small,
    first_per_key,
    semi_join,
    repeat_rows,
)
from spokehouse.operators.station_feed import (
    BATCH_KEY,
    RUN_KEY,
    page_error,
    parse_responses,
    with_execution_date,
)
from spokehouse.scratch import materialize
from spokehouse.sources.http_client import HttpClient
from spokehouse.sources.services import FeedService, HttpService, RecordedService

DEFAULT_PAGE_SIZE = 1000

# Request templates, appended to each feed's base URL.
STATION_REQUEST_TEMPLATE = "/{key}/json/bikeList/{start_index}/{end_index}/"
FORECAST_REQUEST_TEMPLATE = (
    "?serviceKey={key}&pageNo={page_no}&numOfRows={page_size}&dataType=JSON"
    "&base_date={base_date}&base_time={base_time}&nx={nx}&ny={ny}"
)

# Totals above these limits are invalid: the page index would overflow, or the issue would not fit in a response.
_MAX_STATION_TOTAL = 2**31 - 1
_MAX_ISSUE_TOTAL = 10_000_000

_MERGED_ISSUE_TEMPLATE = (
    '{"response": {"body": {"totalCount": %d, "items": {"item": [%s]}}}}'
)


def live_station_service(
    base_url: str, key: str, connections: int | None = None, **client_options
) -> HttpService:
    """Create an HTTP service for the station feed. For multiple feeds, include `{feed_id}` in `base_url`."""
    return HttpService(
        HttpClient(
            base_url.rstrip("/") + STATION_REQUEST_TEMPLATE, key, **client_options
        ),
        connections,
    )


def live_forecast_service(
    url: str, key: str, connections: int | None = None, **client_options
) -> HttpService:
    """Create an HTTP service for the forecast feed."""
    return HttpService(
        HttpClient(url + FORECAST_REQUEST_TEMPLATE, key, **client_options), connections
    )


def recorded_station_service(pages: DataFrame) -> RecordedService:
    """Create a service that replays the landed station feed responses in `pages`."""
    return RecordedService(
        pages.withColumn("responded_at", F.col("run_at")), [*RUN_KEY, "start_index"]
    )


def recorded_polling_service(pages: DataFrame) -> RecordedService:
    """Create a station feed service for polling that replays the earliest recorded run for each batch time."""
    scheduled = with_execution_date(pages.dropna(subset="logical_time"))
    first_runs = first_per_key(scheduled, BATCH_KEY, ["run_at", "logical_time"]).select(
        *RUN_KEY
    )
    responses = semi_join(scheduled, first_runs).withColumns(
        {
            "logical_time": format_iso_time(F.col("execution_date")),
            "responded_at": F.col("run_at"),
        }
    )
    return RecordedService(responses, ["feed_id", "logical_time", "start_index"])


def get_recorded_pages_as_of(pages: DataFrame, as_of: datetime) -> DataFrame:
    """Return the pages of each feed's latest run started by `as_of`, relabeled as a manual run at that time."""
    started_runs = pages.filter(
        (F.col("start_index") == 1) & (F.col("run_at") <= timestamp_ntz_literal(as_of))
    )
    latest_runs = first_per_key(
        started_runs, ["feed_id"], [F.desc("run_at"), F.desc("response_id")]
    ).select(*RUN_KEY)
    run_pages = semi_join(pages, broadcast_if_small(latest_runs))
    return run_pages.withColumns(
        {
            "logical_time": F.lit(None).cast("string"),
            "run_at": timestamp_ntz_literal(as_of),
        }
    )


def recorded_forecast_service(
    pages: DataFrame, hourly: bool = False
) -> RecordedService:
    """Create a service that replays recorded forecast responses, which contain first pages only.

    Requests are matched on the issue that was due at poll time or, if `hourly` is set, on the hour of the poll.
    """
    keyed_pages = with_due_issue(pages, F.col("polled_at")).withColumns(
        {"due_at": hour_start(F.col("polled_at")), "page_no": F.lit(1)}
    )
    responses = keyed_pages.withColumnsRenamed(
        {"poll_id": "response_id", "polled_at": "responded_at"}
    )
    return RecordedService(
        responses, [*CELL_KEY, *(["due_at"] if hourly else ISSUE_KEY), "page_no"]
    )


def recorded_feeds(pages: DataFrame, replay_pages: DataFrame) -> DataFrame:
    """Return each `feed_id` in `pages` with the `page_size` of its latest run in `replay_pages`."""
    latest_runs = first_per_key(
        recorded_runs(replay_pages), ["feed_id"], [F.desc("run_at"), "page_size"]
    )
    sizes = latest_runs.select("feed_id", "page_size")
    return (
        pages.select("feed_id")
        .distinct()
        .join(sizes, "feed_id", "left")
        .fillna(DEFAULT_PAGE_SIZE, "page_size")
    )


def recorded_runs(pages: DataFrame) -> DataFrame:
    """Return each recorded run with the `page_size` of its first request."""
    size = F.min_by("end_index", "response_id")
    first_pages = pages.filter(F.col("start_index") == 1).groupBy(*RUN_KEY)
    return first_pages.agg(
        F.when(size >= 1, size).otherwise(DEFAULT_PAGE_SIZE).alias("page_size")
    )


def fetch_paginated_runs(runs: DataFrame, service: FeedService) -> DataFrame:
    """Fetch all pages of each run and return every attempt.

    First pages are fetched in one pass, and their totals determine the remaining pages to fetch in a second
    pass. Responses are materialized so that reusing the result does not repeat the requests.
    """
    page_size = F.col("end_index").cast("bigint")
    page = F.col("page")
    first_requests = runs.select(
        *RUN_KEY, F.lit(1).alias("start_index"), F.col("page_size").alias("end_index")
    )
    first_pages = materialize(service.exchange(first_requests))

    total = F.col("total")
    parsed = parse_responses(
        first_pages.filter(F.col("is_last") & (F.col("http_status") == 200))
    )
    multi_page = parsed.filter(total.between(page_size + 1, _MAX_STATION_TOTAL)).select(
        *RUN_KEY, "end_index", "total"
    )
    next_requests = repeat_rows(
        multi_page, F.floor((total - 1) / page_size), "page"
    ).select(
        *RUN_KEY,
        (page * page_size + 1).cast("int").alias("start_index"),
        F.least((page + 1) * page_size, total).cast("int").alias("end_index"),
    )
    return first_pages.unionByName(materialize(service.exchange(next_requests)))


def station_fetch_log(attempts: DataFrame) -> DataFrame:
    """Return one row per page from `fetch_paginated_runs`, with its `outcome` and a `reason` if that is not `ok`."""
    has_invalid_total = (F.col("start_index") == 1) & (
        F.col("total") > _MAX_STATION_TOTAL
    )
    error_reason = F.coalesce(
        page_error(), F.when(has_invalid_total, "impossible_total")
    )
    outcomes = parse_responses(attempts.filter("is_last")).withColumns(
        _build_outcome_columns(error_reason)
    )
    return outcomes.select(
        *RUN_KEY,
        "start_index",
        "end_index",
        "attempts",
        "outcome",
        "response_id",
        "body_bytes",
        "reason",
    )


def _build_outcome_columns(error_reason: Column) -> dict[str, Column]:
    when_unanswered = F.when(F.col("attempt") == 0, "unanswered")
    return {
        "attempts": F.col("attempt"),
        "outcome": when_unanswered.when(error_reason.isNull(), "ok").otherwise(
            "failed"
        ),
        "reason": when_unanswered.otherwise(error_reason),
        "body_bytes": F.octet_length("body").cast("bigint"),
    }


def cross_join_times(df: DataFrame, times: DataFrame) -> DataFrame:
    """Cross join `df` with the distinct `times`, whose count depends on the date range and not the network size."""
    times_array = times.agg(F.collect_set(F.struct("*"))).scalar()
    return df.withColumn("_times", times_array).select(*df.columns, F.inline("_times"))


def build_forecast_requests(cells: DataFrame, issues: DataFrame) -> DataFrame:
    """Build one request for each combination of a distinct grid cell and a distinct row of `issues`."""
    return cross_join_times(cells.select(*CELL_KEY).distinct(), issues)


def fetch_paginated_forecasts(
    requests: DataFrame, service: FeedService, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Fetch all pages for each requested issue and cell, like `fetch_paginated_runs`, and return every attempt."""
    base_requests = requests.withColumn("page_size", F.lit(page_size))
    first_pages = materialize(
        service.exchange(base_requests.withColumn("page_no", F.lit(1)))
    )

    total = F.col("total")
    multi_page = _parse_forecast_attempts(first_pages).filter(
        total.between(F.array_size("items") + 1, _MAX_ISSUE_TOTAL)
    )
    next_requests = repeat_rows(
        multi_page.select(*base_requests.columns, "total"),
        F.floor((total - 1) / page_size),
        "page",
    )
    next_requests = next_requests.select(
        *base_requests.columns, (F.col("page") + 1).cast("int").alias("page_no")
    )
    return first_pages.unionByName(materialize(service.exchange(next_requests)))


def _parse_forecast_attempts(attempts: DataFrame) -> DataFrame:
    """Return the last attempt per page with its outcome and, if that is `ok`, its `items` and reported `total`."""
    error = response_error_reason(F.col("http_status"), F.isnotnull("complete"))
    content = F.col("content.response.body")
    parsed = attempts.filter("is_last").select(
        "*", parse_json_body(F.col("body"), FORECAST_ENVELOPE_SCHEMA)
    )
    payload_cols = {
        "items": content["items"]["item"],
        "total": parse_number(content["totalCount"], "bigint"),
    }
    valid_payload_cols = {
        name: F.when(error.isNull(), value) for name, value in payload_cols.items()
    }
    return parsed.withColumns(_build_outcome_columns(error) | valid_payload_cols).drop(
        "content", "complete"
    )


def merge_forecast_pages(attempts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge the pages from `fetch_paginated_forecasts` into one poll per request, with its first page's outcome.

    `is_joined` means that `body` combines the items of all pages. `is_cut` means that there are fewer items than
    the reported total. `reason` is null only if the poll is neither truncated nor failed.
    """
    pages = _parse_forecast_attempts(attempts)
    sorted_items = F.sort_array(F.collect_list(F.struct("page_no", "items")))["items"]
    later_items = (
        pages.filter(F.col("page_no") > 1)
        .groupBy(*key_cols)
        .agg(F.flatten(F.array_compact(sorted_items)).alias("later"))
    )
    polls = pages.filter(F.col("page_no") == 1).join(
        materialize(later_items), list(key_cols), "left"
    )

    items = F.concat("items", F.coalesce("later", F.array()))
    total = F.col("total")
    json_objects = F.transform(
        items, lambda item: F.when(item.startswith("{"), item).otherwise("null")
    )
    merged_body = F.format_string(
        _MERGED_ISSUE_TEMPLATE, total, F.array_join(json_objects, ", ")
    )
    is_truncated = F.coalesce(total > F.array_size(items), F.lit(False))
    truncation_reason = F.when(total > _MAX_ISSUE_TOTAL, "impossible_total").otherwise(
        "cut_short"
    )
    result_cols = {
        "body": F.when(F.isnotnull("later"), merged_body).otherwise(F.col("body")),
        "is_joined": F.isnotnull("later"),
        "is_cut": is_truncated,
        "reason": F.when(is_truncated, truncation_reason).otherwise(F.col("reason")),
    }
    return attempts_to_polls(polls.withColumns(result_cols).drop("items", "later"))


def attempts_to_polls(attempts: DataFrame) -> DataFrame:
    """Rename the columns from `fetch_paginated_forecasts` to match the forecast landing schema."""
    return attempts.withColumnsRenamed(
        {"response_id": "poll_id", "responded_at": "polled_at"}
    )
