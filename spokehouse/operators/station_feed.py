"""Parse landed pages of the station feed into history rows.

A run is one attempt to fetch a feed's paginated snapshot. A batch is one feed's data for one
batch time, and comes entirely from its latest valid run.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.functions.numbers import parse_number
from spokehouse.functions.payloads import (
    STATION_ENVELOPE_SCHEMA,
    STATION_FIELDS,
    STATION_SUCCESS_CODE,
    response_error_reason,
    parse_element_fields,
    extract_fields,
    parse_json_body,
)
from spokehouse.functions.times import parse_iso_time
from spokehouse.operators.conversion import convert_or_quarantine, with_reason
from spokehouse.operators.relational import first_per_key, anti_join
from spokehouse.scratch import materialize, self_contained

RUN_KEY = ("feed_id", "logical_time", "run_at")
BATCH_KEY = ("feed_id", "execution_date")


def parse_responses(pages: DataFrame) -> DataFrame:
    """Add the fields parsed from each `body`. `elements` is the list of stations as JSON strings, or null if absent."""
    content = F.when(F.col("complete"), F.col("content"))
    envelope = content["rentBikeStatus"]
    result = content["RESULT"]
    return pages.select(
        "*", parse_json_body(F.col("body"), STATION_ENVELOPE_SCHEMA)
    ).select(
        *pages.columns,
        F.isnotnull("complete").alias("is_json"),
        result["CODE"].alias("code"),
        result["MESSAGE"].alias("message"),
        envelope.isNotNull().alias("has_envelope"),
        F.coalesce(
            parse_number(envelope["list_total_count"], "bigint"), F.lit(0)
        ).alias("total"),
        envelope["row"].alias("elements"),
    )


def page_error() -> Column:
    """Return the HTTP or JSON error that makes a row of `parse_responses` unusable, or null if there is none."""
    return response_error_reason(F.col("http_status"), F.col("is_json"))


def classify_responses(pages: DataFrame) -> DataFrame:
    """Return one row per response with its `status`, so that failures which load no rows are still visible."""
    status = F.coalesce(
        page_error(),
        F.when(F.col("code") != STATION_SUCCESS_CODE, "api_error")
        .when(~F.col("has_envelope"), "no_envelope")
        .when(F.isnull("elements"), "no_rows")
        .otherwise("ok"),
    )
    row_count = F.coalesce(F.array_size("elements"), F.lit(0)).cast("bigint")
    classified = parse_responses(pages).select(
        "response_id",
        status.alias("status"),
        "code",
        "message",
        "total",
        row_count.alias("row_count"),
    )
    return classified.distinct()


def parse_distinct_responses(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by `response_id` and apply `parse_responses`."""
    return parse_responses(pages.dropDuplicates(["response_id"]))


def _explode_elements(
    responses: DataFrame,
    *keep_cols: Column | str,
    explode: Callable[[str], Column] = F.posexplode
) -> DataFrame:
    """Explode `elements` into one row per element, with a 1-based `item_no`."""
    exploded = responses.select(
        *keep_cols, explode("elements").alias("item_no", "element")
    )
    return exploded.withColumn("item_no", F.col("item_no") + 1)


def normalize_stations(elements: DataFrame) -> DataFrame:
    """Rename the feed's fields to the history column names. Other columns pass through."""
    return elements.withColumnsRenamed(
        {field: column for column, field in STATION_FIELDS.items()}
    )


def parse_station_pages(responses: DataFrame) -> DataFrame:
    """Parse each element of `parse_distinct_responses` into strings. Unknown fields are kept as `name=value;...`."""
    known_fields = list(STATION_FIELDS.values())
    fields = F.col("fields")
    extra_entries = F.filter(
        F.map_entries(fields),
        lambda entry: ~entry["key"].isin(known_fields) & entry["value"].isNotNull(),
    )
    extra_fields = F.transform(
        F.sort_array(extra_entries),
        lambda entry: F.concat_ws("=", entry["key"], entry["value"]),
    )
    elements = _explode_elements(responses, "response_id").withColumn(
        "fields", parse_element_fields(F.col("element"))
    )
    return normalize_stations(
        elements.select(
            "response_id",
            "item_no",
            *(fields[name].alias(name) for name in known_fields),
            F.concat_ws(";", extra_fields).alias("extra_fields"),
        )
    )


@self_contained
def field_drift(responses: DataFrame) -> DataFrame:
    """Report schema drift from `parse_distinct_responses`: counts and first/last seen times per feed and field."""
    # Also count every element under a null field name, to get each feed's total in the same pass.
    entries = F.coalesce(
        F.map_entries(parse_element_fields(F.col("element"))), F.array()
    )
    exploded_entries = F.inline(F.array_append(entries, F.lit(None))).alias(
        "field_name", "value"
    )
    field_stats = materialize(
        _explode_elements(responses, "feed_id", "run_at")
        .select("feed_id", "run_at", exploded_entries)
        .groupBy("feed_id", "field_name")
        .agg(
            F.count("*").alias("present"),
            F.count_if(F.isnull("value") | (F.col("value") == "")).alias("blank"),
            F.min("run_at").alias("first_seen"),
            F.max("run_at").alias("last_seen"),
        )
    )
    feed_totals = field_stats.filter(F.isnull("field_name")).select(
        "feed_id", F.col("present").alias("total")
    )
    return (
        field_stats.filter(F.isnotnull("field_name"))
        .join(feed_totals, "feed_id")
        .select(
            "feed_id",
            "field_name",
            "present",
            "blank",
            (F.col("total") - F.col("present")).alias("absent"),
            "first_seen",
            "last_seen",
            F.col("field_name").isin(*STATION_FIELDS.values()).alias("is_known"),
        )
    )


def batch_time() -> Column:
    """Return a page's logical time in UTC, falling back to the run's start time."""
    return F.coalesce(parse_iso_time(F.col("logical_time")), "run_at")


def with_execution_date(pages: DataFrame) -> DataFrame:
    """Add the `batch_time` as `execution_date`."""
    return pages.withColumn("execution_date", batch_time())


def parse_latest_pages(pages: DataFrame) -> DataFrame:
    """Apply `parse_responses` to the latest response per run and page, and add its `execution_date`."""
    return parse_responses(
        with_execution_date(
            first_per_key(pages, [*RUN_KEY, "start_index"], [F.desc("response_id")])
        )
    )


def parse_latest_elements(pages: DataFrame) -> DataFrame:
    """Parse the elements of the latest response per run and page into strings, and apply `with_reason`.

    Each row also includes its page's status. A page without elements yields one row with a null `item_no`.
    """
    page_cols = [
        *schemas.RUN_KEY.names,
        "response_id",
        "start_index",
        "has_envelope",
        page_error().alias("page_fault"),
    ]
    elements = _explode_elements(
        parse_latest_pages(pages), *page_cols, explode=F.posexplode_outer
    )
    parsed = elements.withColumn(
        "element", extract_fields(F.col("element"), STATION_FIELDS.values())
    )
    return with_reason(
        normalize_stations(parsed.select("*", "element.*").drop("element"))
    )


def evaluate_runs(elements: DataFrame) -> DataFrame:
    """Return one row per run in `parse_latest_elements`. `reason` is null for each batch's latest valid run.

    A run with a failed page is dropped entirely, since a partial load would look like a complete snapshot.
    """
    first_page_has_envelope = F.max(
        F.when(F.col("start_index") == 1, F.col("has_envelope"))
    )
    reason = F.coalesce(
        F.min("page_fault"),
        F.when(first_page_has_envelope.isNull(), "no_first_page")
        .when(~first_page_has_envelope, "no_envelope")
        .when(F.count("item_no") == 0, "no_rows"),
    )
    pages = elements.filter(F.isnull("item_no") | (F.col("item_no") == 1))
    runs = pages.groupBy(*schemas.RUN_KEY.names).agg(
        reason.alias("reason"), F.max("response_id").alias("response_id")
    )
    valid_runs = runs.filter(F.isnull("reason"))
    selected_runs = first_per_key(
        valid_runs, BATCH_KEY, [F.desc("run_at"), F.desc("response_id")]
    )
    rejected_runs = anti_join(runs, selected_runs.select("response_id")).fillna(
        "superseded", "reason"
    )
    return selected_runs.unionByName(rejected_runs).drop("response_id")


@self_contained
def run_outcomes(pages: DataFrame) -> DataFrame:
    """Return each run's outcome (`won`, `lost` or `dropped`), reason, row counts and the run selected for its batch."""
    run_cols = schemas.RUN_KEY.names
    page_cols = [*run_cols, "response_id", "start_index", "has_envelope", "page_fault"]
    page_stats = materialize(
        parse_latest_elements(pages)
        .groupBy(*page_cols)
        .agg(
            F.min("item_no").alias("item_no"),
            F.count("item_no").alias("elements"),
            F.count("reason").alias("bad"),
        )
    )
    evaluated_runs = evaluate_runs(page_stats).withColumn("has_won", F.isnull("reason"))
    by_run = page_stats.unionByName(evaluated_runs, allowMissingColumns=True).groupBy(
        *run_cols
    )
    reason = F.max("reason")
    is_selected = F.max("has_won")
    element_count = F.sum("elements")
    invalid_count = F.sum("bad")
    outcomes = by_run.agg(
        F.when(is_selected, "won")
        .when(reason.isin("no_rows", "superseded"), "lost")
        .otherwise("dropped")
        .alias("outcome"),
        F.coalesce(reason, F.lit("newest")).alias("reason"),
        F.count("start_index").alias("pages"),
        element_count.alias("elements"),
        F.when(is_selected, element_count - invalid_count)
        .otherwise(0)
        .alias("loaded_rows"),
        F.when(is_selected, invalid_count).otherwise(0).alias("quarantined_rows"),
    )
    selected_run_at = F.max(F.when(F.col("outcome") == "won", F.col("run_at"))).over(
        Window.partitionBy(*BATCH_KEY)
    )
    return outcomes.withColumn("winner_run_at", selected_run_at)


@dataclass(frozen=True)
class StationDelivery:
    """The evaluated runs, typed rows and quarantined rows produced from a set of pages."""

    runs: DataFrame
    rows: DataFrame
    quarantined: DataFrame

    @property
    def dropped_runs(self) -> DataFrame:
        """The runs that are not loaded, each with its `reason`."""
        return self.runs.filter(F.isnotnull("reason"))

    @property
    def batches(self) -> DataFrame:
        """The feeds and batch times that `rows` replace."""
        return self.runs.filter(F.isnull("reason")).select(*BATCH_KEY)


def build_station_delivery(elements: DataFrame, runs: DataFrame) -> StationDelivery:
    """Cast the selected runs' rows from `parse_latest_elements`, quarantining elements with an invalid number."""
    dropped_runs = runs.filter(F.isnotnull("reason")).select(*RUN_KEY)
    typed, quarantined = convert_or_quarantine(
        anti_join(elements.filter(F.isnotnull("item_no")), dropped_runs)
    )
    rows = typed.withColumnRenamed("run_at", "created_at").select(
        *schemas.FEED_HISTORY.names
    )
    return StationDelivery(runs, rows, quarantined)
