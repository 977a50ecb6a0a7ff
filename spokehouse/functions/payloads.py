"""Parse JSON response bodies from the station and forecast feeds.

Leaf values are read as strings because the feeds quote numbers inconsistently. Array elements are
initially kept as raw JSON, so one malformed element cannot invalidate the whole array and callers can
parse only the elements they need.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps history table columns to station feed fields.
STATION_FIELDS = {
    "station_id": "stationId",
    "station_name": "stationName",
    "rack_cnt": "rackTotCnt",
    "bike_cnt": "parkingBikeTotCnt",
    "shared": "shared",
    "latitude": "stationLatitude",
    "longitude": "stationLongitude",
}

# Maps forecast table columns to forecast feed fields.
FORECAST_FIELDS = {
    "base_date": "baseDate",
    "base_time": "baseTime",
    "fcst_date": "fcstDate",
    "fcst_time": "fcstTime",
    "category": "category",
    "fcst_value": "fcstValue",
    "nx": "nx",
    "ny": "ny",
}

# Result code returned by the station feed on success.
STATION_SUCCESS_CODE = "INFO-000"

STATION_ENVELOPE_SCHEMA = """struct<
    RESULT: struct<CODE: string, MESSAGE: string>,
    rentBikeStatus: struct<list_total_count: string, row: array<string>>
>"""

FORECAST_ENVELOPE_SCHEMA = """struct<
    response: struct<body: struct<totalCount: string, items: struct<item: array<string>>>>
>"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_HAS_UNQUOTED_FLOAT = r":\s*-?[0-9]+[.eE]"
_UP_TO_UNQUOTED_FLOAT = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)


def parse_json_body(body: Column, envelope_schema: str) -> Column:
    """Parse a response body into `content` and `complete` columns.

    `from_json` alone cannot distinguish malformed JSON from a schema mismatch, and ignores trailing text.
    The body must therefore parse both inside an object that ends with a sentinel field and, wrapped in
    brackets, as a single-element array. Trailing content fails at least one of these checks. `complete` is
    true if both pass and null otherwise. Fields that do not match the schema are null.

    Returns a generator expression so that Spark does not reparse the body for each pushed-down filter.
    """
    is_single_value = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    wrapped = F.when(
        is_single_value,
        F.concat(F.lit('{"content":'), _quote_floats(body), F.lit(',"complete":true}')),
    )
    return F.inline(
        F.array(
            F.from_json(
                wrapped,
                f"content {envelope_schema}, complete boolean",
                _STRICT_JSON_OPTIONS,
            )
        )
    )


def _quote_floats(body: Column) -> Column:
    """Quote float literals to preserve their exact digits, which the parser would otherwise convert via double."""
    quoted = F.regexp_replace(body, _UP_TO_UNQUOTED_FLOAT, '$1"$2"')
    return F.when(body.rlike(_HAS_UNQUOTED_FLOAT), quoted).otherwise(body)


def parse_element_fields(element: Column) -> Column:
    """Parse an array element into a string map, returning null if it is not a JSON object."""
    return F.from_json(element, "map<string, string>", _STRICT_JSON_OPTIONS)


def extract_fields(element: Column, field_names: Iterable[str]) -> Column:
    """Extract the given fields from an array element as a struct of strings."""
    return F.from_json(
        element,
        ", ".join(f"{name} string" for name in field_names),
        _STRICT_JSON_OPTIONS,
    )


def response_error_reason(http_status: Column, is_valid_json: Column) -> Column:
    """Return `http_error` for a null or non-200 status, `invalid_json` for a malformed body, and null otherwise."""
    return F.when(~http_status.eqNullSafe(200), "http_error").when(
        ~is_valid_json, "invalid_json"
    )
