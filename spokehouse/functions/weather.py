"""Column expressions for forecast timestamps, issue times and weather codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions.numbers import parse_number
from spokehouse.functions.times import hour_start

# Maps weather columns to forecast category codes.
CATEGORIES = {"temp": "TMP", "rain_type": "PTY", "rain_prob": "POP", "humidity": "REH"}

# Labels for the PTY (precipitation type) codes.
PRECIPITATION_LABELS = {0: "clear", 1: "rain", 2: "sleet", 3: "snow", 4: "shower"}
UNKNOWN_LABEL = "unknown"

# Forecasts are issued at 02:00, 05:00, ..., 23:00.
FIRST_ISSUE_HOUR = 2
HOURS_BETWEEN_ISSUES = 3


def parse_forecast_timestamp(date: Column, time: Column) -> Column:
    """Parse `yyyyMMdd` and `HHmm` strings into a timestamp, or null if either is invalid (including `2400`)."""
    is_well_formed = date.rlike(r"^[0-9]{8}\z") & time.rlike(r"^[0-9]{4}\z")
    iso_date = F.concat_ws("-", date.substr(1, 4), date.substr(5, 2), date.substr(7, 2))
    iso_time = F.concat_ws(":", time.substr(1, 2), time.substr(3, 2))
    return F.when(
        is_well_formed, F.concat_ws(" ", iso_date, iso_time).try_cast("timestamp_ntz")
    )


def parse_forecast_day(date: Column) -> Column:
    """Parse a `yyyyMMdd` string into a timestamp at midnight, or null if the date is invalid."""
    return parse_forecast_timestamp(date, F.lit("0000"))


def latest_issue(time: Column) -> Column:
    """Return the latest forecast issue time at or before `time`, in the same time zone."""
    hours_since_issue = F.pmod(
        F.hour(time) - FIRST_ISSUE_HOUR, F.lit(HOURS_BETWEEN_ISSUES)
    )
    return hour_start(time) - hours_since_issue.cast("interval hour")


def issue_time(time: Column) -> tuple[Column, Column]:
    """Return `latest_issue` as the `yyyyMMdd` and `HHmm` strings used by the feed."""
    digits = F.translate(latest_issue(time).cast("string"), "-: ", "")
    return digits.substr(1, 8), digits.substr(9, 4)


def is_wet(rain_type: Column) -> Column:
    """Return whether any precipitation is forecast. False if the forecast is missing."""
    return F.coalesce(rain_type > 0, F.lit(False))


def precip_label(
    rain_type: Column, labels: Mapping[int, str] = PRECIPITATION_LABELS
) -> Column:
    """Map a numeric precipitation code to its label, treating null as 0."""
    code = F.coalesce(rain_type, F.lit(0))
    return F.coalesce(
        *(F.when(code == key, label) for key, label in labels.items()),
        F.lit(UNKNOWN_LABEL)
    )


def precip_text_label(
    text: Column, labels: Mapping[int, str] = PRECIPITATION_LABELS
) -> Column:
    """Map a string precipitation code to its label, treating null and blank strings as 0."""
    code = F.when(text.isNull() | (F.trim(text) == ""), 0).otherwise(
        parse_number(text, "int")
    )
    return F.when(code.isNull(), UNKNOWN_LABEL).otherwise(precip_label(code, labels))
