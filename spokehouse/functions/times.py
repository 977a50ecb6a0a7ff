"""Arithmetic on timezone-naive (`timestamp_ntz`) timestamps.

`date_trunc`, `date_format` and `timestampdiff` convert these values through the session time zone, which
can shift them near daylight-saving transitions. These expressions are independent of the session time zone.
"""

import re
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.network import BATCH_INTERVAL

HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)

_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
_ISO_OFFSET = r"(Z|[+-](0[0-9]|1[0-7])(:?[0-5][0-9])?)?\z"


def to_naive_utc(value: datetime | None = None) -> datetime:
    """Convert `value` (default: now) to a naive UTC datetime. Naive inputs are assumed to be UTC."""
    value = value or datetime.now(UTC)
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return `value` as a `timestamp_ntz` literal in UTC."""
    return F.lit(to_naive_utc(value).isoformat()).cast("timestamp_ntz")


class Period(NamedTuple):
    """A time range from `start` (inclusive) to `end` (exclusive)."""

    start: datetime
    end: datetime

    def holds(self, time: Column) -> Column:
        """Return whether `time` falls within the period."""
        return (time >= timestamp_ntz_literal(self.start)) & (
            time < timestamp_ntz_literal(self.end)
        )


def hour_start(time: Column) -> Column:
    """Truncate `time` to the hour."""
    origin = timestamp_ntz_literal(datetime.min)
    return origin + (time - origin).cast("interval day to hour")


def mark_at_or_before(time: Column, interval: timedelta = BATCH_INTERVAL) -> Column:
    """Floor `time` to a schedule interval boundary. `interval` must divide a day evenly."""
    minute_of_day = F.hour(time) * 60 + F.minute(time)
    floored_minutes = minute_of_day - minute_of_day % (interval // timedelta(minutes=1))
    return F.timestamp_add(
        "MINUTE", floored_minutes, time.cast("date").cast("timestamp_ntz")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(20, 6)")


def microseconds_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from `start` to `end`, which must be less than a day apart."""
    return F.unix_micros(F.timestamp_micros(F.lit(0)) + (end - start))


def add_microseconds(start: Column, microseconds: Column) -> Column:
    """Add `microseconds` to the timestamp `start`."""
    return start + F.lit(MICROSECOND) * microseconds


def to_local_time(time: Column, time_zone: str) -> Column:
    """Convert a UTC timestamp to `time_zone`, given as a region name or an offset such as `+09:00`."""
    if re.fullmatch(r"[+-]\d\d:\d\d", time_zone):
        return time + F.lit(datetime.strptime(time_zone, "%z").utcoffset())
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), time)


def day_label(time: Column) -> Column:
    """Format a timestamp or date as `yyyy-MM-dd`."""
    return time.cast("date").cast("string")


def month_label(time: Column) -> Column:
    """Format a timestamp or date as `yyyy-MM`."""
    return F.substring_index(day_label(time), "-", 2)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 string into a UTC timestamp, or null if invalid. A missing offset defaults to UTC."""
    local_time = F.regexp_extract(text, _ISO_TIME, 0).try_cast("timestamp_ntz")
    offset = F.regexp_replace(text, _ISO_TIME, "")
    time_zone = F.when(offset == "", "Z").otherwise(offset)
    return F.when(
        text.rlike(_ISO_TIME + _ISO_OFFSET),
        F.convert_timezone(time_zone, F.lit("UTC"), local_time),
    )


def format_iso_time(time: Column) -> Column:
    """Format a UTC timestamp as an ISO 8601 string with a `+00:00` offset."""
    return F.concat(F.translate(time.cast("string"), " ", "T"), F.lit("+00:00"))
