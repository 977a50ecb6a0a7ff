"""Strict parsing of numeric strings.

Spark casts also accept `1.5d`, `NaN`, `1e3` and tab-padded digits. These are invalid in feed data, so
values are first validated with a regex: ASCII digits, with an optional sign and surrounding spaces.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
_PATTERNS = {"int": _INTEGER, "bigint": _INTEGER, "double": _DECIMAL}


def parse_number(text: Column, data_type: str) -> Column:
    """Parse `text` as an `int`, `bigint` or `double`, returning null if it is malformed or out of range."""
    return F.when(text.rlike(_PATTERNS[data_type]), text.try_cast(data_type))


def is_invalid_number(text: Column, data_type: str) -> Column:
    """Return whether `text` fails numeric parsing. Null and empty strings count as missing, not invalid."""
    return text.isNotNull() & (text != "") & parse_number(text, data_type).isNull()
