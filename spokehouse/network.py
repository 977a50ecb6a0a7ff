"""Bike-share network constants used as defaults throughout the library."""

from datetime import timedelta
from typing import NamedTuple


class Cell(NamedTuple):
    """A cell in the weather forecast grid."""

    nx: int
    ny: int


# Grid cell used for the citywide forecast.
HOME_CELL = Cell(60, 127)

# The city's time zone. Forecasts are issued in local time; all stored timestamps are UTC.
LOCAL_ZONE = "+09:00"

# Interval between scheduled snapshots. Timestamps aligned to this interval are called marks.
BATCH_INTERVAL = timedelta(minutes=10)

# Staleness threshold: data this old has missed a snapshot.
STALE_AFTER = timedelta(minutes=20)
