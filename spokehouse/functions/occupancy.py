"""Column expressions for station occupancy and changes in bike counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def load_rate(bike_count: Column, rack_count: Column) -> Column:
    """Return bikes as an uncapped percentage of racks: 0 if the rack count is 0, null if it is null."""
    return F.when(rack_count == 0, 0.0).otherwise(bike_count / rack_count * 100)


def utilization(bike_count: Column, rack_count: Column) -> Column:
    """Return the percentage averaged in the hourly mart. Unlike `load_rate`, null or negative rack counts yield 0."""
    return F.when(rack_count > 0, bike_count / rack_count * 100).otherwise(0.0)


def is_empty(bike_count: Column) -> Column:
    """Return whether the station has no available bikes."""
    return bike_count <= 0


def is_full(bike_count: Column, rack_count: Column) -> Column:
    """Return whether the station has racks and all are occupied. False if either count is null."""
    return F.coalesce((rack_count > 0) & (bike_count >= rack_count), F.lit(False))


def count_decrease(previous_count: Column, current_count: Column) -> Column:
    """Return the decrease in a count, or 0 if it increased or either value is null."""
    return F.greatest(previous_count.cast("bigint") - current_count, F.lit(0))
