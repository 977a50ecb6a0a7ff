"""A Spark warehouse for bike-share station snapshots and gridded weather forecasts."""

__version__ = "0.1.0"
