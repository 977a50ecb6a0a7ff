"""Shared inputs for the named queries."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.network import LOCAL_ZONE
from spokehouse.operators.demand import aggregate_hourly_flow
from spokehouse.operators.forecasts import get_cell_measures
from spokehouse.operators.geography import get_station_cells
from spokehouse.operators.levels import get_station_levels
from spokehouse.operators.staging import to_readings, stage_stations
from spokehouse.operators.stations import build_station_dimension, status_fact
from spokehouse.operators.usage import join_weather, aggregate_cell_hourly_usage
from spokehouse.operators.weather_effects import join_flow_with_weather
from spokehouse.session import new_work_dir
from spokehouse.sources.catalog import (
    RAW_SCHEMAS,
    Warehouse,
    raw_path,
    read_raw,
    configure_task_sizes_for_table,
)
from spokehouse.streaming.runner import read_landing_stream

# Default as-of timestamp, used in place of the current time so that results are reproducible.
DEFAULT_AS_OF = datetime(2024, 3, 3)


def get_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    """Return the warehouse at `target`, defaulting to an empty one in the shared work directory."""
    return Warehouse(spark, target or new_work_dir(spark, "warehouse"))


@dataclass(frozen=True)
class Inputs:
    """Access to the raw tables in a data directory and the derived DataFrames shared across queries.

    Queries that need only a few timestamps or columns of the readings set `packed=False`. The hourly mart, which
    scans the history only once, sets `coded=False`. See `deduplicate_readings`.
    """

    spark: SparkSession
    data_dir: str
    packed: bool = True
    coded: bool = True

    def raw(self, name: str) -> DataFrame:
        """Read a raw table."""
        return read_raw(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read a raw table as a file stream."""
        configure_task_sizes_for_table(self.spark, raw_path(self.data_dir, name))
        return read_landing_stream(
            self.spark, raw_path(self.data_dir, name), RAW_SCHEMAS[name]
        )

    @property
    def history(self) -> DataFrame:
        """The typed station history."""
        return self.raw("bike_realtime")

    @property
    def forecasts(self) -> DataFrame:
        """The stored forecasts."""
        return self.raw("weather_realtime")

    @property
    def staged(self) -> DataFrame:
        """The staged, deduplicated readings."""
        return stage_stations(self.history, self.packed, coded=self.coded)

    @property
    def dimension(self) -> DataFrame:
        """The station dimension: each station's latest name and position."""
        return build_station_dimension(to_readings(self.history))

    @property
    def fact(self) -> DataFrame:
        """The status fact table: each reading that has a station ID, with its load rate."""
        return status_fact(self.staged)

    @property
    def cells(self) -> DataFrame:
        """Each station's grid cell."""
        return get_station_cells(self.dimension)

    @property
    def levels(self) -> DataFrame:
        """One bike count per station and batch time."""
        return get_station_levels(self.history)

    def station_hours(self, *measures: str) -> DataFrame:
        """Return each station's hourly flow joined with the weather `measures` for its grid cell."""
        return join_flow_with_weather(
            aggregate_hourly_flow(self.levels),
            self.cells,
            get_cell_measures(self.forecasts, measures),
        )

    def cell_hours(self, *measures: str) -> DataFrame:
        """Return each grid cell's hourly usage joined with its weather `measures`."""
        usage = aggregate_cell_hourly_usage(self.staged, self.cells)
        return join_weather(
            usage, get_cell_measures(self.forecasts, measures), LOCAL_ZONE
        )
