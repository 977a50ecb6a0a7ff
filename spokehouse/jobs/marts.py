"""Fully rebuild the staging views and marts from the raw tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.network import HOME_CELL, Cell
from spokehouse.operators.forecasts import filter_by_cell, get_latest_forecasts
from spokehouse.operators.quality import quality_report
from spokehouse.operators.relational import union_batches
from spokehouse.operators.staging import (
    History,
    PackedHistory,
    deduplicate_readings,
    get_last_readings,
    packed_history,
    stage_stations,
)
from spokehouse.operators.stations import build_station_dimension, status_fact
from spokehouse.operators.usage import build_hourly_usage_weather
from spokehouse.scratch import materialize, scratch_space
from spokehouse.session import run_concurrently
from spokehouse.sources.catalog import Warehouse

STATIONS_VIEW = "stg_bike_realtime"
WEATHER_VIEW = "stg_weather"


def _build_staging_views(
    history: History, forecasts: DataFrame, cell: Cell
) -> dict[str, DataFrame]:
    return {
        STATIONS_VIEW: stage_stations(history),
        WEATHER_VIEW: get_latest_forecasts(filter_by_cell(forecasts, cell)),
    }


def _read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        "dim_station": warehouse.dim_station.read(),
        "fct_bike_status": warehouse.status_fact.read(),
        "fct_bike_weather_hourly": warehouse.hourly_mart.read(),
    }


def get_relations(
    warehouse: Warehouse, history: History, forecasts: DataFrame, cell: Cell = HOME_CELL
) -> dict[str, DataFrame]:
    """Return the two staging views over the raw tables and the warehouse's three marts, keyed by name."""
    return _build_staging_views(history, forecasts, cell) | _read_marts(warehouse)


def register_staging_views(
    history: History, forecasts: DataFrame, cell: Cell = HOME_CELL
) -> None:
    """Register the staged readings and the staged forecasts for `cell` as temporary views."""
    for name, df in _build_staging_views(history, forecasts, cell).items():
        df.createOrReplaceTempView(name)


@contextmanager
def staged_once(
    history: DataFrame, forecasts: DataFrame, cell: Cell = HOME_CELL
) -> Iterator[tuple[PackedHistory, DataFrame]]:
    """Yield the packed history and the latest forecasts for `cell`, materialized until the context exits.

    They produce the same staging views and marts as the raw tables, without rescanning those tables.
    """
    with scratch_space(history.sparkSession), packed_history(history) as packed:
        yield packed, materialize(
            get_latest_forecasts(filter_by_cell(forecasts, cell), by_cell=True)
        )


def write_status_fact(warehouse: Warehouse, history: History) -> None:
    """Rebuild the status fact table from `history`."""
    warehouse.status_fact.overwrite(
        status_fact(stage_stations(history, by_day=True)), gathered=True
    )


def write_marts(
    warehouse: Warehouse,
    history: History,
    forecasts: DataFrame,
    forecast_tz: str = "UTC",
    cell: Cell = HOME_CELL,
) -> None:
    """Rebuild the station dimension, status fact table and hourly mart, staging `history` only once."""
    with packed_history(history) as packed:

        def write_fact_and_hourly_mart() -> None:
            write_status_fact(warehouse, packed)
            staged = readings_from_fact(warehouse, packed)
            warehouse.hourly_mart.overwrite(
                build_hourly_usage_weather(staged, forecasts, forecast_tz, cell)
            )

        dimension = build_station_dimension(get_last_readings(packed))
        run_concurrently(
            warehouse.spark,
            write_fact_and_hourly_mart,
            lambda: warehouse.dim_station.overwrite(dimension),
        )


def readings_from_fact(warehouse: Warehouse, history: PackedHistory) -> DataFrame:
    """Return the station, timestamp and counts of each reading in `history`.

    The status fact table must already be written. It contains all readings with a station ID, sorted by station
    and time, so only readings with a null ID are unpacked.
    """
    columns = ["station_id", "created_at", "rack_count", "bike_count"]
    null_id_readings = deduplicate_readings(history).filter(F.isnull("station_id"))
    return (
        warehouse.status_fact.read()
        .select(*columns)
        .union(null_id_readings.select(*columns))
    )


def write_quality_report(
    warehouse: Warehouse, staged: DataFrame, as_of: datetime
) -> None:
    """Run the data quality checks on `staged` and overwrite the stored report."""
    warehouse.quality_report.overwrite(quality_report(staged, as_of))


def materialize_marts(
    history: History,
    forecasts: DataFrame,
    target: str,
    forecast_tz: str = "UTC",
    cell: Cell = HOME_CELL,
) -> Warehouse:
    """Register the staging views and rebuild all three marts in the warehouse at `target`."""
    warehouse = Warehouse(forecasts.sparkSession, target)
    register_staging_views(history, forecasts, cell)
    write_marts(warehouse, history, forecasts, forecast_tz, cell)
    return warehouse


def relation_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each staging view and mart."""
    relations = {
        (name, "view"): warehouse.spark.table(name)
        for name in (STATIONS_VIEW, WEATHER_VIEW)
    }
    relations |= {(name, "table"): df for name, df in _read_marts(warehouse).items()}
    return union_batches(
        *(
            df.agg(
                F.lit(name).alias("relation_name"),
                F.lit(kind).alias("kind"),
                F.count("*").alias("row_count"),
            )
            for (name, kind), df in relations.items()
        )
    )


def rebuild_and_count(
    history: DataFrame, forecasts: DataFrame, target: str
) -> DataFrame:
    """Run `materialize_marts` and return the `relation_counts`, staging the raw tables once for both."""
    try:
        with scratch_space(history.sparkSession) as retain, staged_once(
            history, forecasts
        ) as (packed, latest_forecasts):
            return retain(
                relation_counts(materialize_marts(packed, latest_forecasts, target))
            )
    finally:
        # The views outlive the rebuild's scratch data, so point them back at the raw tables.
        register_staging_views(history, forecasts)
