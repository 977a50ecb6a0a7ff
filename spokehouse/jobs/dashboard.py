"""Write the summary tables that back the monitoring dashboard."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from spokehouse.network import HOME_CELL, Cell
from spokehouse.operators import monitoring
from spokehouse.operators.forecasts import get_current_weather, filter_by_cell
from spokehouse.scratch import materialize, scratch_space
from spokehouse.session import run_concurrently
from spokehouse.sources.catalog import Warehouse
from spokehouse.sources.tables import read_latest_day, store


def refresh_dashboard(
    status_fact_df: DataFrame,
    dim_station_df: DataFrame,
    hourly_mart_df: DataFrame,
    forecasts_df: DataFrame,
    output_dir: str,
    as_of: datetime,
    cell: Cell = HOME_CELL,
) -> dict[str, DataFrame]:
    """Write one table per panel under `output_dir`, and return DataFrames that read them, keyed by panel name."""
    spark = status_fact_df.sparkSession
    with scratch_space(spark):
        snapshot_df, stations_df, chart_df = run_concurrently(
            spark,
            lambda: materialize(monitoring.latest_snapshot(status_fact_df)),
            lambda: materialize(dim_station_df),
            lambda: monitoring.trailing_chart(hourly_mart_df, as_of),
        )
        panels = {
            "header": monitoring.dashboard_header(
                snapshot_df,
                get_current_weather(filter_by_cell(forecasts_df, cell)),
                as_of,
            ),
            "station_map": monitoring.station_map(snapshot_df, stations_df),
            "top_loaded_stations": monitoring.top_stations(snapshot_df, stations_df),
            "station_preview": monitoring.preview_stations(snapshot_df, stations_df),
            "trailing_day_chart": chart_df,
        }
        write_tasks = (
            partial(store, panel_df, f"{output_dir}/{name}")
            for name, panel_df in panels.items()
        )
        return dict(zip(panels, run_concurrently(spark, *write_tasks)))


def refresh_warehouse_dashboard(
    warehouse: Warehouse, as_of: datetime
) -> dict[str, DataFrame]:
    """Refresh the dashboard from the warehouse marts, reading only the latest day of the status fact table."""
    return refresh_dashboard(
        read_latest_day(warehouse.status_fact),
        warehouse.dim_station.read(),
        warehouse.hourly_mart.read(),
        warehouse.forecasts.read(),
        warehouse.path("dashboard"),
        as_of,
    )
