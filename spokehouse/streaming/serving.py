"""Serving tables updated from streams of raw rows: staged readings, latest forecasts and station state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse import schemas
from spokehouse.functions.occupancy import load_rate
from spokehouse.functions.weather import parse_forecast_day
from spokehouse.operators.forecasts import get_latest_forecasts
from spokehouse.operators.staging import with_status_key, get_new_readings
from spokehouse.operators.stations import drop_null_keys
from spokehouse.scratch import materialize
from spokehouse.sources.catalog import Warehouse
from spokehouse.sources.tables import PartitionedTable, by_day
from spokehouse.streaming.runner import start_job

STATION_STATE = schemas.schema(
    station_id=schemas.TEXT,
    last_seen=schemas.TIME,
    bike_count=schemas.INT,
    rack_count=schemas.INT,
    load_rate=schemas.DOUBLE,
)


def staged_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of deduplicated staged readings."""
    return warehouse.daily(
        "serving/staged_readings", schemas.STAGED_READINGS, "created_at"
    )


def latest_forecasts_table(
    warehouse: Warehouse, name: str = "serving/latest_forecasts"
) -> PartitionedTable:
    """Return a table of the latest forecast per cell, target time and category."""
    layout = by_day(parse_forecast_day(F.col("fcst_date")), "nx", "ny")
    return warehouse.partitioned(name, schemas.LATEST_FORECASTS, layout)


def station_state_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of the latest reading per station."""
    return warehouse.per_station("serving/station_state", STATION_STATE)


def append_new_readings(table: PartitionedTable, history: DataFrame) -> DataFrame:
    """Append the readings from `history` that are not yet in `table`, and return the batch times in `history`.

    Duplicate readings always share a batch time, so only the matching batches are compared. Unlike a
    streaming `dropDuplicates`, this does not require unbounded state.
    """
    batch_times = materialize(
        history.select(F.col("execution_date").alias("created_at")).distinct()
    )
    table.append(
        with_status_key(get_new_readings(history, table.lookup(batch_times))),
        gathered=True,
    )
    return batch_times


def upsert_forecasts(table: PartitionedTable, forecasts: DataFrame) -> None:
    """Merge raw forecast rows into a `latest_forecasts_table`."""
    table.merge(
        get_latest_forecasts(forecasts, by_cell=True),
        lambda existing, updates: get_latest_forecasts(
            existing.unionByName(updates), by_cell=True
        ),
    )


def stream_staged_readings(
    history: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream deduplicated readings into the staged table, no matter how late a duplicate arrives."""
    table = staged_table(warehouse)
    return start_job(
        "staged_readings",
        history,
        warehouse,
        lambda batch_df: append_new_readings(table, batch_df),
        every,
    )


def stream_latest_forecasts(
    forecasts: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep the latest forecasts up to date. A late-arriving older issue never overwrites a newer one."""
    table = latest_forecasts_table(warehouse)
    return start_job(
        "latest_forecasts",
        forecasts,
        warehouse,
        lambda batch_df: upsert_forecasts(table, batch_df),
        every,
    )


def stream_station_state(
    history: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep each station's latest counts and load rate up to date.

    The state is bounded at one row per station, so it is kept in Spark's state store.
    """
    latest_reading = F.max(F.struct("execution_date", "bike_cnt", "rack_cnt"))
    state = (
        drop_null_keys(history)
        .groupBy("station_id")
        .agg(
            latest_reading["execution_date"].alias("last_seen"),
            latest_reading["bike_cnt"].alias("bike_count"),
            latest_reading["rack_cnt"].alias("rack_count"),
            load_rate(latest_reading["bike_cnt"], latest_reading["rack_cnt"]).alias(
                "load_rate"
            ),
        )
    )
    table = station_state_table(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        updates = materialize(batch_df)
        table.replace(updates, updates.select("station_id"))

    return start_job(
        "station_state", state, warehouse, process_batch, every, output_mode="update"
    )
