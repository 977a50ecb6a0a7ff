"""Publish the marts and forecasts to the dashboard's relational database."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.network import HOME_CELL, Cell
from spokehouse.operators import monitoring
from spokehouse.operators.forecasts import get_current_weather, filter_by_cell
from spokehouse.operators.relational import union_batches
from spokehouse.scratch import materialize
from spokehouse.session import local_folder, is_local_mode
from spokehouse.sources.database import Database

# Spark config prefix for the database settings: `url`, `connections`, and any JDBC property such as `user`.
SETTING_PREFIX = "spark.spokehouse.jdbc."

DIMENSION = "dim_station"
FACT = "fct_bike_status"
HOURLY = "fct_bike_weather_hourly"
FORECASTS = "weather_realtime"


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database specified in the Spark session config.

    In local mode, fall back to an embedded Derby database if none is configured. Derby needs no server but is
    not accessible to other processes, so it is only suitable for trying out the job.
    """
    settings = {
        key.removeprefix(SETTING_PREFIX): spark.conf.get(key)
        for key in spark.conf.getAll
        if key.startswith(SETTING_PREFIX)
    }
    if "url" in settings:
        return Database(
            settings.pop("url"),
            settings,
            int(settings.pop("connections", Database.connections)),
        )
    if is_local_mode(spark):
        return Database(f"jdbc:derby:{local_folder()}/database;create=true")
    raise RuntimeError(
        f"Set {SETTING_PREFIX}url to a database that all executors can reach."
    )


def publish_status_fact(
    fact: DataFrame, database: Database, table: str = FACT
) -> DataFrame:
    """Overwrite `table` with `fact` and return its rows through a partitioned JDBC read."""
    database.publish({table: fact})
    return database.read_in_slices(fact.sparkSession, table, "created_at")


def publish_dashboard_tables(
    database: Database,
    dimension: DataFrame,
    fact: DataFrame,
    hourly: DataFrame,
    forecasts: DataFrame,
) -> None:
    """Overwrite all four dashboard tables in a single transaction."""
    forecasts = forecasts.select(*schemas.FORECASTS.names)
    database.publish(
        {DIMENSION: dimension, FACT: fact, HOURLY: hourly, FORECASTS: forecasts}
    )


def read_published_panels(
    spark: SparkSession, database: Database, as_of: datetime, cell: Cell = HOME_CELL
) -> DataFrame:
    """Return the data for each dashboard `panel` (row counts, map, chart, weather), reading only the database."""
    row_counts = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(database.count(spark, table)).cast("long").alias("row_count"),
        )
        for table in (DIMENSION, FACT, HOURLY, FORECASTS)
    ]
    snapshot = monitoring.latest_snapshot(
        database.read_newest(spark, FACT, "created_at")
    )
    weather = get_current_weather(filter_by_cell(database.read(spark, FORECASTS), cell))
    panels = {
        "table": spark.range(1, numPartitions=1).select(F.inline(F.array(*row_counts))),
        "map": monitoring.station_map(
            snapshot, database.read_in_slices(spark, DIMENSION, "latitude")
        ),
        "chart": monitoring.trailing_hours(database.read(spark, HOURLY), as_of),
        "weather": weather.agg(*(F.max(name).alias(name) for name in weather.columns)),
    }
    labelled_panels = (
        df.select(F.lit(panel).alias("panel"), "*") for panel, df in panels.items()
    )
    with database.redacted_errors():
        return materialize(union_batches(*labelled_panels))
