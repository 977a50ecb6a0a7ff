"""Incrementally refresh the marts where the history changed. The results match a full rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.jobs.summaries import count_summary, entry_summary, newest_entries
from spokehouse.network import HOME_CELL, Cell
from spokehouse.operators import stations, usage
from spokehouse.operators.forecasts import build_hourly_weather
from spokehouse.operators.quality import batch_faults, summarize_faults
from spokehouse.operators.relational import union_batches, anti_join
from spokehouse.operators.staging import to_readings, deduplicate_readings
from spokehouse.scratch import materialize, scratch_space
from spokehouse.session import run_concurrently
from spokehouse.sources.catalog import Warehouse
from spokehouse.sources.tables import PartitionedTable


def upsert_stations(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Upsert `incoming` into the station entries table and return each entry with its change type."""
    table = warehouse.station_entries
    with scratch_space(warehouse.spark) as retain:
        previous_entries = materialize(table.read())
        table.merge(stations.build_incoming_entries(incoming), stations.upsert_entries)
        return retain(stations.classify_entry_changes(previous_entries, table.read()))


def initialize_hourly_mart(
    warehouse: Warehouse,
    forecasts: DataFrame,
    forecast_tz: str = "UTC",
    cell: Cell = HOME_CELL,
) -> None:
    """Build the hourly mart from the full history, along with the summary used by incremental refreshes."""
    history = warehouse.history.read()
    mart = usage.build_hourly_usage_weather(
        deduplicate_readings(history), forecasts, forecast_tz, cell
    )
    daily_spans = usage.build_daily_spans(
        usage.build_hourly_spans(to_readings(history))
    )
    with scratch_space(warehouse.spark):
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.hourly_mart.overwrite(mart),
            lambda: count_summary(warehouse).replace_days(
                warehouse.history.partitions(), daily_spans
            ),
        )


def refresh_hourly_mart(
    warehouse: Warehouse,
    changes: DataFrame,
    forecasts: DataFrame,
    forecast_tz: str = "UTC",
    cell: Cell = HOME_CELL,
) -> None:
    """Refresh the hourly mart after the history batches at `changes.execution_date` have been replaced.

    Usage is recomputed only for the affected hours. Weather is updated to the latest forecast for all hours.
    """
    with scratch_space(warehouse.spark):
        (hours, recomputed), weather = run_concurrently(
            warehouse.spark,
            lambda: _recompute_affected_hours(warehouse, changes),
            lambda: materialize(build_hourly_weather(forecasts, cell)),
        )
        upsert_hours(warehouse.hourly_mart, hours, recomputed, weather, forecast_tz)


def upsert_hours(
    table: PartitionedTable,
    hours: DataFrame,
    recomputed: DataFrame,
    weather: DataFrame,
    forecast_tz: str,
) -> None:
    """Replace the rows for `hours` in an hourly table with `recomputed`, and apply the latest `weather`.

    Detecting weather changes compares one row per hour. Only the monthly partitions with changes are rewritten.
    """

    def with_weather(df: DataFrame) -> DataFrame:
        return usage.join_weather(df.drop(*schemas.WEATHER.names), weather, forecast_tz)

    weather_changes = anti_join(with_weather(table.read()), table.read())
    months = table.partitions_of(hours.union(weather_changes.select("datum_hour")))
    table.rewrite(
        months,
        lambda existing: with_weather(
            union_batches(anti_join(existing, hours), recomputed)
        ),
    )


def _recompute_affected_hours(
    warehouse: Warehouse, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the affected hours and the recomputed usage for those that still have readings.

    A station's adjacent readings can be arbitrarily far apart, so the rest of the history is included as spans:
    hourly spans for the days that must be scanned, and the stored summary for all other days.
    """
    history = warehouse.history
    summary = count_summary(warehouse)

    def read_hourly_spans(days: set[str]) -> DataFrame:
        return usage.build_hourly_spans(to_readings(history.read(days)))

    stale_days = history.partitions_of(changes) | (
        history.partitions() - summary.days.partitions()
    )
    hourly_spans = materialize(read_hourly_spans(stale_days))
    summary.replace_days(stale_days, usage.build_daily_spans(hourly_spans))
    hours = materialize(
        usage.find_affected_hours(
            hourly_spans.unionByName(summary.read(stale_days)), changes
        )
    )

    days = history.partitions_of(hours.toDF("execution_date"))
    rows = usage.filter_to_hours(
        history.read_around(usage.get_hour_bounds(hours, "execution_date")),
        "execution_date",
        hours,
    )
    context_spans = usage.exclude_hours(
        hourly_spans.unionByName(read_hourly_spans(days - stale_days)),
        "first_seen",
        hours,
    )
    return hours, usage.aggregate_hourly_usage(
        deduplicate_readings(rows), context_spans, summary.read(stale_days | days)
    )


def refresh_marts(
    warehouse: Warehouse,
    forecasts: DataFrame,
    as_of: datetime,
    forecast_tz: str = "UTC",
    cell: Cell = HOME_CELL,
) -> None:
    """Update all marts and the quality report for the batches that changed since the last refresh.

    Only the affected daily history partitions are read. The dimension and the report are built from summaries.
    Days without a summary are treated as changed, so a warehouse's first refresh processes its full history.
    That refresh replaces the existing contents of the marts without truncating them first.
    """
    history = warehouse.history
    entries = entry_summary(warehouse)
    faults = warehouse.batch_faults
    unprocessed = history.read(history.partitions() - entries.days.partitions())
    changes = [warehouse.changed_batches.read(), unprocessed.select("execution_date")]
    if not entries.days.partitions():
        count_summary(warehouse).clear()
        targets = {
            "created_at": warehouse.status_fact,
            "datum_hour": warehouse.hourly_mart,
            "execution_date": faults,
        }
        changes += [
            table.read().select(time_col).toDF("execution_date")
            for time_col, table in targets.items()
        ]
    with scratch_space(warehouse.spark):
        changed_times = materialize(union_batches(*changes).distinct())
        days = history.partitions_of(changed_times)
        staged = deduplicate_readings(history.lookup(changed_times))
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.status_fact.replace(
                stations.status_fact(staged), changed_times.toDF("created_at")
            ),
            lambda: faults.replace(batch_faults(staged), changed_times),
            lambda: refresh_hourly_mart(
                warehouse, changed_times, forecasts, forecast_tz, cell
            ),
        )

        # A day's entries mark it as processed, so write them after every other step that reads that day.
        readings = to_readings(history.read(days)).withColumn(
            "day", F.col("created_at").cast("date")
        )
        entries.replace_days(days, stations.station_entries(readings, within=["day"]))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.dim_station.overwrite(newest_entries(entries.read())),
        lambda: warehouse.quality_report.overwrite(
            summarize_faults(faults.read(), as_of)
        ),
    )
    warehouse.changed_batches.clear()
