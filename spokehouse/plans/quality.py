"""Data quality and coverage plans for the stored data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.jobs.checks import read_check_specs, write_check_report
from spokehouse.jobs.marts import (
    get_relations,
    staged_once,
    write_marts,
    write_quality_report,
)
from spokehouse.operators import conversion, coverage, levels, quality, sketches
from spokehouse.plans.inputs import DEFAULT_AS_OF, Inputs, get_warehouse
from spokehouse.sources.tables import store


def quality_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the five data quality checks on the staged readings, write the report, and return it."""
    warehouse = get_warehouse(spark, target)
    write_quality_report(warehouse, Inputs(spark, data_dir).staged, as_of)
    return warehouse.quality_report.read()


def declared_checks(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    declarations: str | None = None,
) -> DataFrame:
    """Build the marts, run the checks from the `declarations` file or the package defaults, and return the report."""
    inputs = Inputs(spark, data_dir)
    warehouse = get_warehouse(spark, target)
    specs = read_check_specs(declarations)
    with staged_once(inputs.history, inputs.forecasts) as (history, forecasts):
        write_marts(warehouse, history, forecasts)
        write_check_report(
            warehouse, get_relations(warehouse, history, forecasts), specs, as_of
        )
    return warehouse.check_report.read()


def quality_violations(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the readings that fail row-level checks, with one row per reading and failed check."""
    return quality.find_quality_violations(
        Inputs(spark, data_dir, packed=False).staged, as_of
    )


def duplicate_status_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status keys shared by multiple distinct readings."""
    return quality.check_unique(Inputs(spark, data_dir).staged, "bike_status_id")


def text_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that can be cast in each numeric column of the string-typed history."""
    return conversion.audit_numbers(Inputs(spark, data_dir).raw("bike_realtime_text"))


def forecast_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data quality report for the stored forecasts."""
    return quality.build_forecast_quality_report(Inputs(spark, data_dir).forecasts)


def missing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of scheduled batch times that have no snapshot."""
    return coverage.missing_batches(Inputs(spark, data_dir).history)


def incomplete_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that were loaded with missing stations."""
    return coverage.find_incomplete_batches(Inputs(spark, data_dir).history)


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a station was missing from the snapshots."""
    return coverage.find_station_outages(Inputs(spark, data_dir).history)


def station_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each station's data freshness at `as_of`."""
    return coverage.compute_station_freshness(Inputs(spark, data_dir).history, as_of)


def load_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load delay and the number of reloaded snapshots per day."""
    return coverage.compute_daily_load_delay(Inputs(spark, data_dir).history)


def stuck_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least a day in which a station's bike count did not change."""
    return levels.find_stuck_stations(Inputs(spark, data_dir).levels)


def approx_distinct_coverage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store daily sketches of stations and status keys, and estimate distinct counts by day, by month and overall."""
    sketch_df = sketches.build_daily_coverage_sketches(Inputs(spark, data_dir).history)
    return sketches.estimate_coverage_by_period(
        store(sketch_df, get_warehouse(spark, target).path("summaries/coverage"))
    )


def approx_heavy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: station IDs that account for at least 5% of the history."""
    return sketches.find_heavy_hitter_stations(Inputs(spark, data_dir).history)
