"""Data quality checks. Failures are reported but never block a load."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, TimestampNTZType

from spokehouse.functions.times import HOUR, timestamp_ntz_literal
from spokehouse.functions.weather import CATEGORIES
from spokehouse.network import BATCH_INTERVAL
from spokehouse.operators.forecasts import (
    CELL_KEY,
    ISSUE_KEY,
    TARGET_KEY,
    numeric_value,
    target_time,
)
from spokehouse.operators.relational import count_in_slots, union_batches

# Allowed clock skew before a batch time counts as being in the future.
CLOCK_TOLERANCE = timedelta(minutes=10)

# Maps each check to the column type it supports.
CHECKED_TYPES = {
    "unique": DataType,
    "not_null": DataType,
    "non_negative": NumericType,
    "not_future": TimestampNTZType,
}

# The MM:SS of each scheduled batch in an hour, which is the suffix of its status keys.
_BATCH_TIME_SUFFIXES = [
    f"{datetime.min + step * BATCH_INTERVAL:%M:%S}"
    for step in range(HOUR // BATCH_INTERVAL)
]


def _is_future(column: str, as_of: datetime) -> Column:
    return F.coalesce(
        F.col(column) > timestamp_ntz_literal(as_of + CLOCK_TOLERANCE), F.lit(False)
    )


def _fails_check(check: str, column: str, as_of: datetime | None = None) -> Column:
    """Return a predicate that is true for rows failing the row-level `check`."""
    if check == "not_future":
        return _is_future(column, as_of)
    return {"not_null": F.isnull(column), "non_negative": F.col(column) < 0}[check]


def _sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def _check_label_columns(check: str, column: str) -> list[Column]:
    return [F.lit(check).alias("check_name"), F.lit(column).alias("column_name")]


def _count_values(rows: DataFrame, column: str) -> DataFrame:
    """Count each value of `column`, including null. Strings differing only in batch time suffix shuffle as one row."""
    values = rows.select(F.col(column).alias("value"))
    value = F.col("value")
    slot = F.col("slot")
    if values.schema["value"].dataType != StringType():
        return rows.groupBy(column).count()
    suffix_length = F.lit(len(_BATCH_TIME_SUFFIXES[0]))
    suffix_index = F.coalesce(
        F.array_position(F.lit(_BATCH_TIME_SUFFIXES), F.right(value, suffix_length)),
        F.lit(0),
    )
    prefix = F.when(slot > 0, F.left(value, F.length(value) - suffix_length)).otherwise(
        value
    )
    counts = count_in_slots(
        values.withColumn("slot", suffix_index).withColumn("stem", prefix),
        ["stem"],
        len(_BATCH_TIME_SUFFIXES) + 1,
    )
    return counts.select(
        F.concat("stem", F.lit(["", *_BATCH_TIME_SUFFIXES])[slot]).alias(column),
        "count",
    )


def check_unique(rows: DataFrame, column: str) -> DataFrame:
    """Return the duplicate non-null values of `column`, with their row count as `readings`."""
    counts = _count_values(rows, column).toDF(column, "readings")
    return counts.filter(F.col(column).isNotNull() & (F.col("readings") > 1))


def check_not_null(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return rows.filter(_fails_check("not_null", column))


def check_non_negative(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is negative."""
    return rows.filter(_fails_check("non_negative", column))


def check_not_future(rows: DataFrame, column: str, as_of: datetime) -> DataFrame:
    """Return the rows where `column` is more than `CLOCK_TOLERANCE` after `as_of`."""
    return rows.filter(_fails_check("not_future", column, as_of))


def run_check(rows: DataFrame, column: str, check: str, as_of: datetime) -> DataFrame:
    """Run the named `check` on `column` and return its failures."""
    checks = {
        "unique": check_unique,
        "not_null": check_not_null,
        "non_negative": check_non_negative,
        "not_future": partial(check_not_future, as_of=as_of),
    }
    return checks[check](rows, column)


def count_failures(
    rows: DataFrame, checks: Sequence[tuple[str, str]], as_of: datetime
) -> DataFrame:
    """Report `checked_rows`, `failures` and `passed` for each (check, column) pair.

    All row-level checks share one pass. Each `unique` check needs its own pass to group by its column.
    """

    def summarize_checks(
        df: DataFrame, row_count: Column, failures: dict[tuple[str, str], Column]
    ) -> DataFrame:
        checked_rows = _sum_or_zero(row_count).alias("checked_rows")
        return _build_report(
            df,
            [
                ([*_check_label_columns(*check), checked_rows], fails.cast("int"))
                for check, fails in failures.items()
            ],
        )

    reports, row_checks = [], {}
    for check, column in checks:
        if check == "unique":
            is_duplicate = F.isnotnull(column) & (F.col("count") > 1)
            reports.append(
                summarize_checks(
                    _count_values(rows, column),
                    F.col("count"),
                    {(check, column): is_duplicate},
                )
            )
        else:
            row_checks[check, column] = _fails_check(check, column, as_of)
    return union_batches(
        *reports,
        *([summarize_checks(rows, F.lit(1), row_checks)] if row_checks else []),
    )


def find_quality_violations(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per reading and failed row-level check, computed in a single pass."""
    column_checks = [
        ("not_null", "station_id"),
        ("non_negative", "rack_count"),
        ("not_future", "created_at"),
    ]
    checks = {
        # Checking the key's two source columns allows predicate pushdown without building the key.
        ("not_null", "bike_status_id"): _fails_check("not_null", "station_id")
        | _fails_check("not_null", "created_at"),
        **{check: _fails_check(*check, as_of) for check in column_checks},
    }
    fails_any = F.lit(False)
    for fails in checks.values():
        fails_any |= fails
    failed_checks = F.array(
        *(
            F.when(fails, F.struct(*_check_label_columns(*check)))
            for check, fails in checks.items()
        )
    )
    return staged.filter(fails_any).select(
        F.inline(F.array_compact(failed_checks)), "*"
    )


def batch_faults(staged: DataFrame) -> DataFrame:
    """Count readings and check failures per batch time. No check spans batches, so the counts are additive."""
    slot = F.floor(F.minute("created_at") / (BATCH_INTERVAL // timedelta(minutes=1)))
    slot_offset = F.lit(BATCH_INTERVAL) * F.col("slot")
    with_slots = staged.withColumn("slot", F.coalesce(slot, F.lit(0))).withColumn(
        "start", F.col("created_at") - slot_offset
    )
    slot_counts = count_in_slots(
        with_slots,
        ["station_id", "start"],
        len(_BATCH_TIME_SUFFIXES),
        negative_racks=_fails_check("non_negative", "rack_count"),
    )
    key_counts = slot_counts.withColumn(
        "execution_date", F.col("start") + slot_offset
    ).withColumnRenamed("count", "readings")
    has_key = F.col("station_id").isNotNull() & F.col("execution_date").isNotNull()
    return key_counts.groupBy("execution_date").agg(
        F.sum("readings").alias("readings"),
        F.count_if(has_key & (F.col("readings") > 1)).alias("duplicate_keys"),
        _sum_or_zero(
            F.when(_fails_check("not_null", "station_id"), F.col("readings"))
        ).alias("null_ids"),
        F.sum("negative_racks").alias("negative_racks"),
    )


def evaluate_batches(batch_metrics: DataFrame, as_of: datetime) -> DataFrame:
    """Add `is_future` and `passed` to the output of `batch_faults`."""
    is_future = _is_future("execution_date", as_of)
    has_no_failures = (
        F.col("duplicate_keys") + F.col("null_ids") + F.col("negative_racks") == 0
    )
    passed = F.col("execution_date").isNotNull() & ~is_future & has_no_failures
    return batch_metrics.withColumns({"is_future": is_future, "passed": passed})


def summarize_faults(batch_metrics: DataFrame, as_of: datetime) -> DataFrame:
    """Build the report for the five configured checks from the output of `batch_faults`."""
    readings = F.col("readings")
    null_ids = F.col("null_ids")
    failures = {
        ("unique", "bike_status_id"): F.col("duplicate_keys"),
        ("not_null", "bike_status_id"): F.when(
            F.isnull("execution_date"), readings
        ).otherwise(null_ids),
        ("not_null", "station_id"): null_ids,
        ("non_negative", "rack_count"): F.col("negative_racks"),
        ("not_future", "created_at"): F.when(
            _is_future("execution_date", as_of), readings
        ),
    }
    return _build_report(
        batch_metrics,
        [(_check_label_columns(*check), count) for check, count in failures.items()],
    )


def quality_report(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row for each of the five configured checks. The `unique` check counts keys, not readings."""
    return summarize_faults(batch_faults(staged), as_of)


def build_forecast_quality_report(forecasts: DataFrame) -> DataFrame:
    """Return one row per type of forecast data error that would break or distort the hourly mart."""
    key_cols = [*CELL_KEY, *ISSUE_KEY, *TARGET_KEY, "category"]
    category = F.col("category")
    value = numeric_value()
    is_percent = category.isin(CATEGORIES["rain_prob"], CATEGORIES["humidity"])
    key_metrics = forecasts.groupBy(*key_cols).agg(
        F.count("*").alias("rows"),
        (F.min("fcst_value") < F.max("fcst_value")).alias("is_conflicting"),
        F.count_if(category.isin(*CATEGORIES.values()) & value.isNull()).alias(
            "not_numeric"
        ),
        F.count_if(is_percent & ~value.between(0, 100)).alias("bad_percent"),
    )
    has_null_key = F.greatest(*map(F.isnull, key_cols))
    has_target = F.col("fcst_date").isNotNull() & F.col("fcst_time").isNotNull()
    failures = {
        "null_key": F.when(has_null_key, F.col("rows")),
        "bad_target": F.when(has_target & target_time().isNull(), F.col("rows")),
        "not_numeric": F.col("not_numeric"),
        "bad_percent": F.col("bad_percent"),
        "conflicting_values": F.when(~has_null_key & F.col("is_conflicting"), 1),
    }
    return _build_report(
        key_metrics,
        [
            ([F.lit(name).alias("check_name")], count)
            for name, count in failures.items()
        ],
    )


def _build_report(
    rows: DataFrame, checks: list[tuple[list[Column], Column]]
) -> DataFrame:
    """Return one labelled row per check with its total failures. Empty input passes every check."""
    results = F.array(
        *(
            F.struct(*labels, _sum_or_zero(count).alias("failures"))
            for labels, count in checks
        )
    )
    report = rows.agg(results.alias("results")).select(F.inline("results"))
    return report.withColumn("passed", F.col("failures") == 0)
