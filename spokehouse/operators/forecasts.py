"""Transform versioned, long-format forecasts into hourly weather.

Successive issues forecast the same target hours, so rows are deduplicated to the latest issue per
category. There is no fallback to an older issue when the latest value is invalid.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.numbers import parse_number
from spokehouse.functions.times import (
    HOUR,
    to_local_time,
    timestamp_ntz_literal,
    seconds_between,
)
from spokehouse.functions.weather import (
    CATEGORIES,
    parse_forecast_timestamp,
    issue_time,
    precip_label,
)
from spokehouse.network import Cell
from spokehouse.operators.relational import first_per_key

CELL_KEY = ("nx", "ny")
ISSUE_KEY = ("base_date", "base_time")
TARGET_KEY = ("fcst_date", "fcst_time")

# Continuous measures, for which differences between issues are meaningful.
_SCALED_MEASURES = ("temp", "rain_prob", "humidity")


def target_time() -> Column:
    """Return a forecast row's target hour, in the forecast's time zone."""
    return parse_forecast_timestamp(F.col("fcst_date"), F.col("fcst_time")).alias(
        "fcst_timestamp"
    )


def numeric_value() -> Column:
    """Parse `fcst_value` as a double, returning null if it is not numeric."""
    return parse_number(F.col("fcst_value"), "double")


def value_for_category(measure: str, value: Column) -> Column:
    """Return `value` for rows whose category maps to the weather column `measure`, otherwise null."""
    return F.when(F.col("category") == CATEGORIES[measure], value)


def _newest_issue_first() -> list[Column]:
    return [F.desc_nulls_first(name) for name in ISSUE_KEY]


def filter_by_cell(forecasts: DataFrame, cell: Cell) -> DataFrame:
    """Filter forecasts to a single grid cell."""
    nx, ny = cell
    return forecasts.filter((F.col("nx") == nx) & (F.col("ny") == ny))


def drop_null_cells(df: DataFrame) -> DataFrame:
    """Drop rows with a null `nx` or `ny`."""
    return df.filter(F.col("nx").isNotNull() & F.col("ny").isNotNull())


def filter_by_measures(forecasts: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Filter forecasts to the categories that map to the weather columns in `measures`."""
    return forecasts.filter(
        F.col("category").isin([CATEGORIES[name] for name in measures])
    )


def with_due_issue(df: DataFrame, timestamp: Column) -> DataFrame:
    """Add the `base_date` and `base_time` of the issue that is due at `timestamp`."""
    return df.withColumns(dict(zip(ISSUE_KEY, issue_time(timestamp))))


def get_latest_forecasts(forecasts: DataFrame, by_cell: bool = False) -> DataFrame:
    """Return the latest issue's row per target hour and category, and per cell if `by_cell` is set."""
    keys = [*(CELL_KEY if by_cell else ()), *TARGET_KEY, "category"]
    latest = first_per_key(
        forecasts, keys, [*_newest_issue_first(), F.asc_nulls_last("fcst_value")]
    )
    return latest.select(*keys, *ISSUE_KEY, target_time(), "fcst_value")


def pivot_forecasts(latest: DataFrame, by_cell: bool = False) -> DataFrame:
    """Pivot to one row per valid target hour, with a numeric column for each of the four weather categories."""
    pivoted = latest.groupBy(*(CELL_KEY if by_cell else ()), *TARGET_KEY).agg(
        *(
            F.max(value_for_category(name, numeric_value())).alias(name)
            for name in CATEGORIES
        )
    )
    # A plain filter would be pushed down to the scan and parse the timestamp of every raw row.
    valid_target = F.explode(F.array_compact(F.array(target_time()))).alias(
        "fcst_timestamp"
    )
    return pivoted.select(*(CELL_KEY if by_cell else ()), valid_target, *CATEGORIES)


def build_hourly_weather(forecasts: DataFrame, cell: Cell) -> DataFrame:
    """Return the latest forecast for each hour in one cell."""
    return pivot_forecasts(
        get_latest_forecasts(
            filter_by_measures(filter_by_cell(forecasts, cell), CATEGORIES)
        )
    )


def build_hourly_weather_by_cell(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast for each cell and hour that has rows of any category."""
    # Other categories only indicate that a target hour exists, so collapse them into one row for the shuffle.
    category = F.when(F.col("category").isin(*CATEGORIES.values()), F.col("category"))
    latest = get_latest_forecasts(
        drop_null_cells(forecasts).withColumn("category", category), by_cell=True
    )
    return pivot_forecasts(latest, by_cell=True)


def get_cell_measures(forecasts: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Select `measures` from `build_hourly_weather_by_cell` for a join, without reading other categories."""
    return build_hourly_weather_by_cell(filter_by_measures(forecasts, measures)).select(
        *CELL_KEY, "fcst_timestamp", *measures
    )


def get_latest_issue(forecasts: DataFrame) -> DataFrame:
    """Return the latest `base_date` and `base_time` in at most one row. Nulls sort as latest."""
    return forecasts.select(*ISSUE_KEY).orderBy(*_newest_issue_first()).limit(1)


def get_latest_issue_rows(forecasts: DataFrame) -> DataFrame:
    """Return all rows of the latest issue, or no rows if its date or time is null."""
    latest_rows = forecasts.join(
        F.broadcast(get_latest_issue(forecasts)), list(ISSUE_KEY), "left_semi"
    )
    return latest_rows.select(*forecasts.columns)


def get_current_weather(
    forecasts: DataFrame, mode: Literal["text_max", "nearest"] = "text_max"
) -> DataFrame:
    """Return the latest issue's temperature and precipitation code as strings, in at most one row.

    `text_max` matches the dashboard header: the lexicographic maximum over the issue's whole horizon, so
    `9` ranks above `10`. `nearest` uses the issue's first target hour instead.
    """
    latest_rows = get_latest_issue_rows(forecasts)
    aggregations = [
        F.max(value_for_category("temp", F.col("fcst_value"))).alias("current_temp"),
        F.max(value_for_category("rain_type", F.col("fcst_value"))).alias(
            "precip_type"
        ),
    ]
    if mode == "text_max":
        return latest_rows.groupBy(*ISSUE_KEY).agg(*aggregations)
    if mode == "nearest":
        hourly = latest_rows.groupBy(*ISSUE_KEY, target_time()).agg(*aggregations)
        return (
            hourly.orderBy(F.asc_nulls_last("fcst_timestamp"))
            .limit(1)
            .drop("fcst_timestamp")
        )
    raise ValueError(f"Unknown mode {mode!r}; expected 'text_max' or 'nearest'.")


def get_current_weather_by_cell(forecasts: DataFrame) -> DataFrame:
    """Return each cell's weather for the first hour of its latest issue, with a readable label."""
    valid_forecasts = drop_null_cells(forecasts).filter(
        F.col("base_date").isNotNull() & F.col("base_time").isNotNull()
    )
    hourly = valid_forecasts.groupBy(*CELL_KEY, *ISSUE_KEY, *TARGET_KEY).agg(
        *(
            F.max(value_for_category(name, numeric_value())).alias(name)
            for name in ("temp", "rain_type")
        )
    )
    timestamped = hourly.select(
        *CELL_KEY, *ISSUE_KEY, target_time(), "temp", "rain_type"
    )
    sort_order = [F.isnull("fcst_timestamp"), *_newest_issue_first(), "fcst_timestamp"]
    current = first_per_key(timestamped, CELL_KEY, sort_order).filter(
        F.col("fcst_timestamp").isNotNull()
    )
    return current.withColumn("condition_label", precip_label(F.col("rain_type")))


def build_forecast_validity_periods(forecasts: DataFrame, zone: str) -> DataFrame:
    """Build the point-in-time forecast history of each cell and target hour, up to that hour's end in `zone`.

    Each validity period spans [`known_from`, `known_until`), and the last is open-ended. All rows loaded
    before the target hour form its first period; only a load during the hour starts a new one.
    """
    measures = ("temp", "rain_type")
    loaded_at = to_local_time(F.col("created_at"), zone)
    target = F.col("fcst_timestamp")
    valid_forecasts = (
        filter_by_measures(forecasts, measures)
        .dropna(subset=[*CELL_KEY, *ISSUE_KEY])
        .select("*", target_time())
        .filter(loaded_at < target + F.lit(HOUR))
        .withColumn(
            "known_from",
            F.when(loaded_at < target, timestamp_ntz_literal(datetime.min)).otherwise(
                F.col("created_at")
            ),
        )
    )
    period_key = [*CELL_KEY, "fcst_timestamp", "known_from"]
    sort_order = [
        *_newest_issue_first(),
        F.desc("created_at"),
        F.asc_nulls_last("fcst_value"),
    ]
    version = F.struct(*ISSUE_KEY, "created_at", numeric_value().alias("value"))
    updates = (
        first_per_key(valid_forecasts, [*period_key, "category"], sort_order)
        .groupBy(*period_key)
        .agg(
            *(F.max(value_for_category(name, version)).alias(name) for name in measures)
        )
    )
    cumulative_window = Window.partitionBy(*CELL_KEY, target).orderBy("known_from")
    return updates.select(
        *period_key,
        F.lead("known_from").over(cumulative_window).alias("known_until"),
        *(
            F.max(name).over(cumulative_window)["value"].alias(name)
            for name in measures
        ),
    )


def compute_revisions_by_lead_time(forecasts: DataFrame) -> DataFrame:
    """Compute how much earlier issues deviate from the final one, by category and lead time in hours."""
    values = (
        filter_by_measures(drop_null_cells(forecasts), _SCALED_MEASURES)
        .groupBy(*CELL_KEY, "category", *TARGET_KEY, *ISSUE_KEY)
        .agg(F.max(numeric_value()).alias("value"))
    )
    issued_at = parse_forecast_timestamp(F.col("base_date"), F.col("base_time"))
    lead_hours = F.floor(seconds_between(issued_at, target_time()) / 3600).cast("int")
    versions = values.withColumn("lead_hours", lead_hours).dropna(
        subset=["value", "lead_hours"]
    )
    latest_first_window = Window.partitionBy(
        *CELL_KEY, "category", *TARGET_KEY
    ).orderBy(*_newest_issue_first())
    revisions = versions.withColumns(
        {
            "revision": F.col("value") - F.first("value").over(latest_first_window),
            "is_final": F.row_number().over(latest_first_window) == 1,
        }
    )
    return (
        revisions.filter(~F.col("is_final"))
        .groupBy("category", "lead_hours")
        .agg(
            F.count("*").alias("versions"),
            F.avg("revision").alias("mean_revision"),
            F.avg(F.abs("revision")).alias("mean_abs_revision"),
        )
    )
