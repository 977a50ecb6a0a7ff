"""Hourly usage: station utilization and estimated rentals.

The feed reports bike counts rather than trips, so rentals are inferred from decreases in a station's
count. A station's readings are ordered by timestamp and then by count, nulls last. All readings with a
null id are treated as one station.

In that order the count never decreases within a timestamp, so only each timestamp's opening and closing
counts matter. The history is pre-aggregated into these spans before sorting, which limits data skew: a
hot station id contributes one row per snapshot to the sort, like any other station.
The hourly tables further aggregate each station-hour into one span, with the sum of its internal decreases.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from spokehouse.functions.occupancy import (
    count_decrease,
    is_empty,
    is_full,
    utilization,
)
from spokehouse.functions.times import (
    HOUR,
    hour_start,
    to_local_time,
    add_microseconds,
    microseconds_between,
    timestamp_ntz_literal,
    to_naive_utc,
)
from spokehouse.network import BATCH_INTERVAL, HOME_CELL, Cell
from spokehouse.operators.forecasts import CELL_KEY, build_hourly_weather
from spokehouse.operators.relational import (
    broadcast_if_small,
    semi_join,
    repeat_rows,
    union_batches,
    anti_join,
)
from spokehouse.operators.timeline import running_max
from spokehouse.scratch import materialize

# The sort key packs a time offset and a nullable 32-bit count. Measuring from mid-hour keeps it within 64 bits.
_MIN_COUNT = -(2**31)
_NULL_RANK = 2**32
_NUM_RANKS = _NULL_RANK + 1
_HALF_HOUR_MICROSECONDS = 1_800_000_000


def datum_hour(time_col: str) -> Column:
    """Truncate `time_col` to the hour, aliased as `datum_hour` to match the hourly tables."""
    return hour_start(F.col(time_col)).alias("datum_hour")


def filter_to_hours(df: DataFrame, time_col: str, hours: DataFrame) -> DataFrame:
    """Keep rows whose `time_col` falls within an hour listed in `hours.datum_hour`."""
    return semi_join(
        df.select("*", datum_hour(time_col)), broadcast_if_small(hours)
    ).drop("datum_hour")


def exclude_hours(df: DataFrame, time_col: str, hours: DataFrame) -> DataFrame:
    """Return the rows that `filter_to_hours` drops."""
    return anti_join(
        df.select("*", datum_hour(time_col)), broadcast_if_small(hours)
    ).drop("datum_hour")


def get_hour_bounds(hour_starts: DataFrame, output_col: str) -> DataFrame:
    """Explode each timestamp in `hour_starts` into the inclusive bounds of the hour it starts, as `output_col`."""
    (start,) = map(F.col, hour_starts.columns)
    return hour_starts.select(
        F.explode(
            F.array(start, start + F.lit(HOUR - timedelta(microseconds=1)))
        ).alias(output_col)
    )


def _utilization() -> Column:
    return utilization(F.col("bike_count"), F.col("rack_count"))


def _span_window() -> WindowSpec:
    return Window.partitionBy("station_id").orderBy(F.asc_nulls_last("first_seen"))


def build_batch_spans(readings: DataFrame) -> DataFrame:
    """Build one span per station and batch timestamp. Duplicate readings do not affect the result."""
    spans = readings.groupBy("station_id", "created_at").agg(
        F.min("bike_count").alias("opening"),
        F.when(~F.max(F.isnull("bike_count")), F.max("bike_count")).alias("closing"),
    )
    time_bounds = (
        F.col("created_at").alias(name) for name in ("first_seen", "last_seen")
    )
    return spans.select("station_id", *time_bounds, "opening", "closing")


def _group_by_station_hour(readings: DataFrame) -> GroupedData:
    """Group by station and hour, adding `place`: a sort key that packs each reading's time offset and count."""
    offset_micros = F.coalesce(
        microseconds_between(F.col("datum_hour"), F.col("created_at")), F.lit(0)
    )
    count_rank = F.coalesce(
        F.col("bike_count").cast("bigint") - _MIN_COUNT, F.lit(_NULL_RANK)
    )
    sort_key = (offset_micros - _HALF_HOUR_MICROSECONDS) * _NUM_RANKS + count_rank
    return (
        readings.select("*", datum_hour("created_at"))
        .withColumn("place", sort_key)
        .groupBy("station_id", "datum_hour")
    )


def _decode_count(sort_key: Column) -> Column:
    count_rank = F.pmod(sort_key, F.lit(_NUM_RANKS))
    return F.when(count_rank < _NULL_RANK, count_rank + _MIN_COUNT).cast("int")


def _decode_time(sort_key: Column) -> Column:
    offset_micros = F.call_function(
        "div", sort_key - F.pmod(sort_key, F.lit(_NUM_RANKS)), F.lit(_NUM_RANKS)
    )
    return add_microseconds(
        F.col("datum_hour"), offset_micros + _HALF_HOUR_MICROSECONDS
    )


def _hour_span_columns(first_key: Column, last_key: Column) -> list[Column]:
    """Decode the first and last sort keys of a `datum_hour` into span columns."""
    return [
        F.col("station_id"),
        _decode_time(first_key).alias("first_seen"),
        _decode_time(last_key).alias("last_seen"),
        _decode_count(first_key).alias("opening"),
        _decode_count(last_key).alias("closing"),
    ]


def _aggregate_station_hours(staged: DataFrame, *other_spans: DataFrame) -> DataFrame:
    """Aggregate `staged` into station-hour spans with summed rates and all `rentals` since the previous span."""
    station_hours = _group_by_station_hour(staged).agg(
        F.sort_array(F.collect_set("place")).alias("places"),
        F.sum(_utilization()).alias("rate_sum"),
        F.count(_utilization()).alias("rates"),
    )
    sort_keys = F.col("places")
    decreases = F.transform(
        sort_keys,
        lambda key, index: count_decrease(
            _decode_count(F.get(sort_keys, index - 1)), _decode_count(key)
        ),
    )
    intra_hour_rentals = F.aggregate(
        decreases, F.lit(0).cast("bigint"), lambda acc, x: acc + x
    ).alias("inside")
    hourly_spans = station_hours.select(
        *_hour_span_columns(F.array_min(sort_keys), F.array_max(sort_keys)),
        intra_hour_rentals,
        "rate_sum",
        "rates",
    )
    spans = with_span_rentals(union_batches(hourly_spans, *other_spans)).filter(
        F.isnotnull("rates")
    )
    return spans.withColumn("rentals", F.col("rentals") + F.col("inside")).drop(
        "inside"
    )


def _usage_aggregates() -> list[Column]:
    return [
        F.try_divide(F.sum("rate_sum"), F.sum("rates")).alias("avg_utilization_rate"),
        F.sum("rentals").alias("estimated_rentals"),
    ]


def build_hourly_spans(readings: DataFrame) -> DataFrame:
    """Build one span per station and hour. A span can replace its hour's readings when recomputing other hours."""
    key_bounds = _group_by_station_hour(readings).agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    return key_bounds.select(_hour_span_columns(F.col("first"), F.col("last")))


def build_daily_spans(spans: DataFrame) -> DataFrame:
    """Merge shorter spans into one span per station and day."""
    return merge_spans(spans, F.col("first_seen").cast("date"))


def merge_spans(spans: DataFrame, period: Column | None = None) -> DataFrame:
    """Merge non-overlapping spans into one per station, or one per station and `period` if given."""
    sort_key = F.coalesce("first_seen", timestamp_ntz_literal(datetime.max))
    agg_exprs = {
        "first_seen": F.min("first_seen"),
        "last_seen": F.max("last_seen"),
        "opening": F.min_by("opening", sort_key),
        "closing": F.max_by("closing", sort_key),
    }
    group_keys = (
        ["station_id"] if period is None else ["station_id", period.alias("period")]
    )
    return (
        spans.groupBy(*group_keys)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .drop("period")
    )


def with_span_rentals(spans: DataFrame) -> DataFrame:
    """Add `rentals`: the decrease from the station's previous `closing` to this `opening`, regardless of time gaps."""
    return spans.withColumn(
        "rentals",
        count_decrease(F.lag("closing").over(_span_window()), F.col("opening")),
    )


def with_previous_count(staged: DataFrame) -> DataFrame:
    """Return each reading's station, timestamp and count, with the previous count and the inferred rentals.

    Readings are deduplicated on those three columns before sorting. The first occurrence gets the lagged count;
    duplicates bypass the window and are added back with their own count as the previous one. The window is
    partitioned by station and month, and only each partition's first and last rows are sorted across months.
    """
    reading_counts = materialize(
        staged.groupBy("station_id", "created_at", "bike_count").count()
    )
    sort_order = F.asc_nulls_last("created_at"), F.asc_nulls_last("bike_count")
    month_window = Window.partitionBy("station_id", "month").orderBy(*sort_order)
    lagged = reading_counts.withColumn("month", F.last_day("created_at")).withColumns(
        {
            "prev_bike_cnt": F.lag("bike_count").over(month_window),
            "opens": F.lag("count").over(month_window).isNull(),
            "closes": F.lead("count").over(month_window).isNull(),
        }
    )
    cross_month_lag = F.lag("bike_count").over(
        Window.partitionBy("station_id").orderBy(*sort_order)
    )
    month_start_rows = (
        lagged.filter("opens OR closes")
        .withColumn("prev_bike_cnt", cross_month_lag)
        .filter("opens")
    )
    distinct_rows = (
        lagged.filter("NOT opens")
        .union(month_start_rows)
        .drop("month", "opens", "closes")
    )
    duplicates = repeat_rows(reading_counts, F.col("count") - 1, "copy").withColumn(
        "prev_bike_cnt", F.col("bike_count")
    )
    readings = distinct_rows.unionByName(duplicates.drop("copy")).drop("count")
    return readings.withColumn(
        "rentals", count_decrease(F.col("prev_bike_cnt"), F.col("bike_count"))
    )


def aggregate_hourly_utilization(staged: DataFrame) -> DataFrame:
    """Compute the reading count and unweighted mean utilization per hour."""
    return staged.groupBy(datum_hour("created_at")).agg(
        F.count("*").alias("readings"),
        F.avg(_utilization()).alias("avg_utilization_rate"),
    )


def estimated_rentals(spans: DataFrame) -> DataFrame:
    """Sum bike count decreases per hour. Each decrease is attributed to the hour of the later reading."""
    by_hour = with_span_rentals(spans).groupBy(datum_hour("first_seen"))
    return by_hour.agg(F.sum("rentals").alias("estimated_rentals"))


def aggregate_hourly_usage(staged: DataFrame, *other_spans: DataFrame) -> DataFrame:
    """Compute hourly utilization and rentals in one scan of `staged`. Null timestamps form a single group.

    If `staged` contains only some hours of the history, `other_spans` must cover all remaining hours.
    """
    return (
        _aggregate_station_hours(staged, *other_spans)
        .groupBy(datum_hour("first_seen"))
        .agg(*_usage_aggregates())
    )


def join_weather(hourly: DataFrame, weather: DataFrame, forecast_tz: str) -> DataFrame:
    """Left-join weather onto rows with a UTC `datum_hour`, also joining on grid cell if `weather` has those columns.

    `forecast_tz` is the time zone of the forecast timestamps. Rows without a matching forecast get null
    weather columns.
    """
    join_keys = [
        name for name in (*CELL_KEY, "fcst_timestamp") if name in weather.columns
    ]
    localized = hourly.withColumn(
        "fcst_timestamp", to_local_time(F.col("datum_hour"), forecast_tz)
    )
    return localized.join(weather, join_keys, "left").select(
        *hourly.columns, *weather.drop(*join_keys).columns
    )


def build_hourly_usage_weather(
    staged: DataFrame,
    forecasts: DataFrame,
    forecast_tz: str = "UTC",
    cell: Cell = HOME_CELL,
) -> DataFrame:
    """Build the main mart: city-wide hourly usage joined with the forecast for `cell`.

    By default, timestamps are matched without time zone conversion. Pass the forecast's actual time
    zone to join usage to the weather at the same instant.
    """
    return join_weather(
        aggregate_hourly_usage(staged),
        build_hourly_weather(forecasts, cell),
        forecast_tz,
    )


def build_utilization_weather_since(
    staged: DataFrame, forecasts: DataFrame, since: datetime, cell: Cell = HOME_CELL
) -> DataFrame:
    """Build the main mart without rentals, starting at the hour of `since`. Neither table's older rows are read."""
    first_hour = to_naive_utc(since).replace(minute=0, second=0, microsecond=0)
    hourly = aggregate_hourly_utilization(
        staged.filter(F.col("created_at") >= timestamp_ntz_literal(first_hour))
    ).drop("readings")
    weather = build_hourly_weather(
        forecasts.filter(F.col("fcst_date") >= f"{first_hour:%Y%m%d}"), cell
    )
    return join_weather(hourly, weather, "UTC")


def aggregate_cell_hourly_usage(
    staged: DataFrame, station_cells: DataFrame
) -> DataFrame:
    """Aggregate usage by grid cell and hour. `station_cells` maps each `station_id` to its `nx` and `ny`."""
    valid_readings = staged.filter(
        F.col("station_id").isNotNull() & F.col("created_at").isNotNull()
    )
    station_hours = _aggregate_station_hours(valid_readings).select(
        "station_id", datum_hour("first_seen"), "rate_sum", "rates", "rentals"
    )
    by_cell_hour = station_hours.join(station_cells, "station_id").groupBy(
        *CELL_KEY, "datum_hour"
    )
    return by_cell_hour.agg(F.count("*").alias("stations"), *_usage_aggregates())


def find_affected_hours(spans: DataFrame, changed_batches: DataFrame) -> DataFrame:
    """Find the hours to recompute after the batches at `changed_batches.execution_date` were replaced.

    These are the batches' own hours, plus any hour with a reading whose lookback to the previous reading
    reaches or crosses a changed timestamp. This also covers stations removed by a replacement. Only the
    updated history is needed, so retrying an interrupted update finds the same hours.
    """
    prev_last_seen = F.coalesce(
        F.lag("last_seen").over(_span_window()), timestamp_ntz_literal(datetime.min)
    )
    events = union_batches(
        spans.select(datum_hour("first_seen"), prev_last_seen.alias("looks_back_to")),
        changed_batches.select(
            datum_hour("execution_date"),
            "execution_date",
            F.lit(True).alias("is_changed"),
        ),
    )
    hours = events.groupBy("datum_hour").agg(
        F.min("looks_back_to").alias("looks_back_to"),
        F.max("execution_date").alias("change"),
        F.max("is_changed").alias("is_changed"),
    )
    hours_with_last_change = running_max(
        hours, "datum_hour", F.col("change"), "last_change"
    )
    is_affected = F.col("is_changed") | (F.col("last_change") >= F.col("looks_back_to"))
    return hours_with_last_change.filter(is_affected).select("datum_hour")


def aggregate_batch_availability(staged: DataFrame) -> DataFrame:
    """Count total, empty and full readings per batch timestamp, ignoring null timestamps and bike counts."""
    bike_count = F.col("bike_count")
    valid_readings = staged.filter(
        F.col("created_at").isNotNull() & bike_count.isNotNull()
    )
    return valid_readings.groupBy("created_at").agg(
        F.count("*").alias("readings"),
        F.count_if(is_empty(bike_count)).alias("empty"),
        F.count_if(is_full(bike_count, F.col("rack_count"))).alias("full"),
    )


def window_start(
    window_duration: timedelta = HOUR, slide_duration: timedelta = BATCH_INTERVAL
) -> Column:
    """Return the start of each sliding window containing `created_at`. Selecting it yields one row per window."""
    window = F.window(
        "created_at",
        f"{window_duration.total_seconds()} seconds",
        f"{slide_duration.total_seconds()} seconds",
    )
    return window["start"].alias("window_start")


def compute_rolling_availability(batches: DataFrame) -> DataFrame:
    """Compute the shares of empty and full readings per sliding hour from `aggregate_batch_availability` output."""
    total_readings = F.sum("readings")
    return (
        batches.select(window_start(), "readings", "empty", "full")
        .groupBy("window_start")
        .agg(
            total_readings.alias("readings"),
            (F.sum("empty") / total_readings).alias("empty_share"),
            (F.sum("full") / total_readings).alias("full_share"),
        )
    )
