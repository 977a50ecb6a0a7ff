"""Per-station rentals and returns, inferred from changes in bike counts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.occupancy import count_decrease
from spokehouse.functions.times import day_label, to_local_time, month_label
from spokehouse.network import LOCAL_ZONE, STALE_AFTER
from spokehouse.operators.levels import station_window, time_since_previous
from spokehouse.operators.relational import broadcast_if_small
from spokehouse.operators.usage import datum_hour
from spokehouse.scratch import materialize, self_contained


def with_level_changes(levels: DataFrame) -> DataFrame:
    """Add `rentals`, bikes `returned` and time `elapsed` since the station's previous reading."""
    previous = F.col("before")
    current = F.col("bike_count")
    lagged_df = levels.withColumns(
        {
            "before": F.lag(current).over(station_window()),
            "elapsed": time_since_previous(),
        }
    )
    return lagged_df.withColumns(
        {
            "rentals": count_decrease(previous, current),
            "returned": count_decrease(current, previous),
        }
    ).drop("before")


def _local_date(zone: str) -> Column:
    return to_local_time(F.col("execution_date"), zone).cast("date").alias("local_date")


def aggregate_hourly_flow(levels: DataFrame) -> DataFrame:
    """Aggregate reading count, average bike count, rentals and returns by station and UTC hour."""
    by_station_hour = with_level_changes(levels).groupBy(
        "station_id", datum_hour("execution_date")
    )
    return by_station_hour.agg(
        F.count("*").alias("levels"),
        F.avg("bike_count").alias("avg_bikes"),
        F.sum("rentals").alias("rentals"),
        F.sum("returned").alias("returned"),
    )


def aggregate_daily_rentals(levels: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Sum rentals and count readings by station and local day."""
    by_station_day = with_level_changes(levels).groupBy("station_id", _local_date(zone))
    return by_station_day.agg(
        F.sum("rentals").alias("rentals"), F.count("*").alias("levels")
    )


def roll_up_rentals(levels: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Roll up rentals by local day, month and `all`, both per station and network-wide (null `station_id`)."""
    local_date = F.col("local_date")
    period = F.explode(
        F.array(day_label(local_date), month_label(local_date), F.lit("all"))
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("rentals", "levels")]
    periods_df = aggregate_daily_rentals(levels, zone).withColumn("period", period)
    station_totals_df = periods_df.groupBy("station_id", "period").agg(*sum_exprs)
    rollup = station_totals_df.groupingSets(
        [["station_id", "period"], ["period"]], "station_id", "period"
    )
    return rollup.agg(*sum_exprs, F.count("*").alias("stations"))


@self_contained
def daily_top_stations(
    levels: DataFrame, k: int = 20, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the top `k` stations by rentals per local day, with their share of rentals and previous-day rank.

    To avoid ranking every station, the previous rank is computed as one plus the number of stations ahead.
    """
    daily_df = materialize(aggregate_daily_rentals(levels, zone).drop("levels"))
    rank_window = Window.partitionBy("local_date").orderBy(
        F.desc("rentals"), "station_id"
    )
    top_k_df = materialize(
        daily_df.withColumn("place", F.row_number().over(rank_window)).filter(
            F.col("place") <= k
        )
    )
    totals_df = daily_df.groupBy("local_date").agg(F.sum("rentals").alias("total"))

    prev_day_df = daily_df.select(
        F.date_add("local_date", 1).alias("local_date"),
        "station_id",
        F.struct(-F.col("rentals"), "station_id").alias("standing"),
    )
    sort_keys_df = prev_day_df.select("local_date", F.col("standing").alias("rival"))
    top_k_prev_day_df = materialize(
        prev_day_df.join(top_k_df, ["local_date", "station_id"], "left_semi")
    )
    prev_ranks_df = (
        broadcast_if_small(top_k_prev_day_df)
        .join(sort_keys_df, "local_date")
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy("local_date", "station_id")
        .agg(F.count("*").cast("int").alias("previous_place"))
    )
    share = F.try_divide("rentals", "total").alias("share")
    return (
        top_k_df.join(totals_df, "local_date")
        .join(prev_ranks_df, ["local_date", "station_id"], "left")
        .select("local_date", "place", "station_id", "rentals", share, "previous_place")
    )


def detect_truck_moves(
    levels: DataFrame,
    min_bikes: int = 10,
    max_gap: timedelta = STALE_AFTER,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Separate truck rebalancing (changes too large and sudden for riders) from rides, per station and local day."""
    rentals = F.col("rentals")
    returned = F.col("returned")
    is_truck_move = (rentals + returned >= min_bikes) & (
        F.col("elapsed") < F.lit(max_gap)
    )
    by_station_day = with_level_changes(levels).groupBy("station_id", _local_date(zone))
    return by_station_day.agg(
        F.count_if(is_truck_move).alias("moves"),
        F.sum(F.when(is_truck_move, rentals).otherwise(0)).alias("bikes_removed"),
        F.sum(F.when(is_truck_move, returned).otherwise(0)).alias("bikes_added"),
        F.sum(F.when(is_truck_move, 0).otherwise(rentals)).alias("ride_rentals"),
    )


def detect_demand_anomalies(flow_df: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return `aggregate_hourly_flow` rows with rentals over `threshold` median absolute deviations from the median.

    Rows are compared within the same station and hour of day, so each window partition has one row per day.
    """
    window = Window.partitionBy("station_id", "hour_of_day")
    deviation = F.col("rentals") - F.col("usual")
    scored_df = (
        flow_df.withColumn("hour_of_day", F.hour("datum_hour"))
        .withColumn("usual", F.median("rentals").over(window))
        .withColumn("spread", F.median(F.abs(deviation)).over(window))
        .withColumn("score", deviation / F.greatest("spread", F.lit(1.0)))
    )
    anomalies_df = scored_df.filter(F.abs("score") > threshold)
    return anomalies_df.select(
        "station_id", "datum_hour", "rentals", "usual", "spread", "score"
    )
