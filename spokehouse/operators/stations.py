"""Station dimension, its version history, and the status fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.occupancy import load_rate
from spokehouse.operators.relational import broadcast_if_small, first_per_key
from spokehouse.operators.staging import to_readings
from spokehouse.scratch import materialize, self_contained

IDENTITY_COLUMNS = ("station_name", "latitude", "longitude")


def _identity_sort_order() -> list[Column]:
    return [F.asc_nulls_last(name) for name in IDENTITY_COLUMNS]


def station_entries(readings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each station's name and coordinates from its latest reading, with the timestamp as `last_seen`.

    A null timestamp is treated as the latest. `within` lists additional grouping columns. Names and
    coordinates rarely change, so a hash aggregation reduces the history before the sort.
    """
    last_seen = F.when(~F.max(F.isnull("created_at")), F.max("created_at"))
    identities = readings.groupBy("station_id", *within, *IDENTITY_COLUMNS).agg(
        last_seen.alias("last_seen")
    )
    sort_order = [F.desc_nulls_first("last_seen"), *_identity_sort_order()]
    return first_per_key(identities, ["station_id", *within], sort_order)


def build_station_dimension(readings: DataFrame) -> DataFrame:
    """Return one row per station that has ever reported. Readings with a null id are grouped into one row."""
    return station_entries(readings).drop("last_seen")


def status_fact(staged: DataFrame) -> DataFrame:
    """Return every reading with a non-null station id, along with its load rate.

    The dimension is built from the same readings, so joining to it would only drop the null ids. A
    filter does that without a shuffle.
    """
    rate = load_rate(F.col("bike_count"), F.col("rack_count"))
    valid_readings = staged.filter(F.col("station_id").isNotNull())
    return valid_readings.select(
        "created_at", "station_id", "rack_count", "bike_count", rate.alias("load_rate")
    )


def drop_null_keys(history: DataFrame) -> DataFrame:
    """Drop rows with a null `station_id` or `execution_date`."""
    return history.filter(
        F.col("station_id").isNotNull() & F.col("execution_date").isNotNull()
    )


def build_initial_entries(history: DataFrame) -> DataFrame:
    """Build the entries that seed the dimension before its first upsert."""
    return station_entries(to_readings(drop_null_keys(history)))


def build_incoming_entries(incoming: DataFrame) -> DataFrame:
    """Build one upsert candidate per station from the most recent load of its latest batch."""
    sort_order = [
        F.desc("execution_date"),
        F.desc("created_at"),
        *_identity_sort_order(),
    ]
    latest_rows = first_per_key(drop_null_keys(incoming), ["station_id"], sort_order)
    return latest_rows.select(
        "station_id", *IDENTITY_COLUMNS, F.col("execution_date").alias("last_seen")
    )


def upsert_entries(stored: DataFrame, proposed: DataFrame) -> DataFrame:
    """Upsert `proposed` into `stored` by `station_id`. On a match, the stored entry is kept only if it is newer."""
    combined = stored.withColumn("is_proposed", F.lit(False)).unionByName(
        proposed.withColumn("is_proposed", F.lit(True))
    )
    sort_order = [F.desc("last_seen"), F.desc("is_proposed")]
    return first_per_key(combined, ["station_id"], sort_order).drop("is_proposed")


def classify_entry_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each entry in `after` with `before` and add its `action`: `inserted`, `changed` or `kept`."""
    previous_entries = before.select(
        "station_id", F.struct(*IDENTITY_COLUMNS).alias("earlier")
    )
    action = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier").eqNullSafe(F.struct(*IDENTITY_COLUMNS)), "kept")
        .otherwise("changed")
    )
    return (
        after.join(previous_entries, "station_id", "left")
        .withColumn("action", action)
        .drop("earlier")
    )


def _get_identity_observations(history: DataFrame) -> DataFrame:
    """Return the minimum `identity` per station and `valid_from`. Single-identity days keep only their first row."""
    valid_rows = drop_null_keys(history).withColumn(
        "day", F.col("execution_date").cast("date")
    )
    for name in IDENTITY_COLUMNS:
        valid_rows = valid_rows.filter(F.col(name).isNotNull())
    day_keys = ["station_id", "day"]
    min_identity = F.min(F.struct(*IDENTITY_COLUMNS)).alias("identity")
    identities = valid_rows.groupBy(*day_keys, *IDENTITY_COLUMNS).agg(
        F.min("execution_date").alias("first_seen")
    )
    days = identities.groupBy(*day_keys).agg(
        F.min("first_seen").alias("valid_from"),
        min_identity,
        F.count("*").alias("count"),
    )
    days = materialize(days)
    multi_identity_days = broadcast_if_small(
        days.filter(F.col("count") > 1).select(*day_keys)
    )
    multi_identity_rows = valid_rows.join(multi_identity_days, day_keys, "left_semi")
    per_batch = multi_identity_rows.groupBy(
        "station_id", F.col("execution_date").alias("valid_from")
    ).agg(min_identity)
    return per_batch.union(days.filter(F.col("count") == 1).select(*per_batch.columns))


@self_contained
def station_versions(history: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of station names and coordinates. The current version has a null `valid_to`.

    Changes are rare, so a hash aggregation reduces most station-days to one row before the sort.
    """
    station_window = Window.partitionBy("station_id").orderBy("valid_from")
    is_unchanged = F.lag("identity").over(station_window).eqNullSafe(F.col("identity"))
    changes = (
        _get_identity_observations(history)
        .withColumn("unchanged", is_unchanged)
        .filter(~F.col("unchanged"))
    )
    return changes.select(
        "station_id",
        F.row_number().over(station_window).alias("version_no"),
        "identity.*",
        "valid_from",
        F.lead("valid_from").over(station_window).alias("valid_to"),
    )
