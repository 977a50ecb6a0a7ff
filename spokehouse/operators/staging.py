"""Stage the raw station history as deduplicated readings.

A reading is what one station reported in one snapshot. Batch reloads can store the same reading many times.
Only exact duplicates are removed; two different readings for the same station and time are both valid.

Most of a reading's bytes are station attributes, such as name and location, which rarely change. Deduplication
therefore uses *packs*: one row per attribute set and day, with each reading bit-packed into a single integer.
The attributes stay dictionary-encoded until a pack is fully aggregated. A task thus sorts two integers per reading
regardless of name length, and the many small packs of a large network do not each carry a name through the shuffle.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.functions.times import add_microseconds, microseconds_between
from spokehouse.operators.relational import dictionary_encode
from spokehouse.session import get_shared_dir
from spokehouse.sources.files import FileSystemClient

# Bit layout of a packed value, most significant first: negative/null flags for each count, microsecond of the minute,
# minute of the day, and the low bits of each count. A pack's key holds the low bits of the day and the dictionary code.
# All higher bits and all other nulls stay in the attribute set, so the encoding is lossless. With non-negative counts
# on a whole minute, the value fits in four bytes and is stored in the `short` array rather than the `long` one.
_MINUTE_MICROSECONDS = 60_000_000
_MICROSECOND_BITS = 26
_MINUTE_BITS = 11
_LOW_BITS = 10
_LOW_MASK = 2**_LOW_BITS - 1
_DAY_BITS = 6
_DAY_MASK = 2**_DAY_BITS - 1
_PACKED_COUNTS = ("bike_count", "shared_count")

# Negative counts are stored with their bits inverted and nulls as zero, so both share a pack with non-negative counts.
# A two-bit flag, at a separate offset for each count, distinguishes the three cases.
_PLAIN, _NEGATIVE, _NULL = range(3)
_FORM_MASK = 0b11
_FORM_PLACES = dict(zip(_PACKED_COUNTS, (57, 59)))

# Spark sizes scan tasks by bytes and files, and a pack holds a whole day of readings, so limit the packs per file.
# Packed values rarely repeat, so Parquet dictionary encoding would cost time without saving space.
_PACK_FILE_OPTIONS = {
    "maxRecordsPerFile": 2_500,
    "parquet.enable.dictionary": False,
    "compression": "zstd",
}


@dataclass(frozen=True)
class PackedHistory:
    """A history that is already deduplicated. Staging it only reads its stored `packs`."""

    packs: DataFrame


type History = DataFrame | PackedHistory


def to_readings(history: DataFrame) -> DataFrame:
    """Rename and cast the history columns to the staging schema, without deduplicating.

    `created_at` changes meaning here: the load time is dropped and the batch time takes its name.
    Operators that are unaffected by duplicates can start from this and avoid a shuffle.
    """
    return history.select(
        "station_id",
        "station_name",
        F.col("rack_cnt").cast("int").alias("rack_count"),
        F.col("bike_cnt").cast("int").alias("bike_count"),
        F.col("shared").cast("int").alias("shared_count"),
        F.col("latitude").cast("double"),
        F.col("longitude").cast("double"),
        F.col("execution_date").alias("created_at"),
    )


@contextmanager
def packed_history(history: History) -> Iterator[PackedHistory]:
    """Deduplicate eagerly and store the packs in the shared directory for reuse within the `with` block."""
    if isinstance(history, PackedHistory):
        yield history
        return
    spark = history.sparkSession
    packs = _pack_readings(to_readings(history), F.collect_set)
    with FileSystemClient(spark).new_folder(
        get_shared_dir(spark), "scratch"
    ) as scratch_dir:
        path = f"{scratch_dir.path}/packs"
        packs.write.options(**_PACK_FILE_OPTIONS).parquet(path)
        yield PackedHistory(spark.read.schema(packs.schema).parquet(path))


def get_last_readings(history: PackedHistory) -> DataFrame:
    """Return a subset of readings that includes each pack's latest, to find when each attribute set was last seen.

    Only the `short` values are in chronological order, so all `long` values are kept.
    """
    return _unpack_readings(history.packs.withColumn("short", F.slice("short", -1, 1)))


def deduplicate_readings(
    history: History, packed: bool = True, by_day: bool = False, coded: bool = True
) -> DataFrame:
    """Return the distinct readings. Map-side deduplication keeps duplicates from skewing the shuffle.

    Packs are opaque to the optimizer. Disable `packed` to allow predicate pushdown to the scan, or to
    let Spark skip this step when duplicates do not affect the result.

    `by_day` rebalances the result for writing to a table partitioned by day.

    Dictionary encoding scans `history` twice. Disabling `coded` saves a scan, but tasks then sort the full attributes.
    """
    if isinstance(history, PackedHistory):
        packs = history.packs
    elif packed:
        packs = _pack_readings(to_readings(history), F.collect_set, coded)
    else:
        readings = to_readings(history).distinct()
        return _rebalance_by_day(readings) if by_day else readings
    return _unpack_readings(_rebalance_by_day(packs) if by_day else packs)


def get_new_readings(history: DataFrame, existing_readings: DataFrame) -> DataFrame:
    """Return the deduplicated readings of `history` that are not in `existing_readings`, rebalanced by day."""
    existing = existing_readings.select(*schemas.READINGS.names).withColumn(
        "is_new", F.lit(False)
    )
    combined = (
        to_readings(history).withColumn("is_new", F.lit(True)).unionByName(existing)
    )
    is_new = F.col("is_new")

    def collect_new_values(value: Column) -> Column:
        return F.array_except(
            F.collect_set(F.when(is_new, value)), F.collect_set(F.when(~is_new, value))
        )

    return _unpack_readings(
        _rebalance_by_day(_pack_readings(combined, collect_new_values))
    )


def _rebalance_by_day(df: DataFrame) -> DataFrame:
    """Rebalance so that each task handles few days and a large day is split across many tasks.

    Sorting before unpacking, while the row count is low, leaves the writer almost nothing to sort.
    """
    rebalanced = df.withColumn("day", F.col("created_at").cast("date")).hint(
        "rebalance", "day"
    )
    return rebalanced.sortWithinPartitions("day", "station_id", "station_name").drop(
        "day"
    )


def _encode_readings(readings: DataFrame) -> DataFrame:
    """Reduce each reading's columns to its attribute set, and bit-pack the rest into `day` and `number`."""
    timestamp = F.col("created_at")
    date = timestamp.cast("date")
    high_bits = {"created_at": F.unix_date(date).bitwiseAND(~_DAY_MASK)}
    day = F.coalesce(F.unix_date(date), F.lit(0)).bitwiseAND(_DAY_MASK)
    micros_of_day = F.coalesce(
        microseconds_between(date.cast(schemas.TIME), timestamp.cast(schemas.TIME)),
        F.lit(0),
    )
    minute = F.call_function("div", micros_of_day, F.lit(_MINUTE_MICROSECONDS))
    value = F.shiftleft(micros_of_day % _MINUTE_MICROSECONDS, _MINUTE_BITS) + minute
    flags = F.lit(0)
    for name in _PACKED_COUNTS:
        count = F.col(name)
        bits = F.greatest(count, F.bitwise_not(count), F.lit(0))
        flag = F.when(count >= 0, _PLAIN).when(count < 0, _NEGATIVE).otherwise(_NULL)
        high_bits[name] = bits.bitwiseAND(~_LOW_MASK)
        value = F.shiftleft(value, _LOW_BITS) + bits.bitwiseAND(_LOW_MASK)
        flags += F.shiftleft(flag.cast("bigint"), _FORM_PLACES[name])
    return readings.withColumns({"day": day, "number": flags + value}).withColumns(
        high_bits
    )


def _pack_readings(
    readings: DataFrame, collect_fn: Callable[[Column], Column], coded: bool = True
) -> DataFrame:
    """Group `readings` into packs, each holding sorted arrays of the values aggregated by `collect_fn`.

    Each attribute set tracks its days in a bitmask and is joined to each day's pack, so packs are shuffled only once.
    Keys sort by day first, so packs with the same timestamps are adjacent and compress better when written.
    """
    value, day = F.col("number"), F.col("day")
    values_by_width = {
        "short": F.when(value < 2**31, value).cast("int"),
        "long": F.when(value >= 2**31, value),
    }
    array_aggs = (
        F.sort_array(collect_fn(col)).alias(name)
        for name, col in values_by_width.items()
    )
    midnight = F.date_from_unix_date(F.col("created_at") + day).cast(schemas.TIME)
    if not coded:
        return (
            _encode_readings(readings)
            .withColumn("created_at", midnight)
            .groupBy(*schemas.READINGS.names)
            .agg(*array_aggs)
        )

    days_bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), day)
    ).alias("days")
    encoded, dictionary = dictionary_encode(
        _encode_readings(readings), schemas.READINGS.names, days_bitmask
    )
    pack_key = F.shiftleft(day.cast("bigint"), 64 - _DAY_BITS) + F.col(
        "code"
    ).bitwiseAND(2 ** (64 - _DAY_BITS) - 1)
    packs = encoded.withColumn("key", pack_key).groupBy("key").agg(*array_aggs)

    candidate_days = dictionary.withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.lit(_DAY_MASK)))
    )
    attributes = candidate_days.filter(F.bit_get("days", day) == 1).withColumns(
        {"key": pack_key, "created_at": midnight}
    )
    return packs.join(attributes, "key", "left").select(
        *schemas.READINGS.names, *values_by_width
    )


def _unpack_readings(packs: DataFrame) -> DataFrame:
    """Explode the packs and decode each packed value into a reading."""
    value, decoded_cols = F.col("number"), {}
    for name in reversed(_PACKED_COUNTS):
        bits = F.col(name) + value.bitwiseAND(_LOW_MASK).cast("int")
        flag = F.shiftright("number", _FORM_PLACES[name]).bitwiseAND(_FORM_MASK)
        decoded_cols[name] = F.when(flag == _PLAIN, bits).when(
            flag == _NEGATIVE, F.bitwise_not(bits)
        )
        value = F.shiftright(value, _LOW_BITS)
    microsecond = F.shiftright(value, _MINUTE_BITS).bitwiseAND(2**_MICROSECOND_BITS - 1)
    micros_of_day = (
        value.bitwiseAND(2**_MINUTE_BITS - 1) * _MINUTE_MICROSECONDS + microsecond
    )
    decoded_cols["created_at"] = add_microseconds(F.col("created_at"), micros_of_day)
    values = F.concat(F.col("short").cast("array<bigint>"), "long")
    return (
        packs.withColumn("number", F.explode(values))
        .withColumns(decoded_cols)
        .select(*schemas.READINGS.names)
    )


def with_status_key(readings: DataFrame) -> DataFrame:
    """Prepend `bike_status_id`, built from the station ID and batch time. It is null if either is null."""
    key = F.concat("station_id", F.lit("-"), F.col("created_at").cast("string"))
    return readings.select(key.alias("bike_status_id"), "*")


def stage_stations(
    history: History, packed: bool = True, by_day: bool = False, coded: bool = True
) -> DataFrame:
    """Build the staged readings used by the marts and the data quality checks."""
    return with_status_key(deduplicate_readings(history, packed, by_day, coded))
