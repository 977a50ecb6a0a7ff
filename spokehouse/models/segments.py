"""Segment stations by k-means clustering of their hourly rental profiles.

MLlib's k-means initializes by sampling partitions, so its result depends on the input partitioning, and
it can produce empty clusters. This implementation samples seeds by hashing station ids and uses exact sums,
so the segments are deterministic. Only the centres are collected to the driver.
"""

import json
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.demand import with_level_changes
from spokehouse.scratch import materialize, scratch_space

HOURS = range(24)

Centre = list[float]


def build_rental_profiles(levels: DataFrame) -> DataFrame:
    """Compute a `profile` for each station with any `rentals`: its share of rentals in each UTC hour of the day."""
    by_station_hour = with_level_changes(levels).groupBy(
        "station_id", F.hour("execution_date").alias("hour")
    )
    stations_df = (
        by_station_hour.agg(F.sum("rentals").alias("rentals"))
        .groupBy("station_id")
        .agg(
            F.sum("rentals").alias("rentals"),
            F.map_from_entries(F.collect_list(F.struct("hour", "rentals"))).alias(
                "by_hour"
            ),
        )
    )
    hourly_shares = F.transform(
        F.lit(list(HOURS)),
        lambda hour: F.coalesce(F.col("by_hour")[hour], F.lit(0)) / F.col("rentals"),
    )
    return stations_df.filter(F.col("rentals") > 0).select(
        "station_id", "rentals", hourly_shares.alias("profile")
    )


def cluster_usage_profiles(
    profiles_df: DataFrame, k: int = 4, tolerance: float = 0.005, max_passes: int = 300
) -> tuple[DataFrame, DataFrame]:
    """Return the station assignments (`segment` and `distance` to its centre) and the cluster centres.

    A centre is the mean of its stations' profiles. Iteration stops once the fraction of stations that would
    be reassigned to a closer centre is at most `tolerance`.
    """
    with scratch_space(profiles_df.sparkSession) as persist_result:
        profiles_df = materialize(profiles_df)
        assignment_centres, centres = _fit_kmeans(profiles_df, k, tolerance, max_passes)
        assigned_df = profiles_df.withColumn(
            "segment", _nearest_centre_index(assignment_centres)
        )
        distance = F.sqrt(
            _squared_distance(F.get(_centres_literal(centres), "segment"))
        ).alias("distance")
        segments_df = persist_result(
            assigned_df.select("station_id", "rentals", "segment", distance)
        )
    centres_df = profiles_df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(_centres_literal(centres)).alias("segment", "centre")
    )
    return segments_df, centres_df


def _fit_kmeans(
    profiles_df: DataFrame, k: int, tolerance: float, max_passes: int
) -> tuple[list[Centre], list[Centre]]:
    """Run Lloyd's algorithm. Return the centres used to assign segments, and the means of those segments."""
    prev_centres = None
    centres = _seed_centres(profiles_df, [], k)
    if not centres:
        return [], []
    for _ in range(max_passes):
        means, reassigned_fraction = _update_centres(
            profiles_df, centres, prev_centres or centres
        )
        if prev_centres and reassigned_fraction <= tolerance:
            return prev_centres, centres
        if len(means) == len(centres):
            prev_centres, centres = centres, means
        else:
            prev_centres = None
            centres = _seed_centres(profiles_df, means, k)
    raise RuntimeError(f"The usage segments did not settle in {max_passes} passes.")


def _centres_literal(centres: list[Centre]) -> Column:
    return F.from_json(F.lit(json.dumps(centres)), "array<array<double>>")


def _squared_distance(centre: Column) -> Column:
    squared_diffs = F.zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _nearest_centre_index(centres: list[Centre]) -> Column:
    candidates = F.transform(
        _centres_literal(centres),
        lambda centre, index: F.struct(
            _squared_distance(centre), index.alias("segment")
        ),
    )
    return F.array_min(candidates)["segment"]


def _seed_centres(
    profiles_df: DataFrame, centres: list[Centre], k: int
) -> list[Centre]:
    """Extend `centres` up to `k` by sampling distinct profiles, weighted by squared distance as in k-means++."""
    while len(centres) < k:
        weight = F.coalesce(
            F.array_min(F.transform(_centres_literal(centres), _squared_distance)),
            F.lit(1.0),
        )
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(len(centres)), "station_id"), 12)
            + 0.5
        ) / 2**52
        sampled_row = (
            profiles_df.filter(weight > 0)
            .orderBy(-F.log(uniform) / weight, "station_id")
            .first()
        )
        if sampled_row is None:
            break
        centres = [*centres, sampled_row["profile"]]
    return centres


def _update_centres(
    profiles_df: DataFrame, centres: list[Centre], prev_centres: list[Centre]
) -> tuple[list[Centre], float]:
    """Return each non-empty cluster's mean profile, and the fraction of stations reassigned since `prev_centres`."""
    shares_df = profiles_df.withColumns(
        {
            "segment": _nearest_centre_index(centres),
            "earlier": _nearest_centre_index(prev_centres),
        }
    ).select("segment", "earlier", F.posexplode("profile").alias("hour", "share"))
    totals_df = shares_df.groupBy("segment", "hour").agg(
        F.sum(F.col("share").cast("decimal(18, 17)")).alias("total"),
        F.count("*").alias("stations"),
        F.count_if(F.col("segment") != F.col("earlier")).alias("moved"),
    )
    # Safe to collect: one row per segment and hour of the day.
    rows = sorted(totals_df.collect())
    means = [
        [float(row.total / row.stations) for row in group]
        for _, group in groupby(rows, itemgetter(0))
    ]
    return means, sum(row.moved for row in rows) / sum(row.stations for row in rows)
