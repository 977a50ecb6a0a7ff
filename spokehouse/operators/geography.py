"""Map stations to forecast grid cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.grid import CELL_KM, cell_center, grid_cell
from spokehouse.functions.weather import latest_issue
from spokehouse.operators.forecasts import (
    CELL_KEY,
    ISSUE_KEY,
    drop_null_cells,
    with_due_issue,
)
from spokehouse.operators.proximity import MAX_COMPARISONS, find_nearest_candidates
from spokehouse.operators.stations import drop_null_keys
from spokehouse.scratch import materialize, scratch_space
from spokehouse.session import run_concurrently

# Exceeds the distance between any two cells with 32-bit indices.
_UNBOUNDED_DISTANCE = 2.0**33


def assign_grid_cells(
    df: DataFrame, latitude: str = "latitude", longitude: str = "longitude"
) -> DataFrame:
    """Add the grid cell (`nx`, `ny`) that contains each row's coordinates."""
    return df.withColumns(
        dict(zip(CELL_KEY, grid_cell(F.col(latitude), F.col(longitude))))
    )


def grid_cell_centers(df: DataFrame, nx: str = "nx", ny: str = "ny") -> DataFrame:
    """Add the `lat` and `lng` of the centre of each row's cell."""
    return df.withColumns(dict(zip(("lat", "lng"), cell_center(F.col(nx), F.col(ny)))))


def get_station_cells(station_dim: DataFrame) -> DataFrame:
    """Return the grid cell of each station with a non-null id and valid coordinates."""
    with_cells = assign_grid_cells(station_dim.filter(F.col("station_id").isNotNull()))
    return drop_null_cells(with_cells).select("station_id", *CELL_KEY)


def get_forecast_cells(forecasts: DataFrame) -> DataFrame:
    """Return the distinct grid cells that have forecasts."""
    return drop_null_cells(forecasts).select(*CELL_KEY).distinct()


def find_nearest_forecast_cell(
    station_cells: DataFrame,
    candidates: DataFrame,
    max_comparisons: int = MAX_COMPARISONS,
) -> DataFrame:
    """Add the nearest candidate cell, at any distance, to `get_station_cells` rows. Break ties by lowest (nx, ny)."""
    coordinates = {"x": F.col("nx").cast("double"), "y": F.col("ny").cast("double")}
    dx, dy = (
        F.col("there")[axis].cast("decimal(10, 0)") - F.col("here")[axis]
        for axis in CELL_KEY
    )
    sort_key = F.struct((dx * dx + dy * dy).alias("square"), "there.nx", "there.ny")
    spark = station_cells.sparkSession
    with scratch_space(spark) as persist_result:
        stations, targets = run_concurrently(
            spark, lambda: materialize(station_cells), lambda: materialize(candidates)
        )
        unmatched_cells = (
            stations.select(*CELL_KEY)
            .distinct()
            .join(targets, list(CELL_KEY), "left_anti")
        )
        pairs = find_nearest_candidates(
            unmatched_cells.withColumns(coordinates),
            targets.withColumns(coordinates),
            list(coordinates),
            _UNBOUNDED_DISTANCE,
            max_comparisons,
        )
        exact_matches = targets.select(
            *CELL_KEY, F.struct(F.lit(0).alias("square"), *CELL_KEY)
        )
        nearest = materialize(
            pairs.groupBy("here.nx", "here.ny")
            .agg(F.min(sort_key).alias("nearest"))
            .union(exact_matches)
        )
        return persist_result(
            stations.join(nearest, list(CELL_KEY), "left").select(
                *station_cells.columns,
                F.col("nearest.nx").alias("forecast_nx"),
                F.col("nearest.ny").alias("forecast_ny"),
                (F.sqrt("nearest.square") * CELL_KM).alias("distance_km"),
            )
        )


def plan_forecast_backfill(
    history: DataFrame, station_cells: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Return the issues that were due while a cell's stations reported but are missing from `forecasts`."""
    batch_time = F.col("execution_date")
    join_keys = [*CELL_KEY, *ISSUE_KEY]
    # Each set holds only the few batch times between two issues, and most stations in a cell share the same set.
    required_issues = (
        drop_null_keys(history)
        .groupBy("station_id", latest_issue(batch_time).alias("issued_at"))
        .agg(F.sort_array(F.collect_set(batch_time)).alias("times"))
        .join(station_cells, "station_id")
        .groupBy(*CELL_KEY, "issued_at", "times")
        .count()
        .select("*", F.posexplode("times").alias("place", "time"))
        .groupBy(*CELL_KEY, "issued_at")
        .agg(
            F.sum(F.when(F.col("place") == 0, F.col("count"))).alias("stations"),
            F.count_distinct("time").alias("batches"),
        )
    )
    existing_issues = forecasts.select(*join_keys).distinct()
    return (
        with_due_issue(required_issues, F.col("issued_at"))
        .join(existing_issues, join_keys, "left_anti")
        .drop("issued_at")
    )
