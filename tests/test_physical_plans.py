"""Check the physical plan properties that the main queries rely on to scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spokehouse.jobs.history import write_monthly
from spokehouse.operators.demand import with_level_changes
from spokehouse.operators.levels import get_station_levels
from spokehouse.operators.relational import broadcast_if_small, anti_join
from spokehouse.operators.staging import stage_stations
from spokehouse.operators.usage import (
    build_batch_spans,
    with_previous_count,
    with_span_rentals,
)
from spokehouse.plans import dashboard, demand, feeds, marts, weather
from spokehouse.plans.inputs import Inputs
from spokehouse.session import get_shared_dir
from tests.builders import make_df, make_reading, values


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "query",
    [
        marts.hourly_usage_weather_local,
        marts.reading_changes,
        feeds.parse_forecast_pages,
        dashboard.top_loaded_stations,
        demand.demand_anomalies,
        weather.levels_with_known_forecast,
        weather.weather_usage_correlation,
    ],
    ids=lambda query: query.__name__,
)
def test_queries_avoid_python_udfs_and_use_equi_joins(
    spark, sample_data, plan_of, query
):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop", plan_of(query(spark, sample_data))
    )


def test_hourly_mart_scans_history_once_and_pushes_down_cell_filter(
    spark, sample_data, plan_of
):
    plan = plan_of(marts.hourly_usage_weather_local(spark, sample_data))
    assert len(re.findall("ReadSchema: .*bike_cnt", plan)) == 1
    assert re.search(r"PushedFilters: .*EqualTo\(nx,60\), EqualTo\(ny,127\)", plan)


def test_estimated_rentals_prunes_unused_columns(spark, sample_data, plan_of):
    plan = plan_of(marts.estimated_rentals(spark, sample_data))
    assert (
        "ReadSchema: struct<bike_cnt:int,station_id:string,execution_date:timestamp_ntz>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        demand.daily_top_stations,
        feeds.feed_field_drift,
        weather.adjusted_weather_effect,
    ],
)
def test_query_leaves_only_its_result_in_shared_dir(spark, sample_data, query):
    shared_dir = Path(get_shared_dir(spark))
    paths_before = set(shared_dir.glob("*"))
    (result_dir,) = {
        Path(file).parent.name for file in query(spark, sample_data).inputFiles()
    }
    assert set(shared_dir.glob("*")) - paths_before == {shared_dir / result_dir}


def test_single_station_months_are_sorted_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    created_at = F.timestamp_add(
        "HOUR", F.col("id"), F.lit("2024-01-01").cast("timestamp_ntz")
    ).alias("created_at")
    staged_df = session.range(20_000).select(
        F.lit("flood").alias("station_id"),
        created_at,
        (-F.col("id")).alias("bike_count"),
    )
    partition_stats_df = (
        with_previous_count(staged_df)
        .groupBy(F.spark_partition_id())
        .agg(F.sum("rentals").alias("rentals"))
    )
    rentals = values(partition_stats_df, "rentals")
    assert sum(rentals) == 19_999 and max(rentals) < 7000


def test_older_forecasts_are_dropped_before_the_shuffle(spark, sample_data, plan_of):
    assert "row_number(), 1, Partial" in plan_of(
        marts.latest_forecasts(spark, sample_data)
    )


def test_anomaly_detection_reuses_station_partitioning(spark, sample_data, plan_of):
    assert (
        len(
            re.findall(
                r"\) Exchange", plan_of(demand.demand_anomalies(spark, sample_data))
            )
        )
        == 2
    )


def test_lookup_pushes_down_time_range_filter(spark, warehouse, sample_data, plan_of):
    write_monthly(warehouse, Inputs(spark, sample_data).history)
    result = warehouse.history.lookup(
        make_df(spark, [make_reading("A", "2024-03-01 10:00", 1)]).select(
            "execution_date"
        )
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(execution_date,2024-03-01T10:00\)",
        plan_of(result),
    )
    assert all("batch_day=2024-03-01" in file for file in result.inputFiles())


def test_anti_join_with_unwritten_table_is_eliminated(
    spark, warehouse, sample_data, plan_of
):
    keys_df = warehouse.history.read().select("station_id")
    assert "Join" not in plan_of(anti_join(Inputs(spark, sample_data).history, keys_df))


@pytest.mark.parametrize(
    ("rows", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_broadcast_respects_row_limit(spark, plan_of, rows, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert join in plan_of(
        session.range(1000).join(
            broadcast_if_small(session.range(rows), max_rows=10), "id"
        )
    )


@pytest.mark.parametrize("value", ["repeat('é', {})", "array(repeat('é', {}))"])
@pytest.mark.parametrize(
    ("letters", "join"), [(40, "BroadcastHashJoin"), (60, "SortMergeJoin")]
)
def test_broadcast_respects_byte_limit(spark, plan_of, value, letters, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    wide_df = session.range(10).selectExpr(
        "id", f"{value.format(letters)} AS name", "CAST(NULL AS string) AS note"
    )
    assert join in plan_of(
        session.range(1000).join(broadcast_if_small(wide_df, max_bytes=1000), "id")
    )


@pytest.mark.parametrize(
    "steps",
    [
        lambda history_df: with_span_rentals(
            build_batch_spans(stage_stations(history_df))
        ),
        lambda history_df: with_previous_count(stage_stations(history_df)),
        lambda history_df: with_level_changes(get_station_levels(history_df)),
    ],
    ids=["spans", "readings", "levels"],
)
def test_hot_key_does_not_skew_partitions(spark, steps):
    session, row_count = spark.newSession(), 60_000
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rack_id = F.floor(F.col("id") / 100)
    history_df = session.range(row_count).select(
        F.when(rack_id % 3 == 0, "flood")
        .otherwise(rack_id.cast("string"))
        .alias("station_id"),
        rack_id.cast("string").alias("station_name"),
        F.timestamp_add(
            "HOUR", F.col("id") % 100, F.lit("2024-01-01").cast("timestamp_ntz")
        ).alias("execution_date"),
        *(
            (F.col("id") % 7).cast("int").alias(name)
            for name in ("bike_cnt", "rack_cnt", "shared")
        ),
        *(F.lit(1.0).alias(name) for name in ("latitude", "longitude")),
    )
    partition_stats_df = (
        steps(history_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("rentals").alias("rows"), F.sum("rentals"))
    )
    assert max(row[1] for row in values(partition_stats_df)) < row_count / 5
