"""Tests that jobs limit scan and shuffle volume and that packed formats are lossless. All test data is synthetic."""

import json
import random
import re
from collections import Counter
from datetime import timedelta
from itertools import groupby, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.jobs import cycle
from spokehouse.jobs.checks import read_check_specs, write_check_report
from spokehouse.jobs.history import write_monthly
from spokehouse.jobs.marts import get_relations
from spokehouse.network import HOME_CELL
from spokehouse.operators import relational, stations, usage
from spokehouse.operators.forecasts import filter_by_cell, get_latest_forecasts
from spokehouse.operators.quality import (
    batch_faults,
    check_unique,
    count_failures,
    quality_report,
)
from spokehouse.operators.staging import (
    to_readings,
    deduplicate_readings,
    get_new_readings,
)
from spokehouse.plans import demand, feeds, marts, quality, streams, weather
from spokehouse.plans.inputs import DEFAULT_AS_OF, Inputs
from spokehouse.session import get_shared_dir
from spokehouse.sources.catalog import Warehouse
from spokehouse.sources.files import FileSystemClient
from tests.builders import (
    parse_timestamp,
    list_data_files,
    make_forecast,
    make_forecast_page,
    make_df,
    make_reading,
    write_data_folder,
    write_rows,
)
from tests.comparison import assert_same_rows

STATIONS, SNAPSHOTS = 100, 288
LONG_NAME_LENGTH = 8000
FORECASTS = 1000


@pytest.fixture(scope="module")
def two_days(tmp_path_factory):
    """Create a data directory with two days of snapshots, one correction and one forecast."""
    times = [
        parse_timestamp("00:00") + timedelta(minutes=10 * step)
        for step in range(SNAPSHOTS)
    ]
    history = [
        make_reading(f"S{i}", time, (i + time.minute) % 7)
        for time in times
        for i in range(STATIONS)
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("two_days"),
        bike_realtime=history,
        bike_incoming=[make_reading("S1", "10:00", 9)],
        weather_realtime=[make_forecast("0200", "1200", "TMP", "5")],
    )


@pytest.fixture
def task_metrics(spark, tmp_path):
    """Return a function that runs a query and collects its task metrics from the Spark event log."""

    def collect_task_metrics(query, *args):
        context = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        log_conf = (
            context.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(tmp_path.as_uri()),
            log_conf,
        )
        context.listenerBus().waitUntilEmpty(60_000)
        listener.start()
        context.addSparkListener(listener)
        try:
            query(*args).write.format("noop").mode("overwrite").save()
            context.listenerBus().waitUntilEmpty(60_000)
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (tmp_path / "events").read_text().splitlines())
        return [event["Task Metrics"] for event in events if "Task Metrics" in event]

    return collect_task_metrics


def shuffle_records_per_reading(tasks):
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    ) / (STATIONS * SNAPSHOTS)


def make_boundary_readings():
    """Return randomly ordered readings at hour, day, daylight saving time and count range boundaries."""
    counts = [None, -(2**31), -8193, -1, 0, 3, 8191, 8192, 2**31 - 1]
    days = ["1500-03-01", "1969-12-31", "2024-03-10", "2024-11-03"]
    times_of_day = [
        "00:00",
        "01:30",
        "02:00",
        "02:29:59.999999",
        "02:30",
        "02:59:59.999999",
        "23:59:59.999999",
    ]
    times = [None, *map(" ".join, product(days, times_of_day))]
    rows = [
        make_reading(*row, shared=shared)
        for *row, shared in product(["A", "a", None], times, counts, counts)
    ]
    return random.Random(1).choices(rows, k=400)


def count_row_occurrences(df):
    return Counter(
        tuple(row)
        for row in df.select(
            *(df[name].cast("string") for name in df.columns)
        ).collect()
    )


def count_station_runs_per_file(directory):
    """Count the runs of consecutive rows with the same station ID in each Parquet file under `directory`."""
    ids_per_file = (
        pq.ParquetFile(file).read()["station_id"].to_pylist()
        for file in Path(directory).rglob("*.parquet")
    )
    return [len(list(groupby(station_ids))) for station_ids in ids_per_file]


def test_packing_preserves_timestamps_and_counts(spark):
    history_df = make_df(spark, make_boundary_readings() * 2)
    assert deduplicate_readings(history_df).dtypes == to_readings(history_df).dtypes
    assert count_row_occurrences(
        deduplicate_readings(history_df)
    ) == count_row_occurrences(to_readings(history_df).distinct())


def test_hourly_spans_and_rentals_match_per_batch_aggregation(spark):
    readings_df = to_readings(make_df(spark, make_boundary_readings()))
    batch_spans_df = usage.build_batch_spans(readings_df)
    assert count_row_occurrences(
        usage.build_hourly_spans(readings_df)
    ) == count_row_occurrences(
        usage.merge_spans(batch_spans_df, usage.datum_hour("first_seen"))
    )
    assert count_row_occurrences(
        usage.aggregate_hourly_usage(readings_df).drop("avg_utilization_rate")
    ) == count_row_occurrences(usage.estimated_rentals(batch_spans_df))


def test_write_monthly_compacts_partitions_into_few_files(spark, two_days, warehouse):
    history_df = Inputs(spark, two_days).history
    write_monthly(warehouse, history_df.repartition(20))
    assert len(list_data_files(warehouse.history.path)) == 2
    assert count_row_occurrences(
        warehouse.history.read().select(*schemas.HISTORY.names)
    ) == count_row_occurrences(history_df)


def test_explicit_max_partition_bytes_is_preserved(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    Warehouse(session, str(tmp_path))
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"


def test_get_new_readings_excludes_only_exact_matches(spark):
    rows = make_boundary_readings()
    history_df = make_df(spark, rows[:300] * 2)
    seen_df = to_readings(make_df(spark, rows[150:]))
    assert count_row_occurrences(
        get_new_readings(history_df, seen_df)
    ) == count_row_occurrences(to_readings(history_df).subtract(seen_df))


def test_forecast_page_scan_limits_files_per_partition(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "2")
    for poll_id in range(40):
        file = tmp_path / "forecast_pages.parquet" / f"{poll_id}.parquet"
        write_rows(file, [make_forecast_page(poll_id, "{}")], schemas.FORECAST_PAGES)
    partition_counts_df = (
        Inputs(session, str(tmp_path))
        .raw("forecast_pages")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 4


def test_grid_cell_lookup_does_not_shuffle_levels(spark, two_days, task_metrics):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        0
        < shuffle_records_per_reading(
            task_metrics(weather.levels_with_known_forecast, session, two_days)
        )
        < 2.1
    )


def test_rebuild_clusters_readings_by_station(spark, two_days, warehouse):
    marts.warehouse_rebuild(spark, two_days, warehouse.root)
    assert count_station_runs_per_file(warehouse.status_fact.path) == [
        STATIONS,
        STATIONS,
    ]


def test_declared_checks_do_not_shuffle_each_status_key(spark, two_days, task_metrics):
    assert (
        0
        < shuffle_records_per_reading(
            task_metrics(quality.declared_checks, spark, two_days)
        )
        < 0.7
    )


def make_similar_keys():
    """Return string keys with and without a scheduled-time suffix, each occurring one to three times."""
    suffixes = [
        "",
        "00:00",
        "10:00",
        "50:00",
        "60:00",
        "10:00.25",
        "10:0010:00",
        "0:00",
        "10:00 ",
    ]
    keys = sorted(
        {
            prefix + suffix
            for prefix, suffix in product(
                ["", "A-2024-01-15 09:", "a", "역🚲"], suffixes
            )
        }
    )
    return [key for i, key in enumerate(keys) for _ in range(1 + i % 3)]


def test_declared_unique_check_fails_only_on_exact_duplicates(spark):
    keys = make_similar_keys()
    df = spark.createDataFrame([(key,) for key in [*keys, None, None]], "key string")
    (report,) = count_failures(
        df, [("unique", "key")], parse_timestamp("00:00")
    ).collect()
    assert (report.checked_rows, report.failures) == (
        len(keys) + 2,
        sum(count > 1 for count in Counter(keys).values()),
    )


def test_batch_checks_do_not_shuffle_each_status_key(spark, two_days, task_metrics):
    assert (
        0
        < shuffle_records_per_reading(
            task_metrics(streams.stream_batch_checks, spark, two_days)
        )
        < 0.4
    )


def test_batch_faults_are_grouped_by_exact_timestamp(spark):
    readings_df = to_readings(make_df(spark, make_boundary_readings())).withColumn(
        "rack_count", F.col("shared_count")
    )
    key_counts_df = readings_df.groupBy("created_at", "station_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("rack_count") < 0).alias("negative"),
    )
    expected_df = key_counts_df.groupBy("created_at").agg(
        F.sum("rows"),
        F.count_if(
            F.isnotnull("created_at") & F.isnotnull("station_id") & (F.col("rows") > 1)
        ),
        F.sum(F.when(F.isnull("station_id"), F.col("rows")).otherwise(0)),
        F.sum("negative"),
    )
    assert count_row_occurrences(batch_faults(readings_df)) == count_row_occurrences(
        expected_df
    )


def test_stream_state_clusters_readings_by_station(spark, two_days, warehouse):
    streams.stream_rolling_availability(spark, two_days, warehouse.root)
    assert count_station_runs_per_file(
        warehouse.path("state/rolling_availability/readings")
    ) == [STATIONS, STATIONS]


def test_stream_limits_shuffle_bytes_for_minute_aligned_readings(
    spark, tmp_path_factory, task_metrics
):
    random_count = random.Random(1).randrange
    times = [
        parse_timestamp("00:00") + timedelta(minutes=10 * step)
        for step in range(SNAPSHOTS)
    ]
    rows = [
        make_reading(f"S{i}", time, random_count(100), shared=random_count(500))
        for time in times
        for i in range(STATIONS)
    ]
    data_dir = write_data_folder(tmp_path_factory.mktemp("varied"), bike_realtime=rows)
    tasks = task_metrics(streams.stream_usage_weather_join, spark, data_dir)
    assert (
        0
        < sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)
        / len(rows)
        < 10.5
    )


def test_one_off_fetch_clusters_history_by_station(spark, two_days, warehouse):
    feeds.one_off_fetch_load(spark, two_days, warehouse.root)
    assert count_station_runs_per_file(warehouse.history.path) == [STATIONS, STATIONS]


@pytest.fixture
def shuffle_widths(spark, two_days, monkeypatch, capsys):
    """Return a function that gets a query plan's shuffle partition counts for a mocked raw table size in MB."""

    def get_shuffle_partition_counts(query, size_mb, session=None):
        monkeypatch.setattr(
            FileSystemClient, "size", lambda _, path: size_mb << 20, raising=False
        )
        query(session or spark.newSession(), two_days).explain()
        return set(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(.*, (\d+)\), ENSURE", capsys.readouterr().out
                ),
            )
        )

    return get_shuffle_partition_counts


def test_quantile_shuffle_partitions_scale_with_history_size(shuffle_widths):
    assert [
        shuffle_widths(demand.approx_load_rate_quantiles, size)
        for size in (1, 400, 4000)
    ] == [{8}, {50}, {500}]


def test_table_size_includes_all_files(spark, tmp_path):
    (tmp_path / "day").mkdir()
    (tmp_path / "one").write_bytes(bytes(3))
    (tmp_path / "day" / "two").write_bytes(bytes(4))
    assert [
        FileSystemClient(spark).size(str(tmp_path / name))
        for name in ("", "one", "d*", "absent")
    ] == [7, 3, 4, 0]


def test_staging_shuffle_partitions_scale_with_history_size(shuffle_widths):
    assert [shuffle_widths(marts.stage_readings, size) for size in (1, 400, 4000)] == [
        {8},
        {50},
        {500},
    ]


def test_explicit_shuffle_partition_count_is_preserved(spark, shuffle_widths):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "20")
    assert shuffle_widths(marts.stage_readings, 4000, session) == {20}


def test_utilization_keeps_shuffle_partition_count_of_largest_table_read(
    spark, shuffle_widths
):
    session = spark.newSession()
    assert [
        shuffle_widths(marts.hourly_utilization, size, session)
        for size in (400, 4000, 1)
    ] == [{50}, {500}, {500}]


def test_range_load_uses_zstd_compression(spark, two_days, warehouse):
    feeds.landed_range_load(spark, two_days, warehouse.root)
    files = Path(warehouse.path("raw")).rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_duplicate_detection_does_not_shuffle_each_status_key(
    spark, two_days, task_metrics
):
    assert (
        0
        < shuffle_records_per_reading(
            task_metrics(quality.duplicate_status_keys, spark, two_days)
        )
        < 0.3
    )


def test_check_unique_returns_full_duplicate_keys(spark):
    keys = make_similar_keys()
    df = spark.createDataFrame([(key,) for key in [*keys, None, None]], "key string")
    duplicates = [(key, count) for key, count in Counter(keys).items() if count > 1]
    assert sorted(map(tuple, check_unique(df, "key").collect())) == duplicates


def test_large_daily_partition_is_split_into_multiple_files(spark, warehouse):
    table = warehouse.daily("times", schemas.schema(time=schemas.TIME), "time")
    df = spark.range(0, 600_000, numPartitions=1).select(
        F.lit("2024-01-15").alias("time")
    )
    table.overwrite(df, gathered=True)
    assert sorted(
        pq.read_metadata(file).num_rows for file in Path(table.path).rglob("*.parquet")
    ) == [100_000, 500_000]


@pytest.fixture(scope="module")
def long_names(tmp_path_factory):
    """Create a data directory with two days of snapshots and station names of `LONG_NAME_LENGTH` characters."""
    times = [
        parse_timestamp("00:00") + timedelta(minutes=10 * step)
        for step in range(SNAPSHOTS)
    ]
    names = {f"S{i}": str(i).ljust(LONG_NAME_LENGTH, "x") for i in range(STATIONS)}
    history = [
        make_reading(station, time, time.hour, station_name=names[station])
        for time in times
        for station in names
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("long_names"), bike_realtime=history
    )


def peak_memory_per_reading(tasks):
    """Return the highest peak execution memory across history scan tasks, in bytes per reading."""
    scan_tasks = [task for task in tasks if task["Input Metrics"]["Records Read"]]
    return max(
        task["Peak On Heap Execution Memory"] / task["Input Metrics"]["Records Read"]
        for task in scan_tasks
    )


def test_staging_does_not_buffer_station_name_per_reading(
    spark, long_names, task_metrics
):
    assert (
        0
        < peak_memory_per_reading(task_metrics(marts.stage_readings, spark, long_names))
        < LONG_NAME_LENGTH
    )


def make_similar_station_readings():
    """Return readings whose station attributes differ only slightly, or only in which column is null."""
    strings = [None, "", "A", "a", "A "]
    coordinates = [None, 0.0, -0.0, float("nan"), 37.5]
    times = [None, "2024-01-15 10:00", "2024-01-16 10:00", "2024-03-19 10:00"]
    return [
        make_reading(
            station, time, 1, station_name=name, latitude=latitude, longitude=longitude
        )
        for station, name, latitude, longitude, time in product(
            strings, strings, coordinates, coordinates, times
        )
    ]


@pytest.mark.parametrize("hashes", [1, 500, 2**57])
def test_hash_collisions_do_not_merge_distinct_station_attributes(
    spark, monkeypatch, hashes
):
    original_hash = relational._hash
    monkeypatch.setattr(
        relational, "_hash", lambda columns: original_hash(columns) % hashes
    )
    history_df = make_df(
        spark,
        random.Random(1).choices(make_similar_station_readings(), k=2000)
        + make_boundary_readings(),
    )
    assert count_row_occurrences(
        deduplicate_readings(history_df)
    ) == count_row_occurrences(to_readings(history_df).distinct())


def test_staging_scans_history_once_for_attributes_and_once_for_readings(
    spark, two_days, task_metrics
):
    tasks = task_metrics(marts.stage_readings, spark, two_days)
    assert (
        sum(task["Input Metrics"]["Records Read"] for task in tasks)
        == 2 * STATIONS * SNAPSHOTS
    )


def test_utilization_does_not_buffer_station_name_per_reading(
    spark, long_names, task_metrics
):
    assert (
        0
        < peak_memory_per_reading(
            task_metrics(marts.hourly_utilization, spark, long_names)
        )
        < LONG_NAME_LENGTH
    )


def test_utilization_attribute_scan_tasks_scale_with_history_size(
    spark, tmp_path, task_metrics, monkeypatch
):
    session = spark.newSession()
    data_dir = tmp_path / "data"
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    session.conf.set("spark.sql.files.openCostInBytes", "1m")
    num_files = 6 * max(spark.sparkContext.defaultParallelism, 8)
    monkeypatch.setattr(
        FileSystemClient, "size", lambda _, path: num_files * (64 << 20)
    )
    for file_index in range(num_files):
        rows = [make_reading(f"S{file_index}-{i}", "10:00", 5) for i in range(STATIONS)]
        write_rows(
            data_dir / "bike_realtime.parquet" / f"{file_index}.parquet",
            rows,
            schemas.HISTORY,
        )
    tasks = task_metrics(marts.hourly_utilization, session, str(data_dir))
    scan_tasks = [task for task in tasks if task["Input Metrics"]["Records Read"]]
    assert (
        max(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in scan_tasks
        )
        == STATIONS
    )


@pytest.fixture(scope="module")
def missing_ids(tmp_path_factory):
    """Create a data directory with two days of snapshots, each containing one null station ID."""
    times = [
        parse_timestamp("00:00") + timedelta(minutes=10 * step)
        for step in range(SNAPSHOTS)
    ]
    station_ids = [None, *(f"S{i}" for i in range(1, STATIONS))]
    history = [
        make_reading(station, time, time.hour)
        for time in times
        for station in station_ids
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("missing_ids"), bike_realtime=history
    )


@pytest.fixture(scope="module")
def odd_readings(tmp_path_factory):
    """Create a data directory whose history has nulls in every column and every row duplicated."""
    renamed_station_rows = [
        make_reading(f"renamed {bikes} {time}", *row, station_name=name)
        for bikes, time in product([None, -1, 0, 5000], ["12:00", "12:00:30"])
        for *row, name in [
            ("09:00", None, "new"),
            ("10:00", 900, "new"),
            ("11:00", 1, "between"),
            (time, bikes, "new"),
        ]
    ]
    invalid_rack_rows = [
        make_reading(station, "10:00", 1, count)
        for station, count in product(["B", None], [None, -1, 0])
    ]
    history = (
        make_boundary_readings()
        + make_similar_station_readings()
        + renamed_station_rows
        + invalid_rack_rows
    ) * 2
    return write_data_folder(
        tmp_path_factory.mktemp("odd_readings"), bike_realtime=history
    )


def count_input_records(tasks):
    return sum(task["Input Metrics"]["Records Read"] for task in tasks)


def input_records_per_reading(tasks):
    return count_input_records(tasks) / (STATIONS * SNAPSHOTS)


def test_cycle_stages_history_once(spark, missing_ids, task_metrics):
    """Writing and staging the history take two scans each, and the hourly mart scans the fact table once."""
    assert (
        0
        < input_records_per_reading(
            task_metrics(feeds.station_cycle, spark, missing_ids)
        )
        < 5.1
    )


def test_cycle_output_matches_tables_built_from_distinct_readings(
    spark, odd_readings, warehouse
):
    inputs = Inputs(spark, odd_readings)
    readings_df = to_readings(inputs.history).distinct()
    hourly_df = feeds.station_cycle(spark, odd_readings, warehouse.root)
    assert_same_rows(
        hourly_df, usage.build_hourly_usage_weather(readings_df, inputs.forecasts)
    )
    assert count_row_occurrences(warehouse.dim_station.read()) == count_row_occurrences(
        inputs.dimension
    )
    assert count_row_occurrences(warehouse.status_fact.read()) == count_row_occurrences(
        stations.status_fact(readings_df)
    )
    assert count_row_occurrences(
        warehouse.quality_report.read()
    ) == count_row_occurrences(quality_report(readings_df, DEFAULT_AS_OF))


@pytest.mark.parametrize(
    ("step", "action"),
    [("rebuild", "packed_history"), ("check", "write_quality_report")],
)
def test_failed_cycle_reports_step_and_cleans_up_intermediate_tables(
    spark, empty_data, warehouse, monkeypatch, step, action
):
    shared_dir = Path(get_shared_dir(spark))
    paths_before = set(shared_dir.glob("*"))
    monkeypatch.setattr(cycle, action, lambda *args: 1 / 0)
    with pytest.raises(cycle.CycleError, match=step):
        feeds.station_cycle(spark, empty_data, warehouse.root)
    assert set(shared_dir.glob("*")) == paths_before


@pytest.fixture(scope="module")
def many_forecasts(tmp_path_factory):
    """Create a data directory with one reading and `FORECASTS` forecasts over ten grid cells and ten issue times."""
    hours = [f"{hour:02}00" for hour in range(10)]
    rows = [
        make_forecast(issue_time, target_time, "TMP", "5", nx=nx)
        for issue_time, target_time, nx in product(hours, hours, range(55, 65))
    ]
    history = [make_reading("A", "05:00", 1)]
    return write_data_folder(
        tmp_path_factory.mktemp("many_forecasts"),
        bike_realtime=history,
        weather_realtime=rows,
    )


def test_rebuild_does_not_restage_history_for_row_counts(
    spark, missing_ids, task_metrics
):
    """Staging takes two scans, and the fact table is scanned once for the hourly mart and once for its row count."""
    assert (
        0
        < input_records_per_reading(
            task_metrics(marts.warehouse_rebuild, spark, missing_ids)
        )
        < 4.1
    )


def test_rebuild_scans_forecasts_once(spark, many_forecasts, task_metrics):
    assert (
        1
        <= count_input_records(
            task_metrics(marts.warehouse_rebuild, spark, many_forecasts)
        )
        / FORECASTS
        < 1.1
    )


def test_rebuild_creates_views_matching_row_counts_and_cleans_up_intermediate_tables(
    spark, odd_data, warehouse
):
    inputs = Inputs(spark, odd_data, packed=False)
    shared_dir = Path(get_shared_dir(spark))
    paths_before = set(shared_dir.glob("*"))
    result_df = marts.warehouse_rebuild(spark, odd_data, warehouse.root)
    assert set(shared_dir.glob("*")) - paths_before == {
        shared_dir / Path(file).parent.name for file in result_df.inputFiles()
    }
    row_counts = {row.relation_name: row.row_count for row in result_df.collect()}
    views = {
        "stg_bike_realtime": inputs.staged,
        "stg_weather": get_latest_forecasts(
            filter_by_cell(inputs.forecasts, HOME_CELL)
        ),
    }
    for name, expected_df in views.items():
        actual = count_row_occurrences(spark.table(name))
        assert (
            actual == count_row_occurrences(expected_df)
            and actual.total() == row_counts[name]
        )
    assert_same_rows(
        warehouse.hourly_mart.read(),
        usage.build_hourly_usage_weather(inputs.staged, inputs.forecasts),
    )


def test_views_remain_readable_after_failed_rebuild(spark, many_forecasts, monkeypatch):
    monkeypatch.setattr("spokehouse.jobs.marts.write_marts", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        marts.warehouse_rebuild(spark, many_forecasts)
    assert [
        spark.table(name).count() for name in ("stg_bike_realtime", "stg_weather")
    ] == [1, 10]


def test_declared_checks_do_not_restage_history(spark, missing_ids, task_metrics):
    """Staging takes two scans, and the fact table is scanned once for the hourly mart and once for its own check."""
    assert (
        0
        < input_records_per_reading(
            task_metrics(quality.declared_checks, spark, missing_ids)
        )
        < 4.1
    )


def test_declared_checks_scan_forecasts_once(spark, many_forecasts, task_metrics):
    assert (
        1
        <= count_input_records(
            task_metrics(quality.declared_checks, spark, many_forecasts)
        )
        / FORECASTS
        < 1.1
    )


def test_declared_checks_on_any_view_column_detect_raw_table_violations(
    spark, odd_data, warehouse, tmp_path
):
    inputs = Inputs(spark, odd_data)
    checks_path = tmp_path / "checks.toml"
    relations_from_raw = get_relations(warehouse, inputs.history, inputs.forecasts)
    lines = []
    for view, unique_columns in {
        "stg_bike_realtime": ("bike_status_id", "latitude"),
        "stg_weather": ("fcst_value",),
    }.items():
        lines.append(f"[{view}]")
        for column in relations_from_raw[view].columns:
            lines.append(
                f"{column} = {['not_null', 'unique'] if column in unique_columns else ['not_null']}"
            )
    checks_path.write_text("\n".join(lines))
    write_check_report(
        warehouse, relations_from_raw, read_check_specs(str(checks_path)), DEFAULT_AS_OF
    )
    report_df = quality.declared_checks(spark, odd_data, declarations=str(checks_path))
    assert_same_rows(report_df, warehouse.check_report.read())
    assert not report_df.filter("NOT passed").isEmpty()
