"""Tests for the generic operators, shared directory and scratch space."""

from datetime import timedelta
from itertools import accumulate
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.operators import relational, timeline
from spokehouse.scratch import materialize, scratch_space
from spokehouse.session import SHARED_DIR_CONF_KEY, run_concurrently, get_shared_dir
from tests.builders import parse_timestamp, make_df, values

SERIES = schemas.schema(time=schemas.TIME, amount=schemas.INT)


def test_timeline_operators_span_months_and_order_nulls_last(spark):
    rng = Random(3)
    times = [
        parse_timestamp("2023-11-01") + timedelta(days=day)
        for day in sorted(rng.sample(range(500), 30))
    ] + [None]
    amounts = [rng.randint(-9, 9) for _ in times]
    series_df = make_df(
        spark,
        [{"time": time, "amount": amount} for time, amount in zip(times, amounts)],
        SERIES,
    )
    for operator, expected in [
        (timeline.running_total, accumulate(amounts)),
        (timeline.running_max, accumulate(amounts, max)),
        (timeline.previous_value, [None, *amounts]),
    ]:
        result_df = operator(
            series_df.repartition(3), "time", F.col("amount"), "result"
        )
        assert values(result_df, "time", "result") == list(zip(times, expected))


def test_semi_and_anti_joins_are_null_safe(spark):
    df = make_df(spark, [{"amount": amount} for amount in (1, 2, None)], SERIES)
    keys_df = df.filter(~F.col("amount").eqNullSafe(2)).select("amount")
    assert values(relational.semi_join(df, keys_df), "amount") == [1, None]
    assert values(relational.anti_join(df, keys_df), "amount") == [2]


def test_union_batches_resolves_columns_by_name(spark):
    wide_df = spark.range(1).withColumn("extra", F.lit("x")).select("extra", "id")
    narrow_df = spark.range(1)
    assert values(relational.union_batches(wide_df, narrow_df, narrow_df)) == [
        ("x", 0),
        (None, 0),
        (None, 0),
    ]


def test_repeat_rows_splits_large_counts_across_partitions(spark):
    df = make_df(spark, [{"amount": amount} for amount in (0, 2, 45_000)], SERIES)
    repeated_df = relational.repeat_rows(df, F.col("amount"), "copy").withColumn(
        "task", F.spark_partition_id()
    )
    summary_df = repeated_df.groupBy("amount").agg(
        F.count_distinct("copy"), F.max("copy"), F.count_distinct("task") > 1
    )
    assert values(summary_df) == [(2, 2, 2, False), (45_000, 45_000, 45_000, True)]


def test_scratch_space_cleans_up_all_but_retained_results(spark):
    shared_dir = Path(get_shared_dir(spark))
    paths_before = set(shared_dir.iterdir())
    with scratch_space(spark) as retain:
        (intermediate_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3))
        )
        retained_df = retain(intermediate_df.filter("id > 0"))
    assert values(retained_df) == [1, 2]
    assert len(set(shared_dir.iterdir()) - paths_before) == 1


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={SHARED_DIR_CONF_KEY: "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONF_KEY):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
