"""Check that approximate statistics stay within their documented error bounds."""

import pytest
from pyspark.sql import functions as F

from spokehouse.operators.sketches import QUANTILES, find_heavy_hitter_stations
from spokehouse.plans import demand, quality
from spokehouse.plans.inputs_sql import STATUS_FACT_SQL
from tests.builders import values
from tests.comparison import run_sql

EXACT_COVERAGE_SQL = """
SELECT period, count(*), count(DISTINCT station_id), count(DISTINCT (station_id, execution_date))
FROM (
    SELECT *, unnest([strftime(execution_date, '%Y-%m-%d'), strftime(execution_date, '%Y-%m'), 'all']) AS period
    FROM bike_realtime
    WHERE station_id IS NOT NULL AND execution_date IS NOT NULL
)
GROUP BY period
ORDER BY period
"""


@pytest.fixture(params=["larger_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"""
    SELECT unnest([created_at::DATE::VARCHAR, 'all']) AS period, load_rate
    FROM ({STATUS_FACT_SQL})
    WHERE created_at IS NOT NULL AND load_rate IS NOT NULL
    """
    rates_by_period = dict(
        list(run_sql(sql, data_dir).to_pandas().groupby("period").load_rate)
    )
    actual = values(demand.approx_load_rate_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (period, len(rates)) for period, rates in rates_by_period.items()
    ]
    for period, reading_count, *estimates in actual:
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            assert (rates_by_period[period] < estimate).sum() <= (
                quantile + 0.005
            ) * reading_count + 1
            assert (rates_by_period[period] <= estimate).sum() >= (
                quantile - 0.005
            ) * reading_count - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = [
        tuple(row.values()) for row in run_sql(EXACT_COVERAGE_SQL, data_dir).to_pylist()
    ]
    actual = values(quality.approx_distinct_coverage(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert [row[2:] for row in actual] == [
        pytest.approx(row[2:], rel=0.05, abs=2) for row in exact
    ]


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    station_ids = (
        run_sql("SELECT station_id FROM bike_realtime", data_dir)
        .to_pandas()
        .station_id.dropna()
    )
    exact_counts = station_ids.value_counts()
    actual = values(quality.approx_heavy_stations(spark, data_dir))
    assert {row[0] for row in actual} >= set(
        exact_counts[exact_counts >= 0.05 * len(station_ids)].index
    )
    for station, estimate, total in actual:
        assert total == len(station_ids)
        assert (
            exact_counts[station] >= 0.04 * total
            and abs(estimate - exact_counts[station]) <= 0.01 * total
        )


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    station_id = (
        F.when(bucket < 50, "five percent")
        .when(bucket < 89, "just under four")
        .otherwise(F.col("id").cast("string"))
    )
    actual = values(
        find_heavy_hitter_stations(
            spark.range(300_000, numPartitions=6).select(station_id.alias("station_id"))
        )
    )
    assert actual == [("five percent", pytest.approx(15_000, abs=3000), 300_000)]
