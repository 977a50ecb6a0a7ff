"""Tests for sharding with jump consistent hashing, using the published algorithm as a reference."""

import zlib
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from spokehouse.llm.queries import document_shards
from spokehouse.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    write_shards,
)
from tests.builders import list_data_files, values
from tests.llm.builders import (
    make_documents,
    read_input_rows,
    make_edge_case_documents,
    table,
)


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments):
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_jump_hash_matches_published_algorithm(spark):
    rng = Random(1)
    shard_counts = [1, 2, 40, 41, 1000, 2**31 - 1]
    keys = sorted(
        [
            0,
            -1,
            2**63 - 1,
            -(2**63),
            2**32 - 1,
            *(rng.getrandbits(64) - 2**63 for _ in range(500)),
        ]
    )
    shard_cols = [jump_hash(F.col("key"), count) for count in shard_counts]
    result_df = table(spark, [(key,) for key in keys], "key bigint").select(
        "key", *shard_cols
    )
    assert values(result_df) == [
        (key, *(reference_jump_hash(key, count) for count in shard_counts))
        for key in keys
    ]


def test_adding_shards_moves_proportional_share_of_rows_only_to_new_shards(spark):
    target_shards = values(
        find_rows_to_move(spark.range(20_000), 40, 50, key="id"), "new_shard"
    )
    assert set(target_shards) == set(range(40, 50))
    assert len(target_shards) == pytest.approx(20_000 / 5, rel=0.05)


def test_assigns_contiguous_slots_and_preserves_columns_for_edge_case_rows(spark):
    docs_df = make_documents(spark, make_edge_case_documents()).withColumn(
        "a.b", F.lit(1)
    )
    sharded_df = assign_shards(docs_df.withColumn("slot", F.lit("old")), 3)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert values(sharded_df.drop("shard", "slot")) == values(docs_df)
    assert_contiguous_slots(values(sharded_df, "shard", "slot"))
    assert assign_shards(docs_df.limit(0), 3).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        assign_shards(docs_df, 0)


def test_slot_assignment_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(9000).withColumn("source", F.lit("hot"))
    sharded_df = assign_shards(skewed_df, 4, key="source", row_id="id").withColumn(
        "task", F.spark_partition_id()
    )
    assignments = values(sharded_df, "shard", "slot", "task")
    assert_contiguous_slots([row[:2] for row in assignments])
    assert (
        max(Counter(partition_id for *_, partition_id in assignments).values()) < 3000
    )


def test_each_output_file_contains_one_shard_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    assert_contiguous_slots(
        values(spark.read.parquet(str(tmp_path / "shards")), "shard", "slot")
    )
    for file in list_data_files(str(tmp_path)):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[-1] + 1))


def test_document_shards_assigns_every_document(spark, sample_data):
    expected = []
    for doc_id, text in read_input_rows(sample_data, "documents", "doc_id", "text"):
        key_hash, text_bytes = (
            xxhash.xxh64_intdigest(str(doc_id).encode(), 42),
            text.encode(),
        )
        expected.append(
            (
                doc_id,
                len(text_bytes) + 16,
                zlib.crc32(text_bytes),
                "key",
                *(reference_jump_hash(key_hash, n) for n in (40, 41)),
            )
        )
    result_df = document_shards(spark, sample_data)
    assert values(result_df.drop("slot")) == sorted(expected)
    assert_contiguous_slots(values(result_df, "shard", "slot"))
