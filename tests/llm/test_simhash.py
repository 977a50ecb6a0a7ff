"""Tests for SimHash near-duplicate detection, using brute-force pairwise comparison as a reference."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from spokehouse.llm import vantage
from spokehouse.llm.queries import document_groups
from spokehouse.llm.simhash import drop_near_duplicates, near_duplicate_groups
from spokehouse.llm.vantage import find_close_pairs
from tests.builders import values
from tests.llm.builders import (
    make_documents,
    read_input_rows,
    sort_nulls_last,
    make_edge_case_documents,
    generate_text,
    table,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def make_clustered_fingerprints():
    """Generate fingerprints forming small scattered clusters, a chain, and one dense cluster."""
    rng = Random(1)

    def flip_random_bits(fingerprint, num_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(700))]
    chain = [centres[2]]
    for _ in range(60):
        chain.append(flip_random_bits(chain[-1], 4))
    scattered = [
        flip_random_bits(centre, rng.randint(0, 6))
        for centre in centres
        for _ in range(3)
    ]
    dense = [flip_random_bits(centres[3], rng.randint(1, 4)) for _ in range(1500)]
    return np.unique(
        np.array([*centres, *chain, *scattered, *dense], np.uint64).view(np.int64)
    )


def brute_force_close_pairs(points, radius):
    left, right = np.nonzero(
        np.triu(
            np.bitwise_count((points[:, None] ^ points).view(np.uint64)) <= radius, 1
        )
    )
    return sorted(zip(points[left].tolist(), points[right].tolist()))


@pytest.mark.parametrize(
    ("radius", "shard_size"), [(4, 10**6), (4, 200), (0, 10**6), (2, 200), (7, 10**6)]
)
def test_close_pairs_match_brute_force_without_duplicates(spark, radius, shard_size):
    points = make_clustered_fingerprints()
    pairs_df = find_close_pairs(
        table(spark, list(zip(points.tolist())), "fingerprint bigint"),
        radius,
        shard_size,
    )
    pairs = zip(*pairs_df.toArrow().to_pydict().values())
    assert sorted(tuple(sorted(pair)) for pair in pairs) == brute_force_close_pairs(
        points, radius
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 5, 6, 8, 15, 16, 40, 64])
def test_rotations_cover_all_bit_differences_within_radius(radius):
    rng = Random(radius)
    bit_positions = (
        combinations(range(64), radius)
        if radius <= 4
        else (rng.sample(range(64), radius) for _ in range(9999))
    )
    diff_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    ).view(np.int64)
    rotations = vantage._reporting_rotation(diff_masks, radius)
    for rotation in vantage._rotation_offsets(radius):
        cumulative_distances = vantage._popcount_by_level(
            vantage._rotate_bits(diff_masks[rotations == rotation], rotation)
        ).cumsum(axis=0)
        assert (cumulative_distances.T <= vantage._radius_budgets(radius)).all()


def test_fingerprints_are_routed_to_few_additional_shards(spark):
    fingerprints_df = spark.range(2000).select(F.xxhash64("id").alias("fingerprint"))
    rotations_df = vantage._explode_rotations(fingerprints_df, 4)
    points = rotations_df.toArrow()["point"].to_numpy()
    probe_count = sum(
        len(point)
        for point, *_ in vantage._build_routing_tree(
            rotations_df, 10**6
        ).reachable_leaves(points, 4)
    )
    assert len(points) < probe_count < 12 * 2000


def test_spanning_mode_preserves_components_with_fewer_edges(spark):
    points = make_clustered_fingerprints()
    pairs = brute_force_close_pairs(points, 4)
    edges = values(
        find_close_pairs(
            table(spark, list(zip(points.tolist())), "fingerprint bigint"),
            4,
            500,
            spanning=True,
        )
    )
    assert reference_connected_components(
        points.tolist(), edges
    ) == reference_connected_components(points.tolist(), pairs)
    assert len(edges) < len(pairs) / 5


def test_triangle_inequality_prunes_most_comparisons(monkeypatch):
    points = np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    comparison_counts = []
    original_expand = vantage.expand_ranges
    monkeypatch.setattr(
        vantage,
        "expand_ranges",
        lambda starts, sizes: comparison_counts.append(sizes.sum())
        or original_expand(starts, sizes),
    )
    assert (
        list(vantage._Shard(points).neighbours(points ^ 0x00FF00FF00FF00FF, True, 4))
        == []
    )
    assert (
        len(vantage._rotation_offsets(4)) * sum(comparison_counts)
        < 0.05 * len(points) ** 2 / 2
    )


def test_fingerprints_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(100, 60_000)
    rows = [
        *make_edge_case_documents(),
        (0, long_text + " one more"),
        (20, "A b"),
        (21, "a\tB "),
        (None, generate_text(102, 40)),
    ]
    docs_df = make_documents(spark, rows)
    actual = values(
        near_duplicate_groups(docs_df), "doc_id", "fingerprint", "component_id"
    )
    assert sort_nulls_last(
        (doc_id, fingerprint % 2**64) for doc_id, fingerprint, _ in actual
    ) == sort_nulls_last((doc_id, reference_simhash(text)) for doc_id, text in rows)
    duplicates = {
        (doc_id, component_id)
        for doc_id, _, component_id in actual
        if doc_id != component_id
    }
    assert duplicates == {(2, 1), (3, 1), (5, 0), (21, 20), (None, 6)}
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [
        -(2**63),
        0,
        1,
        4,
        6,
        6,
        20,
        None,
        None,
    ]
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()


def test_document_groups_matches_brute_force(spark, larger_data):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_input_rows(larger_data, "documents", "doc_id", "text")
    }
    edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if (fingerprints[src] ^ fingerprints[dst]).bit_count() <= 4
    ]
    assert any(fingerprints[src] != fingerprints[dst] for src, dst in edges)
    component_ids = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert values(document_groups(spark, larger_data)) == sorted(expected)
