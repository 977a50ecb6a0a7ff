"""Tests for benchmark decontamination, using injected passages and brute-force reference searches."""

import re

import numpy as np
import pytest

from spokehouse.llm.decontamination import decontaminate, find_leaks
from spokehouse.llm.hamming_index import HammingIndex
from spokehouse.llm.queries import benchmark_leaks
from tests.builders import values
from tests.llm.builders import (
    make_documents,
    read_input_rows,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def make_benchmark(spark, rows):
    return with_conflicting_columns(table(spark, rows, "item_id bigint, text string"))


def extract_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def extract_shingles(text):
    words = extract_words(text)
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(1)
    indexed = rng.integers(0, 2**64, 300, np.uint64)
    flip_masks = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)) / 4).view(
        np.uint64
    )
    queries = np.tile(indexed, 10) ^ flip_masks
    actual = {
        pair
        for query_indices, match_indices, _ in HammingIndex(indexed, radius).search(
            queries
        )
        for pair in zip(query_indices, match_indices)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ indexed) <= radius))
    )


@pytest.mark.parametrize("block_words", [10**6, 700])
def test_finds_items_of_any_length_at_any_offset(spark, block_words):
    items = [
        (n, f"q{n} {generate_text(n, n - 1)}")
        for n in (1, 2, 3, 4, 5, 6, 15, 19, 20, 21, 59, 255, 256, 700)
    ]
    rows = [
        (
            n,
            f"{generate_text(1000 + n, n % 3 * 40)} {text} {generate_text(2000 + n, n % 2 * 40)}",
        )
        for n, text in items
    ]
    leaks_df = find_leaks(
        make_documents(spark, rows),
        make_benchmark(spark, items),
        block_words=block_words,
    )
    assert values(leaks_df.drop("text_hash")) == [
        (n, n, n % 3 * 40, 0, 1.0) for n, _ in items
    ]


def test_finds_reformatted_and_lightly_edited_copies_but_not_fragments(spark):
    items = [(n, generate_text(n, 50)) for n in range(60)]
    edits = {
        "reformatted": lambda words: [f"“{word.upper()}”,\n" for word in words],
        "replaced": lambda words: [*words[:20], "other", *words[21:]],
        "inserted": lambda words: [*words[:30], "two", "more", *words[30:]],
        "shortened": lambda words: words[:-4],
        "half": lambda words: words[:25],
        "scattered": lambda words: [*words[:25], generate_text(999, 300), *words[25:]],
        "reversed": lambda words: words[::-1],
    }
    rows = [
        (
            edit_id,
            f"{generate_text(500 + n, 30)} {' '.join(edit(extract_words(text)))} {generate_text(700 + n, 30)}",
        )
        for edit_id, edit in enumerate(edits.values())
        for n, text in items
    ]
    matched_ids = values(
        find_leaks(make_documents(spark, rows), make_benchmark(spark, items)), "doc_id"
    )
    counts = {name: matched_ids.count(edit_id) for edit_id, name in enumerate(edits)}
    assert counts.pop("reformatted") == 60
    assert [counts.pop(name) for name in ("half", "scattered", "reversed")] == [0, 0, 0]
    assert min(counts.values()) >= 57


def test_finds_documents_consisting_of_a_slightly_truncated_item(spark):
    items = [(n, generate_text(n, 50)) for n in range(60)]
    slices = [slice(0, -3), slice(3, None), slice(1, -1), slice(0, 35), slice(0, 2)]
    rows = [
        (slice_id, " ".join(extract_words(text)[word_slice]))
        for _, text in items
        for slice_id, word_slice in enumerate(slices)
    ]
    leaks = values(
        find_leaks(make_documents(spark, rows), make_benchmark(spark, items)),
        "doc_id",
        "first_word",
    )
    assert set(leaks) == {(0, 0), (1, 0), (2, 0)}
    # Like any edit, truncation occasionally moves the fingerprint outside the Hamming radius.
    assert min(map(leaks.count, set(leaks))) >= 57


def test_shared_instructions_do_not_cause_false_positives(spark):
    instruction = generate_text(1, 60)
    items = [(n, f"{instruction} {generate_text(n, 8)}") for n in range(2, 42)]
    docs_df = make_documents(
        spark, [(1, f"{instruction} {generate_text(99, 30)}"), (2, items[0][1])]
    )
    assert values(
        find_leaks(docs_df, make_benchmark(spark, items)), "doc_id", "item_id"
    ) == [(2, 2)]


def test_handles_edge_case_rows_and_empty_input(spark):
    item = generate_text(1, 30)
    other_item = generate_text(2, 30)
    benchmark_df = make_benchmark(
        spark, [(1, item), (1, item), (None, other_item), (2, None), (3, ""), (4, "?!")]
    )
    halves = [
        " ".join(part) for part in (extract_words(item)[:15], extract_words(item)[15:])
    ]
    clean_rows = [*make_edge_case_documents(), *enumerate(halves, 30)]
    contaminated_rows = [
        (6, f"{item} {item}"),
        (None, other_item),
        *[(8, f"{generate_text(3, 50_000)} {item}")] * 2,
    ]
    docs_df = make_documents(spark, clean_rows + contaminated_rows).coalesce(1)
    assert values(
        find_leaks(docs_df, benchmark_df), "doc_id", "item_id", "first_word"
    ) == [
        (6, 1, 0),
        (8, 1, 50_000),
        (8, 1, 50_000),
        (None, None, 0),
    ]
    assert values(decontaminate(docs_df, benchmark_df)) == values(
        make_documents(spark, clean_rows)
    )
    assert decontaminate(docs_df, benchmark_df.limit(0)).count() == len(
        clean_rows + contaminated_rows
    )
    assert decontaminate(docs_df.limit(0), benchmark_df).isEmpty()
    assert find_leaks(make_documents(spark, [(1, None)]), benchmark_df).isEmpty()


@pytest.mark.parametrize(("block_words", "needs_join"), [(10**6, False), (100, True)])
def test_only_multi_block_benchmark_requires_join(
    spark, capsys, block_words, needs_join
):
    items = [(n, generate_text(n, 30)) for n in range(4)]
    clean_rows = [(n, generate_text(n, 10_000)) for n in range(10, 14)]
    rows = [
        row
        for (n, item), clean_row in zip(items, clean_rows)
        for row in (clean_row, (n, f"{clean_row[1]} {item}"))
    ]
    result_df = decontaminate(
        make_documents(spark, rows).coalesce(1),
        make_benchmark(spark, items),
        block_words=block_words,
    )
    result_df.explain()
    assert ("Join" in capsys.readouterr().out) == needs_join
    assert values(result_df, "doc_id", "text") == clean_rows


def test_benchmark_leaks_matches_brute_force_shingle_search(spark, larger_data):
    item_shingles = {
        item_id: extract_shingles(text)
        for item_id, text in read_input_rows(
            larger_data, "benchmark", "item_id", "text"
        )
    }
    doc_shingles = {
        doc_id: extract_shingles(text)
        for doc_id, text in read_input_rows(larger_data, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, item_id)
        for doc_id, doc in doc_shingles.items()
        for item_id, item in item_shingles.items()
        if len(item & doc) >= 0.8 * len(item)
    ]
    assert expected and values(
        benchmark_leaks(spark, larger_data), "doc_id", "item_id"
    ) == sorted(expected)
