"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

Items of similar length share a window size, which is at least 75% of each item's length. A window of each size slides
over every document, one word at a time, and its SimHash over word bigrams is computed from prefix sums of bit counts.
A document shorter than the window is fingerprinted whole. A multi-index lookup finds every item window within the
Hamming radius. Each candidate is then verified against the actual words, using the weighted fraction of the item's
shingles found at that position.

The search never shuffles documents. Instead, benchmark items are sent to the executors in blocks of bounded size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from spokehouse.llm.batches import (
    split_batches,
    replace_column_in_batch,
    replace_column_in_schema,
    slices_by_weight,
)
from spokehouse.llm.corpus import (
    select_keyed_texts,
    sanitize_utf8,
    repartition_if_single_file,
    exclude_documents,
)
from spokehouse.llm.hamming_index import HammingIndex
from spokehouse.llm.words import Words, mix64
from spokehouse.operators.relational import union_batches
from spokehouse.scratch import materialize, scratch_space
from spokehouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MIN_WINDOW_SHARE = 0.75
_CHUNK_BYTES = 1 << 17
_BLOCK_WORDS = 400_000

# Approximate fixed indexing cost per item, in words, regardless of the item's length.
_ITEM_OVERHEAD_WORDS = 32


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item.

    An exact copy has distance 0 and similarity 1. Changing one word in 40 flips about 6 fingerprint bits.
    Lookups are eight times cheaper at radius 7 than at 11, which matters for very large benchmarks.
    """

    radius: int = 11
    shingle_words: int = 5
    min_similarity: float = 0.8


class _BenchmarkItem(NamedTuple):
    item_id: Any
    hashes: np.ndarray
    weights: dict[str, float]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_words: int = _BLOCK_WORDS,
) -> DataFrame:
    """Return one row for each document and each `benchmark` item (`item_id`, `text`) that it contains.

    The output has `doc_id`, `text_hash`, `item_id`, and the best match's zero-based `first_word`, Hamming `distance`
    and `similarity`. Ties are broken by smallest distance, then earliest position. Case, punctuation and whitespace
    are ignored. Shingles are IDF-weighted across items, so shared instructions do not cause false positives. The
    corpus is scanned once for every `block_words` words of the benchmark.

    Null and empty texts never match, on either side. An item shorter than a shingle must appear in full. Duplicate
    items count once, while duplicate documents produce duplicate rows. Ids may be null, other columns are ignored,
    and empty input gives an empty result.
    """
    texts = repartition_if_single_file(select_keyed_texts(documents))
    item_id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = replace_column_in_schema(
        texts,
        "text",
        f"item_id {item_id_type}, first_word bigint, distance int, similarity double",
    )
    arrow_schema = to_arrow_schema(schema)

    def find_block_leaks(items: list[_BenchmarkItem]) -> DataFrame:
        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = _ItemIndex(items, config)
            for chunk in split_batches(batches, "text", _CHUNK_BYTES):
                if matches := index.find(Words.of(chunk["text"])):
                    row_indices, *match_columns = zip(*matches)
                    matched_docs = chunk.drop_columns("text").take(list(row_indices))
                    yield pa.record_batch(
                        [*matched_docs.columns, *match_columns], schema=arrow_schema
                    )

        return texts.mapInArrow(scan_partition, schema)

    with scratch_space(documents.sparkSession) as keep:
        blocks = _iter_item_blocks(
            _build_idf_weighted_items(benchmark, config.shingle_words), block_words
        )
        leak_dfs = [materialize(find_block_leaks(items)) for items in blocks]
        return (
            keep(union_batches(*leak_dfs))
            if leak_dfs
            else documents.sparkSession.createDataFrame([], schema)
        )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_words: int = _BLOCK_WORDS,
) -> DataFrame:
    """Remove documents in which `find_leaks` finds a benchmark item, keeping all columns.

    A benchmark that fits in one block is applied as a filter, so the corpus is scanned once with no join, however
    many documents are contaminated. For larger benchmarks, leaks are found per block and removed with an anti-join.
    """
    with scratch_space(documents.sparkSession):
        blocks = list(
            islice(
                _iter_item_blocks(
                    _build_idf_weighted_items(benchmark, config.shingle_words),
                    block_words,
                ),
                2,
            )
        )
    if len(blocks) != 1:
        return exclude_documents(
            documents, find_leaks(documents, benchmark, config, block_words)
        )

    @F.arrow_udf("boolean")
    def is_clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _ItemIndex(blocks[0], config)
        for texts in batches:
            clean_mask = np.ones(len(texts), bool)
            for chunk in slices_by_weight(
                pc.binary_length(texts).to_numpy() + 1, _CHUNK_BYTES
            ):
                clean_mask[
                    [
                        chunk.start + text_idx
                        for text_idx, *_ in index.find(Words.of(texts[chunk]))
                    ]
                ] = False
            yield pa.array(clean_mask)

    # Mark the UDF nondeterministic so that Spark does not push the filter below the single-file repartition.
    return repartition_if_single_file(documents).where(
        is_clean.asNondeterministic()(sanitize_utf8("text"))
    )


def _shingles(words: list[str], width: int) -> set[str]:
    return {
        " ".join(words[start : start + width])
        for start in range(len(words) - width + 1)
    }


def _build_idf_weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each item's word `hashes` and shingle `weights` (inverse document frequency over distinct items)."""

    def tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", _CHUNK_BYTES):
            words = Words.of(chunk["text"])
            tokenized_items = [
                words.spelled(start, end) for start, end in pairwise(words.offsets)
            ]
            shingles = [
                list(_shingles(item, min(shingle_words, len(item)) or 1))
                for item in tokenized_items
            ]
            hashes = pa.ListArray.from_arrays(
                words.offsets, words.hashes().ravel().view(np.int64)
            )
            yield replace_column_in_batch(
                chunk,
                "text",
                hashes=hashes,
                shingles=pa.array(shingles, pa.list_(pa.string())),
            )

    texts = benchmark.select("item_id", sanitize_utf8("text")).distinct()
    items = texts.mapInArrow(
        tokenize_items,
        replace_column_in_schema(
            texts, "text", "hashes array<bigint>, shingles array<string>"
        ),
    )
    items = materialize(items.withColumn("wording", F.xxhash64("hashes")))
    item_shingles = items.select(
        "wording", F.explode("shingles").alias("shingle")
    ).distinct()
    idf = F.log1p(items.select("wording").distinct().count() / F.col("count"))
    shingles_by_item = item_shingles.join(
        item_shingles.groupBy("shingle").count(), "shingle"
    ).groupBy("wording")
    weights = shingles_by_item.agg(
        F.map_from_entries(F.collect_list(F.struct("shingle", idf))).alias("weights")
    )
    return materialize(
        items.join(weights, "wording").select("item_id", "hashes", "weights")
    )


def _iter_item_blocks(
    items: DataFrame, block_words: int
) -> Iterator[list[_BenchmarkItem]]:
    """Yield items in blocks that exceed `block_words` by at most one item, holding one block in memory at a time."""
    block, word_count = [], 0
    for row in items.toLocalIterator():
        hashes = np.array(row.hashes, np.int64).view(np.uint64)
        block.append(
            _BenchmarkItem(row.item_id, hashes, dict(sorted(row.weights.items())))
        )
        word_count += len(row.hashes) + _ITEM_OVERHEAD_WORDS
        if word_count >= block_words:
            yield block
            block, word_count = [], 0
    if block:
        yield block


class _RollingSimHash:
    """Computes the SimHash of any window over a sequence of word hashes, using per-bit prefix sums.

    Several counters are packed into each 64-bit integer. The prefix sums may overflow into adjacent counters, but
    the difference of two sums is exact as long as the window's own counts fit.
    """

    def __init__(self, hashes: np.ndarray, max_window_size: int):
        self._words = hashes
        self._counter = np.min_scalar_type(max_window_size)
        bigram_hashes = mix64(hashes[:-1] * np.uint64(3) + hashes[1:])
        bits = (
            np.unpackbits(bigram_hashes.view(np.uint8))
            .reshape(-1, 64)
            .astype(self._counter, copy=False)
        )
        self._sums = np.cumulative_sum(
            bits.view(np.uint64), axis=0, include_initial=True
        )

    def of_size(self, size: int) -> np.ndarray:
        """Return the fingerprint of every window of `size` words. A single word's fingerprint is its hash."""
        if size == 1:
            return self._words
        counts = (self._sums[size - 1 :] - self._sums[: 1 - size]).view(self._counter)
        return np.packbits(counts > (size - 1) // 2).view(np.uint64)

    def of_spans(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the fingerprint of each span. Sizes must be between two words and `max_window_size`."""
        counts = (self._sums[starts + sizes - 1] - self._sums[starts]).view(
            self._counter
        )
        return np.packbits(counts > (sizes[:, None] - 1) // 2).view(np.uint64)


def _window_sizes(lengths: Iterable[int]) -> dict[int, int]:
    """Map each item length to a window size, using as few distinct sizes as possible."""
    sizes, size = {}, 0
    for length in sorted(set(lengths)):
        size = sizes[length] = size if size >= _MIN_WINDOW_SHARE * length else length
    return sizes


class _ItemIndex:
    """An index of each item's first, middle and last window, grouped by window size."""

    def __init__(self, items: list[_BenchmarkItem], config: MatchConfig):
        self._items, self._matching = items, config
        sizes = _window_sizes(len(item.hashes) for item in items)
        windows = {}
        for item_idx, item in enumerate(items):
            size = sizes[len(item.hashes)]
            fingerprints = (
                _RollingSimHash(item.hashes, size).of_size(size).view(np.int64)
            )
            for offset in {0, len(fingerprints) // 2, len(fingerprints) - 1}:
                windows.setdefault(size, []).append(
                    (item_idx, offset, fingerprints[offset])
                )
        self._windows = {
            size: np.array(rows, np.int64).T for size, rows in windows.items()
        }
        self._indexes = {
            size: HammingIndex(columns[2].view(np.uint64), config.radius)
            for size, columns in self._windows.items()
        }

    def find(self, words: Words) -> list[tuple]:
        """Return the best match per text and item as (text index, item id, first word, distance, similarity)."""
        best_matches = {}
        for distance, text_idx, item_idx, start in sorted(self._candidates(words)):
            best_score = (
                best_matches[text_idx, item_idx][-1]
                if (text_idx, item_idx) in best_matches
                else 0
            )
            if (
                best_score < 1
                and (
                    score := self._similarity(
                        words, text_idx, self._items[item_idx], start
                    )
                )
                > best_score
            ):
                first_word = max(start - words.offsets[text_idx], 0)
                best_matches[text_idx, item_idx] = (
                    text_idx,
                    self._items[item_idx].item_id,
                    first_word,
                    distance,
                    score,
                )
        return [
            match
            for match in best_matches.values()
            if match[-1] >= self._matching.min_similarity
        ]

    def _candidates(self, words: Words) -> set[tuple[int, int, int, int]]:
        """Return (distance, text index, item index, implied item start) for every window within the radius."""
        candidates = set()
        simhash = _RollingSimHash(words.hashes().ravel(), max(self._indexes))
        lengths = np.diff(words.offsets)
        for size, index in self._indexes.items():
            item_indices, offsets, _ = self._windows[size]
            for pos, window_idx, distance in index.search(simhash.of_size(size)):
                text_idx = np.searchsorted(words.offsets, pos, "right") - 1
                columns = np.stack(
                    [
                        distance,
                        text_idx,
                        item_indices[window_idx],
                        pos - offsets[window_idx],
                    ]
                )
                candidates.update(
                    zip(*columns[:, pos + size <= words.offsets[text_idx + 1]].tolist())
                )
            short_texts = np.flatnonzero((lengths > 1) & (lengths < size))
            for query_idx, window_idx, distance in index.search(
                simhash.of_spans(words.offsets[short_texts], lengths[short_texts])
            ):
                text_idx = short_texts[query_idx]
                candidates.update(
                    zip(
                        *np.stack(
                            [
                                distance,
                                text_idx,
                                item_indices[window_idx],
                                words.offsets[text_idx],
                            ]
                        ).tolist()
                    )
                )
        return candidates

    def _similarity(
        self, words: Words, text_idx: int, item: _BenchmarkItem, start: int
    ) -> float:
        """Return the weighted fraction of the item's shingles found near `start`, with a margin for inserted words."""
        length = len(item.hashes)
        span_start = max(start - length // 4, words.offsets[text_idx])
        span_end = min(start + length + length // 4, words.offsets[text_idx + 1])
        span_shingles = _shingles(
            words.spelled(span_start, span_end),
            min(self._matching.shingle_words, length),
        )
        matched_weight = sum(
            weight
            for shingle, weight in item.weights.items()
            if shingle in span_shingles
        )
        return matched_weight / sum(item.weights.values())
