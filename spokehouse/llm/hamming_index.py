"""Multi-index hashing (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).

A 64-bit fingerprint is split into four blocks. Two fingerprints within Hamming distance r differ by at most r // 4
bits in at least one block. Each block has a lookup table that stores a fingerprint under every key within r // 4 bits
of its block value, so four lookups are guaranteed to find all fingerprints within the radius.
"""

from collections.abc import Iterator

import numpy as np

from spokehouse.llm.batches import expand_ranges, slices_by_weight
from spokehouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_COMPARISON_BATCH_SIZE = 1 << 20


class HammingIndex:
    """An index of unsigned 64-bit `fingerprints` for searches within Hamming distance `radius`."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        values = np.arange(_BLOCK_VALUES).astype(np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _NUM_BLOCKS]
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (
                    bucket_sizes > 0,
                    np.cumsum(bucket_sizes) - bucket_sizes,
                    bucket_sizes,
                    postings,
                )
            )

    def search(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query indices, fingerprint indices, distances) for matches within the radius.

        Pairs are not deduplicated: each is returned once per matching block.
        """
        for keys, (is_occupied, bucket_starts, bucket_sizes, postings) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(is_occupied.take(keys))
            hit_keys = keys.take(hits).astype(np.intp)
            counts = bucket_sizes.take(hit_keys)
            for chunk in slices_by_weight(counts, _COMPARISON_BATCH_SIZE):
                query_indices = np.repeat(hits[chunk], counts[chunk])
                candidate_indices = postings.take(
                    expand_ranges(bucket_starts.take(hit_keys[chunk]), counts[chunk])
                )
                distances = np.bitwise_count(
                    queries.take(query_indices)
                    ^ self._fingerprints.take(candidate_indices)
                )
                within_radius = np.flatnonzero(distances <= self._radius)
                yield query_indices[within_radius], candidate_indices[
                    within_radius
                ], distances[within_radius]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(fingerprints)
        .view(np.uint16)
        .reshape(-1, _NUM_BLOCKS)
        .T.copy()
    )
