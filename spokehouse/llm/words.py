"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokehouse.llm.batches import bytes_and_offsets
from spokehouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Matches a Chinese character (tokenized as its own word) or non-ASCII punctuation or whitespace.
_NON_ASCII_WORD_BREAK = r"(\p{Han})|[^\x00-\x7F\pL\pN\pM]"
_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Constants from the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


@dataclass(frozen=True)
class Words:
    """Lowercase alphanumeric tokens from a batch of texts, indexed consecutively across the batch."""

    data: np.ndarray
    starts: np.ndarray  # byte offset of each word in `data`
    ends: np.ndarray
    offsets: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize an array of non-null texts."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts.cast(pa.string())), _NON_ASCII_WORD_BREAK, r" \1 "
        )
        data, text_starts = bytes_and_offsets(
            pc.binary_join_element_wise(normalized, "", " ")
        )
        word_mask = np.frombuffer(data.tobytes().translate(_IS_WORD_BYTE), bool)
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T
        )
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    def hashes(self, *prefix_bytes: int) -> np.ndarray:
        """Return one row per word: its 64-bit hash, then a prefix hash for each length in `prefix_bytes`.

        These are polynomial hashes, computed from a single cumulative sum over all bytes.
        """
        powers = np.cumprod(np.full(len(self.data), _HASH_BASE, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(self.data), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        sums = np.cumulative_sum(powers * self.data, include_initial=True)
        ends = np.stack(
            [
                self.ends,
                *(np.minimum(self.ends, self.starts + size) for size in prefix_bytes),
            ]
        )
        return mix64((sums[ends] - sums[self.starts]) * inverse_powers[self.starts]).T

    def spelled(self, start_index: int, end_index: int) -> list[str]:
        """Decode the words from `start_index` (inclusive) to `end_index` (exclusive)."""
        spans = zip(
            self.starts[start_index:end_index].tolist(),
            self.ends[start_index:end_index].tolist(),
        )
        return [str(self.data.data[start:stop], "utf-8") for start, stop in spans]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every output bit depends on every input bit."""
    for shift, multiplier in _MIXING_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values
