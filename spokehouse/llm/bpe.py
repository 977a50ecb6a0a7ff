"""Byte-level BPE encoding and decoding by forced-boundary splitting.

If two bytes are never adjacent in any vocabulary token, no merge can span them. Such positions are guaranteed token
boundaries, like those from the pre-tokenizer pattern. The fragments between boundaries are encoded independently,
vectorized as rows of a matrix, and their token ids are concatenated.

Encoding and decoding each take a single pass over the rows, without a shuffle.
"""

import heapq
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from spokehouse.llm.batches import (
    bytes_and_offsets,
    split_batches,
    expand_ranges,
    replace_column_in_batch,
    replace_column_in_schema,
)
from spokehouse.llm.corpus import sanitize_utf8
from spokehouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Byte-level pre-tokenizer pattern: splits text into contractions, words, numbers, punctuation and whitespace.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Letters and digits that are newer than the Unicode tables of the `tokenizers` library, which treats them as symbols.
_RECENT_UNICODE_CHARS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    "\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)

_CHUNK_BYTES = 2 << 20
_MAX_MATRIX_WIDTH = 48
_NO_MERGE = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. Its size depends on the tokenizer file, not on the corpus."""

    tokens: pa.Array  # token id -> bytes
    byte_ids: np.ndarray  # byte value -> token id
    pairs: pd.Index  # left id * vocabulary size + right id, ordered by merge rank
    merged_ids: np.ndarray  # merge rank -> resulting token id
    joinable: np.ndarray  # whether each pair of bytes is adjacent in any token
    added: dict[str, int]  # added tokens, always encoded as a single id

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a `tokenizers` JSON file, ignoring its truncation and padding settings."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        _check_supported(spec)
        vocab = spec["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        char_to_byte = {char: byte for byte, char in enumerate(byte_chars)}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token not in added
        }
        joinable = np.zeros((256, 256), bool)
        for pair in {
            pair for token in id_to_bytes.values() for pair in zip(token, token[1:])
        }:
            joinable[pair] = True
        id_to_bytes |= {token_id: text.encode() for text, token_id in added.items()}
        tokens = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        pairs = pd.Index(
            [vocab[left] * len(tokens) + vocab[right] for left, right in merges],
            dtype=np.int64,
        )
        merged_ids = np.array([vocab[left + right] for left, right in merges], np.int32)
        return cls(
            tokens,
            np.array([vocab[char] for char in byte_chars], np.int32),
            pairs,
            merged_ids,
            joinable,
            added,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or `_NO_MERGE` if the pair has no merge rule."""
        keys = left.astype(np.int64) * len(self.tokens) + right
        return (
            self.pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pretokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pretokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its character in the tokenizer file: itself if visible, else the next unused one from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


def encode(
    documents: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Tokenize each row, returning `doc_id` and `ids`: an array, or little-endian 32-bit integers as bytes if `packed`.

    Texts are never truncated. Null and empty texts produce no tokens. Duplicate rows and null `doc_id` values are
    preserved, other columns are dropped, and empty input gives an empty result.
    """
    texts = documents.select("doc_id", sanitize_utf8("text"))
    schema = replace_column_in_schema(
        texts, "text", "ids binary" if packed else "ids array<int>"
    )
    return texts.mapInArrow(
        lambda batches: _encode_batches(batches, vocabulary, packed), schema
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode array or packed token ids, returning `doc_id`, `ids` and `text` for each row.

    Special tokens are included in the text. Null arrays, null ids and unknown ids produce no text, and invalid UTF-8
    is replaced with U+FFFD. Other columns are dropped.
    """
    ids_df = encoded_df.select("doc_id", "ids")
    return ids_df.mapInArrow(
        lambda batches: _decode_batches(batches, vocabulary),
        replace_column_in_schema(ids_df, "text", "text string"),
    )


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run a packed `encode` followed by `decode`, using one Python worker per task instead of two."""
    texts = documents.select("doc_id", sanitize_utf8("text"))
    schema = replace_column_in_schema(texts, "text", "ids binary, text string")
    return texts.mapInArrow(
        lambda batches: _decode_batches(
            _encode_batches(batches, vocabulary, packed=True), vocabulary
        ),
        schema,
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, packed: bool
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        ids, offsets = _encode_texts(chunk["text"], vocabulary)
        if packed:
            column = pa.array(
                [row.tobytes() for row in np.split(ids.astype("<u4"), offsets[1:-1])],
                pa.binary(),
            )
        else:
            column = pa.ListArray.from_arrays(offsets, ids)
        yield replace_column_in_batch(chunk, "text", ids=column)


def _decode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "ids", _CHUNK_BYTES):
        texts = [
            _decode_row(row, vocabulary) if row.is_valid else "" for row in chunk["ids"]
        ]
        yield chunk.append_column("text", pa.array(texts, pa.string()))


def _decode_row(row: pa.Scalar, vocabulary: Vocabulary) -> str:
    is_list = pa.types.is_nested(row.type)
    ids = (
        row.values.fill_null(-1).to_numpy()
        if is_list
        else np.frombuffer(row.as_py(), "<u4")
    )
    data, _ = bytes_and_offsets(
        vocabulary.tokens.take(ids[(ids >= 0) & (ids < len(vocabulary.tokens))])
    )
    return data.tobytes().decode(errors="replace")


def _select_pretokenizers(texts: pa.Array) -> list[Callable[[str], list[str]]]:
    """Choose a pre-tokenizer per text. Excluding recent Unicode characters is slow, so it is done only when needed."""
    recent_class = f"[{_RECENT_UNICODE_CHARS}]"
    compat_pattern = regex.sub(
        r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{recent_class}]", _SPLIT_PATTERN
    )
    patterns = {
        False: regex.compile(_SPLIT_PATTERN),
        True: regex.compile(compat_pattern, regex.VERSION1),
    }
    return [
        patterns[has_recent].findall
        for has_recent in pc.match_substring_regex(texts, recent_class).to_pylist()
    ]


def _encode_texts(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and per-text offsets. Each distinct pre-tokenized piece is encoded once."""
    added_pattern = "|".join(
        map(regex.escape, sorted(vocabulary.added, key=len, reverse=True))
    )
    pieces, text_ends = [], [0]
    for text, pretokenize in zip(texts.to_pylist(), _select_pretokenizers(texts)):
        parts = (
            regex.split(f"({added_pattern})", text)
            if any(token in text for token in vocabulary.added)
            else [text]
        )
        for i, part in enumerate(parts):
            pieces += [part] if i % 2 else pretokenize(part)
        text_ends.append(len(pieces))
    dict_encoded = pa.array(pieces, pa.large_string()).dictionary_encode()
    ids, offsets = _encode_pieces(dict_encoded.dictionary, vocabulary)
    piece_indices = dict_encoded.indices.to_numpy()
    counts = np.diff(offsets)[piece_indices]
    return (
        ids[expand_ranges(offsets[piece_indices], counts)],
        np.append(0, np.cumsum(counts))[text_ends],
    )


def _encode_pieces(
    pieces: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = bytes_and_offsets(pieces)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable[data[:-1], data[1:]]
    is_boundary[offsets] = True
    ids = _merge_fragments(
        vocabulary.byte_ids[data], np.flatnonzero(is_boundary), vocabulary
    )
    for text, token_id in vocabulary.added.items():
        if (piece_idx := pc.index(pieces, text).as_py()) >= 0:
            ids[offsets[piece_idx] : offsets[piece_idx + 1]] = -1
            ids[offsets[piece_idx]] = token_id
    return ids[ids >= 0], np.append(0, np.cumsum(ids >= 0))[offsets]


def _merge_fragments(
    byte_ids: np.ndarray, boundaries: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Apply BPE merges to each fragment, right-padding its token ids with -1 to the original length.

    Fragments of equal length are processed as rows of a matrix. Each row merges its lowest-ranked pair and moves to
    the next narrower matrix, until no mergeable pair remains.
    """
    merged = np.full(len(byte_ids), -1, np.int32)
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    for i in np.flatnonzero(lengths > _MAX_MATRIX_WIDTH):
        fragment = slice(boundaries[i], boundaries[i + 1])
        merged[fragment] = _merge_long_fragment(byte_ids[fragment], vocabulary)

    max_width = min(lengths.max(initial=1), _MAX_MATRIX_WIDTH)
    row_starts = starts[:0]
    rows = np.empty((0, max_width), np.int32)
    for width in range(max_width, 0, -1):
        new_starts = starts[lengths == width]
        columns = np.arange(width)
        row_starts = np.append(row_starts, new_starts)
        rows = np.vstack([rows, byte_ids[new_starts[:, None] + columns]])
        ranks = vocabulary.ranks(rows[:, :-1], rows[:, 1:])
        min_ranks = ranks.min(axis=1, initial=_NO_MERGE)
        done = min_ranks == _NO_MERGE
        merged[row_starts[done, None] + columns] = rows[done]
        if width > 1:
            row_starts = row_starts[~done]
            rows = rows[~done]
            merge_pos = ranks.argmin(axis=1)[~done]
            rows = np.where(
                columns[:-1] < merge_pos[:, None], rows[:, :-1], rows[:, 1:]
            )
            rows[np.arange(len(rows)), merge_pos] = vocabulary.merged_ids[
                min_ranks[~done]
            ]
    return merged


def _merge_long_fragment(byte_ids: np.ndarray, vocabulary: Vocabulary) -> list[int]:
    """Apply BPE merges using a heap, so that a long fragment takes O(n log n) time."""
    ranks = vocabulary.ranks(byte_ids[:-1], byte_ids[1:]).tolist()
    ids, end = [*byte_ids.tolist(), -1], len(byte_ids)
    prev_pos = list(range(-1, end))
    next_pos = list(range(1, end + 2))
    heap = sorted(
        (rank, pos, ids[pos], ids[pos + 1])
        for pos, rank in enumerate(ranks)
        if rank != _NO_MERGE
    )
    while heap:
        rank, pos, left_id, right_id = heapq.heappop(heap)
        if ids[pos] != left_id or ids[next_pos[pos]] != right_id:
            continue
        ids[pos], ids[next_pos[pos]] = int(vocabulary.merged_ids[rank]), -1
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        for left_pos, right_pos in ((prev_pos[pos], pos), (pos, next_pos[pos])):
            key = ids[left_pos] * len(vocabulary.tokens) + ids[right_pos]
            if left_pos >= 0 and right_pos < end and key in vocabulary.pairs:
                heapq.heappush(
                    heap,
                    (
                        vocabulary.pairs.get_loc(key),
                        left_pos,
                        ids[left_pos],
                        ids[right_pos],
                    ),
                )
    return ids[:end]
