"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

import hashlib
import os
import string
import sys
from itertools import batched
from random import Random

import numpy as np
import pytest
import regex
from tokenizers import Tokenizer

from spokehouse.llm import bpe
from spokehouse.llm.queries import TOKENIZER_FILE, default_vocabulary, document_tokens
from tests.builders import values
from tests.llm.builders import (
    make_documents,
    read_input_rows,
    sort_nulls_last,
    make_edge_case_documents,
    table,
)


@pytest.fixture(scope="module")
def vocabulary():
    return default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def make_edge_case_texts():
    rng = Random(2)
    fragments = [
        *"ab Z9'’.,-=\n\r\t\x1c\x85\xa0 　​﻿é́²٣Ⅷ漢😀",
        "'s",
        "'ll",
        "  ",
        "<|endoftext|>",
        "<|",
    ]
    return [
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)),
        *(char * count for char in "a= \n0é" for count in (2, 3, 47, 48, 49, 50, 129)),
        "".join(rng.choices(string.ascii_lowercase, k=20_000)),
        "".join(rng.choices("aeinst", k=20_000)),
        " ".join(f"a{chr(code)}1{chr(code)}." for code in range(0x3400)),
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_token_ids_match_reference_and_round_trip(spark, vocabulary, library, packed):
    rows = [*make_edge_case_documents(), *enumerate(make_edge_case_texts(), 100)]
    decoded_rows = bpe.decode(
        bpe.encode(make_documents(spark, rows), vocabulary, packed), vocabulary
    ).collect()
    actual = [
        (
            row.doc_id,
            row.text,
            np.frombuffer(row.ids, "<u4").tolist() if packed else row.ids,
        )
        for row in decoded_rows
    ]
    expected = [
        (doc_id, text or "", library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert sort_nulls_last(actual) == sort_nulls_last(expected)


def test_pretokenization_matches_reference_for_assigned_code_points(
    spark, vocabulary, library
):
    # A contraction is a single token only after a letter or digit, so the IDs show how each character was classified.
    characters = (
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    assigned_chars = regex.findall(r"[^\p{Cn}\p{Co}]", "".join(characters))
    texts = ["'s".join(chunk) + "'s" for chunk in batched(assigned_chars, 200)]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    actual = (
        bpe.encode(make_documents(spark, list(enumerate(texts))), vocabulary)
        .toArrow()
        .sort_by("doc_id")
    )
    assert actual["ids"].to_pylist() == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, vocabulary, rows):
    assert values(
        bpe.decode(bpe.encode(make_documents(spark, rows), vocabulary), vocabulary)
    ) == [(doc_id, [], "") for doc_id, _ in rows]


def test_most_byte_pairs_are_not_mergeable(vocabulary):
    assert (
        vocabulary.joinable[ord("t"), ord("h")]
        and not vocabulary.joinable[ord("a"), ord(" ")]
    )
    assert vocabulary.joinable.mean() < 0.1


def test_decode_matches_reference_for_arbitrary_ids(spark, vocabulary, library):
    rng = Random(3)
    id_sequences = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=20) for _ in range(100)
    ]
    encoded_df = table(
        spark,
        [*enumerate(id_sequences), (100, None), (101, [None, -1, 64])],
        "doc_id int, ids array<int>",
    )
    expected_texts = [
        library.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ]
    assert values(bpe.decode(encoded_df, vocabulary), "doc_id", "text") == list(
        enumerate([*expected_texts, "", "a"])
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_document_tokens_returns_token_count_and_hashes_per_document(
    spark, sample_data, library
):
    expected = []
    for doc_id, text in read_input_rows(sample_data, "documents", "doc_id", "text"):
        ids = np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
            )
        )
    assert values(document_tokens(spark, sample_data)) == sorted(expected)
