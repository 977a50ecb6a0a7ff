"""Tests for license scanning, using a brute-force name search and edited notices."""

import re
from random import Random

import pytest

from spokehouse.llm.license_templates import (
    COMMON_NAMES,
    NOTICES,
    Template,
    read_templates,
)
from spokehouse.llm.licenses import WORD, find_license_spans, scan_licenses
from spokehouse.llm.queries import document_licenses
from tests.builders import values
from tests.llm.builders import (
    make_documents,
    read_input_rows,
    sort_nulls_last,
    make_edge_case_documents,
    generate_text,
)

# The first notice of each license.
NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in reversed(NOTICES)}


def extract_words(text):
    return re.findall(WORD, (text or "").encode().lower().decode())


def find_license_name_positions(text):
    words = extract_words(text)
    names = [(extract_words(name.text), name.label) for name in COMMON_NAMES]
    return [
        (start, label)
        for start in range(len(words))
        for name, label in names
        if words[start : start + len(name)] == name
    ]


def test_finds_all_license_name_occurrences_in_edge_case_rows(spark):
    rows = [
        *make_edge_case_documents(),
        (10, "MIT License"),
        (10, "MIT License"),
        (10, "mit-LICENSE mit\nlicense;MIT_license"),
        (
            None,
            generate_text(1, 30_000)
            + " the Apache License or the General Public\tLicense",
        ),
        (
            11,
            "permit license, MİT license, mit licenses, general public, mit license, public license",
        ),
        (12, "general public license " * 300),
    ]
    scanned_rows = scan_licenses(make_documents(spark, rows), COMMON_NAMES).collect()
    actual = [
        (row.doc_id, row.n_words, [(span.first_word, span.label) for span in row.spans])
        for row in scanned_rows
    ]
    assert sort_nulls_last(actual) == sort_nulls_last(
        (doc_id, len(extract_words(text)), find_license_name_positions(text))
        for doc_id, text in rows
    )
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_each_notice_matches_in_full_and_only_its_own_license(spark):
    rows = [
        (doc_id, f"one two {template.text} three")
        for doc_id, template in enumerate(NOTICES)
    ]
    spans_df = find_license_spans(make_documents(spark, rows), NOTICES)
    assert values(spans_df, "doc_id", "label", "first_word", "last_word", "score") == [
        (doc_id, template.label, 2, 1 + len(extract_words(template.text)), 1.0)
        for doc_id, template in enumerate(NOTICES)
    ]


def test_alignment_drift_tolerates_edits_and_verification_rejects_fragments(spark):
    edited = (
        NOTICE_TEXT_BY_LABEL["mit"]
        .replace("any person", "any person or firm")
        .replace("and associated ", "and ")
    )
    words = extract_words(NOTICE_TEXT_BY_LABEL["mit"])
    shuffled = [
        word
        for i in range(0, 28, 8)
        for word in (*words[i + 4 : i + 8], *words[i : i + 4])
    ]
    rows = [
        (1, edited),
        (2, " ".join(words[:12])),
        (3, " ".join(shuffled)),
        (4, f"{NOTICE_TEXT_BY_LABEL['bsd']}. {NOTICE_TEXT_BY_LABEL['bsd']}"),
    ]
    docs_df = make_documents(spark, rows)
    assert values(
        find_license_spans(docs_df, NOTICES), "doc_id", "first_word", "score"
    ) == [
        (1, 0, pytest.approx(28 / 30)),
        (4, 0, 1.0),
        (4, 21, 1.0),
    ]
    assert values(find_license_spans(docs_df, NOTICES, max_drift=0), "doc_id") == [4, 4]


def test_finds_full_license_with_repeated_phrases_despite_extra_fragments(
    spark, tmp_path
):
    # A synthetic 3,000-word license in which every other clause is one of ten boilerplate phrases.
    rng = Random(1)
    boilerplate = [generate_text(n, 4) for n in range(10)]
    words = extract_words(
        " ".join(
            f"{generate_text(100 + n, 6)} {rng.choice(boilerplate)}" for n in range(300)
        )
    )
    (tmp_path / "Long-1.0.txt").write_text(" ".join(words))
    variants = [
        words[2000:2005] + words,
        words + words,
        words[:900] + words[2500:2504] + words[900:],
        words[:1500],
    ]
    docs_df = make_documents(spark, list(enumerate(map(" ".join, variants))))
    spans_df = find_license_spans(docs_df, read_templates(str(tmp_path)))
    assert values(spans_df, "doc_id", "label", "first_word", "last_word", "score") == [
        (0, "long-1.0", 5, 3004, 1.0),
        (1, "long-1.0", 0, 2999, 1.0),
        (1, "long-1.0", 3000, 5999, 1.0),
        (2, "long-1.0", 0, 3003, pytest.approx(3000 / 3004)),
    ]


def test_templates_can_be_a_single_word_but_not_empty(spark):
    docs_df = make_documents(spark, [(1, "under WTFPL")])
    assert values(
        find_license_spans(docs_df, [Template("wtfpl", "WTFPL", exact=True)]),
        "first_word",
    ) == [1]
    with pytest.raises(ValueError, match="no words"):
        find_license_spans(docs_df, [Template("none", "...")])


def test_document_licenses_scans_every_document(spark, sample_data):
    results_by_id = {
        row.doc_id: row for row in document_licenses(spark, sample_data).collect()
    }
    for doc_id, text in read_input_rows(sample_data, "documents", "doc_id", "text"):
        starts = [start for start, _ in find_license_name_positions(text)]
        labels = {label for _, label in find_license_name_positions(text)}
        expected_stats = (
            len(extract_words(text)),
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert results_by_id[doc_id][1:6] == (*expected_stats, ",".join(sorted(labels)))
        assert labels <= set(results_by_id[doc_id].labels.split(","))
    assert any(row.labels != row.base_labels for row in results_by_id.values())
