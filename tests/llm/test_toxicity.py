"""Tests for the toxicity classifier on held-out documents. The toxic words in the small corpora are synthetic."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spokehouse.llm import toxicity
from spokehouse.llm.convnet import TrainingConfig, hashed_words, train
from spokehouse.llm.queries import document_toxicity, training_labels
from spokehouse.llm.toxicity import (
    calibrate_language_thresholds,
    drop_toxic,
    fit_classifier,
    flag_toxic,
    label_texts,
)
from spokehouse.llm.words import Words
from tests.builders import values
from tests.llm.builders import (
    make_documents,
    read_input_rows,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

FAST_TRAINING = TrainingConfig(steps=150)
TOXIC_WORDS = ["grumblewort", "snarkpox", "fuzzbrain"]


def generate_toxic_text(seed, num_words=80):
    rng = Random(seed)
    words = generate_text(seed, num_words).split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def make_labels(spark, rows):
    return with_conflicting_columns(table(spark, rows, "doc_id bigint, toxic int"))


def fit(docs_df, labels_df, **options):
    return fit_classifier(docs_df, label_texts(docs_df, labels_df), **options)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, generate_text(n, 80) if n % 4 else generate_toxic_text(n), "xx")
        for n in range(1000, 1200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(1000, 1200)]
    return make_documents(spark, rows), make_labels(
        spark, [*labels, *labels[:5], (None, 1), (1001, None), (77, 1)]
    )


@pytest.fixture(scope="module")
def classifier(examples):
    return fit(*examples, training=FAST_TRAINING)


def test_tokenizer_ignores_case_and_punctuation_and_hashes_consistently():
    words = Words.of(pa.array(["skipped", "“Été”—ÉTÉ, b2b", "", "漢字 été"])[1:])
    assert words.spelled(0, 9) == ["été", "été", "b2b", "漢", "字", "été"]
    assert words.offsets.tolist() == [0, 3, 3, 6]
    hashes = words.hashes().ravel()
    assert hashes[0] == hashes[1] == hashes[5] and len(set(hashes)) == 4


def test_wider_filters_learn_word_order_that_unigrams_miss():
    texts = [
        f"{generate_text(n, 8)} {'go away' if n % 2 else 'away go'} {generate_text(-n, 8)}"
        for n in range(1, 601)
    ]
    inputs = hashed_words(pa.array(texts))
    labels = np.arange(1, 601) % 2

    def compute_held_out_accuracy(widths):
        scores = train(
            inputs[:400], labels[:400], TrainingConfig(widths=widths, steps=400)
        ).scores(inputs[400:])
        return ((scores >= 0.5) == labels[400:]).mean()

    assert compute_held_out_accuracy((1, 2, 3)) > 0.95
    assert compute_held_out_accuracy((1,)) < 0.7


def test_scores_full_text_of_edge_case_rows_and_drops_only_toxic_rows(
    spark, examples, classifier
):
    clean_rows = make_edge_case_documents()
    toxic_rows = [
        (6, generate_toxic_text(1)),
        (None, generate_toxic_text(2).upper()),
        (9, generate_text(3, 20_000) + f" {' '.join(TOXIC_WORDS)}" * 10),
    ]
    docs_df = make_documents(spark, clean_rows + toxic_rows)
    scores = values(flag_toxic(docs_df, *examples, classifier), "doc_id", "score")
    assert len(scores) == len(clean_rows + toxic_rows) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]
    assert values(drop_toxic(docs_df, *examples, classifier)) == values(
        make_documents(spark, clean_rows)
    )


def test_scores_depend_only_on_text(examples, classifier):
    renumbered_docs_df, labels_df = (
        df.withColumn("doc_id", -F.col("doc_id")).repartition(5) for df in examples
    )
    retrained_classifier = fit(
        renumbered_docs_df.withColumn("lang", F.lit("yy")),
        labels_df,
        training=FAST_TRAINING,
    )
    inputs = hashed_words(pa.array([generate_toxic_text(1), generate_text(2, 50), ""]))
    assert (
        retrained_classifier.scores(inputs[::-1]).tolist()[::-1]
        == classifier.scores(inputs).tolist()
    )


def test_training_sample_respects_example_and_byte_limits(examples, monkeypatch):
    class_counts = []
    monkeypatch.setattr(
        toxicity,
        "train",
        lambda texts, labels, training: class_counts.append(
            np.bincount(labels).tolist()
        ),
    )
    fit(*examples, max_examples=60)
    fit(*examples, max_bytes=1800)
    assert class_counts == [[60, 50], [3, 3]]


def test_rejects_nothing_when_input_is_empty_or_has_no_toxic_labels(spark, examples):
    docs_df, labels_df = examples
    assert flag_toxic(docs_df.limit(0), docs_df.limit(0), labels_df).isEmpty()
    assert drop_toxic(docs_df, docs_df, labels_df.filter("toxic = 0")).count() == 200


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {
        "high": (0.745, 0.9),
        "low": (0.1, 0.305),
        "clear": (0.1, 0.9),
        None: (0.595, 0.7),
    }
    rows = [
        (lang, score, toxic)
        for lang, class_scores in scores_by_lang.items()
        for toxic, score in enumerate(class_scores)
        for _ in range(9)
    ]
    rows += [("rare", 0.95, 0)]
    rows_with_duplicates = [(n, *row) for n, row in enumerate(rows)] + [
        (len(rows) - 1, *rows[-1])
    ] * 50
    scores_df = table(
        spark,
        rows_with_duplicates,
        "text_hash bigint, lang string, score double, toxic int",
    )
    thresholds_df = calibrate_language_thresholds(
        scores_df, scores_df.select("text_hash", "toxic").distinct()
    )
    assert dict(values(thresholds_df)) == {
        "high": 0.75,
        "low": 0.3,
        "clear": 0.5,
        "rare": 0.5,
        None: 0.6,
    }


def test_document_toxicity_is_accurate_on_held_out_documents(spark, larger_data):
    results_by_id = {
        row.doc_id: row for row in document_toxicity(spark, larger_data).collect()
    }
    held_out_ids = {
        doc_id for doc_id in results_by_id if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert {
        doc_id for doc_id, row in results_by_id.items() if row.held_out
    } == held_out_ids
    assert held_out_ids.isdisjoint(
        values(training_labels(spark, larger_data), "doc_id")
    )
    assert all(row.predicted == (row.score >= 0.5) for row in results_by_id.values())
    labels = [
        row
        for row in read_input_rows(larger_data, "labels", "doc_id", "toxic")
        if row[0] in held_out_ids
    ]
    clean_predictions, toxic_predictions = (
        [results_by_id[doc_id].predicted for doc_id, toxic in labels if toxic == label]
        for label in (0, 1)
    )
    assert np.mean(clean_predictions) <= 0.03 and np.mean(toxic_predictions) >= 0.6
