"""Score documents for toxicity with a convolutional classifier and filter them using per-language thresholds.

The classifier is trained on a bounded sample, with text as its only input. Every document is then scored in full, in
one pass without a shuffle, and the thresholds are calibrated on the scores of all labelled documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import (
    split_batches,
    replace_column_in_batch,
    replace_column_in_schema,
)
from spokehouse.llm.convnet import ConvClassifier, TrainingConfig, hashed_words, train
from spokehouse.llm.corpus import (
    select_keyed_texts,
    null_safe_left_join,
    repartition_if_single_file,
    exclude_documents,
)
from spokehouse.operators.relational import broadcast_if_small, first_per_key
from spokehouse.scratch import materialize, scratch_space
from spokehouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_THRESHOLD = 0.5

_CHUNK_BYTES = 1 << 18
_SCORE_BINS = 100


def label_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `text_hash`, `bytes` and `toxic` for each distinct text covered by `labels` (`doc_id`, `toxic`).

    Duplicate texts are merged and labelled by majority vote, with ties counted as toxic. Null labels, and labels for
    unknown or null ids, are ignored.
    """
    sizes = select_keyed_texts(documents).select(
        "doc_id", "text_hash", F.octet_length("text").alias("bytes")
    )
    valid_labels = (
        labels.select(
            "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("toxic")
        )
        .dropna()
        .distinct()
    )
    is_toxic = (F.avg("toxic") >= 0.5).cast("int").alias("toxic")
    return (
        sizes.join(valid_labels, "doc_id").groupBy("text_hash", "bytes").agg(is_toxic)
    )


def fit_classifier(
    documents: DataFrame,
    text_labels: DataFrame,
    max_examples: int = 3_000,
    max_bytes: int = 12_000_000,
    training: TrainingConfig = TrainingConfig(),
) -> ConvClassifier:
    """Fit a classifier on a sample of `documents`, limited to `max_examples` texts and `max_bytes` per class.

    `text_labels` is the result of `label_texts`. Texts are sampled by hash and are never truncated.
    """
    eligible = text_labels.where(F.col("bytes") <= max_bytes)
    class_samples = [
        eligible.where(F.col("toxic") == label).orderBy("text_hash").limit(max_examples)
        for label in (0, 1)
    ]
    sample = (
        class_samples[0].union(class_samples[1]).toPandas().sort_values("text_hash")
    )
    sample = sample[sample.groupby("toxic")["bytes"].cumsum() <= max_bytes]

    sample_labels = documents.sparkSession.createDataFrame(
        sample[["text_hash", "toxic"]], "text_hash bigint, toxic int"
    )
    sample_texts = (
        select_keyed_texts(documents)
        .drop("doc_id")
        .join(F.broadcast(sample_labels), "text_hash")
    )
    table = (
        first_per_key(sample_texts, ["text_hash"], ["toxic"])
        .toArrow()
        .sort_by("text_hash")
    )
    chunks = split_batches(table.to_batches(), "text", _CHUNK_BYTES)
    inputs = [
        word_hashes for chunk in chunks for word_hashes in hashed_words(chunk["text"])
    ]
    return train(inputs, table["toxic"].to_numpy(), training)


def score_documents(documents: DataFrame, classifier: ConvClassifier) -> DataFrame:
    """Return the `doc_id`, `text_hash`, `lang` and `score` of every row. Null text is treated as empty."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", _CHUNK_BYTES):
            scores = classifier.scores(hashed_words(chunk["text"]))
            yield replace_column_in_batch(
                chunk, "text", score=pa.array(scores.astype(np.float64))
            )

    texts = repartition_if_single_file(select_keyed_texts(documents, "lang"))
    return texts.mapInArrow(
        score_batches, replace_column_in_schema(texts, "text", "score double")
    )


def calibrate_language_thresholds(
    scores: DataFrame,
    text_labels: DataFrame,
    false_negative_cost: float = 1,
    penalty_weight: float = 5,
) -> DataFrame:
    """Return the lowest-cost `threshold`, in steps of 0.01, for each labelled `lang`, including null.

    A false positive costs 1 and a false negative costs `false_negative_cost`. Deviating from the default threshold
    costs `penalty_weight` times the distance, so a language with few labels stays at the default. Ties are broken by
    the lower threshold.
    """
    score_bin = F.floor(F.col("score") * _SCORE_BINS).alias("bin")
    texts = scores.select("text_hash", "lang", score_bin).distinct()
    bin_counts = (
        texts.join(text_labels, "text_hash").groupBy("lang", "bin", "toxic").count()
    )
    histograms = bin_counts.groupBy("lang").agg(
        F.collect_list(F.struct("bin", "toxic", "count")).alias("cells")
    )

    def evaluate_threshold(cutoff_bin: Column) -> Column:
        def add_error_cost(acc: Column, cell: Column) -> Column:
            is_toxic = cell["toxic"] == 1
            is_rejected = cell["bin"] >= cutoff_bin
            cost = (
                F.when(is_toxic == is_rejected, 0.0)
                .when(is_toxic, float(false_negative_cost))
                .otherwise(1.0)
            )
            return acc + cost * cell["count"]

        threshold = cutoff_bin / _SCORE_BINS
        cost = F.aggregate(
            "cells", F.lit(0.0), add_error_cost
        ) + penalty_weight * F.abs(threshold - DEFAULT_THRESHOLD)
        return F.struct(cost.alias("cost"), threshold.alias("threshold"))

    best = F.array_min(
        F.transform(F.sequence(F.lit(1), F.lit(_SCORE_BINS - 1)), evaluate_threshold)
    )
    return histograms.select("lang", best["threshold"].alias("threshold"))


def flag_toxic(
    documents: DataFrame,
    labelled_docs: DataFrame,
    labels: DataFrame,
    classifier: ConvClassifier | None = None,
) -> DataFrame:
    """Add the language's `threshold` and a `rejected` flag (score >= threshold) to the result of `score_documents`.

    `labels` apply to `labelled_docs`, which may be the same table as `documents`. If no `classifier` is given, one is
    fitted on them; if no label is toxic, nothing is rejected. Languages with no labelled text in `documents` use the
    default threshold. Every input row produces an output row, including duplicates. Other columns are ignored, and
    empty input produces an empty result.
    """
    with scratch_space(documents.sparkSession) as persist_result:
        text_labels = materialize(label_texts(labelled_docs, labels))
        scores = materialize(
            score_documents(
                documents, classifier or fit_classifier(labelled_docs, text_labels)
            )
        )
        thresholds = broadcast_if_small(
            materialize(calibrate_language_thresholds(scores, text_labels))
        )
        with_thresholds = null_safe_left_join(scores, thresholds, ["lang"]).fillna(
            {"threshold": DEFAULT_THRESHOLD}
        )
        return persist_result(
            with_thresholds.withColumn("rejected", F.col("score") >= F.col("threshold"))
        )


def drop_toxic(
    documents: DataFrame,
    labelled_docs: DataFrame,
    labels: DataFrame,
    classifier: ConvClassifier | None = None,
) -> DataFrame:
    """Remove the documents rejected by `flag_toxic`, preserving all columns."""
    return exclude_documents(
        documents,
        flag_toxic(documents, labelled_docs, labels, classifier).where("rejected"),
    )
