"""Queries that apply each operator to a full table in a data directory and return a compact result."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import bpe
from spokehouse.llm.archive import read_archive, write_archive
from spokehouse.llm.corpus import null_to_empty, read_table, repartition_if_single_file
from spokehouse.llm.decontamination import find_leaks
from spokehouse.llm.license_templates import COMMON_NAMES
from spokehouse.llm.licenses import scan_licenses
from spokehouse.llm.main_text import (
    extract_main_text,
    fit_weights,
    extract_publisher_labels,
)
from spokehouse.llm.sharding import assign_shards, shard_for_key
from spokehouse.llm.simhash import near_duplicate_groups
from spokehouse.llm.toxicity import DEFAULT_THRESHOLD, flag_toxic
from spokehouse.llm.warc import base32, build_response_records
from spokehouse.session import new_work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using weights learned from pages that declare an article element."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_weights(extract_publisher_labels(pages)))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive each page as a WARC record, then read the archive back and summarize each record."""
    archive_dir = output_dir or new_work_dir(spark, "archive")
    write_archive(
        build_response_records(read_table(spark, data_dir, "pages")), archive_dir
    )
    records = read_archive(spark, archive_dir).withColumn("sha1", F.sha1("payload"))
    return records.select(
        F.col("record_no").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        base32(F.col("sha1")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license matches. The base columns cover only the three most common license names."""

    def concat_labels(spans_column: str) -> Column:
        return F.array_join(
            F.array_sort(F.array_distinct(F.col(spans_column)["label"])), ","
        )

    scanned = scan_licenses(
        repartition_if_single_file(read_table(spark, data_dir, "documents"))
    )
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span["template"] < len(COMMON_NAMES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").cast("bigint").alias("first_word"),
        F.array_max("base.first_word").cast("bigint").alias("last_word"),
        concat_labels("base").alias("base_labels"),
        concat_labels("spans").alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,257-token vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def token_round_trip(documents: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Return each document's packed token `ids`, token count, and SHA-256 digests of the ids and the decoded text."""
    return bpe.round_trip(repartition_if_single_file(documents), vocabulary).select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return the number of tokens and digests of both results."""
    return token_round_trip(
        read_table(spark, data_dir, "documents"), default_vocabulary(tokenizer_dir)
    ).drop("ids")


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Return each document's shard and slot, and its shard after one more is added. Sizes include 16 framing bytes."""
    text_bytes = null_to_empty("text").cast("binary")
    document_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(document_sizes, n_shards).withColumn(
        "grown_shard", shard_for_key("doc_id", n_shards + 1)
    )


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set reserved for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. `predicted` uses a 0.5 threshold and `rejected` the per-language threshold."""
    documents = read_table(spark, data_dir, "documents")
    flags = flag_toxic(documents, documents, training_labels(spark, data_dir))
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return flags.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it contains. Uncontaminated documents are omitted."""
    leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks.drop("text_hash")
