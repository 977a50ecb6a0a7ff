"""Near-duplicate detection by SimHash (Charikar, "Similarity estimation techniques from rounding algorithms", 2002).

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before the search, so a large
group of exact duplicates costs the same as one document. An exact search with vantage-point trees finds pairs of close
fingerprints, and each connected component of the resulting graph is a near-duplicate group.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import (
    split_batches,
    replace_column_in_batch,
    replace_column_in_schema,
)
from spokehouse.llm.corpus import (
    select_keyed_texts,
    repartition_if_single_file,
    text_hash,
)
from spokehouse.llm.vantage import find_close_pairs
from spokehouse.operators.components import connected_components
from spokehouse.operators.relational import first_per_key
from spokehouse.scratch import materialize, scratch_space
from spokehouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SEED = 42
_CHUNK_BYTES = 1 << 20


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's signed 64-bit fingerprint. A bit is set if over half of the shingles' XXH64 hashes have it set.

    ASCII letters are lowercased, and words are split on ASCII whitespace. Every occurrence of a shingle counts. A text
    with fewer than `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def fingerprint_documents(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the `doc_id`, `text_hash` and `fingerprint` of every row. Null text is treated as empty."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", _CHUNK_BYTES):
            fingerprints = [
                simhash(text, shingle_words)
                for text in chunk["text"].cast(pa.binary()).to_pylist()
            ]
            yield replace_column_in_batch(
                chunk, "text", fingerprint=pa.array(fingerprints, pa.int64())
            )

    texts = repartition_if_single_file(select_keyed_texts(documents))
    return texts.mapInArrow(
        fingerprint_batches,
        replace_column_in_schema(texts, "text", "fingerprint bigint"),
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group near-duplicates, adding `component_id` and `is_first` to the result of `fingerprint_documents`.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. `component_id` is the group's smallest
    id, or null if all its ids are null. `is_first` marks the group's representative: the document with that id, with
    ties broken by the smallest `text_hash`. Texts without words share fingerprint 0, which gets no special handling.
    Duplicate rows are preserved, other columns are ignored, and empty input produces an empty result.
    """
    sort_key = F.struct(F.isnull("doc_id").alias("is_null"), "doc_id", "text_hash")
    with scratch_space(documents.sparkSession) as persist_result:
        fingerprinted = materialize(fingerprint_documents(documents, shingle_words))
        distinct_fingerprints = materialize(
            fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        edges = materialize(
            find_close_pairs(distinct_fingerprints, max_distance, spanning=True)
        )
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        members = materialize(components.join(distinct_fingerprints, "fingerprint"))
        representatives = materialize(
            members.groupBy("component").agg(F.min("first").alias("leader"))
        )
        joined = distinct_fingerprints.join(
            members.drop("first").join(representatives, "component"),
            "fingerprint",
            "left",
        )
        representative_lookup = materialize(
            joined.select("fingerprint", F.coalesce("leader", "first").alias("first"))
        )
        grouped = fingerprinted.join(representative_lookup, "fingerprint").select(
            *fingerprinted.columns,
            F.col("first.doc_id").alias("component_id"),
            (sort_key == F.col("first")).alias("is_first")
        )
        return persist_result(grouped)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each group's representative document with all its columns. If that row has duplicates, keep only one."""
    # Non-null join keys let the join reuse the deduplication shuffle, so the texts are shuffled only once.
    id_hash = F.xxhash64("doc_id").alias("id_hash")
    join_keys = ["id_hash", "text_hash"]
    representatives = near_duplicate_groups(
        documents, shingle_words, max_distance
    ).filter("is_first")
    keyed = documents.select(id_hash, text_hash(), F.struct("*").alias("row"))
    deduplicated = first_per_key(keyed, join_keys, join_keys).join(
        representatives.select(id_hash, "text_hash").distinct(), join_keys, "left_semi"
    )
    return deduplicated.select("row.*")
