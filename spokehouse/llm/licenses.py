"""Detect license text in documents using n-gram matching and diagonal voting.

Each word n-gram in a document is hashed and joined to the template n-grams. A match votes for its diagonal: the
document position minus the template position. An exact copy of a template puts all its votes on one diagonal, and an
inserted or deleted word shifts the remaining votes to an adjacent one. Adjacent diagonals are therefore merged into
a span, which is verified by aligning it with the template. Full license texts repeat phrases, causing spurious votes
on most diagonals, so diagonals with too few votes are filtered out before merging.

Document text is never shuffled. Only the votes are, after partial aggregation within each task.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.llm.corpus import select_keyed_texts, null_safe_left_join
from spokehouse.llm.license_templates import TEMPLATES, Template
from spokehouse.operators.relational import number_runs

# A word is a sequence of digits, lowercase ASCII letters and non-ASCII characters. Lowercase A-Z before matching.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_TEMPLATE_COLUMNS = ["template", "label", "exact", "length", "width"]
_MAX_BROADCAST_NGRAMS = 500_000

# Minimum support: a diagonal needs at least one vote per this many template words.
_WORDS_PER_VOTE = 100


def find_license_spans(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 8,
    min_score: float = 0.7,
) -> DataFrame:
    """Return one row per document span that matches a license template.

    Returns `doc_id`, `text_hash`, the `template` index, its `label`, the span's zero-based `first_word` and
    `last_word`, and a `score`: the number of aligned words divided by the span or template length, whichever is
    greater. Exact templates require a score of 1 and fuzzy templates require `min_score`. Where fuzzy matches overlap,
    only the highest-scoring are kept. Diagonals are merged if their gap exceeds neither `max_drift` words nor a third
    of the template length.

    Null and empty texts produce no spans, and long texts are not truncated. Duplicate rows count once, while different
    texts with the same id (including null) are processed separately. Other columns are ignored.
    """
    template_ngrams, widths = _template_ngrams(
        documents.sparkSession, templates, ngram_size
    )
    candidates = _document_ngrams(documents, widths).join(template_ngrams, "hash")
    votes = candidates.filter(F.slice("words", 1, F.col("width")) == F.col("gram"))
    diagonal = (F.col("place") - F.col("template_place")).alias("diagonal")
    # The collected set is bounded: a diagonal has at most one vote per template word.
    diagonals = votes.groupBy(*_DOCUMENT_KEYS, *_TEMPLATE_COLUMNS, diagonal).agg(
        F.collect_set(F.struct("place", "template_place")).alias("votes")
    )
    supported = diagonals.filter(F.size("votes") * _WORDS_PER_VOTE >= F.col("length"))
    spans = _align_matches(_merge_adjacent_diagonals(supported, max_drift))
    verified = spans.filter(
        F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(min_score)
    )
    return _resolve_overlapping_spans(verified).select(
        *_DOCUMENT_KEYS, "template", "label", "first_word", "last_word", "score"
    )


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and `spans` (see `find_license_spans`), with spans sorted by position.

    Rows without matches get an empty array. Duplicate rows are preserved, and empty input gives an empty result.
    """
    span = F.struct("first_word", "last_word", "template", "label", "score")
    spans_by_doc = (
        find_license_spans(documents, templates)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.collect_list(span).alias("spans"))
    )
    # Extend the pattern to match A-Z so words can be counted without lowercasing the text.
    n_words = F.regexp_count(
        "text", F.lit(WORD.replace(r"\x3A-\x60", r"\x3A-\x40\x5B-\x60"))
    )
    word_counts = select_keyed_texts(documents).select(
        *_DOCUMENT_KEYS, n_words.cast("bigint").alias("n_words")
    )
    spans = F.sort_array(F.coalesce("spans", F.array()))
    return null_safe_left_join(word_counts, spans_by_doc, _DOCUMENT_KEYS).select(
        "doc_id", "n_words", spans.alias("spans")
    )


def _template_ngrams(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> tuple[DataFrame, list[int]]:
    """Return the template n-grams and their distinct widths. A template under `ngram_size` words is a single n-gram."""
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    rows, widths = [], {ngram_size}
    for template_index, template in enumerate(templates):
        words = re.findall(WORD, template.text.translate(lowercase_table))
        if not words:
            raise ValueError(f"A template of {template.label} has no words.")
        width = min(ngram_size, len(words))
        widths.add(width)
        for position in range(len(words) - width + 1):
            ngram = words[position : position + width]
            rows.append(
                (
                    template_index,
                    template.label,
                    template.exact,
                    len(words),
                    width,
                    position,
                    ngram,
                )
            )
    ngrams = spark.createDataFrame(
        rows,
        "template int, label string, exact boolean, length int, width int, template_place int, gram array<string>",
    ).withColumn("hash", F.xxhash64("width", "gram"))
    return (
        F.broadcast(ngrams) if len(rows) <= _MAX_BROADCAST_NGRAMS else ngrams
    ), sorted(widths)


def _document_ngrams(documents: DataFrame, widths: list[int]) -> DataFrame:
    """Return the n-gram `hash` for each word position (`place`) and width, along with the `words` starting there."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized = select_keyed_texts(documents).select(
        *_DOCUMENT_KEYS, F.regexp_extract_all(lowercased, F.lit(WORD), 0).alias("all")
    )
    shifted = [
        F.slice("all", shift + 1, F.size("all")).alias(f"word{shift}")
        for shift in range(widths[-1])
    ]
    ngrams = tokenized.select(
        *_DOCUMENT_KEYS, F.posexplode(F.arrays_zip(*shifted)).alias("place", "run")
    )
    words = [F.col("run")[f"word{shift}"] for shift in range(widths[-1])]
    hashes = F.array(*(F.xxhash64(F.lit(width), *words[:width]) for width in widths))
    hashed = ngrams.select(
        *_DOCUMENT_KEYS, "place", "run", F.explode(hashes).alias("hash")
    )
    return hashed.select(
        *_DOCUMENT_KEYS, "place", "hash", F.array(*words).alias("words")
    )


def _merge_adjacent_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    keys = [*_DOCUMENT_KEYS, "template"]
    gap = F.col("diagonal") - F.lag("diagonal").over(
        Window.partitionBy(*keys).orderBy("diagonal")
    )
    continues_band = ~F.col("exact") & (
        gap <= F.least(F.lit(max_drift), F.col("length") / 3)
    )
    bands = number_runs(
        diagonals.repartition(*_DOCUMENT_KEYS), keys, "diagonal", continues_band
    )
    votes = F.sort_array(F.flatten(F.collect_list("votes")))
    return bands.groupBy(*_DOCUMENT_KEYS, *_TEMPLATE_COLUMNS, "run_no").agg(
        votes.alias("votes")
    )


def _align_matches(bands: DataFrame) -> DataFrame:
    """Greedily chain the votes that advance in both document and template, and score each band by word coverage."""

    def make_state(vote: Column, matched_words: Column) -> Column:
        return F.struct(vote.alias("vote"), matched_words.alias("matched"))

    def extend_alignment(acc: Column, vote: Column) -> Column:
        step = F.least(
            *(vote[field] - acc["vote"][field] for field in ("place", "template_place"))
        )
        return F.when(
            step > 0, make_state(vote, acc["matched"] + F.least(step, "width"))
        ).otherwise(acc)

    first_vote = F.get("votes", 0)
    aligned = bands.withColumn(
        "end",
        F.aggregate("votes", make_state(first_vote, F.col("width")), extend_alignment),
    )
    first_word = first_vote["place"]
    last_word = F.col("end.vote.place") + F.col("width") - 1
    score = F.col("end.matched") / F.greatest("length", last_word - first_word + 1)
    return aligned.withColumns(
        {"first_word": first_word, "last_word": last_word, "score": score}
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep all exact matches and the highest-scoring fuzzy matches in each group of overlapping spans.

    Notices of related licenses can differ by a single word, so one passage may match several templates.
    """
    keys = [*_DOCUMENT_KEYS, "exact"]
    window = Window.partitionBy(*keys).orderBy("first_word")
    max_previous_end = F.max("last_word").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.when(F.col("first_word") <= max_previous_end, 0).otherwise(1)
    )
    passages = flagged.withColumn("passage", F.sum("opens").over(window))
    with_best_score = passages.withColumn(
        "best", F.max("score").over(Window.partitionBy(*keys, "passage"))
    )
    return with_best_score.filter(F.col("exact") | (F.col("score") == F.col("best")))
