"""Extract the main text of web pages as a maximum-scoring subsequence.

Based on Pasternack and Roth, "Extracting article text from the web with maximum subsequence segmentation", 2009. Words
have positive scores and tags negative ones, and a linear scan finds the token span with the maximum sum. Weights are
learned from labelled pages: if a fraction p of a token class is in the main text, a word scores p and a tag log p.

Extraction is a single pass over the pages, without a shuffle.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import (
    split_batches,
    replace_column_in_batch,
    replace_column_in_schema,
)
from spokehouse.llm.corpus import sanitize_utf8, repartition_if_single_file
from spokehouse.llm.markup import Token, read_tokens
from spokehouse.operators.relational import semi_join
from spokehouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

Weights = Mapping[tuple[str, str], float]

# Prior probability that a token is main text, by kind and zone.
_ZONES = ("declared", "likely", "nested", "elsewhere")
_PRIOR_SHARES = {
    "word": (0.99, 0.9, 0.001, 0.2),
    "link word": (0.99, 0.05, 0.001, 0.01),
    "inline tag": (0.999, 0.99, 0.99, 0.5),
    "paragraph tag": (0.999, 0.95, 0.8, 0.1),
    "link tag": (0.99, 0.3, 0.3, 0.01),
    "box tag": (0.99, 0.3, 0.3, 0.01),
    "furniture": (0.99, 0.7, 0.7, 0.01),
}
# Labelled pages cover few layouts, so the prior's pseudocount grows with the token count to retain its influence.
_PRIOR_TOKENS = 20
_PRIOR_PER_TOKEN = 0.1

_CHUNK_BYTES = 1 << 20


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the maximum-sum slice (Kadane's algorithm): the first on a tie, or empty if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for end, score in enumerate(scores, 1):
        current_sum += score
        if current_sum <= 0:
            start, current_sum = end, 0.0
        elif current_sum > best_sum:
            best_slice = slice(start, end)
            best_sum = current_sum
    return best_slice


def main_text(html: str, weights: Weights) -> str:
    """Return the text of a page's highest-scoring token span, with HTML entities decoded and whitespace collapsed."""
    tokens = read_tokens(html)
    return _tokens_to_text(
        tokens[
            find_max_subarray(
                token.count * weights[token.zone, token.kind] for token in tokens
            )
        ]
    )


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Return the `page_id`, `url` and main `text` of each row.

    The text is empty for null or empty HTML and for pages that contain only boilerplate. Long and malformed pages are
    parsed in full. Duplicate rows and nulls are preserved, other columns are dropped, and empty input gives an empty
    result.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "html", _CHUNK_BYTES):
            texts = [main_text(html, weights) for html in chunk["html"].to_pylist()]
            yield replace_column_in_batch(
                chunk, "html", text=pa.array(texts, pa.string())
            )

    sanitized = repartition_if_single_file(
        pages.select("page_id", "url", sanitize_utf8("html"))
    )
    return sanitized.mapInArrow(
        extract_batches, replace_column_in_schema(sanitized, "html", "text string")
    )


def extract_publisher_labels(pages: DataFrame, max_pages: int = 2_000) -> DataFrame:
    """Derive training labels from publisher markup, without manual annotation.

    Samples up to `max_pages` pages by hash and keeps those that declare an article element. Returns their `html` and
    the article's text as `main_text`.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "html", _CHUNK_BYTES):
            tokenized_pages = map(read_tokens, chunk["html"].to_pylist())
            texts = [
                _tokens_to_text(token for token in page if token.zone == "declared")
                for page in tokenized_pages
            ]
            yield chunk.append_column("main_text", pa.array(texts, pa.string()))

    keyed = pages.select(
        F.xxhash64("page_id", "url").alias("key"), sanitize_utf8("html")
    )
    sample_keys = F.broadcast(keyed.select("key").orderBy("key").limit(max_pages))
    sample = semi_join(keyed, sample_keys).select("html").limit(max_pages)
    repartitioned = sample.repartition(
        pages.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.mapInArrow(
        label_batches, "html string, main_text string"
    ).filter(F.col("main_text") != "")


def fit_weights(labelled_pages: DataFrame) -> Weights:
    """Fit a weight for each token class from all rows of `html` and `main_text`. Nulls are treated as empty strings.

    Each page is also tokenized with semantic markup ignored, to learn the weights for pages that lack it.
    Unobserved classes fall back to their prior, so empty input still gives usable weights.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_counts, main_counts = Counter(), Counter()
        for page in (
            page
            for chunk in split_batches(batches, "html", _CHUNK_BYTES)
            for page in chunk.to_pylist()
        ):
            for tokens in (
                read_tokens(page["html"]),
                read_tokens(page["html"], trust_markup=False),
            ):
                for counter, span in (
                    (total_counts, tokens),
                    (
                        main_counts,
                        tokens[_find_labelled_span(tokens, page["main_text"])],
                    ),
                ):
                    for token in span:
                        counter[token.zone, token.kind] += token.count
        for (zone, kind), tokens in total_counts.items():
            yield pa.record_batch(
                {
                    "zone": [zone],
                    "kind": [kind],
                    "seen": [tokens],
                    "inside": [main_counts[zone, kind]],
                }
            )

    pages = labelled_pages.select(sanitize_utf8("html"), sanitize_utf8("main_text"))
    counts = pages.mapInArrow(
        count_tokens, "zone string, kind string, seen bigint, inside bigint"
    )
    by_class = counts.groupBy("zone", "kind").sum("seen", "inside")
    totals = {(zone, kind): sums for zone, kind, *sums in by_class.collect()}
    weights = {}
    for kind, priors in _PRIOR_SHARES.items():
        for zone, prior in zip(_ZONES, priors):
            total_count, main_count = totals.get((zone, kind), (0, 0))
            pseudocount = _PRIOR_TOKENS + _PRIOR_PER_TOKEN * total_count
            probability = (main_count + prior * pseudocount) / (
                total_count + pseudocount
            )
            weights[zone, kind] = (
                probability if kind.endswith("word") else math.log(probability)
            )
    return weights


def _find_labelled_span(tokens: list[Token], label: str) -> slice:
    """Return the token span that best matches the label text, including the tags of its first and last paragraphs."""
    label_chars = "".join(label.split())

    def match_score(token: Token) -> float:
        token_chars = "".join(token.text.split())
        if token.kind.endswith("word"):
            return len(token_chars) if token_chars in label_chars else -len(token_chars)
        return 0.0001 if token.kind in ("paragraph tag", "inline tag") else -0.01

    return find_max_subarray(map(match_score, tokens))


def _tokens_to_text(tokens: Iterable[Token]) -> str:
    return " ".join("".join(token.text for token in tokens).split())
