"""Reconstruct conversations from quoted text in email and forum messages, using only DataFrame functions.

Lines that begin with `>` quote an earlier message, and additional markers indicate nested quotes. Quoted and original
passages are normalised and hashed per sentence, so a quote still matches after it is trimmed or rewrapped.
A message's parent is the message it quotes at the shallowest level.

Messages have `conv_id`, `turn`, `role` and `text` columns. Quotes are matched within a `conv_id`, which can cover
anything from one thread to a whole mailing list, and `turn` numbers its messages in the order they were sent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.corpus import null_safe_left_join, let, null_to_empty, runs
from spokehouse.llm.reply_order import compute_reply_order, with_previous_turn
from spokehouse.scratch import materialize, scratch_space

_QUOTE_MARKS = r"\A[ \t]*+>[> \t]*+"
# The attribution line that email clients insert before a quote, in English, German, French and Spanish.
_ATTRIBUTION = r"(?:\A|\n)[^\n]{0,200} (?:wrote|writes|schrieb[^\n]{0,100}|a écrit|escribió) ?:\s*+\z"
_SENTENCE_BREAK = r"[.!?]\s++|\n[ \t]*+\n"
_OUTER_BLANK_LINES = r"\A\s*\n|(?<!\s)\s++\z"

_MESSAGE_KEYS = ["conv_id", "turn"]


def split_by_quote_level(text: Column | str) -> Column:
    """Split a message into passages by quote `level`, removing quote markers and attribution lines from each `text`."""

    def parse_line(line: Column) -> Column:
        markers = F.regexp_extract(line, _QUOTE_MARKS, 0)
        level = F.length(markers) - F.length(F.replace(markers, F.lit(">")))
        return F.struct(
            level.alias("level"), F.regexp_replace(line, _QUOTE_MARKS, "").alias("text")
        )

    def build_passage(run: Column, next_run: Column) -> Column:
        level = run["items"][0]["level"]
        text = F.array_join(run["items"]["text"], "\n")
        introduces_quote = next_run["items"][0]["level"] > level
        text = F.when(
            introduces_quote, F.regexp_replace(text, _ATTRIBUTION, "")
        ).otherwise(text)
        return F.struct(level.alias("level"), text.alias("text"))

    lines = F.transform(F.split(null_to_empty(text), r"\r?\n"), parse_line)
    level_runs = runs(
        lines, lambda current, previous: current["level"] != previous["level"]
    )
    return let(
        level_runs,
        lambda groups: F.transform(
            groups, lambda run, i: build_passage(run, F.get(groups, i + 1))
        ),
    )


def strip_quotes(text: Column | str) -> Column:
    """Remove quoted passages and join the remaining ones with line breaks. A message without quotes is unchanged."""

    def join_unquoted(passages: Column) -> Column:
        unquoted = F.filter(passages, lambda passage: passage["level"] == 0)["text"]
        trimmed = F.transform(
            unquoted, lambda passage: F.regexp_replace(passage, _OUTER_BLANK_LINES, "")
        )
        return F.when(
            F.size(unquoted) == F.size(passages), null_to_empty(text)
        ).otherwise(F.array_join(F.array_remove(trimmed, ""), "\n"))

    return let(split_by_quote_level(text), join_unquoted)


def find_quote_links(messages: DataFrame) -> DataFrame:
    """Return each `quoted_turn` and the number of `letters` quoted from it, per `conv_id`, `turn` and quote `level`.

    Matching ignores case, whitespace and punctuation. A sentence written in several earlier messages links to the
    latest one, so a common phrase produces one link instead of one per author. Unmatched quotes produce no links.
    """
    with scratch_space(messages.sparkSession) as persist_result:
        sentences = materialize(_extract_sentences(messages))
        with_source = with_previous_turn(
            sentences, ["conv_id", "hash"], F.col("level") == 0, "quoted_turn"
        )
        quotes = with_source.filter((F.col("level") > 0) & F.isnotnull("quoted_turn"))
        return persist_result(
            quotes.groupBy(*_MESSAGE_KEYS, "level", "quoted_turn").agg(
                F.sum("letters").alias("letters")
            )
        )


def build_conversations(messages: DataFrame) -> DataFrame:
    """Thread messages into conversations based on their quotes, and strip the quoted text.

    Returns `conv_id`, `root_turn`, `position`, `turn`, `parent_turn`, `depth`, `role`, `text` and the sorted
    `quoted_turns`. The first two identify a conversation, and sorting by `position` gives its reading order. The parent
    is the message quoted at the shallowest level, with ties broken by most quoted letters, then latest turn. A message
    with no matched quotes starts a new conversation.

    Null text is treated as empty, and a null `conv_id` is a regular key. A message with a null turn is left unlinked,
    with a null root. Rows with the same `conv_id` and `turn` are all returned at the same position. Other columns are
    ignored, and empty input produces an empty result.
    """
    messages = messages.select("conv_id", F.col("turn").cast("bigint"), "role", "text")
    parent_priority = F.struct(-F.col("level"), "letters", "quoted_turn")
    with scratch_space(messages.sparkSession) as persist_result:
        parents = (
            find_quote_links(messages)
            .groupBy(*_MESSAGE_KEYS)
            .agg(
                F.max_by("quoted_turn", parent_priority).alias("parent_turn"),
                F.sort_array(F.collect_set("quoted_turn")).alias("quoted_turns"),
            )
        )
        nodes = materialize(
            null_safe_left_join(
                messages.select(*_MESSAGE_KEYS).dropna(subset="turn").distinct(),
                parents,
                _MESSAGE_KEYS,
            )
        )
        positions = persist_result(
            null_safe_left_join(nodes, compute_reply_order(nodes), _MESSAGE_KEYS)
        )
    cleaned = messages.withColumn("text", strip_quotes("text"))
    threaded = null_safe_left_join(cleaned, positions, _MESSAGE_KEYS).fillna(
        0, ["position", "depth"]
    )
    quoted_turns = F.coalesce("quoted_turns", F.array()).alias("quoted_turns")
    return threaded.select(
        "conv_id",
        "root_turn",
        "position",
        "turn",
        "parent_turn",
        "depth",
        "role",
        "text",
        quoted_turns,
    )


def _extract_sentences(messages: DataFrame) -> DataFrame:
    """Return the `level`, `hash` and number of `letters` of each sentence, deduplicated per message and level."""

    def hash_sentences(passage: Column) -> Column:
        def to_sentence_struct(text: Column) -> Column:
            level = passage["level"].alias("level")
            return F.struct(
                level, F.xxhash64(text).alias("hash"), F.length(text).alias("letters")
            )

        sentences = F.split(F.lower(passage["text"]), _SENTENCE_BREAK)
        normalised = F.transform(
            sentences,
            lambda sentence: F.regexp_replace(sentence, r"[^\p{L}\p{N}]++", ""),
        )
        return F.transform(F.array_remove(normalised, ""), to_sentence_struct)

    distinct_sentences = F.array_distinct(
        F.flatten(F.transform(split_by_quote_level("text"), hash_sentences))
    )
    return messages.dropna(subset="turn").select(
        *_MESSAGE_KEYS, F.inline(distinct_sentences)
    )
