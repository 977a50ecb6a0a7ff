"""Tests for quotation linking and reply order. All messages and names are synthetic."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from spokehouse.llm.quotations import (
    build_conversations,
    split_by_quote_level,
    strip_quotes,
)
from spokehouse.llm.reply_order import compute_reply_order, with_previous_turn
from tests.builders import values
from tests.llm.builders import generate_text, table, with_conflicting_columns


def make_messages(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "conv_id bigint, turn int, text string, role string")
    )


def test_parses_nested_quote_levels_and_attribution_lines(spark):
    text = "Hi.\r\nOn Monday, Kim wrote:\n\n> Ash schrieb am Freitag:\n>> Deep\n > > still deep\n> Middle\nEnd > here"
    segments = spark.range(1).select(split_by_quote_level(F.lit(text))).first()[0]
    assert [(level, text) for level, text in segments if text] == [
        (0, "Hi."),
        (2, "Deep\nstill deep"),
        (1, "Middle"),
        (0, "End > here"),
    ]


@pytest.mark.parametrize(
    ("text", "own"),
    [
        (None, ""),
        ("> only a quote", ""),
        (" No quotes.\r\n\r\nAs Kim wrote:\n", " No quotes.\r\n\r\nAs Kim wrote:\n"),
        (
            "Kim wrote:\n> One?\n\n  Yes.\n\nReally.\n\n> Two?\nNo.\n",
            "  Yes.\n\nReally.\nNo.",
        ),
    ],
)
def test_strip_quotes_removes_only_quotations(spark, text, own):
    assert values(spark.range(1).select(strip_quotes(F.lit(text).cast("string")))) == [
        own
    ]


def test_separates_interleaved_conversations_and_assigns_reply_order(spark):
    texts = [
        "Is the bridge open? I ride there at noon. Thanks.",
        "Who has a spare pump? Thanks.",
        "Kim wrote:\n> IS THE BRIDGE\n> open?\nIt is closed.",
        "I do.\n\n> Who has a spare pump? Thanks.",
        "> I ride there at noon. Thanks.\nSee you.",
        ">> Is the bridge open? I ride there at noon.\n> It is closed.\nUntil when?",
        "> Nobody here wrote this.\nOdd.",
        "> Until when? Written later.\nFriday.",
        "Written later.",
    ]
    rows = [(1, turn, text) for turn, text in enumerate(texts)] + [
        (2, 9, "> It is closed.\nOther list.")
    ]
    result_df = build_conversations(make_messages(spark, rows))
    assert values(
        result_df,
        "root_turn",
        "position",
        "turn",
        "parent_turn",
        "depth",
        "text",
        "quoted_turns",
    ) == [
        (0, 0, 0, None, 0, texts[0], []),
        (0, 1, 2, 0, 1, "It is closed.", [0]),
        (0, 2, 5, 2, 2, "Until when?", [0, 2]),
        (0, 3, 7, 5, 3, "Friday.", [5]),
        (0, 4, 4, 0, 1, "See you.", [0, 1]),
        (1, 0, 1, None, 0, texts[1], []),
        (1, 1, 3, 1, 1, "I do.", [1]),
        (6, 0, 6, None, 0, "Odd.", []),
        (8, 0, 8, None, 0, "Written later.", []),
        (9, 0, 9, None, 0, "Other list.", []),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        (None, 0, long_text),
        (None, 1, "> " + long_text.replace("\n", "\n> ") + "\nYes."),
        (None, 1, None),
        (None, None, "> Yes.\nNo turn."),
        (None, 5000, ">" * 9000 + " Yes."),
        (None, 5000, ">" * 9000 + " Yes."),
    ]
    result_df = build_conversations(make_messages(spark, rows))
    assert values(
        result_df, "turn", "parent_turn", "root_turn", "position", "text"
    ) == [
        (0, None, 0, 0, long_text),
        (1, 0, 0, 1, ""),
        (1, 0, 0, 1, "Yes."),
        (5000, 1, 0, 2, ""),
        (5000, 1, 0, 2, ""),
        (None, None, None, 0, "No turn."),
    ]
    assert build_conversations(make_messages(spark, [])).isEmpty()


def test_reply_order_matches_depth_first_traversal(spark):
    rng, paths = Random(1), {}
    turns = sorted(rng.sample(range(-3000, 9000), 600))
    for i, turn in enumerate(turns):
        candidate_parents = [None, turns[0], turns[i - 1], rng.choice(turns[: i or 1])]
        parent = rng.choices(candidate_parents, [1, 5, 60, 10])[0] if i else None
        paths[turn] = [*paths.get(parent, []), turn]
    rows = [
        (1, turn, path[-2] if len(path) > 1 else None) for turn, path in paths.items()
    ]
    preorder_index = {turn: i for i, turn in enumerate(sorted(paths, key=paths.get))}
    expected = [
        (
            1,
            turn,
            path[0],
            len(path) - 1,
            preorder_index[turn] - preorder_index[path[0]],
        )
        for turn, path in paths.items()
    ]
    assert (
        values(
            compute_reply_order(
                table(spark, rows, "conv_id int, turn bigint, parent_turn bigint")
            )
        )
        == expected
    )


def test_previous_turn_lookup_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(60_000).select(
        F.lit("same").alias("hash"), F.col("id").alias("turn")
    )
    result_df = with_previous_turn(
        skewed_df, ["hash"], F.col("turn") % 5000 == 7, "origin"
    )
    actual = values(result_df.select("turn", "origin", F.spark_partition_id()))
    expected = [None] * 8 + [(turn - 8) // 5000 * 5000 + 7 for turn in range(8, 60_000)]
    assert [origin for _, origin, _ in actual] == expected
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 20_000
