"""Tests for reply trees and the chat template. All conversation data is synthetic."""

import random

from pyspark.sql import functions as F

from ledgerwing.llm import chat_template
from ledgerwing.llm.reply_trees import turns_to_reply_trees, format_reply_trees
from tests.llm.corpus import with_conflicting_columns

MESSAGE_TREE_ROWS = [
    (1, 1, None, "user", "Q", 0.0),
    (1, 2, 1, "assistant", "poor", 1.0),
    (1, 3, 1, "assistant", "good", 8.0),
    (1, 4, 3, "user", "more", None),
    (1, 5, 4, "assistant", "best", 8.0),
    (1, 6, 4, "assistant", "as good", 8.0),
    (1, 7, 1, "assistant", "short", 8.0),
]


def messages(spark, rows):
    base_schema = (
        "tree_id long, message_id long, parent_id long, role string, text string"
    )
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"{base_schema}, score double")
    )


def collect_formatted_chats(formatted_df):
    turns = chat_template.parse_turns(F.col("formatted"))
    loss_text = chat_template.extract_loss_text(F.col("formatted"), F.col("loss_spans"))
    return formatted_df.withColumns({"turns": turns, "learned": loss_text}).collect()


def test_branches_rank_by_mean_score_then_length_then_leaf(spark):
    rows = (
        format_reply_trees(messages(spark, MESSAGE_TREE_ROWS), branches_per_tree=3)
        .orderBy("rank")
        .collect()
    )
    assert [(row.leaf_id, row.score, row.formatted) for row in rows] == [
        (5, 4, "<s>[INST]Q[/INST]good</s>[INST]more[/INST]best</s>"),
        (6, 4, "<s>[INST]Q[/INST]good</s>[INST]more[/INST]as good</s>"),
        (7, 4, "<s>[INST]Q[/INST]short</s>"),
    ]
    assert [tuple(span) for span in rows[0].loss_spans] == [(17, 4), (42, 4)]


def test_finds_all_root_to_leaf_paths_in_random_trees(spark):
    rng, paths, parents = random.Random(0), {}, {}
    for node in range(300):
        parents[node] = rng.randrange(max(node - 4, 0), node) if node % 100 else None
        paths[node] = [*paths.get(parents[node], []), str(node)]
    rows = [
        (0, node, parent, "user", str(node), 1.0) for node, parent in parents.items()
    ]
    actual = collect_formatted_chats(
        format_reply_trees(messages(spark, rows), branches_per_tree=None)
    )
    assert {row.leaf_id: [turn.text for turn in row.turns] for row in actual} == {
        node: path for node, path in paths.items() if node not in parents.values()
    }


def test_handles_cycles_orphans_nulls_and_duplicates(spark):
    rows = [
        (1, 1, 2, "user", "loop", 0.0),
        (1, 2, 1, "user", "loop", 0.0),
        (1, 3, 2, "user", "x", 0.0),
        (2, 1, 1, "user", "own parent", 0.0),
        (3, None, None, "user", "no id", 0.0),
        (None, 1, 99, None, None, None),
        (None, 2, 1, "assistant", "a", 1.0),
        (None, 2, 1, "assistant", "b", 1.0),
    ]
    (row,) = format_reply_trees(messages(spark, rows * 2)).collect()
    assert (row.tree_id, row.formatted) == (None, "<s>[ROLE][/ROLE]</s>a</s>")
    assert format_reply_trees(messages(spark, [])).collect() == []


def test_adversarial_and_long_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *chat_template.CONTROL_STRINGS,
        *"<[/\\\n é😀$",
        "s>",
        "INST]",
        "<\\/s>",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", generate_fuzz_text()]),
                generate_fuzz_text(),
            )
            for _ in range(4)
        ]
        for conv_id in range(400)
    }
    conversations[400] = [
        ("user", "long </s> " * 50_000),
        ("assistant", "\\" * 100_000),
    ]
    rows = [
        (c, turn, *message)
        for c, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    rows += [
        (401, None, "user", "last"),
        (401, 0, "user", None),
        (401, 0, "user", None),
    ]
    conversations[401] = [("user", ""), ("user", ""), ("user", "last")]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    actual = collect_formatted_chats(
        format_reply_trees(turns_to_reply_trees(with_conflicting_columns(turns_df)))
    )
    assert {row.tree_id: list(map(tuple, row.turns)) for row in actual} == conversations
    for row in actual:
        assert row.learned == "".join(
            t for role, t in conversations[row.tree_id] if role == "assistant"
        )
