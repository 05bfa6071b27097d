"""Tests for context-tree and unigram scores against reference implementations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwing.llm import context_tree
from ledgerwing.llm.context_tree import BOUNDARY, context_tree_scores
from ledgerwing.llm.unigram import unigram_scores
from tests.compare import explain_plan
from tests.llm.corpus import (
    documents,
    lower_ascii,
    edge_case_texts,
    generate_text,
    tokenize_words,
)


def get_bit_contexts(text, depth):
    """Yield ``(prefix within the byte, preceding bytes in reverse order, bit)`` for each bit."""
    data = bytes([BOUNDARY] * depth) + lower_ascii(text).encode() + bytes([BOUNDARY])
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:i], data[offset - depth : offset][::-1], int(bits[i]))
            for i in range(8)
        )


def log_kt(zeros, ones):
    log_numerator = sum(
        math.log(i + 0.5) for count in (zeros, ones) for i in range(count)
    )
    return log_numerator - math.lgamma(zeros + ones + 1)


def log_weighted(events):
    """Compute the context-tree weighted log probability of ``(context, bit)`` pairs recursively."""
    ones = sum(bit for _, bit in events)
    node_log_prob = log_kt(len(events) - ones, ones)
    children = defaultdict(list)
    if not events or not events[0][0]:
        return node_log_prob
    for context, bit in events:
        children[context[0]].append((context[1:], bit))
    return np.logaddexp(
        node_log_prob, sum(map(log_weighted, children.values()))
    ) - math.log(2)


def test_kt_estimator_matches_reference_for_small_and_large_counts():
    zeros = np.array([0, 1, 3, 99, 100, 50_000])
    ones = np.array([0, 0, 2, 1, 250, 7])
    assert context_tree.log_kt(zeros, ones) == pytest.approx(
        list(map(log_kt, zeros, ones))
    )


@pytest.mark.parametrize("depth", [2, 4, 6])
def test_context_tree_scores_match_weighted_probability_ratios(
    spark, monkeypatch, depth
):
    monkeypatch.setattr(context_tree, "_GRAMS_PER_TASK", 20)
    training_texts = ["The cat, the hat", "the ré the", "the ré the", "a", ""]
    texts = [*training_texts, "that cat 😀", None]
    trees = defaultdict(list)
    for text in training_texts:
        for bit_prefix, context, bit in get_bit_contexts(text, depth):
            trees[bit_prefix].append((context, bit))
    input_df = documents(spark, list(enumerate(texts)))
    rows = context_tree_scores(
        input_df, F.col("doc_id") < len(training_texts), depth
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = sum(
            log_weighted([*trees[bit_prefix], (context, bit)])
            - log_weighted(trees[bit_prefix])
            for bit_prefix, context, bit in get_bit_contexts(texts[row.doc_id], depth)
        )
        assert row.score == pytest.approx(expected / math.log(10))
        assert row.bits_per_byte == pytest.approx(
            -expected / math.log(2) / (row.n_bytes + 1)
        )


def test_held_out_text_scores_better_than_reversed_and_edge_cases_are_fully_scored(
    spark,
):
    rows = [
        *((1, text) for text in edge_case_texts()),
        (2, generate_text(5, 300)),
        (None, generate_text(5, 300)[::-1]),
    ]
    scored = context_tree_scores(documents(spark, rows), F.col("doc_id") == 1).collect()
    assert sorted(row.n_bytes for row in scored) == sorted(
        len((t or "").encode()) for _, t in rows
    )
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scored}
    assert bits_per_byte[2] < 2 < 6 < bits_per_byte[None]


@pytest.mark.parametrize("n_training", [0, 17])
def test_unigram_scores(spark, n_training):
    tokens = [[*tokenize_words(text), None] for text in edge_case_texts()]
    counts = Counter(token for row in tokens[:n_training] for token in row)
    total = counts.total()
    input_df = documents(spark, list(enumerate(edge_case_texts())))
    actual = sorted(unigram_scores(input_df, F.col("doc_id") < n_training).collect())
    for row, doc_tokens in zip(actual, tokens, strict=True):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        assert row[1:] == (
            len(doc_tokens),
            sum(t in counts for t in doc_tokens),
            total,
            pytest.approx(score),
        )


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = context_tree_scores(documents(spark, [(1, "abc")]), F.lit(False)).collect()
    assert row.bits_per_byte == pytest.approx(8)
    assert context_tree_scores(documents(spark, []), F.lit(True)).collect() == []
    assert unigram_scores(documents(spark, []), F.lit(True)).collect() == []


@pytest.mark.parametrize("scores", [unigram_scores, context_tree_scores])
def test_scoring_does_not_shuffle_text_column(spark, scores):
    input_df = documents(
        spark, [(doc_id, generate_text(doc_id, 50)) for doc_id in range(10)]
    )
    assert "text#" not in explain_plan(scores(input_df, F.lit(True)))
