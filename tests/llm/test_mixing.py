"""Tests for data mixing: per-source targets, shard allocation and the mixed output."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from ledgerwing.llm import mixing
from ledgerwing.llm.mixing import MixConfig
from tests.llm.corpus import documents, generate_text, tokenize_words

RECIPE = MixConfig(
    (5, 2, 1), volume=1.5, max_epochs=2, block_words=40, shard_words=2000
)
ROWS = [
    (i, generate_text(i, 5 + i % 30), ["a", "b", "b", "b", "c", None][i % 6])
    for i in range(600)
]


def test_excess_over_cap_is_redistributed():
    assert mixing.compute_capped_targets([10, 40, 150], [5, 2, 1], RECIPE) == [
        20,
        80,
        200,
    ]
    assert mixing.compute_capped_targets([100, 50, 50], [5, 2, 1], RECIPE) == [
        187.5,
        75,
        37.5,
    ]
    assert mixing.compute_capped_targets([0, 10, 90], [1, 1, 0], RECIPE) == [0, 20, 0]


def test_shard_ranges_are_balanced_disjoint_and_sum_to_quotas():
    quotas = np.array([1000, 0, 37, 1, 400])
    starts, counts = map(
        np.array,
        zip(*(mixing.get_shard_slot_ranges(quotas, s, 11, 3) for s in range(11))),
    )
    assert (counts.sum(axis=0) == quotas).all()
    assert (starts == counts.cumsum(axis=0) - counts).all()
    assert np.ptp(counts.sum(axis=1)) == 1


def test_shard_counts_match_hypergeometric_mean_and_variance():
    samples = [
        mixing.get_shard_slot_ranges(np.array([300, 500]), 5, 8, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(samples) == pytest.approx(100 * 3 / 8, rel=0.02)
    assert np.var(samples) == pytest.approx(100 * 3 / 8 * 5 / 8 * 700 / 799, rel=0.1)


@pytest.mark.parametrize("size", [1, 2, 5, 16, 1000])
def test_slots_are_permuted(size):
    permuted = mixing.feistel_permute(
        np.arange(size), np.full(size, size), np.full(size, 9, np.uint64)
    )
    assert sorted(permuted) == list(range(size))
    assert size < 16 or permuted.tolist() != list(range(size))


def test_plan_meets_targets_regardless_of_partitioning(spark):
    input_df = documents(spark, ROWS)
    config = replace(RECIPE, whole_documents=False)
    plan = mixing.plan_mix(input_df, config)
    docs_by_id = {row.doc_id: row for row in plan.documents.collect()}
    draws = plan.draws.collect()
    assert [docs_by_id[i].size for i in range(600)] == [
        len(tokenize_words(text)) for _, text, _ in ROWS
    ]
    words_by_source = Counter()
    words_by_shard = Counter()
    for draw in draws:
        words_by_source[docs_by_id[draw.doc_id].source] += draw.taken
        words_by_shard[draw.shard] += draw.taken
    assert words_by_source == {
        row.source: round(row.target) for row in docs_by_id.values()
    }
    assert words_by_source.total() == pytest.approx(
        1.5 * sum(r.size for r in docs_by_id.values()), abs=2
    )
    assert max(Counter(draw.doc_id for draw in draws).values()) == 2
    assert len(words_by_shard) == 9 and all(
        1700 < n_words < 2200 for n_words in words_by_shard.values()
    )
    assert len({(draw.shard, draw.position) for draw in draws}) == len(draws)
    assert sorted(
        mixing.plan_mix(input_df.repartition(5), config).draws.collect()
    ) == sorted(draws)


def test_mix_returns_whole_documents_in_shard_order(spark):
    rows = mixing.mix(
        documents(spark, ROWS), replace(RECIPE, weights={"a": 1, None: 1})
    ).collect()
    assert Counter((row.doc_id, row.text, row.source) for row in rows) == {
        row: 2 for row in ROWS if row[2] in ("a", None)
    }
    first_shard = [row for row in rows if row.placement.shard == 0]
    assert [row.placement.position for row in first_shard] == list(
        range(1, len(first_shard) + 1)
    )
    assert {row.source for row in first_shard[:15]} == {"a", None}


def test_handles_edge_cases_and_truncates_long_text_at_target(spark):
    long_text = generate_text(0, 40_000)
    rows = [(1, long_text), (1, long_text), (2, None), (3, " "), (None, "no id")]
    config = MixConfig([1], volume=0.5, whole_documents=False)
    (row,) = mixing.mix(documents(spark, rows), config).collect()
    assert row.text == " ".join(long_text.split()[:20_000])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_samples_nothing_when_corpus_has_no_words(spark, rows):
    plan = mixing.plan_mix(documents(spark, rows), RECIPE)
    assert [row.target for row in plan.documents.collect()] == [0] * len(rows)
    assert plan.draws.collect() == []
