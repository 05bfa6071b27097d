"""Tests for MinHash signatures and near-duplicate grouping, checked against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerwing.llm import near_duplicates
from ledgerwing.llm.arrays import splitmix64
from ledgerwing.llm.minhash import EMPTY_BIN, Shingles, signatures
from ledgerwing.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import documents, edge_case_texts, generate_text, tokenize_words


def get_shingles(text, width):
    words = tokenize_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def assert_equals_brute_force(spark, texts, config):
    shingle_sets = [get_shingles(text, config.shingle_words) for text in texts]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= config.percent * len(left | right):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    actual = find_near_duplicate_groups(
        documents(spark, list(enumerate(texts))), config
    ).collect()
    assert sorted(actual) == [
        (i, len(shingle_sets[i]), label, label == i) for i, label in enumerate(labels)
    ]


def generate_near_duplicates(seed, count):
    """Generate texts by mutating earlier ones, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    variants = [generate_text(seed, 120).split()]
    while len(variants) < count:
        words = list(rng.choice(variants))
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = f"w{rng.random()}"
        variants.append(words[rng.randrange(4) :])
    return [" ".join(words) for words in rng.sample(variants, count)]


@pytest.mark.parametrize("width", [1, 3, 9])
def test_distinct_shingle_counts_are_exact(width):
    texts = edge_case_texts()
    shingles = Shingles(pa.array(texts), width)
    expected_sets = [get_shingles(t, width) for t in texts]
    assert shingles.count_distinct().tolist() == list(map(len, expected_sets))
    assert shingles.count_distinct(2).tolist() == [
        len(a | b) for a, b in zip(expected_sets[::2], expected_sets[1::2])
    ]


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_signatures_estimate_jaccard_similarity_even_with_sparse_bins(size):
    match_rates = []
    for start in range(0, 100 * 10_000, 10_000):
        items = start + np.concatenate([np.arange(size), np.arange(size) + size // 3])
        left_sig, right_sig, empty_sig = signatures(
            splitmix64(items), np.array([0, size, 2 * size, 2 * size]), 200
        )
        assert (left_sig != EMPTY_BIN).all() and (empty_sig == EMPTY_BIN).all()
        assert (
            left_sig == signatures(splitmix64(items[:size]), np.array([0, size]), 200)
        ).all()
        match_rates.append((left_sig == right_sig).mean())
    assert np.mean(match_rates) == pytest.approx(0.5, abs=0.02)


def test_groups_match_brute_force_for_variants_duplicates_and_edge_cases(spark):
    duplicates = [generate_text(9, 50), generate_text(9, 50).replace(" a", "\nA")] * 20
    assert_equals_brute_force(
        spark,
        [*generate_near_duplicates(2, 150), *duplicates, *edge_case_texts()],
        SimilarityConfig(3, 85),
    )


def test_groups_match_brute_force_with_skewed_lsh_bucket(spark, monkeypatch):
    def constant_band_keys(table, bins_per_band):
        return np.zeros((len(table), table.shape[1] // bins_per_band), np.int64)

    monkeypatch.setattr(near_duplicates, "band_keys", constant_band_keys)
    monkeypatch.setattr(near_duplicates, "_ENTRIES_PER_TILE", 8)
    templated_texts = [
        f"{generate_text(7, 60)} {generate_text(100 + i, i // 2)}" for i in range(40)
    ]
    texts = [
        *generate_near_duplicates(3, 80),
        *generate_near_duplicates(4, 80),
        *templated_texts,
    ]
    assert_equals_brute_force(spark, texts, SimilarityConfig(miss_probability=0.9))


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    text = generate_text(0, 100)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (7, None),
        (8, None),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        3,
        7,
        8,
        None,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
