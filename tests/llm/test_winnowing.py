"""Test rolling hashes, fingerprint selection and the winnowing match guarantee."""

import random
from functools import reduce
from operator import xor

import pytest
from pyspark.sql import functions as F

from ledgerwing.llm import winnowing
from tests.llm.corpus import documents, edge_case_texts, generate_text, tokenize_words


def apply_to_arrays(spark, function, arrays):
    df = spark.createDataFrame([(values,) for values in arrays], "values array<long>")
    return [row[0] for row in df.select(function(F.col("values"))).collect()]


@pytest.mark.parametrize("k", [1, 5])
def test_rolling_hashes_match_direct_kgram_hashes(spark, k):
    rng = random.Random(k)
    arrays = [[rng.randrange(-(2**63), 2**63) for _ in range(n)] for n in range(60)]

    def hash_kgram(kgram):
        terms = (value % 2**64 << (k - 1 - i) for i, value in enumerate(kgram))
        return reduce(xor, (term % 2**64 | term >> 64 for term in terms))

    for values, hashes in zip(
        arrays, apply_to_arrays(spark, lambda v: winnowing.rolling_hashes(v, k), arrays)
    ):
        starts = range(min(len(values), max(len(values) - k + 1, 1)))
        assert [h % 2**64 for h in hashes] == [
            hash_kgram(values[i : i + k]) for i in starts
        ]


@pytest.mark.parametrize("window", [1, 4])
def test_winnow_selects_rightmost_minimum_per_window(spark, window):
    rng = random.Random(window)
    arrays = [[rng.randint(-2, 2) << 8 for _ in range(n)] for n in range(40)]
    for values, fingerprint in zip(
        arrays, apply_to_arrays(spark, lambda v: winnowing.winnow(v, window), arrays)
    ):
        starts = range(min(len(values), max(len(values) - window + 1, 1)))
        positions = range(len(values))
        selected = {
            min(positions[i : i + window], key=lambda p: (values[p], -p))
            for i in starts
        }
        assert [tuple(entry) for entry in fingerprint] == [
            (values[p], p) for p in sorted(selected)
        ]


def test_detects_twelve_word_overlaps_and_ignores_four_word_overlaps(spark):
    words = [f"w{i}" for i in range(1600)]
    rows = [(0, " ".join(words)), (None, " ".join(words))]
    rows += [
        (1 + i, f"a{i} b{i} " + " ".join(words[16 * i :][:12]).upper())
        for i in range(100)
    ]
    rows += [
        (200 + i, f"c{i} " + " ".join(words[16 * i + 12 :][:4])) for i in range(100)
    ]
    matches = winnowing.find_earlier_matches(
        winnowing.with_fingerprints(documents(spark, rows))
    ).collect()
    assert {row.doc_id for row in matches} == set(range(1, 101))
    assert all(
        row.first_position == 16 * (row.doc_id - 1) + row.position - 2
        for row in matches
    )


def test_fingerprints_cover_edge_case_texts_through_last_window(spark):
    input_df = documents(spark, [(None, text) for text in edge_case_texts()])
    fingerprint = F.col("fingerprint")
    rows = winnowing.with_fingerprints(input_df).withColumn(
        "self", winnowing.jaccard_similarity(fingerprint, fingerprint)
    )
    rows = rows.collect()
    assert len(rows) == len(edge_case_texts())
    for row in rows:
        n_words = len(tokenize_words(row.text))
        assert row.self == 1
        assert (
            row.fingerprint[-1].position >= n_words - 12
            if n_words
            else row.fingerprint == []
        )
    assert winnowing.with_fingerprints(documents(spark, [])).collect() == []


def test_jaccard_similarity_reflects_text_overlap(spark):
    text_a, text_b, text_c = (generate_text(seed, 1000) for seed in range(3))
    pairs = [
        (f"{text_a} {text_b}", f"{text_a} {text_c}"),
        (text_a, text_b),
        (text_a, None),
    ]
    fingerprints = [winnowing.fingerprint(F.col(name)) for name in "ab"]
    result_df = spark.createDataFrame(pairs, "a string, b string").select(
        winnowing.jaccard_similarity(*fingerprints)
    )
    assert [row[0] for row in result_df.collect()] == [
        pytest.approx(1 / 3, abs=0.05),
        0,
        0,
    ]
