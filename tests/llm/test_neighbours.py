"""Tests for quantization bounds and the nearest-neighbour block join against brute force."""

import math

import numpy as np
import pytest

from ledgerwing.llm.neighbours import (
    find_nearest_neighbours,
    compute_inner_product_bounds,
    quantize,
)
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_bounds_hold_at_any_magnitude_and_are_tight(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(200, dimensions)) * 10.0 ** rng.integers(
        -30, 30, (200, 1)
    )
    quantized = quantize(np.arange(200), vectors)
    (lower, upper), exact = (
        compute_inner_product_bounds(quantized, quantized),
        vectors @ vectors.T,
    )
    assert quantized.codes.dtype == np.int8
    assert (lower <= exact).all() and (exact <= upper).all()
    assert (upper - lower < 0.06 * np.outer(quantized.norms, quantized.norms)).all()


@pytest.mark.parametrize("block_values", [1000, 1_000_000])
def test_full_recall_with_many_duplicate_vectors(spark, block_values):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(4500, 8)) * rng.uniform(0.5, 2, (4500, 1))).astype(
        np.float32
    )
    vectors[::3] = 2 * vectors[0]
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    actual = find_nearest_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, 20, block_values
    ).collect()
    expected = []
    for query_id in range(0, 4500, 20):
        scores = (vectors.astype(float) * vectors[query_id]).cumsum(axis=1)[:, -1]
        top_k_ids = [
            i for i in np.argsort(-scores, kind="stable")[:21] if i != query_id
        ][:20]
        expected += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_k_ids, 1)
        ]
    assert sorted(map(tuple, actual)) == expected


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [5.0, 5.0]),
        (3, [1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = embeddings(spark, [*rows, rows[0], *enumerate(invalid_vectors, 10)])
    assert sorted(find_nearest_neighbours(embeddings_df, embeddings_df).collect()) == [
        (1, 1, 2, -2),
        (2, 1, 1, -2),
    ]
    assert find_nearest_neighbours(embeddings_df, embeddings(spark, [])).collect() == []
    assert find_nearest_neighbours(embeddings(spark, []), embeddings_df).collect() == []
