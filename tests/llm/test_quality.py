"""Test the factorization machine, and the quality classifier on synthetic clean and corrupted texts."""

from itertools import combinations

import numpy as np
import pytest

from ledgerwing.llm import quality
from ledgerwing.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    fit,
)
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

FAST_TRAINING_CONFIG = TrainingConfig(steps=80)
ROWS = SparseRows(
    np.array([0, 2, 3, 1, 2]),
    np.array([1.0, -0.5, 2.0, 0.3, 1.5]),
    np.array([0, 3, 3, 5]),
)


def build_factorization_machine(parameters):
    return FactorizationMachine(
        parameters[0], parameters[1:5], parameters[5:].reshape(3, 4)
    )


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, quality int")
    )


def test_linear_time_scores_match_pairwise_sum():
    model = build_factorization_machine(np.random.default_rng(0).normal(size=17))
    for row, probability in enumerate(model.probabilities(ROWS)):
        features = list(zip(*ROWS.take(np.array([row]))[:2]))
        log_odds = model.bias + sum(model.weights[i] * x for i, x in features)
        for (i, x), (j, y) in combinations(features, 2):
            log_odds += model.factors[:, i] @ model.factors[:, j] * x * y
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_gradient_matches_log_loss_finite_differences():
    parameters = np.random.default_rng(1).normal(size=17)
    y_true = np.array([1, 0, 1])

    def log_loss(values):
        return -np.log(
            np.abs(1 - y_true - build_factorization_machine(values).probabilities(ROWS))
        ).mean()

    expected = [
        (log_loss(parameters + s) - log_loss(parameters - s)) / 2e-6
        for s in 1e-6 * np.eye(17)
    ]
    assert build_factorization_machine(parameters).gradient(
        ROWS, y_true
    ) == pytest.approx(expected, abs=1e-6)


def test_fit_learns_interaction_without_linear_signal():
    rows = SparseRows(
        np.tile([0, 2, 0, 3, 1, 2, 1, 3], 2000), np.ones(16_000), 2 * np.arange(8001)
    )
    y_true = np.tile([1, 0, 0, 1], 2000)
    assert np.abs(fit(rows, y_true, 4).probabilities(rows) - y_true).max() < 0.1


def test_filters_unseen_corrupted_texts_and_scores_edge_cases(spark):
    def make_text(i):
        return (
            generate_text(i, 60).replace(" ", "### ")
            if i % 5 == 0
            else generate_text(i, 60)
        )

    rows = [(i, make_text(i)) for i in range(300)]
    label_rows = [(i, int(i % 5 > 0)) for i in range(200)] + [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 0),
    ]
    input_df = documents(spark, [*rows, rows[1]])
    model = quality.train_quality_model(
        input_df,
        labels(spark, label_rows),
        ["n_chars", "odd.name"],
        max_training_rows=150,
        training=FAST_TRAINING_CONFIG,
    )
    filtered_df = quality.filter_by_quality(input_df, model, 0.7)
    assert filtered_df.columns == input_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1] + [
        i for i in range(300) if i % 5
    ]

    scored = quality.score_quality(
        documents(spark, [(None, t) for t in edge_case_texts()]), model
    ).collect()
    assert len(scored) == len(edge_case_texts()) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert len({(row.text, row.score) for row in scored}) == len(set(edge_case_texts()))


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_all_documents_pass_without_matching_labels(spark, rows):
    input_df = documents(spark, rows)
    model = quality.train_quality_model(input_df, labels(spark, [(9, 0)]))
    assert [row.score for row in quality.score_quality(input_df, model).collect()] == [
        1
    ] * len(rows)
