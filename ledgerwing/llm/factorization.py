"""A factorization machine (Rendle, 2010) for binary classification on sparse features."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ledgerwing.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    reduce_lists,
)


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format. ``slots`` holds feature indices, unique within each row."""

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entries = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.slots[entries], self.values[entries], lengths_to_offsets(lengths)
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return reduce_lists(
            np.add, weights.take(self.slots) * self.values, self.offsets
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch Adam. The penalties are L2 terms (Gaussian priors)."""

    rank: int = 4
    steps: int = 400
    batch_rows: int = 128
    learning_rate: float = 0.05
    weight_penalty: float = 1.0
    factor_penalty: float = 30.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log-odds as the sum of a bias, linear terms and pairwise feature interactions.

    Each interaction is weighted by the dot product of the two features' latent factors.
    ``factors`` has one row per latent dimension and one column per feature.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1, in time linear in the number of stored entries."""
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss, flattened as bias, weights, then factors."""
        probabilities, factor_sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        row_indices = get_parent_indices(rows.offsets)
        entry_grads = errors[row_indices] * rows.values

        def sum_by_feature(terms: np.ndarray) -> np.ndarray:
            return np.bincount(rows.slots, terms, len(self.weights))

        factor_grads = np.stack(
            [sum_by_feature(entry_grads * total[row_indices]) for total in factor_sums]
        )
        factor_grads -= self.factors * sum_by_feature(entry_grads * rows.values)
        return np.concatenate(
            [[errors.sum()], sum_by_feature(entry_grads), factor_grads.ravel()]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        # The sum of pairwise interactions equals (square of the sum - sum of the squares) / 2.
        factor_sums = np.stack([rows.dot(factor) for factor in self.factors])
        sum_of_squares = rows._replace(values=rows.values**2).dot(
            (self.factors**2).sum(axis=0)
        )
        log_odds = (
            self.bias
            + rows.dot(self.weights)
            + ((factor_sums**2).sum(axis=0) - sum_of_squares) / 2
        )
        return np.exp(-np.logaddexp(0, -log_odds)), factor_sums


def fit(
    rows: SparseRows,
    labels: np.ndarray,
    n_features: int,
    config: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Fit a model to one or more rows. Features unseen in training do not affect predictions."""
    rng = np.random.default_rng(config.seed)
    is_seen = np.bincount(rows.slots, minlength=n_features) > 0
    factors = rng.normal(0, 0.01, (config.rank, n_features)) * is_seen
    parameters = np.concatenate([np.zeros(1 + n_features), factors.ravel()]).astype(
        np.float32
    )
    penalties = [
        0,
        config.weight_penalty / len(labels),
        config.factor_penalty / len(labels),
    ]
    penalties = np.repeat(penalties, [1, n_features, factors.size]).astype(np.float32)

    def build_model() -> FactorizationMachine:
        feature_params = parameters[1:].reshape(-1, n_features)
        return FactorizationMachine(
            float(parameters[0]), feature_params[0], feature_params[1:]
        )

    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, config.steps + 1):
        batch = rng.choice(
            len(labels), min(config.batch_rows, len(labels)), replace=False
        )
        gradient = (
            build_model().gradient(rows.take(batch), labels[batch]).astype(np.float32)
        )
        gradient += penalties * parameters
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        step_size = (
            config.learning_rate * (1 - (step - 1) / config.steps) / (1 - 0.9**step)
        )
        parameters -= (
            step_size
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
        )
    return build_model()
