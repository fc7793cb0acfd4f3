"""A factorisation machine (Rendle, 2010) for binary classification of sparse rows.

Each feature has a weight and a low-dimensional factor vector, and the interaction of two features is
the dot product of their vectors. The sum over all pairs equals half the difference between the square
of the sum and the sum of the squares, so it takes time linear in the number of features in a row.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and gradient descent hyperparameters.

    A feature whose mean square is below `faint`, such as a rare word, gets a proportionally higher
    learning rate. Otherwise it would barely be learnt before the dense features converge.
    """

    rank: int = 8
    steps: int = 800
    batch_rows: int = 48
    rate: float = 0.5
    faint: float = 0.02
    penalty: float = 1e-3
    seed: int = 42


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows concatenated into flat arrays. Each row must have at least one feature."""

    lengths: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` by row, given one term per stored feature."""
        return np.add.reduceat(terms, np.cumsum(self.lengths) - self.lengths)

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        lengths = self.lengths[indices]
        offsets = np.cumsum(self.lengths)[indices] - np.cumsum(lengths)
        positions = np.repeat(offsets, lengths) + np.arange(lengths.sum())
        return SparseRows(lengths, self.features[positions], self.values[positions])


@dataclass
class FactorisationMachine:
    """A model with a bias, one weight per feature, and `factors` of shape (rank, features)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        config: TrainingConfig,
    ) -> "FactorisationMachine":
        """Minimise log loss with mini-batch SGD. With no training rows, the model predicts 0.5."""
        rng = np.random.default_rng(config.seed)
        model = cls(0.0, np.zeros(n_features), np.zeros((config.rank, n_features)))
        if len(labels) == 0:
            return model
        sum_squares = np.bincount(rows.features, rows.values**2, minlength=n_features)
        rate_scales = np.maximum(config.faint * len(labels) / (sum_squares + 1), 1)
        active_features = np.flatnonzero(sum_squares)
        model.factors[:, active_features] = rng.normal(
            0, 0.01, (config.rank, len(active_features))
        )
        for step in range(config.steps):
            batch = rng.integers(len(labels), size=config.batch_rows)
            learning_rate = config.rate * (1 - step / config.steps)
            model._descend(
                rows.take(batch),
                labels[batch],
                learning_rate,
                rate_scales,
                config.penalty,
            )
        return model

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return each row's logit: the sum of the bias, linear terms and pairwise interactions."""
        logits = self.bias + rows.sums(self.weights[rows.features] * rows.values)
        for factor in self.factors:
            terms = factor[rows.features] * rows.values
            logits += (rows.sums(terms) ** 2 - rows.sums(terms**2)) / 2
        return logits

    def chances(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return (1 + np.tanh(self.log_odds(rows) / 2)) / 2

    def _descend(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        learning_rate: float,
        rate_scales: np.ndarray,
        l2: float,
    ) -> None:
        errors = self.chances(rows) - labels
        loss_gradient = np.repeat(errors, rows.lengths) * rows.values
        step = -learning_rate / len(labels)
        self.bias += step * errors.sum()
        gradient = (
            rate_scales[rows.features] * loss_gradient
            + l2 * self.weights[rows.features]
        )
        np.add.at(self.weights, rows.features, step * gradient)
        for factor in self.factors:
            factor_values = factor[rows.features]
            terms = factor_values * rows.values
            other_terms = np.repeat(rows.sums(terms), rows.lengths) - terms
            np.add.at(
                factor,
                rows.features,
                step * (loss_gradient * other_terms + l2 * factor_values),
            )
