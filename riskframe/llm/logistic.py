"""Logistic regression on a bounded sample of sparse rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from riskframe.llm.arrays import owners


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of_indicators(
        cls, columns: np.ndarray, offsets: np.ndarray, n_columns: int
    ) -> SparseRows:
        """Build an indicator matrix from each row's column indices, delimited by ``offsets``."""
        return cls(
            owners(offsets),
            columns.astype(np.int64),
            np.ones(len(columns)),
            (len(offsets) - 1, n_columns),
        )

    def with_column(self, values: np.ndarray | float) -> SparseRows:
        """Return a new matrix with ``values`` appended as the last column."""
        n_rows, n_columns = self.shape
        return SparseRows(
            np.append(self.rows, np.arange(n_rows)),
            np.append(self.columns, np.full(n_rows, n_columns)),
            np.append(self.values, np.broadcast_to(values, n_rows)),
            (n_rows, n_columns + 1),
        )

    def keeping(self, selection: np.ndarray) -> SparseRows:
        """Return a new matrix with all but the selected entries set to zero."""
        return SparseRows(
            self.rows[selection],
            self.columns[selection],
            self.values[selection],
            self.shape,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X @ weights``."""
        return np.bincount(
            self.rows, self.values * weights.take(self.columns), self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X.T @ weights``."""
        return np.bincount(
            self.columns, self.values * weights.take(self.rows), self.shape[1]
        )


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    ridge: float | np.ndarray,
    lasso: float = 0.0,
    prior: np.ndarray | None = None,
    steps: int = 300,
) -> np.ndarray:
    """Fit weights that minimize the total log loss plus penalties, using accelerated proximal gradient descent.

    Features must be non-negative and targets must be probabilities. ``sample_weights`` scales each row's loss.
    The ridge penalty is a scalar or one value per weight, and shrinks towards ``prior`` (zero by default).
    """
    prior = np.zeros(features.shape[1]) if prior is None else prior
    curvature = (
        0.25
        * features.transposed_times(
            sample_weights * features.times(np.ones_like(prior))
        )
        + ridge
    )
    weights = lookahead = prior
    for step in range(steps):
        residuals = sample_weights * (sigmoid(features.times(lookahead)) - targets)
        updated = (
            lookahead
            - (features.transposed_times(residuals) + ridge * (lookahead - prior))
            / curvature
        )
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - lasso / curvature, 0
        )
        weights, lookahead = thresholded, thresholded + step / (step + 3) * (
            thresholded - weights
        )
    return weights
