"""Per-batch numerical routines for fitting many ridge logistic regressions with Newton's method.

The loss, gradient and Hessian are sums over rows, so tasks compute partial sums and Spark aggregates
them. This module is pickled by value for the executors and must not import the rest of the package.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Stop after a step whose squared Newton decrement is below this tolerance. Newton's method converges
# quadratically, so the weights are then accurate to roughly the same tolerance.
_CONVERGENCE_TOLERANCE = 1e-9


class Design(NamedTuple):
    """A model's feature columns, standardization statistics and training subset IDs (``parts``)."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]
    parts: tuple[int, ...] = (0,)

    def matrix(self, values: Mapping[str, np.ndarray]) -> np.ndarray:
        """Build the design matrix with one standardized row per feature and a row of ones for the intercept."""
        rows = [
            (values[name] - mean) * scale
            for name, mean, scale in zip(self.columns, self.means, self._scales())
        ]
        return np.stack([*rows, np.ones_like(rows[0])])

    def uncentre(self, solution: np.ndarray) -> tuple[tuple[float, ...], float]:
        """Return the weights and intercept that give the same margins for scaled but uncentered features."""
        weights = np.where(self._scales() > 0, solution[:-1], 0.0)
        return tuple(weights.tolist()), float(
            solution[-1] - weights @ (self._scales() * self.means)
        )

    def _scales(self) -> np.ndarray:
        return np.array([1 / stddev if stddev else 0.0 for stddev in self.deviations])


class NewtonSolver:
    """Solver state for one model. Evaluate ``likelihood_sums`` at ``trial`` and call ``advance`` until ``done``."""

    def __init__(self, n_features: int, penalty: float, max_iter: int) -> None:
        self.trial = np.zeros(n_features + 1)
        self.path = [self.trial]
        self.done = max_iter == 0
        self._ridge = np.append(np.full(n_features, penalty), 0.0)
        self._max_iter = max_iter
        self._best = self.trial
        self._best_objective = np.inf

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step from the trial solution, or halve the previous step if the objective increased."""
        n_params = len(self.trial)
        loss, gradient, hessian = np.split(sums[1:] / sums[0], [1, 1 + n_params])
        objective = loss[0] + self._ridge @ self.trial**2 / 2
        if objective > self._best_objective:
            self.trial = (self.trial + self._best) / 2
        else:
            self._best, self._best_objective = self.trial, objective
            gradient = gradient + self._ridge * self.trial
            step = np.linalg.lstsq(
                hessian.reshape(n_params, n_params) + np.diag(self._ridge),
                gradient,
                rcond=None,
            )[0]
            self.trial = self.trial - step
            self.done = gradient @ step < _CONVERGENCE_TOLERANCE
        self.path.append(self.trial)
        self.done = self.done or len(self.path) > self._max_iter


def likelihood_sums(
    design_matrix: np.ndarray, labels: np.ndarray, solution: np.ndarray
) -> np.ndarray:
    """Return the row count and the summed log loss, gradient and Hessian as one flat vector."""
    margins = solution @ design_matrix
    exp_neg_abs_margins = np.exp(-np.abs(margins))
    max_class_prob = 1 / (1 + exp_neg_abs_margins)
    loss = np.log1p(exp_neg_abs_margins).sum() + margins @ ((margins > 0) - labels)
    gradient = design_matrix @ (
        np.where(margins > 0, max_class_prob, 1 - max_class_prob) - labels
    )
    hessian = (
        design_matrix * (exp_neg_abs_margins * max_class_prob**2)
    ) @ design_matrix.T
    return np.concatenate([[len(labels), loss], gradient, hessian.ravel()])


def pack_partition(
    names: Sequence[str], part: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one binary block per ``part`` value, avoiding per-row overhead in later passes."""
    for batch in batches:
        subset_ids = batch[part].to_numpy()
        order = np.argsort(subset_ids, kind="stable")
        unique_ids, starts = np.unique(subset_ids[order], return_index=True)
        columns = np.stack(
            [batch[name].to_numpy()[order] for name in names], dtype=np.float64
        )
        blocks = [block.tobytes() for block in np.split(columns, starts, axis=1)[1:]]
        yield pa.record_batch(
            {
                "part": pa.array(unique_ids, pa.int64()),
                "block": pa.array(blocks, pa.binary()),
            }
        )


def sum_partition(
    trials: Mapping[Design, Mapping[int, np.ndarray]],
    names: Sequence[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's ``likelihood_sums`` for each trial solution as rows of ``model``, ``slot`` and ``value``.

    ``names`` lists the columns of the packed blocks, with the label column last.
    """
    designs_by_subset = defaultdict(list)
    for design in trials:
        for part in design.parts:
            designs_by_subset[part].append(design)

    totals = defaultdict(float)
    for batch in batches:
        for part, block in zip(batch["part"].to_pylist(), batch["block"]):
            values = dict(
                zip(names, np.frombuffer(block.as_buffer()).reshape(len(names), -1))
            )
            for design in designs_by_subset[part]:
                design_matrix = design.matrix(values)
                for model_id, trial in trials[design].items():
                    totals[model_id] += likelihood_sums(
                        design_matrix, values[names[-1]], trial
                    )
    for model_id, sums in totals.items():
        yield pa.record_batch(
            {
                "model": np.full(len(sums), model_id),
                "slot": np.arange(len(sums)),
                "value": sums,
            }
        )


def fit_arrow_table(
    table: pa.Table, columns: tuple[str, ...], label: str, penalty: float, max_iter: int
) -> dict[str, list]:
    """Fit one model on a table that fits in memory and return a single result row as a dict of columns."""
    values = {name: table[name].to_numpy() for name in columns}
    stddevs = tuple(
        float(column.std(ddof=1)) if np.ptp(column) else 0.0
        for column in values.values()
    )
    design = Design(
        columns, tuple(column.mean() for column in values.values()), stddevs
    )
    design_matrix = design.matrix(values)
    labels = table[label].to_numpy()
    solver = NewtonSolver(len(columns), penalty, max_iter)
    while not solver.done:
        solver.advance(likelihood_sums(design_matrix, labels, solver.trial))
    weights, intercept = design.uncentre(solver.trial)
    return {"deviations": [stddevs], "weights": [weights], "intercept": [intercept]}
