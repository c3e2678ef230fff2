"""Brute-force reference implementations of the model and its metrics, sharing no code with the library."""

import hashlib
import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq

NUMERIC_COLUMNS = [
    "age",
    "income",
    "loan_amount",
    "credit_utilization",
    "repayment_history",
    "num_existing_loans",
]
CATEGORICAL_COLUMNS = ["employment_type", "age_group"]
FEATURE_NAMES = [*NUMERIC_COLUMNS, "employment_indexed", "age_group_indexed"]


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def hash_fraction(salt, key):
    return int(hashlib.md5(f"42:{salt}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def labelled(rows):
    return [row for row in rows if row["label"] in (0, 1)]


def filter_scorable(rows):
    return [
        row
        for row in rows
        if all(
            row[name] is not None and math.isfinite(row[name])
            for name in NUMERIC_COLUMNS
        )
    ]


def split(rows):
    splits = {True: [], False: []}
    for row in labelled(rows):
        splits[hash_fraction("split", row["applicant_id"]) < 0.75].append(row)
    return splits[True], splits[False]


def current_applications(data_dir):
    sorted_revisions = sorted(
        read_rows(data_dir, "applications"), key=lambda row: row["revision"]
    )
    return list({row["application_id"]: row for row in sorted_revisions}.values())


def labelled_applications(data_dir):
    outcomes = labelled(read_rows(data_dir, "loan_outcomes"))
    outcomes.sort(key=lambda row: (row["reported_at"], row["outcome_id"]))
    latest_labels = {row["application_id"]: row["label"] for row in outcomes}
    return labelled(
        row | {"label": latest_labels.get(row["application_id"])}
        for row in current_applications(data_dir)
    )


def get_labels(rows):
    return np.array([row["label"] for row in rows], float)


def sigmoid(margins):
    return np.exp(-np.logaddexp(0, -margins))


def log_loss(margins, labels):
    return float(np.mean(np.logaddexp(0, margins) - labels * margins))


def auc(scores, labels):
    """Compute ROC AUC by comparing every positive example with every negative one."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    return (
        float(np.mean(positives > negatives) + np.mean(positives == negatives) / 2)
        if positives.size and negatives.size
        else None
    )


def weighted_metrics(predictions, labels):
    """Return accuracy, followed by precision, recall and F1 weighted by class size."""
    metrics = np.zeros(3)
    for label in (0, 1):
        n_correct = np.sum((predictions == label) & (labels == label))
        if n_correct:
            precision = n_correct / np.sum(predictions == label)
            recall = n_correct / np.sum(labels == label)
            metrics += np.mean(labels == label) * np.array(
                [precision, recall, 2 / (1 / precision + 1 / recall)]
            )
    return [float(np.mean(predictions == labels)), *metrics.tolist()]


def scale(matrix, stddevs):
    return np.divide(matrix, stddevs, out=np.zeros_like(matrix), where=stddevs > 0)


def compute_stddevs(matrix):
    return np.where(np.ptp(matrix, axis=0) > 0, matrix.std(axis=0, ddof=1), 0.0)


def fit_proximal_gradient(scaled, labels, ridge=0.0, lasso=0.0):
    """Fit the weights and intercept by running proximal gradient descent to convergence."""
    centred = scaled - scaled.mean(axis=0)
    step_size = 1 / (max(np.linalg.norm(centred, 2) ** 2 / len(labels), 1) / 4 + ridge)
    weights, bias = np.zeros(scaled.shape[1]), 0.0
    while True:
        errors = sigmoid(centred @ weights + bias) - labels
        new_weights = weights - step_size * (
            centred.T @ errors / len(labels) + ridge * weights
        )
        new_weights = np.sign(new_weights) * np.maximum(
            np.abs(new_weights) - step_size * lasso, 0
        )
        if np.abs(new_weights - weights).max() + abs(errors.mean()) < 1e-12:
            return weights, float(bias - scaled.mean(axis=0) @ weights)
        weights = new_weights
        bias = bias - step_size * errors.mean()


def encode(rows, levels):
    def get_level_index(row, name):
        return (
            levels[name].index(row[name])
            if row[name] in levels[name]
            else len(levels[name])
        )

    values = [
        [
            *(row[name] for name in NUMERIC_COLUMNS),
            *(get_level_index(row, name) for name in CATEGORICAL_COLUMNS),
        ]
        for row in rows
    ]
    return np.array(values, float).reshape(-1, len(FEATURE_NAMES))


@dataclass
class Model:
    levels: dict
    deviations: np.ndarray
    weights: np.ndarray
    intercept: float

    def margins(self, rows):
        return (scale(encode(rows, self.levels), self.deviations) * self.weights).sum(
            axis=1
        ) + self.intercept

    def auc(self, rows):
        return auc(
            self.margins(filter_scorable(rows)), get_labels(filter_scorable(rows))
        )

    def log_loss(self, rows):
        return log_loss(
            self.margins(filter_scorable(rows)), get_labels(filter_scorable(rows))
        )

    def terms(self):
        return [
            *zip(FEATURE_NAMES, self.weights.tolist()),
            ("intercept", self.intercept),
        ]


def fit(rows, ridge=0.01, lasso=0.0, without=None):
    levels = {}
    for name in CATEGORICAL_COLUMNS:
        counts = Counter(row[name] for row in rows if row[name] is not None)
        levels[name] = [
            level
            for _, level in sorted((-count, level) for level, count in counts.items())
        ]
    matrix = encode(filter_scorable(rows), levels)
    stddevs = compute_stddevs(matrix) * [name != without for name in FEATURE_NAMES]
    return Model(
        levels,
        stddevs,
        *fit_proximal_gradient(
            scale(matrix, stddevs), get_labels(filter_scorable(rows)), ridge, lasso
        ),
    )


def cross_validated_auc(train_rows, ridge):
    folds = [
        [
            row
            for row in train_rows
            if int(3 * hash_fraction("fold", row["applicant_id"])) == k
        ]
        for k in range(3)
    ]
    return float(
        np.mean(
            [fit(folds[k - 1] + folds[k - 2], ridge).auc(folds[k]) for k in range(3)]
        )
    )
