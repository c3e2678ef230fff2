"""Train a single logistic regression model with Spark ML."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array

from riskframe.functions.numeric import as_double
from riskframe.models.encoding import Encoder, fit_encoder
from riskframe.models.features import FeatureSet, feature_statistics, scaled
from riskframe.models.model import Coefficients, LogisticModel
from riskframe.operators.labelling import has_valid_label
from riskframe.reporting import log_metrics
from riskframe.workspace import cached

DEFAULT_PENALTY = 0.01
DEFAULT_MAX_ITER = 100

# Weights converge to about six decimal places. With a tighter tolerance, rounding error dominates the line search.
_TOLERANCE = 1e-7


class MissingClassError(ValueError):
    """Raised when the training data lacks good or bad examples, so no finite solution exists."""


def require_both_labels(stats: Row | None, dataset_name: str = "training data") -> None:
    """Raise ``MissingClassError`` unless the ``feature_statistics`` row has nonzero counts for both classes."""
    n_good, n_bad = (stats.n_good, stats.n_bad) if stats else (0, 0)
    if not (n_good and n_bad):
        raise MissingClassError(
            f"{dataset_name} needs both labels, but has {n_good} good and {n_bad} bad usable rows"
        )


@dataclass(frozen=True)
class FitResult:
    """A fitted model, its training row count and its objective history (initial value, then one per iteration)."""

    model: LogisticModel
    n_rows: int
    objectives: tuple[float, ...]


@dataclass(frozen=True)
class TrainingSet:
    """Encoded, unscaled training data and its ``feature_statistics``, reusable across fits."""

    encoder: Encoder
    rows: DataFrame
    statistics: Row

    def fit(
        self,
        penalty: float = DEFAULT_PENALTY,
        l1_ratio: float = 0.0,
        max_iter: int = DEFAULT_MAX_ITER,
        threshold: float = 0.5,
    ) -> FitResult:
        """Minimise mean log loss plus a penalty on the weights; the intercept is not penalised.

        An ``l1_ratio`` of 0 is ridge, ``penalty / 2 * sum(w^2)``; 1 is lasso, ``penalty * sum(|w|)``.
        """
        features = self.encoder.features
        deviations = tuple(self.statistics.deviations)
        feature_vector = array_to_vector(
            array(*map(scaled, features.names, deviations))
        )
        estimator = LogisticRegression(
            labelCol=features.label,
            regParam=penalty,
            elasticNetParam=l1_ratio,
            maxIter=max_iter,
            tol=_TOLERANCE,
        )
        lr_model = estimator.fit(
            self.rows.select(feature_vector.alias("features"), features.label)
        )
        coefficients = Coefficients(
            deviations,
            tuple(lr_model.coefficients.toArray().tolist()),
            lr_model.intercept,
        )
        model = LogisticModel(self.encoder, coefficients, threshold)
        return FitResult(
            model, self.statistics.n_rows, tuple(lr_model.summary.objectiveHistory)
        )


@contextmanager
def training_set(rows: DataFrame, features: FeatureSet) -> Iterator[TrainingSet]:
    """Yield a ``TrainingSet`` of the rows labelled 0 or 1, cached until the context exits.

    The encoder is fitted on all labelled rows. Rows with null or non-finite numeric features are then
    dropped, so they contribute to the category codes but not to the standard deviations.
    """
    labelled_df = rows.filter(has_valid_label(features.label))
    encoder = fit_encoder(labelled_df, features)
    encoded_df = encoder.encode(labelled_df.filter(features.is_scorable()))
    with cached(
        encoded_df.select(*map(as_double, (*features.names, features.label)))
    ) as train_df:
        stats = feature_statistics(train_df, features.names, features.label).first()
        require_both_labels(stats)
        log_metrics("training rows", good=stats.n_good, bad=stats.n_bad)
        yield TrainingSet(encoder, train_df, stats)


def train(rows: DataFrame, features: FeatureSet, **fit_params: float) -> FitResult:
    """Fit the encoder, feature scales and weights, passing ``fit_params`` to ``TrainingSet.fit``."""
    with training_set(rows, features) as dataset:
        return dataset.fit(**fit_params)
