"""Fitted logistic regression models, scored with native column expressions.

Scoring reads the model parameters from the struct column named by ``PARAMETERS_COLUMN``. It is a literal
for a single model, and comes from a join when rows are scored by different models.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct, when

from riskframe.functions.numeric import sigmoid
from riskframe.models.encoding import Encoder
from riskframe.models.features import FeatureSet

PARAMETERS_COLUMN = "_parameters"


@dataclass(frozen=True)
class Coefficients:
    """Coefficients for the log-odds of a good outcome: ``intercept + sum(weight * feature / deviation)``.

    Weights are expressed per standard deviation. Features with a standard deviation of 0 are ignored.
    """

    deviations: tuple[float, ...]
    weights: tuple[float, ...]
    intercept: float

    def as_struct(self, **extra_fields: object) -> Column:
        """Return the coefficients and any extra fields as a struct literal for ``PARAMETERS_COLUMN``."""
        fields = {
            "deviations": list(self.deviations),
            "weights": list(self.weights),
            "intercept": self.intercept,
        }
        return struct(
            *(lit(value).alias(name) for name, value in (fields | extra_fields).items())
        )


def margin(feature_names: Sequence[str]) -> Column:
    """Compute each row's log-odds from the coefficients in ``PARAMETERS_COLUMN``."""
    terms = (
        f"coalesce(try_divide({PARAMETERS_COLUMN}.weights[{index}] * `{name}`, {PARAMETERS_COLUMN}.deviations[{index}]), 0d)"
        for index, name in enumerate(feature_names)
    )
    return expr(f"{PARAMETERS_COLUMN}.intercept + ({' + '.join(terms)})")


def with_scores(encoded: DataFrame, features: FeatureSet) -> DataFrame:
    """Add ``margin``, ``prob_good`` and ``prediction``, all null on rows that cannot be scored."""
    return (
        encoded.withColumn(
            "margin", when(features.is_scorable(), margin(features.names))
        )
        .withColumn("prob_good", sigmoid("margin"))
        .withColumn(
            "prediction", expr(f"int(prob_good > {PARAMETERS_COLUMN}.threshold)")
        )
    )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with the encoder, coefficients and decision threshold required for scoring."""

    encoder: Encoder
    coefficients: Coefficients
    threshold: float = 0.5

    @property
    def features(self) -> FeatureSet:
        """The model's feature set."""
        return self.encoder.features

    def terms(self) -> list[tuple[str, float]]:
        """Return each feature's name and weight, followed by the intercept."""
        return [
            *zip(self.features.names, self.coefficients.weights),
            ("intercept", self.coefficients.intercept),
        ]

    def score_all(self, df: DataFrame) -> DataFrame:
        """Add encoded features and scores. Rows with a null or non-finite numeric feature get null scores.

        The prediction is 1 only if ``prob_good`` is strictly above the threshold. No label column is required.
        """
        parameters = self.coefficients.as_struct(threshold=self.threshold)
        return with_scores(
            self.encoder.encode(df).withColumn(PARAMETERS_COLUMN, parameters),
            self.features,
        ).drop(PARAMETERS_COLUMN)

    def score(self, df: DataFrame) -> DataFrame:
        """Like ``score_all``, but drop the rows that cannot be scored."""
        return self.score_all(df.filter(self.features.is_scorable()))
