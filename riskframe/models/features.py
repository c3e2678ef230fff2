"""Model feature definitions and the statistics used for feature scaling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit

from riskframe.functions.numeric import is_finite
from riskframe.operators.profiling import class_count_aggs


@dataclass(frozen=True)
class FeatureSet:
    """Numeric columns, plus a mapping from categorical columns to their encoded feature names.

    Categories are ordinal-encoded rather than one-hot encoded, so an unseen category extrapolates the
    trend from the most frequent value to the least frequent.
    """

    numbers: tuple[str, ...]
    categories: Mapping[str, str] = field(default_factory=dict)
    label: str = "label"

    @property
    def names(self) -> tuple[str, ...]:
        """Feature names in model weight order: numeric features, then encoded categorical features."""
        return (*self.numbers, *self.categories.values())

    @property
    def inputs(self) -> tuple[str, ...]:
        """The input columns required for scoring."""
        return (*self.numbers, *self.categories)

    def is_scorable(self) -> Column:
        """Return whether all numeric features are finite. Categorical values never prevent scoring."""
        return is_finite(*self.numbers) if self.numbers else lit(True)


def feature_means(columns: Sequence[str]) -> Column:
    """Aggregate the feature means into an array. A constant feature yields its exact value."""
    return array(
        *(
            expr(f"if({_is_non_constant_sql(name)}, avg(`{name}`), min(`{name}`))")
            for name in columns
        )
    )


def feature_deviations(columns: Sequence[str]) -> Column:
    """Aggregate the features' sample standard deviations into an array. A constant feature yields exactly 0."""
    return array(
        *(
            expr(f"if({_is_non_constant_sql(name)}, stddev_samp(`{name}`), 0d)")
            for name in columns
        )
    )


def feature_statistics(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """Compute ``n_rows``, ``n_good``, ``n_bad`` and the feature ``means`` and ``deviations`` per group."""
    return df.groupBy(*by).agg(
        *class_count_aggs(label_col),
        feature_means(columns).alias("means"),
        feature_deviations(columns).alias("deviations"),
    )


def scaled(name: str, deviation: float) -> Column:
    """Divide a feature by its standard deviation without centering. A constant feature becomes 0."""
    return col(name) / deviation if deviation else lit(0.0)


def _is_non_constant_sql(name: str) -> str:
    # Compare min and max, since floating-point error can give a constant column a tiny nonzero variance.
    return f"min(`{name}`) < max(`{name}`)"
