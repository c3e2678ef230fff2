"""Classification metrics as expressions over confusion counts, and report formatting helpers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, format_string, isnotnull, try_divide, when

from riskframe.functions.numeric import ratio_or_zero

# An AUC must be strictly above these values to be graded excellent or good.
EXCELLENT_AUC = 0.85
GOOD_AUC = 0.75


@dataclass(frozen=True)
class ClassCounts:
    """Actual, predicted and correctly predicted row counts for one class."""

    n_true: Column
    n_predicted: Column
    n_correct: Column

    def precision(self) -> Column:
        """Return the precision, or 0 if the class is never predicted."""
        return ratio_or_zero(self.n_correct, self.n_predicted)

    def recall(self) -> Column:
        """Return the recall, or 0 if the class has no rows."""
        return ratio_or_zero(self.n_correct, self.n_true)

    def f1(self) -> Column:
        """Return the harmonic mean of precision and recall."""
        return ratio_or_zero(2 * self.n_correct, self.n_true + self.n_predicted)


def class_counts() -> tuple[ClassCounts, ClassCounts]:
    """Derive the counts for labels 0 and 1 from the ``tp``, ``fp``, ``fn`` and ``tn`` columns."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    return ClassCounts(tn + fp, tn + fn, tn), ClassCounts(tp + fn, tp + fp, tp)


def accuracy() -> Column:
    """Compute accuracy from the confusion counts; null if there are no rows."""
    return expr("try_divide(tp + tn, tp + fp + fn + tn)")


def approval_rate() -> Column:
    """Compute the fraction of rows predicted good from the confusion counts; null if there are no rows."""
    return expr("try_divide(tp + fp, tp + fp + fn + tn)")


def weighted_metrics() -> dict[str, Column]:
    """Return expressions for accuracy and support-weighted precision, recall and F1."""
    bad, good = class_counts()
    n_rows = bad.n_true + good.n_true

    def weighted_average(metric: Callable[[ClassCounts], Column]) -> Column:
        return try_divide(bad.n_true * metric(bad) + good.n_true * metric(good), n_rows)

    return {
        "accuracy": accuracy(),
        "weighted_precision": weighted_average(ClassCounts.precision),
        "weighted_recall": accuracy(),  # Equals accuracy because the class supports cancel out
        "weighted_f1": weighted_average(ClassCounts.f1),
    }


def auc_grade(column: str) -> Column:
    """Grade an AUC as ``'excellent'``, ``'good'`` or ``'needs tuning'``, preserving nulls."""
    auc = col(column)
    return (
        when(auc > EXCELLENT_AUC, "excellent")
        .when(auc > GOOD_AUC, "good")
        .when(auc.isNotNull(), "needs tuning")
    )


def direction(coefficient: str) -> Column:
    """Return ``'increases'`` if the coefficient raises the odds of a good outcome, otherwise ``'decreases'``."""
    return when(col(coefficient) > 0, "increases").otherwise("decreases")


def format_decimal(column: str, decimals: int) -> Column:
    """Format a value with a fixed number of decimal places, preserving nulls."""
    return when(
        isnotnull(column), format_string(f"%.{decimals}f", col(column).cast("double"))
    )


def format_percent(column: str) -> Column:
    """Format a fraction as a percentage with one decimal place (e.g. ``83.4%``), preserving nulls."""
    return when(isnotnull(column), format_string("%.1f%%", col(column) * 100.0))
