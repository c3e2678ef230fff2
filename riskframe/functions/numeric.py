"""Numeric expressions that safely handle nulls, NaN, infinities and division by zero."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    negative,
    rint,
    try_divide,
    when,
)


def is_missing(*columns: str) -> Column:
    """Return true if any of the numeric columns is null or NaN. Infinity does not count as missing."""
    return expr(" OR ".join(f"`{name}` IS NULL OR isnan(`{name}`)" for name in columns))


def is_finite(*columns: str) -> Column:
    """Return true if every column is finite. The result is never null."""
    return expr(
        " AND ".join(
            f"`{name}` IS NOT NULL AND abs(double(`{name}`)) < double('inf')"
            for name in columns
        )
    )


def as_double(column: str) -> Column:
    """Cast the column to double, preserving its name."""
    return expr(f"double(`{column}`) AS `{column}`")


def finite_value(column: str) -> Column:
    """Cast to double, replacing non-finite values with null so that aggregates skip them."""
    return when(is_finite(column), col(column).cast("double"))


def total(terms: Iterable[Column]) -> Column:
    """Sum the terms from left to right."""
    return reduce(operator.add, terms)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_half_even(column: str, decimals: int) -> Column:
    """Round half to even at ``decimals`` places by scaling, rounding to an integer and scaling back.

    This matches NumPy's binary floating-point rounding. Spark's ``bround`` rounds the decimal
    representation instead, and differs on values such as 0.545.
    """
    scale = 10.0**decimals
    return rint(col(column) * scale) / scale


def sigmoid(margin: Column | str) -> Column:
    """Convert log-odds to a probability. Extreme margins saturate to exactly 0 or 1."""
    return 1.0 / (1.0 + exp(negative(margin)))


def logit(probability: str, eps: float) -> Column:
    """Convert a probability to log-odds after clipping it to ``[eps, 1 - eps]``."""
    clipped = least(greatest(probability, lit(eps)), lit(1.0 - eps))
    return log(clipped / (1.0 - clipped))


def log_loss(margin: Column, n_good: Column, n_bad: Column) -> Column:
    """Compute the total log loss (natural log) of good and bad rows that share a margin, avoiding overflow."""
    n_misclassified = when(margin > 0, n_bad).otherwise(n_good)
    return n_misclassified * F.abs(margin) + (n_good + n_bad) * log1p(
        exp(negative(F.abs(margin)))
    )
