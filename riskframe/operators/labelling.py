"""Assign and validate binary labels: 1 is good, 0 is bad, and any other value is invalid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from riskframe.operators.lookup import lookup_join
from riskframe.operators.quantiles import exact_median, exact_medians


def has_valid_label(label_col: str = "label") -> Column:
    """Return a predicate that is true for labels 0 and 1, and false for null or any other value."""
    return isnotnull(label_col) & col(label_col).isin(0, 1)


def label_by_median(df: DataFrame, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add each group's exact median score as ``cutoff``, and set ``label`` to 1 for scores strictly above it.

    Null scores are excluded from the median and get a null label.
    """
    if not by:
        return label_by_cutoff(df, score_col, lit(exact_median(df, score_col)))
    joined_df = lookup_join(df, exact_medians(df, score_col, by), by, "left")
    return label_by_cutoff(joined_df, score_col, col("median")).drop("median")


def label_by_approx_median(
    df: DataFrame, score_col: str, relative_error: float = 0.0005
) -> DataFrame:
    """Label like ``label_by_median``, using a single-pass approximate median with rank error up to ``relative_error``."""
    (cutoff,) = df.approxQuantile(score_col, [0.5], relative_error) or [None]
    return label_by_cutoff(df, score_col, lit(cutoff))


def label_by_cutoff(df: DataFrame, score_col: str, cutoff: Column) -> DataFrame:
    """Add a ``cutoff`` column, and set ``label`` to 1 for scores strictly above it."""
    return df.withColumns(
        {
            "cutoff": cutoff.cast("double"),
            "label": (col(score_col) > cutoff).cast("int"),
        }
    )
