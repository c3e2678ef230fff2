"""Exact medians and quantiles without a global sort or buffering a whole group.

Spark's ``median`` collects every distinct value of a group in one task. This module instead counts
rows per value range to find the ranges containing the target ranks, and sorts only those ranges.
This takes three passes over a few columns and shuffles very little data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, explode, expr, isnotnull, lit

from riskframe.operators.lookup import lookup_join
from riskframe.operators.ordering import (
    RANGE_COL,
    ValueRanges,
    partition_sum,
    cumulative_sum,
)


def values_at_ranks(
    df: DataFrame,
    value_col: str,
    ranks: Column,
    by: Sequence[str] = (),
    count_col: str | None = None,
) -> DataFrame:
    """Return each group's non-null values at the given 1-based ascending ranks.

    ``ranks`` is an array expression over ``n_values``, the group size. ``count_col`` names the
    frequency column of pre-aggregated input. The result has one row per rank, with the grouping
    columns, ``value_col``, ``n_values`` and ``n_at_or_below``.
    """
    values_df = df.filter(isnotnull(value_col)).select(
        *by, value_col, (col(count_col) if count_col else lit(1)).alias("n")
    )
    bucketed_df = ValueRanges.balanced(values_df, value_col, by).assign(
        values_df, value_col
    )
    n_below = col("n_at_or_below") - col("n")
    n_at_or_below = col("n_at_or_below")

    def contains_rank(rank: Column) -> Column:
        return (n_below < rank) & (rank <= n_at_or_below)

    group_window = Window.partitionBy(*by).orderBy(RANGE_COL)
    target_ranges_df = (
        bucketed_df.groupBy(*by, RANGE_COL)
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "n_at_or_below": cumulative_sum("n", group_window),
                "n_values": partition_sum("n", group_window),
            }
        )
        .filter(exists(ranks, contains_rank))
        .select(*by, RANGE_COL, "n_values", n_below.alias("n_below_range"))
    )
    range_window = Window.partitionBy(RANGE_COL, *by).orderBy(value_col)
    return (
        lookup_join(bucketed_df, target_ranges_df, [*by, RANGE_COL])
        .groupBy(*target_ranges_df.columns, value_col)
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "n_at_or_below", col("n_below_range") + cumulative_sum("n", range_window)
        )
        .withColumn("rank", explode(ranks))
        .filter(contains_rank(col("rank")))
        .select(*by, value_col, "n_values", "n_at_or_below")
    )


def exact_medians(
    df: DataFrame, value_col: str, by: Sequence[str] = (), count_col: str | None = None
) -> DataFrame:
    """Return the ``median`` of each group's non-null values, averaging the middle two for an even count."""
    middle_ranks = expr("array((n_values + 1) div 2, n_values div 2 + 1)")
    middle_values_df = values_at_ranks(df, value_col, middle_ranks, by, count_col)
    return middle_values_df.groupBy(*by).agg(F.sum(col(value_col) / 2).alias("median"))


def exact_median(df: DataFrame, value_col: str) -> float | None:
    """Return the median of a column, or None if it has no non-null values."""
    return exact_medians(df, value_col).first()["median"]


def quantile_cuts(
    df: DataFrame,
    value_col: str,
    n_bins: int,
    by: Sequence[str] = (),
    count_col: str | None = None,
) -> DataFrame:
    """Return each group's equal-frequency bin boundaries: the values at ranks ``ceil(k * n / n_bins)``."""
    ranks = array(
        *(
            expr(f"({k} * n_values + {n_bins - 1}) div {n_bins}")
            for k in range(1, n_bins)
        )
    )
    return values_at_ranks(df, value_col, ranks, by, count_col)
