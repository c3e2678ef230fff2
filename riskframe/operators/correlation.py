"""Pearson and exact Spearman correlations, with ranks derived from value counts to avoid sorting all rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, corr, count, expr, greatest, least, lit

from riskframe.functions.numeric import as_double, is_finite
from riskframe.operators.lookup import lookup_join
from riskframe.operators.ordering import ValueRanges, with_running_totals
from riskframe.operators.profiling import value_counts
from riskframe.operators.reshape import explode_records
from riskframe.workspace import materialize


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, ``pearson`` and ``spearman`` for each (``column_a``, ``column_b``) pair, in input order.

    Only rows where all of ``columns`` are finite are used. Ties get their average rank.
    Both coefficients are null if there are fewer than two rows or either column is constant.
    """
    values_df = df.filter(is_finite(*columns)).select(*map(as_double, columns))
    counts_df = value_counts(values_df, columns)
    bucketed_df = ValueRanges.balanced(counts_df, "value", ["column_name"]).assign(
        counts_df, "value"
    )
    midrank = expr("count_total - count_so_far + (count + 1) / 2 AS rank")
    cumulative_df = with_running_totals(
        bucketed_df, "value", ["count"], ["column_name"]
    )
    ranks_df = materialize(cumulative_df.select("column_name", "value", midrank))
    for name in columns:
        lookup_df = ranks_df.filter(col("column_name") == name).selectExpr(
            f"value AS `{name}`", f"rank AS `_rank_{name}`"
        )
        values_df = lookup_join(values_df, lookup_df, [name])

    # Scale by the maximum absolute value so squares don't overflow. Constant columns are omitted.
    bounds = (
        counts_df.groupBy("column_name").agg(F.min("value"), F.max("value")).collect()
    )
    max_abs = {
        name: max(-min_value, max_value)
        for name, min_value, max_value in bounds
        if min_value < max_value
    }

    def build_corr_exprs(left: str, right: str) -> dict[str, Column]:
        if left not in max_abs or right not in max_abs:
            return dict.fromkeys(["pearson", "spearman"], lit(None).cast("double"))
        pearson = _clipped_corr(col(left) / max_abs[left], col(right) / max_abs[right])
        return {
            "pearson": pearson,
            "spearman": _clipped_corr(col(f"_rank_{left}"), col(f"_rank_{right}")),
        }

    return values_df.agg(
        explode_records(
            {
                "column_a": left,
                "column_b": right,
                "n_rows": count("*"),
                **build_corr_exprs(left, right),
            }
            for left, right in combinations(columns, 2)
        )
    )


def _clipped_corr(left: Column, right: Column) -> Column:
    return least(greatest(corr(left, right), lit(-1.0)), lit(1.0))
