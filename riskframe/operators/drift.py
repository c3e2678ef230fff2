"""Measure distribution drift between new data and a model's training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log

from riskframe.functions.numeric import is_finite
from riskframe.operators.lookup import lookup_join, materialize_summary
from riskframe.operators.profiling import unpivot_numeric, value_counts
from riskframe.operators.quantiles import quantile_cuts
from riskframe.operators.reshape import fill_empty_bins


def compute_psi(
    baseline_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    n_bins: int = 10,
) -> DataFrame:
    """Compute the population stability index (``psi``) per column and group of ``new_df`` against ``baseline_df``.

    Bin edges are exact quantiles of the baseline's finite values, and a value on an edge falls in the
    lower bin. Bin counts are smoothed by adding 0.5, so the index stays finite when a bin is empty.
    """
    baseline_counts_df = value_counts(baseline_df, columns).filter(is_finite("value"))
    cuts_df = quantile_cuts(
        baseline_counts_df, "value", n_bins, ["column_name"], "count"
    )
    bins_df = materialize_summary(
        cuts_df.groupBy("column_name", "n_values").agg(
            expr("sort_array(collect_list(value)) AS cuts"),
            expr(
                "concat(array(0), sort_array(collect_list(n_at_or_below)), array(n_values)) AS n_before"
            ),
        )
    )

    group_cols = [*by, "column_name"]
    values_df = lookup_join(
        unpivot_numeric(new_df, columns, by).filter(is_finite("value")),
        bins_df,
        ["column_name"],
    )
    bin_index = expr(
        " + ".join(f"int(cuts[{index}] < value)" for index in range(n_bins - 1))
    )
    counts_df = fill_empty_bins(
        values_df.groupBy(*group_cols, bin_index.alias("bin")).count(),
        group_cols,
        n_bins,
    )

    def smooth_share(bin_count: str, total_count: str) -> Column:
        return expr(f"({bin_count} + 0.5d) / ({total_count} + 0.5d * {n_bins})")

    new_share = smooth_share("count", "n_new")
    baseline_share = smooth_share("n_before[bin + 1] - n_before[bin]", "n_values")
    return (
        lookup_join(counts_df, bins_df, ["column_name"])
        .withColumn("n_new", F.sum("count").over(Window.partitionBy(*group_cols)))
        .groupBy(*group_cols, col("n_values").alias("n_base"), "n_new")
        .agg(
            F.sum((new_share - baseline_share) * log(new_share / baseline_share)).alias(
                "psi"
            )
        )
    )
