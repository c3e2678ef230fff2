"""Approximate AUC and ROC curves with bounded error, from one pass of equal-width probability binning.

Binning loses only the ordering within a bin, and the bin's counts bound the resulting error. If a bin
is too dense for the requested tolerance, a second pass counts its scores exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    isnull,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from riskframe.evaluation.roc import cumulative_outcome_counts, exact_auc
from riskframe.evaluation.scores import Scores
from riskframe.functions.numeric import ratio_or_zero
from riskframe.operators.lookup import lookup_join, materialize_summary
from riskframe.operators.ordering import RANGE_COL


def approx_auc(
    scores: Scores, n_bins: int = 1000, tolerance: float = 0.002
) -> DataFrame:
    """Return exact ``n_good`` and ``n_bad`` counts per group, and an ``auc`` accurate to within ``tolerance``."""
    # Pairs in the same bin count as ties (0.5), while the true concordant fraction is between 0 and 1.
    # Bins whose smaller class share is within the tolerance have a combined error of at most the tolerance.
    error_bound = F.sum(expr("good_share * bad_share / 2")).over(
        Window.partitionBy(*scores.by)
    )
    needs_refinement = (error_bound > tolerance) & (
        least("good_share", "bad_share") > tolerance
    )
    return exact_auc(_bin_scores(scores, n_bins, needs_refinement))


def approx_roc_curve(
    scores: Scores, n_steps: int = 200, n_bins: int = 2000, tolerance: float = 0.005
) -> DataFrame:
    """Interpolate ``tpr`` at ``fpr = point_no / n_steps``, from 0 to 1, for each group with both labels.

    Every point is within ``tolerance`` of the exact curve in both coordinates.
    """
    # The exact curve and the linear interpolation connect the same corners of each bin's bounding box.
    needs_refinement = least("good_share", "bad_share") > tolerance
    segments_df = cumulative_outcome_counts(
        _bin_scores(scores, n_bins, needs_refinement)
    ).filter("good_total > 0 AND bad_total > 0")
    good = col("good")
    bad = col("bad")
    bad_total = col("bad_total")
    good_before = col("good_so_far") - good
    bad_before = col("bad_so_far") - bad

    def ceil_to_grid_index(n_bad: Column) -> Column:
        return ceil(try_divide(n_bad * n_steps, bad_total)).cast("int")

    first = ceil_to_grid_index(bad_before)
    last = when(isnull("bad_next"), n_steps).otherwise(
        ceil_to_grid_index(col("bad_so_far")) - 1
    )
    point_no = col("point_no")
    fraction = when(point_no == n_steps, 1.0).otherwise(
        (point_no * bad_total - bad_before * n_steps) / (bad * n_steps)
    )
    return segments_df.withColumn(
        "point_no", explode(when(first <= last, sequence(first, last)))
    ).select(
        *scores.by,
        point_no,
        (point_no / n_steps).alias("fpr"),
        ((good_before + good * fraction) / col("good_total")).alias("tpr"),
    )


def _bin_scores(scores: Scores, n_bins: int, needs_refinement: Column) -> Scores:
    """Return ranked scores with each bin collapsed to a single score, unless it needs refinement.

    ``needs_refinement`` is a predicate on each bin's ``good_share`` and ``bad_share`` of its group.
    Both are 0 for a bin with only one distinct score, since collapsing it is lossless.
    """
    by = scores.by
    group_window = Window.partitionBy(*scores.by)
    bin_index = expr(f"floor(least(greatest(score, 0d), 1d) * {n_bins}) AS bin")
    has_multiple_scores = col("score") < col("highest")
    shares = {
        f"{name}_share": ratio_or_zero(
            when(has_multiple_scores, col(name)), F.sum(name).over(group_window)
        )
        for name in ("good", "bad")
    }
    counts_df = scores.count_by(
        bin_index, F.min("score").alias("score"), F.max("score").alias("highest")
    )
    bins_df = materialize_summary(
        counts_df.withColumns(shares).withColumn("is_crowded", needs_refinement)
    )

    coarse_df = bins_df.filter("NOT is_crowded").select(*by, "score", "good", "bad")
    dense_bins_df = bins_df.filter("is_crowded").select(*by, "bin")
    if dense_bins_df.isEmpty():
        return Scores(coarse_df.withColumn(RANGE_COL, lit(0)), by)
    refined_df = lookup_join(
        scores.rows.select("*", bin_index),
        dense_bins_df,
        dense_bins_df.columns,
        "left_semi",
    )
    return Scores(coarse_df.union(refined_df.select(*coarse_df.columns)), by).stored()
