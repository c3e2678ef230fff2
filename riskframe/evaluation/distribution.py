"""Score and outcome distributions: histograms, calibration and risk bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide

from riskframe.evaluation.roc import cumulative_outcome_counts
from riskframe.evaluation.scores import Scores
from riskframe.operators.lookup import lookup_join
from riskframe.operators.ordering import cumulative_sum
from riskframe.operators.reshape import explode_records, fill_empty_bins


def histogram_by_class(scores: Scores, n_bins: int = 30) -> DataFrame:
    """Compute an equal-width histogram over the score range of each group and true class, including empty bins.

    Bins are half-open, ``[lower, upper)``, except the last, which includes the maximum.
    If the score is constant, the range is padded by 0.5 on each side.
    """
    group_cols = [*scores.by, "label"]
    classes = explode_records(
        [{"label": 0, "n_rows": col("bad")}, {"label": 1, "n_rows": col("good")}]
    )
    class_scores_df = scores.rows.select(*scores.by, "score", classes).filter(
        "n_rows > 0"
    )
    padding = expr("if(min(score) = max(score), 0.5d, 0d)")
    bounds_df = (
        class_scores_df.groupBy(*group_cols)
        .agg(
            (F.min("score") - padding).alias("lo"),
            (F.max("score") + padding).alias("hi"),
        )
        .withColumn("width", expr(f"(hi - lo) / {n_bins}"))
    )

    # Binary search the bin edges, because dividing by the width can put edge values in the wrong bin.
    binned_df = lookup_join(class_scores_df, bounds_df, group_cols).withColumn(
        "bin", lit(0)
    )
    for power in reversed(range((n_bins - 1).bit_length())):
        candidate_bin = f"(bin + {2**power})"
        should_advance = (
            f"{candidate_bin} < {n_bins} AND lo + {candidate_bin} * width <= score"
        )
        binned_df = binned_df.withColumn(
            "bin", expr(f"if({should_advance}, {candidate_bin}, bin)")
        )

    counts_df = binned_df.groupBy(*bounds_df.columns, "bin").agg(
        F.sum("n_rows").alias("n_rows")
    )
    return fill_empty_bins(counts_df, bounds_df.columns, n_bins).select(
        *group_cols,
        "bin",
        expr("lo + bin * width AS lower_edge"),
        expr(f"if(bin = {n_bins - 1}, hi, lo + (bin + 1) * width) AS upper_edge"),
        "n_rows",
    )


def calibration(scores: Scores, n_bins: int = 10) -> DataFrame:
    """Compute the mean predicted probability and observed good rate in equal-width bins over [0, 1]."""
    bin_index = expr(f"int(least(floor({n_bins} * score), {n_bins - 1})) AS bin")
    counts_df = scores.count_by(
        bin_index, expr("sum(score * (good + bad)) AS expected_good")
    )
    return fill_empty_bins(counts_df, scores.by, n_bins).select(
        *scores.by,
        "bin",
        expr("good + bad AS n_rows"),
        expr("good AS n_good"),
        expr("try_divide(expected_good, good + bad) AS mean_prob"),
        expr("try_divide(good, good + bad) AS good_rate"),
    )


def risk_bands(scores: Scores, n_bands: int = 10) -> DataFrame:
    """Split scores into quantile bands (1 is best) and compute per-band and cumulative bad rates.

    A row's band depends on the number of rows with a strictly higher score, so tied scores share a
    band and a large tie leaves gaps in the band numbers.
    """
    n_higher = "good_so_far - good + bad_so_far - bad"
    band = expr(
        f"int(1 + {n_bands} * ({n_higher}) div (good_total + bad_total)) AS band"
    )
    band_window = Window.partitionBy(*scores.by).orderBy("band")
    return (
        cumulative_outcome_counts(scores)
        .groupBy(*scores.by, band)
        .agg(
            expr("sum(good + bad) AS n_rows"),
            F.sum("bad").alias("n_bad"),
            F.min("score").alias("min_prob"),
            F.max("score").alias("max_prob"),
        )
        .withColumns(
            {
                "bad_rate": try_divide("n_bad", "n_rows"),
                "cumulative_bad_rate": cumulative_sum("n_bad", band_window)
                / cumulative_sum("n_rows", band_window),
            }
        )
    )
