"""Exact ROC curves, AUC and optimal thresholds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, struct, try_divide

from riskframe.evaluation.scores import Scores
from riskframe.operators.ordering import RANGE_COL, with_running_totals, cumulative_sum
from riskframe.workspace import materialize


def exact_auc(
    scores: Scores, sum_exprs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute ``n_good``, ``n_bad`` and ``auc`` per group. ``auc`` is null unless both labels are present.

    AUC is the fraction of good-bad pairs that are concordant (the good row scores higher), with ties
    counting as 0.5. Pairs are counted without being generated: first within each value range, then
    across ranges. ``sum_exprs`` holds named expressions over ``score``, ``good`` and ``bad`` to sum
    in the same pass.
    """
    by, sum_exprs = scores.by, dict(sum_exprs or {})
    good, bad = col("good"), col("bad")
    totals = [
        expr(f"coalesce(sum(`{name}`), 0) AS `{name}`")
        for name in ("good", "bad", "wins", *sum_exprs)
    ]

    score_window = Window.partitionBy(RANGE_COL, *by).orderBy("score")
    concordant_within = good * (cumulative_sum("bad", score_window) - bad / 2)
    per_range_df = (
        scores.ranked()
        .rows.withColumns({"wins": concordant_within, **sum_exprs})
        .groupBy(*by, RANGE_COL)
        .agg(*totals)
    )

    range_window = Window.partitionBy(*by).orderBy(RANGE_COL)
    concordant_across = good.cast("double") * (
        cumulative_sum("bad", range_window) - bad
    )
    per_group_df = (
        per_range_df.withColumn("wins", col("wins") + concordant_across)
        .groupBy(*by)
        .agg(*totals)
    )
    auc = expr("try_divide(wins, double(good) * bad) AS auc")
    return per_group_df.select(
        *by, good.alias("n_good"), bad.alias("n_bad"), auc, *sum_exprs
    )


def cumulative_outcome_counts(scores: Scores) -> DataFrame:
    """Count the good and bad outcomes at or above each distinct score; see ``with_running_totals``."""
    return with_running_totals(
        scores.ranked().rows, "score", ["good", "bad"], scores.by
    )


def roc_points(scores: Scores, drop_intermediate: bool = True) -> DataFrame:
    """Compute each group's ROC curve: ``point_no``, ``threshold``, ``tp``, ``fp``, ``tpr`` and ``fpr``.

    Point 0 is the origin, with an infinite threshold, followed by the distinct scores in descending
    order. ``drop_intermediate`` drops interior points between identical consecutive steps, which
    does not change the shape of the curve.
    """
    points_df = cumulative_outcome_counts(scores)
    if drop_intermediate:
        is_max_score = expr("good_so_far = good AND bad_so_far = bad")
        points_df = points_df.filter(
            is_max_score | ~expr("good <=> good_next AND bad <=> bad_next")
        )
    # Numbering reads the points twice, so materialize them to avoid sorting the scores twice.
    materialized_df = materialize(
        points_df.drop("good", "bad", "good_next", "bad_next")
    )
    numbered_df = with_running_totals(
        materialized_df.withColumn("points", lit(1)), "score", ["points"], scores.by
    )
    is_origin = explode(expr("if(points_so_far = 1, array(true, false), array(false))"))
    return (
        numbered_df.withColumn("is_origin", is_origin)
        .withColumns(
            {
                "point_no": expr("if(is_origin, 0, points_so_far)"),
                "threshold": expr("if(is_origin, double('inf'), score)"),
                "tp": expr("if(is_origin, 0, good_so_far)"),
                "fp": expr("if(is_origin, 0, bad_so_far)"),
            }
        )
        .withColumns(
            {
                "tpr": try_divide("tp", "good_total"),
                "fpr": try_divide("fp", "bad_total"),
            }
        )
        .select(*scores.by, "point_no", "threshold", "tp", "fp", "tpr", "fpr")
    )


def find_optimal_thresholds(scores: Scores) -> DataFrame:
    """Find the score that maximizes Youden's J (``tpr - fpr``) for each group with both labels.

    Ties are broken by the highest score.
    """
    # Cross-multiply integer counts to compare the fractions exactly; floating-point error would break ties.
    scaled_youden_j = expr(
        "cast(good_so_far AS decimal(18)) * cast(bad_total AS decimal(18))"
        " - cast(bad_so_far AS decimal(18)) * cast(good_total AS decimal(18)) AS gap"
    )
    return (
        cumulative_outcome_counts(scores)
        .filter("good_total > 0 AND bad_total > 0")
        .groupBy(RANGE_COL, *scores.by)
        .agg(
            F.max(
                struct(
                    scaled_youden_j,
                    "score",
                    "good_so_far",
                    "bad_so_far",
                    "good_total",
                    "bad_total",
                )
            ).alias("best")
        )
        .groupBy(*scores.by)
        .agg(F.max("best").alias("best"))
        .filter("best IS NOT NULL")
        .select(
            *scores.by,
            expr("best.score AS cutoff"),
            expr("best.good_so_far / best.good_total AS tpr"),
            expr("best.bad_so_far / best.bad_total AS fpr"),
            expr(
                "double(best.gap) / (double(best.good_total) * best.bad_total) AS separation"
            ),
        )
    )
