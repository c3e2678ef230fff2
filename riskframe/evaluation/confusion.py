"""Confusion matrices and derived metrics. A score strictly above the threshold predicts good."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from riskframe.evaluation.scores import Scores
from riskframe.functions.metrics import accuracy, approval_rate, class_counts
from riskframe.operators.ordering import partition_sum, cumulative_sum
from riskframe.operators.reshape import explode_records, fill_empty_bins


def confusion_cell_exprs(predicted_good: Column) -> dict[str, Column]:
    """Return expressions for each row's contribution to ``tp``, ``fp``, ``fn`` and ``tn``."""
    good, bad = col("good"), col("bad")
    return {
        "tp": when(predicted_good, good).otherwise(0),
        "fp": when(predicted_good, bad).otherwise(0),
        "fn": when(predicted_good, 0).otherwise(good),
        "tn": when(predicted_good, 0).otherwise(bad),
    }


def cells(scores: Scores, threshold: float = 0.5) -> DataFrame:
    """Return one row per group with its four confusion matrix counts."""
    cell_exprs = confusion_cell_exprs(col("score") > threshold)
    agg_exprs = (
        coalesce(F.sum(expr), lit(0)).alias(name) for name, expr in cell_exprs.items()
    )
    return scores.rows.groupBy(*scores.by).agg(*agg_exprs)


def observed_pairs(scores: Scores, threshold: float = 0.5) -> DataFrame:
    """Return ``n_rows`` for each combination of ``label`` and ``prediction`` observed in a group."""
    pairs = explode_records(
        {"label": label, "prediction": prediction, "n_rows": col(cell)}
        for label, prediction, cell in (
            (0, 0, "tn"),
            (0, 1, "fp"),
            (1, 0, "fn"),
            (1, 1, "tp"),
        )
    )
    return cells(scores, threshold).select(*scores.by, pairs).filter("n_rows > 0")


def matrix(
    scores: Scores, class_names: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Return each group's full 2x2 confusion matrix, with one row per named true class."""
    bad_name, good_name = class_names
    classes = explode_records(
        [
            {
                "true_class": bad_name,
                "predicted_bad": col("tn"),
                "predicted_good": col("fp"),
            },
            {
                "true_class": good_name,
                "predicted_bad": col("fn"),
                "predicted_good": col("tp"),
            },
        ]
    )
    return cells(scores, threshold).select(*scores.by, classes)


def class_metrics(scores: Scores, threshold: float = 0.5) -> DataFrame:
    """Compute counts, precision, recall and F1 for labels 0 and 1 in each group."""
    classes = explode_records(
        {
            "label": label,
            "n_true": counts.n_true,
            "n_predicted": counts.n_predicted,
            "n_correct": counts.n_correct,
            "class_precision": counts.precision(),
            "class_recall": counts.recall(),
            "class_f1": counts.f1(),
        }
        for label, counts in enumerate(class_counts())
    )
    return cells(scores, threshold).select(*scores.by, classes)


def sweep_thresholds(scores: Scores) -> DataFrame:
    """Compute each group's confusion counts and rates at every ``threshold_pct`` from 0 to 100.

    Each probability is binned once, by the lowest threshold that rejects it, and the counts are
    then summed cumulatively. This avoids duplicating rows for every threshold.
    """
    # score * 100 is subject to floating-point error, so compare the score directly to the nearest threshold.
    threshold_bin = F.expr(
        "int(rint(score * 100)) + int(score > rint(score * 100) / 100) AS bin"
    )
    bin_window = Window.partitionBy(*scores.by).orderBy("bin")
    fn = cumulative_sum("good", bin_window)
    tn = cumulative_sum("bad", bin_window)
    confusion_df = fill_empty_bins(
        scores.count_by(threshold_bin), scores.by, 101
    ).select(
        *scores.by,
        col("bin").alias("threshold_pct"),
        (partition_sum("good", bin_window) - fn).alias("tp"),
        (partition_sum("bad", bin_window) - tn).alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
    )
    return confusion_df.withColumns(
        {
            "approval_rate": approval_rate(),
            "accuracy": accuracy(),
            "bad_rate": F.expr("try_divide(fp, tp + fp)"),
        }
    )
