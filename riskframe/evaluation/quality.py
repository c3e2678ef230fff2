"""Ranking and classification metrics computed in a single pass over the scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, try_divide

from riskframe.evaluation.confusion import confusion_cell_exprs
from riskframe.evaluation.roc import exact_auc
from riskframe.evaluation.scores import Scores
from riskframe.functions.metrics import (
    format_decimal,
    format_percent,
    auc_grade,
    weighted_metrics,
)
from riskframe.functions.numeric import log_loss, sigmoid
from riskframe.operators.reshape import explode_records


def evaluate_predictions(scores: Scores, predicted_good: Column) -> DataFrame:
    """Compute ``n_rows``, ``n_good``, ``n_bad``, exact ``auc``, its ``grade`` and confusion counts per group.

    ``predicted_good`` is a predicate on ``score`` and the grouping columns.
    """
    metrics_df = exact_auc(scores, confusion_cell_exprs(predicted_good))
    return metrics_df.withColumns(
        {"n_rows": expr("n_good + n_bad"), "grade": auc_grade("auc")}
    )


def evaluate_margins(margins: Scores) -> DataFrame:
    """Compute ``n_rows``, ``n_good``, ``n_bad``, ``auc``, ``log_loss`` and ``mean_prob`` per group from log-odds."""
    score = col("score")
    good = col("good")
    bad = col("bad")
    sum_exprs = {
        "log_loss": log_loss(score, good, bad),
        "mean_prob": sigmoid(score) * (good + bad),
    }
    metrics_df = exact_auc(margins, sum_exprs).withColumn(
        "n_rows", expr("n_good + n_bad")
    )
    return metrics_df.withColumns(
        {name: try_divide(name, "n_rows") for name in sum_exprs}
    )


def format_quality_summary(metrics_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``evaluate_predictions`` output into report rows of ``metric``, ``value`` and ``display`` text."""
    metric_specs = [
        ("Records", "n_rows", format_decimal("n_rows", 0)),
        ("AUC-ROC", "auc", format_decimal("auc", 4)),
        ("Accuracy", "accuracy", format_percent("accuracy")),
        ("Precision", "weighted_precision", format_percent("weighted_precision")),
        ("Recall", "weighted_recall", format_percent("weighted_recall")),
        ("F1-Score", "weighted_f1", format_decimal("weighted_f1", 4)),
    ]
    metric_rows = explode_records(
        {"metric": metric, "value": col(column).cast("double"), "display": display}
        for metric, column, display in metric_specs
    )
    return metrics_df.withColumns(weighted_metrics()).select(*by, metric_rows)
