"""Evaluate the external scorers in the score log.

These jobs use rows with a label of 0 or 1 and a probability between 0 and 1. Duplicate rows are
counted separately, and a probability strictly above ``lending.THRESHOLD`` predicts the good class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import add_months, col, lag, try_divide, when

from riskframe.concurrency import run_concurrently
from riskframe.evaluation import binned, confusion, distribution, roc
from riskframe.evaluation.agreement import pairwise_agreement
from riskframe.evaluation.quality import evaluate_predictions, format_quality_summary
from riskframe.evaluation.scores import Scores
from riskframe.functions.dates import month_start
from riskframe.functions.metrics import accuracy, approval_rate, auc_grade
from riskframe.lending import (
    CLASS_NAMES,
    FEATURES,
    MISSING_SEGMENT,
    THRESHOLD,
    filter_valid_scores,
)
from riskframe.operators.ordering import ValueRanges
from riskframe.operators.salting import salted_left_join
from riskframe.operators.versions import newest
from riskframe.sources.outputs import OutputFolder
from riskframe.sources.tables import read_table


def publish_evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each scorer's summary metrics and the data for its ROC, confusion matrix and histogram charts.

    Writes ``summary``, ``roc_points``, ``confusion_matrix`` and ``histograms``, and returns the summary.
    """
    scores = _load_scores_by_scorer(spark, data_dir).stored()
    output = OutputFolder(spark, output_dir)
    summary = format_quality_summary(
        evaluate_predictions(scores, col("score") > THRESHOLD), scores.by
    )
    return run_concurrently(
        spark,
        lambda: output.write_table("summary", summary),
        lambda: publish_charts(scores, output),
    )[0]


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scorer's rows per observed pair of true and predicted class."""
    return confusion.observed_pairs(_load_scores_by_scorer(spark, data_dir), THRESHOLD)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each scorer's full two-by-two confusion matrix with named classes."""
    return confusion.matrix(
        _load_scores_by_scorer(spark, data_dir), CLASS_NAMES, THRESHOLD
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's precision, recall and F1 separately for good and bad applicants."""
    return confusion.class_metrics(_load_scores_by_scorer(spark, data_dir), THRESHOLD)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate approvals, accuracy and bad loans at each decision threshold, in steps of 0.01."""
    return confusion.sweep_thresholds(_load_scores_by_scorer(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's exact ROC curve, dropping redundant intermediate points."""
    return roc.roc_points(_load_scores_by_scorer(spark, data_dir))


def thinned_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each scorer's ROC curve to 201 points for plotting, each within 0.005 of the exact curve."""
    return binned.approx_roc_curve(_load_scores_by_scorer(spark, data_dir))


def best_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold on each scorer's ROC curve that best separates good from bad applicants."""
    return roc.find_optimal_thresholds(_load_scores_by_scorer(spark, data_dir))


def exact_auc_graded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's exact area under the ROC curve and grade it."""
    return roc.exact_auc(_load_scores_by_scorer(spark, data_dir)).withColumn(
        "grade", auc_grade("auc")
    )


def binned_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scorer's AUC to within 0.002 from 1,000 bins, without sorting the scores."""
    return binned.approx_auc(_load_scores_by_scorer(spark, data_dir))


def auc_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and grade the exact AUC per scorer and branch to identify where a scorer underperforms."""
    branch_predictions = _load_predictions(spark, data_dir).filter(
        "branch_id IS NOT NULL"
    )
    scores = Scores.of(branch_predictions, "prob_good", ["scorer", "branch_id"])
    return roc.exact_auc(scores).withColumn("grade", auc_grade("auc"))


def quality_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scorer's approval rate, TPR, FPR and AUC by employment type and age group to assess fairness.

    Rows with a null segment value or no matching applicant are assigned to the ``'(missing)'`` segment.
    """
    predictions = _load_predictions(spark, data_dir)
    dimensions = list(FEATURES.categories)
    applicants = read_table(spark, data_dir, "applicants").select(
        "applicant_id", *dimensions
    )
    segmented = (
        salted_left_join(predictions, applicants, "applicant_id")
        .fillna(MISSING_SEGMENT, dimensions)
        .unpivot(["scorer", "prob_good", "label"], dimensions, "dimension", "segment")
    )
    # Compute range boundaries from the score log alone so that the join runs only once.
    ranges = ValueRanges.balanced(predictions, "prob_good", ["scorer"])
    scores = Scores.of(
        segmented, "prob_good", ["scorer", "dimension", "segment"]
    ).ranked(ranges)
    return evaluate_predictions(scores, col("score") > THRESHOLD).select(
        *scores.by,
        "n_rows",
        approval_rate().alias("approval_rate"),
        try_divide("tp", "n_good").alias("tpr"),
        try_divide("fp", "n_bad").alias("fpr"),
        "auc",
    )


def monthly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's monthly accuracy, AUC and grade, along with the previous calendar month's AUC."""
    predictions = _load_predictions(spark, data_dir).withColumn(
        "month_start", month_start("scored_at")
    )
    scores = Scores.of(predictions, "prob_good", ["scorer", "month_start"])
    scorer_window = Window.partitionBy("scorer").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(scorer_window) == add_months(
        "month_start", -1
    )
    previous_auc = when(is_consecutive_month, lag("auc").over(scorer_window)).alias(
        "previous_auc"
    )
    metrics = evaluate_predictions(scores, col("score") > THRESHOLD)
    return metrics.select(
        *scores.by, "n_rows", accuracy().alias("accuracy"), "auc", "grade", previous_auc
    )


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each scorer's probabilities per true class, using 30 equal-width bins."""
    return distribution.histogram_by_class(_load_scores_by_scorer(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scorer's predicted probabilities with the observed good rate in ten bins."""
    return distribution.calibration(_load_scores_by_scorer(spark, data_dir))


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each scorer's rows into risk deciles and compute the cumulative bad rate at each approval cutoff."""
    return distribution.risk_bands(
        _load_scores_by_scorer(spark, data_dir)
    ).withColumnRenamed("band", "decile")


def scorer_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applicants on whom each pair of scorers agrees or disagrees, and how many of those were good.

    Only the latest prediction per applicant and scorer is used.
    """
    latest = newest(
        _load_predictions(spark, data_dir),
        ["applicant_id", "scorer"],
        ["scored_at", "prob_good", "label"],
    )
    predictions = latest.withColumn(
        "prediction", (col("prob_good") > THRESHOLD).cast("int")
    )
    return pairwise_agreement(predictions, "applicant_id").withColumnRenamed(
        "n_subjects", "n_applicants"
    )


def publish_charts(probabilities: Scores, output: OutputFolder) -> None:
    """Write the data for the three evaluation report charts. The scores should be cheap to re-read."""
    run_concurrently(
        probabilities.rows.sparkSession,
        lambda: output.write_table("roc_points", roc.roc_points(probabilities)),
        lambda: output.write_table(
            "confusion_matrix", confusion.matrix(probabilities, CLASS_NAMES, THRESHOLD)
        ),
        lambda: output.write_table(
            "histograms", distribution.histogram_by_class(probabilities)
        ),
    )


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, data_dir, "score_log"))


def _load_scores_by_scorer(spark: SparkSession, data_dir: str) -> Scores:
    return Scores.of(_load_predictions(spark, data_dir), "prob_good", ["scorer"])
