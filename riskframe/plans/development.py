"""Train, evaluate and tune the credit model on the applicant history.

All of these jobs fit only on the training set defined by ``lending.SPLIT``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from riskframe.concurrency import run_concurrently
from riskframe.evaluation.quality import evaluate_predictions, format_quality_summary
from riskframe.evaluation.roc import exact_auc
from riskframe.evaluation.scores import Scores
from riskframe.functions.metrics import format_decimal, direction, weighted_metrics
from riskframe.functions.numeric import sigmoid
from riskframe.lending import PARAM_GRID, FEATURES, SPLIT, split_labelled
from riskframe.models.explain import feature_ranking
from riskframe.models.model import LogisticModel
from riskframe.models.store import save_model
from riskframe.models.training import train
from riskframe.models.tuning import FoldFits, TuningResult, fit_folds
from riskframe.operators.labelling import has_valid_label
from riskframe.operators.lookup import materialize_summary
from riskframe.reporting import log_metrics
from riskframe.sources.outputs import OutputFolder
from riskframe.sources.records import from_records
from riskframe.sources.tables import read_table

CLASS_METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit categorical encoding, feature scaling and a ridge logistic regression, and return the coefficients.

    A coefficient is the change in log-odds of a good outcome per standard deviation of its feature.
    """
    train_df, _ = split_labelled(read_table(spark, data_dir, "applicants"))
    terms = [
        (term, index, weight)
        for index, (term, weight) in enumerate(train(train_df, FEATURES).model.terms())
    ]
    coefficients_df = from_records(
        spark, terms, "term string, term_no int, coefficient double"
    )
    return coefficients_df.withColumn("direction", direction("coefficient"))


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and return the margin, probability and predicted class for each holdout applicant."""
    train_df, holdout_df = split_labelled(read_table(spark, data_dir, "applicants"))
    scored_df = train(train_df, FEATURES).model.score(holdout_df)
    return scored_df.select(
        "applicant_id", "label", "margin", "prob_good", "prediction"
    )


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and measure how well it tells good from bad applicants on held-out rows.

    A poor grade is a result, not an error.
    """
    metrics_df = _train_and_evaluate(read_table(spark, data_dir, "applicants"))
    return metrics_df.select(
        col("n_rows").alias("n_test"), "auc", "grade", *CLASS_METRICS
    )


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and return the dataset size, feature count and five holdout metrics as report rows.

    ``Dataset`` counts all labelled applicants, and ``Records`` counts the scored holdout applicants.
    """
    applicants_df = read_table(spark, data_dir, "applicants")
    counts = [
        ("Dataset", applicants_df.filter(has_valid_label()).count()),
        ("Features", len(FEATURES.names)),
    ]
    counts_df = from_records(spark, counts, "metric string, value double").withColumn(
        "display", format_decimal("value", 0)
    )
    return counts_df.union(format_quality_summary(_train_and_evaluate(applicants_df)))


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model, rank its features by importance, and flag the strongest positive and negative predictors."""
    train_df, _ = split_labelled(read_table(spark, data_dir, "applicants"))
    is_top_ranked = (
        row_number().over(Window.partitionBy("direction").orderBy("importance_rank"))
        == 1
    )
    ranking_df = feature_ranking(spark, train(train_df, FEATURES).model)
    return ranking_df.withColumn(
        "is_strongest", is_top_ranked & (col("coefficient") != 0)
    ).orderBy("importance_rank")


def tune_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate the tuning grid by AUC, refit the winner and measure it on held-out rows.

    Saves the winner as ``tuned_model`` and returns one row per candidate.
    """
    train_df, holdout_df = split_labelled(read_table(spark, data_dir, "applicants"))
    tuning = fit_grid(train_df).validate()
    model_path = OutputFolder(spark, output_dir).path("tuned_model")
    auc, _ = run_concurrently(
        spark,
        lambda: holdout_auc(tuning.model, holdout_df),
        lambda: save_model(spark, tuning.model, model_path),
    )
    return candidate_table(tuning, auc, spark)


def fit_grid(train_df: DataFrame) -> FoldFits:
    """Fit ``PARAM_GRID`` on the cross-validation folds defined by ``SPLIT``."""
    return fit_folds(train_df, FEATURES, PARAM_GRID, SPLIT.fold(), SPLIT.n_folds)


def candidate_table(
    tuning: TuningResult, best_model_auc: float | None, spark: SparkSession
) -> DataFrame:
    """Log the best candidate and return one row per candidate, with the holdout AUC set only for the best."""
    log_metrics(
        "tuning",
        **PARAM_GRID[tuning.best]._asdict(),
        mean_auc=max(tuning.mean_aucs),
        holdout_auc=best_model_auc,
    )
    results = [
        (
            index,
            *params,
            mean_auc,
            index == tuning.best,
            best_model_auc if index == tuning.best else None,
        )
        for index, (params, mean_auc) in enumerate(zip(PARAM_GRID, tuning.mean_aucs))
    ]
    schema = "candidate int, penalty double, max_iter int, mean_auc double, is_best boolean, holdout_auc double"
    return from_records(spark, results, schema)


def holdout_auc(model: LogisticModel, holdout_df: DataFrame) -> float | None:
    """The model's exact AUC on the held-out rows."""
    return exact_auc(Scores.of_margins(model.score(holdout_df)).stored()).first().auc


def evaluate_holdout(margins: Scores, threshold: float) -> DataFrame:
    """Return the materialized ``evaluate_predictions`` row plus weighted metrics, and log the confusion matrix."""
    metrics_df = materialize_summary(
        evaluate_predictions(margins, sigmoid("score") > threshold)
    )
    row = metrics_df.first()
    for label, prediction, n_rows in (
        (0, 0, row.tn),
        (0, 1, row.fp),
        (1, 0, row.fn),
        (1, 1, row.tp),
    ):
        log_metrics("held-out rows", label=label, prediction=prediction, rows=n_rows)
    return metrics_df.withColumns(weighted_metrics())


def _train_and_evaluate(applicants_df: DataFrame) -> DataFrame:
    train_df, holdout_df = split_labelled(applicants_df)
    model = train(train_df, FEATURES).model
    return evaluate_holdout(
        Scores.of_margins(model.score(holdout_df)).stored(), model.threshold
    )
