"""Score applications, explain the decisions and compare the released models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from riskframe.evaluation.quality import evaluate_predictions
from riskframe.evaluation.scores import Scores
from riskframe.functions.metrics import accuracy, approval_rate
from riskframe.functions.numeric import sigmoid
from riskframe.lending import (
    FEATURES,
    REVISION_KEY,
    load_latest_applications,
    labelled_applications,
    model_registry,
    split_labelled,
)
from riskframe.models.explain import adverse_reasons, rank_features
from riskframe.models.model import LogisticModel
from riskframe.models.store import load_model, save_model
from riskframe.models.training import train
from riskframe.operators.validation import (
    ACCEPTED,
    QUARANTINE,
    ROUTE_COL,
    filter_by_route,
    with_route,
)
from riskframe.operators.versions import newest
from riskframe.reporting import log_metrics
from riskframe.sources.csv_files import read_csv, enforce_column_types
from riskframe.sources.outputs import OutputFolder
from riskframe.sources.tables import read_table
from riskframe.workspace import materialize


def deploy_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the model, save it, reload it and score the current applications with the reloaded copy.

    Writes ``model`` and ``application_scores``, whose ``route=quarantine`` partition holds the
    applications that cannot be scored. Returns the scores of the remaining applications.
    """
    train_df, _ = split_labelled(read_table(spark, data_dir, "applicants"))
    applications = read_table(spark, data_dir, "applications")
    return deploy(
        train(train_df, FEATURES).model, applications, OutputFolder(spark, output_dir)
    )


def score_csv(
    spark: SparkSession,
    model_path: str,
    csv_path: str,
    multi_line: bool = False,
    null_marker: str = "",
) -> DataFrame:
    """Score the applicants in a CSV file or directory with the model saved at ``model_path``.

    Every row is returned, with null scores if a numeric feature is missing. Set ``multi_line`` if fields
    contain line breaks, and ``null_marker`` if a string such as ``NA`` represents a missing value.
    """
    model = load_model(spark, model_path)
    raw_df = read_csv(spark, csv_path, multi_line=multi_line, null_marker=null_marker)
    applicants = enforce_column_types(
        raw_df, model.features.numbers, model.features.categories
    )
    return model.score_all(applicants).select(
        applicants["*"], "prob_good", "prediction"
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of the application feed with the latest released model, without training.

    Rows with a null or non-finite value in any of the six numeric features are dropped, and their count is logged.
    """
    applications = read_table(spark, data_dir, "applications")
    is_scorable = FEATURES.is_scorable()
    log_metrics(
        "scored applications", dropped=applications.filter(~is_scorable).count()
    )
    scored_df = (
        model_registry(spark, data_dir)
        .newest()
        .score_all(applications.filter(is_scorable))
    )
    return scored_df.select(
        *REVISION_KEY, "model_id", "margin", "prob_good", "prediction"
    )


def score_with_model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce past decisions for an audit: score each revision with the model that was live when it arrived."""
    scored_df = model_registry(spark, data_dir).score_as_of(
        read_table(spark, data_dir, "applications"), "received_at"
    )
    return scored_df.select(
        *REVISION_KEY, "model_id", "prob_good", "prediction"
    ).dropDuplicates(list(REVISION_KEY))


def decline_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three adverse features per declined application, relative to the average past applicant."""
    model = model_registry(spark, data_dir).newest().model
    declined_df = model.score(load_latest_applications(spark, data_dir)).filter(
        "prediction = 0"
    )
    return adverse_reasons(
        declined_df, model, read_table(spark, data_dir, "applicants"), "application_id"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each released model's features by absolute coefficient, reporting the signed value."""
    return rank_features(
        model_registry(spark, data_dir).table, FEATURES.names, keep=["model_id"]
    )


def backtest_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest all released models on the same applications against the observed loan outcomes."""
    registry = model_registry(spark, data_dir)
    loans = labelled_applications(spark, data_dir).filter(FEATURES.is_scorable())
    scored_df = registry.score_with_each(
        materialize(loans.select(*FEATURES.inputs, "label"))
    )
    margins = Scores.of_margins(scored_df, ["model_id", "threshold"])
    metrics_df = evaluate_predictions(margins, sigmoid("score") > col("threshold"))
    return registry.table.join(metrics_df, "model_id", "left").select(
        "model_id",
        coalesce("n_rows", lit(0)).alias("n_rows"),
        "auc",
        accuracy().alias("accuracy"),
        approval_rate().alias("approval_rate"),
    )


def deploy(
    model: LogisticModel, applications: DataFrame, output: OutputFolder
) -> DataFrame:
    """Save and reload a model, then publish its score for each application's latest revision."""
    spark = applications.sparkSession
    save_model(spark, model, output.path("model"))
    # Score before deduplicating revisions so that only four narrow columns are shuffled.
    scored_df = load_model(spark, output.path("model")).score_all(applications)
    latest_df = newest(
        scored_df.select(*REVISION_KEY, "prob_good", "prediction"),
        ["application_id"],
        ["revision"],
    )

    published_df = output.write_table(
        "application_scores", with_route(latest_df, isnotnull("prob_good")), ROUTE_COL
    )
    log_metrics(
        "scored applications", dropped=filter_by_route(published_df, QUARANTINE).count()
    )
    return filter_by_route(published_df, ACCEPTED)
