"""End-to-end model development pipeline."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, xxhash64

from riskframe.concurrency import run_concurrently
from riskframe.evaluation.quality import format_quality_summary
from riskframe.evaluation.scores import Scores
from riskframe.lending import PARAM_GRID, FEATURES, split_labelled
from riskframe.models.explain import feature_ranking
from riskframe.models.model import LogisticModel
from riskframe.models.store import save_model
from riskframe.models.training import DEFAULT_MAX_ITER, DEFAULT_PENALTY
from riskframe.models.tuning import TuningResult
from riskframe.operators.labelling import has_valid_label
from riskframe.plans.datasets import label_profiles, publish_dataset
from riskframe.plans.development import (
    CLASS_METRICS,
    candidate_table,
    fit_grid,
    holdout_auc,
    evaluate_holdout,
)
from riskframe.plans.profiles import profile_table
from riskframe.plans.scorer_reports import publish_charts
from riskframe.plans.scoring import deploy
from riskframe.reporting import log_metrics
from riskframe.sources.csv_files import read_csv, enforce_column_types
from riskframe.sources.outputs import OutputFolder
from riskframe.sources.tables import read_table
from riskframe.workspace import materialize


def end_to_end_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label raw profiles, then profile, train, evaluate, tune, save, score applications and report.

    Writes ``dataset`` (CSV), ``profile``, ``model``, ``application_scores``, ``feature_ranking``,
    ``holdout_scores``, ``quality`` (with the AUC grade), ``summary``, ``roc_points``, ``confusion_matrix``,
    ``histograms`` and ``candidates`` (with the best tuning candidate); a rerun overwrites them all.
    The saved model and its reports use the default penalty. The returned row contains that model's
    holdout metrics and the AUC of the tuned model.
    """
    output = OutputFolder(spark, output_dir)
    applications = read_table(spark, data_dir, "applications")
    dataset = publish_dataset(
        label_profiles(read_table(spark, data_dir, "credit_profiles")), output
    )
    applicants = dataset.withColumnRenamed("profile_id", "applicant_id")
    return _develop_model(
        applicants, output, release=lambda model: deploy(model, applications, output)
    )


def run_on_csv(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    multi_line: bool = False,
    null_marker: str = "",
) -> DataFrame:
    """Profile, train, evaluate, tune, save and report, starting from a labelled CSV file or directory.

    The CSV needs a header, the eight feature columns and ``label``; types are inferred. Set ``multi_line``
    if fields contain line breaks, and ``null_marker`` if a string such as ``NA`` represents a missing value.
    If there is no ``applicant_id`` column, a hash of the features serves as a surrogate key, so duplicate
    applicants cannot leak across the train/holdout split.

    Outputs and return value match ``end_to_end_run``, except that ``dataset`` and ``application_scores``
    are not written.
    """
    output = OutputFolder(spark, output_dir)
    raw_df = read_csv(spark, csv_path, multi_line=multi_line, null_marker=null_marker)
    applicants = enforce_column_types(
        raw_df, [*FEATURES.numbers, "label"], FEATURES.categories
    )
    int_label = col("label").try_cast("int")
    applicants = applicants.withColumn(
        "label", when(int_label == col("label"), int_label)
    )
    if "applicant_id" not in applicants.columns:
        applicants = applicants.withColumn("applicant_id", xxhash64(*FEATURES.inputs))
    return _develop_model(
        applicants,
        output,
        release=lambda model: save_model(spark, model, output.path("model")),
    )


def _develop_model(
    dataset: DataFrame, output: OutputFolder, release: Callable[[LogisticModel], object]
) -> DataFrame:
    spark = dataset.sparkSession
    # Materialize so the CSV is parsed once and later passes read only the columns they need.
    applicants = materialize(dataset)
    train_df, holdout_df = split_labelled(applicants)
    n_records, grid_fits = run_concurrently(
        spark, lambda: _publish_profile(applicants, output), lambda: fit_grid(train_df)
    )
    # The default hyperparameters are in the grid, so the default model needs no separate fit.
    model = grid_fits.refits[PARAM_GRID.index((DEFAULT_PENALTY, DEFAULT_MAX_ITER))]

    def select_best_model() -> tuple[TuningResult, float | None]:
        tuning = grid_fits.validate()
        return tuning, (
            None if tuning.model == model else holdout_auc(tuning.model, holdout_df)
        )

    metrics_df, (tuning, challenger_auc), *_ = run_concurrently(
        spark,
        lambda: _publish_evaluation(model, holdout_df, output),
        select_best_model,
        lambda: release(model),
        lambda: output.write_table("feature_ranking", feature_ranking(spark, model)),
    )
    tuned_auc = metrics_df.first().auc if challenger_auc is None else challenger_auc
    output.write_table("candidates", candidate_table(tuning, tuned_auc, spark))
    return metrics_df.select(
        lit(n_records).cast("bigint").alias("n_records"),
        lit(len(FEATURES.names)).alias("n_features"),
        "auc",
        *CLASS_METRICS,
        lit(max(tuning.mean_aucs)).alias("best_cv_auc"),
        lit(tuned_auc).cast("double").alias("tuned_auc"),
    )


def _publish_profile(applicants: DataFrame, output: OutputFolder) -> int:
    """Write and log the dataset profile, and return the number of labelled rows."""
    profile_df = output.write_table("profile", profile_table(applicants))
    filtered_profile_df = profile_df.filter(
        "column_name != 'label' OR statistic IN ('count_0', 'count_1', 'count_null')"
    )
    log_metrics(
        "profile",
        **{
            f"{column}.{statistic}": value
            for column, statistic, value in filtered_profile_df.collect()
        },
    )
    return applicants.filter(has_valid_label()).count()


def _publish_evaluation(
    model: LogisticModel, holdout_df: DataFrame, output: OutputFolder
) -> DataFrame:
    """Score and tally the held-out rows once, write all that follows from that, and return their quality."""
    scored_df = model.score(holdout_df).select(
        "applicant_id", "label", "margin", "prob_good", "prediction"
    )
    margins = Scores.of_margins(
        output.write_table("holdout_scores", scored_df)
    ).stored()

    def publish_metrics() -> DataFrame:
        metrics_df = evaluate_holdout(margins, model.threshold)
        output.write_table("quality", metrics_df)
        output.write_table("summary", format_quality_summary(metrics_df))
        return metrics_df

    probabilities = margins.as_probabilities()
    return run_concurrently(
        holdout_df.sparkSession,
        publish_metrics,
        lambda: publish_charts(probabilities, output),
    )[0]
