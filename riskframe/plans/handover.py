"""Export models for other teams in formats that do not depend on this library."""

from __future__ import annotations

import posixpath
from functools import partial
from itertools import islice

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, raise_error, when

from riskframe.concurrency import run_concurrently
from riskframe.lending import (
    FEATURES,
    REVISION_KEY,
    load_latest_applications,
    model_registry,
)
from riskframe.models.points import fit_scorecard, apply_scorecard
from riskframe.models.registry import Release
from riskframe.models.spark_ml import to_pipeline
from riskframe.operators.versions import newest
from riskframe.sources.files import Files, replace_folder
from riskframe.sources.outputs import OutputFolder
from riskframe.sources.tables import read_table
from riskframe.workspace import materialize, scratch_scope

_MAX_CONCURRENT_MODELS = 8
_VERIFICATION_SCHEMA = (
    "application_id bigint, employment_indexed double, age_group_indexed double, prob_good double, prediction int, "
    "model_id bigint"
)


def export_portable_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every released model as a Spark ML pipeline and verify its predictions after reloading.

    ``portable_models/pipelines/<model_id>`` loads with ``PipelineModel.load`` and scores raw attributes.
    Returns ``portable_models/scores``, which holds each pipeline's scores for the scorable current applications.
    If any prediction differs from the original model's, the job fails and the previous export is preserved.
    """

    def export_all(folder: str) -> None:
        scorable = load_latest_applications(spark, data_dir).filter(
            FEATURES.is_scorable()
        )
        applications = materialize(scorable.select("application_id", *FEATURES.inputs))
        releases = model_registry(spark, data_dir).releases()
        while batch := list(islice(releases, _MAX_CONCURRENT_MODELS)):
            run_concurrently(
                spark,
                *(
                    partial(_export_release, release, applications, folder)
                    for release in batch
                ),
            )
        Files(spark, folder).touch(posixpath.join(folder, "scores", "_SUCCESS"))

    path = OutputFolder(spark, output_dir).path("portable_models")
    with scratch_scope(spark):
        replace_folder(spark, path, export_all)
    scores = spark.read.schema(_VERIFICATION_SCHEMA).parquet(
        posixpath.join(path, "scores")
    )
    return scores.select("model_id", *scores.columns[:-1])


def build_points_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a points scorecard on all labelled applicants and compute a credit score for each current application.

    Writes ``points_scorecard`` and scores from that table alone. A score of 600 means even odds of a
    good outcome, and every 20 additional points double the odds. Missing numeric values get their own points.
    """
    fitted_scorecard = fit_scorecard(
        read_table(spark, data_dir, "applicants"), FEATURES
    )
    scorecard = OutputFolder(spark, output_dir).write_table(
        "points_scorecard", fitted_scorecard
    )
    scored = apply_scorecard(
        read_table(spark, data_dir, "applications"), scorecard, FEATURES, "credit_score"
    )
    return newest(
        scored.select(*REVISION_KEY, "credit_score"), ["application_id"], ["revision"]
    )


def _export_release(release: Release, applications: DataFrame, folder: str) -> None:
    path = posixpath.join(folder, "pipelines", str(release.model_id))
    to_pipeline(applications.sparkSession, release.model).save(path)

    expected = release.model.score_all(applications).select(
        *applications.columns, col("prediction").alias("original")
    )
    error_msg = format_string(
        f"the copy of model {release.model_id} differs on application %s",
        "application_id",
    )
    PipelineModel.load(path).transform(expected).select(
        "application_id",
        *(
            col(index_col).alias(index_col, metadata={})
            for index_col in FEATURES.categories.values()
        ),
        vector_to_array("probability")[1].alias("prob_good"),
        when(col("prediction") == col("original"), col("prediction").cast("int"))
        .otherwise(raise_error(error_msg))
        .alias("prediction"),
    ).write.parquet(posixpath.join(folder, "scores", f"model_id={release.model_id}"))
