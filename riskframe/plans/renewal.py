"""Retrain and promote models as new loan outcomes arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, percentile, unix_date, when

from riskframe.concurrency import run_concurrently
from riskframe.evaluation.quality import evaluate_predictions
from riskframe.evaluation.scores import Scores
from riskframe.functions.dates import now_in_utc
from riskframe.functions.metrics import accuracy, approval_rate
from riskframe.functions.numeric import is_finite, sigmoid
from riskframe.lending import (
    PARAM_GRID,
    FEATURES,
    FEATURE_RANGES,
    SPLIT,
    labelled_applications,
    model_registry,
    published_models,
)
from riskframe.models.model import LogisticModel
from riskframe.models.registry import ModelRegistry, Release
from riskframe.models.store import save_model
from riskframe.models.training import train
from riskframe.models.tuning import cross_validate
from riskframe.reporting import log_metrics
from riskframe.sources.batch_log import BatchLog
from riskframe.sources.outputs import OutputFolder
from riskframe.sources.records import from_records
from riskframe.sources.tables import read_table
from riskframe.workspace import materialize

_MODEL_COMPARISON_SCHEMA = (
    "role string, model_id bigint, penalty double, cv_auc double, n_good bigint, n_bad bigint, "
    "auc double, accuracy double, approval_rate double, is_live boolean"
)


def retrain_on_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a new model on applications with known outcomes and return its coefficients.

    The model is saved as the next numbered version under ``retrained_models``; earlier versions are retained.
    """
    fit = train(
        materialize(
            labelled_applications(spark, data_dir).select(*FEATURES.inputs, "label")
        ),
        FEATURES,
    )
    version_log = BatchLog(
        spark, OutputFolder(spark, output_dir).path("retrained_models")
    )
    version = version_log.next_number()
    version_log.commit(version, partial(save_model, spark, fit.model))
    log_metrics("retrained model", version=version, path=version_log.path(version))
    terms = [(*term, fit.n_rows) for term in fit.model.terms()]
    return from_records(spark, terms, "term string, coefficient double, n_train bigint")


def promote_better_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_fraction: float = 0.25,
    min_auc_gain: float = 0.002,
    min_rows_per_label: int = 30,
    clip_to_limits: bool = False,
) -> DataFrame:
    """Tune a challenger and promote it only if it outperforms the active model on an out-of-time holdout set.

    The most recent ``holdout_fraction`` of the labelled applications, split on a day boundary, is held out.
    The challenger is trained on every usable row of the applicant history and the older loans. With
    ``clip_to_limits``, numeric training values are clipped to ``lending.FEATURE_RANGES`` so that a single
    placeholder income cannot distort that feature's scaling. Promotion requires enough holdout rows of each
    label and a holdout AUC more than ``min_auc_gain`` above the active model's (or 0.5 if there is none).

    A promoted model is committed with the next id to ``published_models`` in ``output_dir``; set ``output_dir``
    to ``data_dir`` to release it to the scoring jobs. It becomes active immediately, so a rerun publishes
    nothing new. Returns one row per compared model.
    """
    release_log = published_models(spark, OutputFolder(spark, output_dir).root)
    registry = _merge_published_releases(model_registry(spark, data_dir), release_log)
    incumbent = registry.in_force(now_in_utc())
    train_loans, holdout = _split_loans_by_time(spark, data_dir, holdout_fraction)
    training = (
        read_table(spark, data_dir, "applicants")
        .select(*train_loans.columns)
        .union(train_loans)
    )
    training = _clip_to_limits(training) if clip_to_limits else training
    tuning, incumbent_metrics = run_concurrently(
        spark,
        lambda: cross_validate(
            training, FEATURES, PARAM_GRID, SPLIT.fold(), SPLIT.n_folds
        ),
        lambda: incumbent and _evaluate_on_loans(incumbent.model, holdout),
    )
    metrics = _evaluate_on_loans(tuning.model, holdout)
    baseline_auc = incumbent_metrics.auc if incumbent else 0.5

    has_enough_rows = min(metrics.n_good, metrics.n_bad) >= max(min_rows_per_label, 1)
    should_promote = has_enough_rows and metrics.auc > baseline_auc + min_auc_gain
    new_id = registry.next_id() if should_promote else None
    if should_promote:
        registry.publish(Release(new_id, tuning.model), now_in_utc(), release_log)
    log_metrics(
        "promotion",
        auc_to_beat=baseline_auc,
        challenger_auc=metrics.auc,
        published=new_id,
    )

    rows = (
        [
            (
                "incumbent",
                incumbent.model_id,
                None,
                None,
                *incumbent_metrics,
                not should_promote,
            )
        ]
        if incumbent
        else []
    )
    rows.append(
        (
            "challenger",
            new_id,
            PARAM_GRID[tuning.best].penalty,
            max(tuning.mean_aucs),
            *metrics,
            should_promote,
        )
    )
    return from_records(spark, rows, _MODEL_COMPARISON_SCHEMA)


def _merge_published_releases(
    registry: ModelRegistry, release_log: BatchLog
) -> ModelRegistry:
    """Add releases published by earlier runs, unless the registry already has them or a newer release."""
    return (
        registry.with_published(release_log)
        if release_log.next_number() > registry.next_id()
        else registry
    )


def _split_loans_by_time(
    spark: SparkSession, data_dir: str, holdout_fraction: float
) -> tuple[DataFrame, DataFrame]:
    day = unix_date(col("received_at").cast("date")).alias("day")
    key = col("application_id").alias(SPLIT.key)
    loans = materialize(
        labelled_applications(spark, data_dir).select(
            key, *FEATURES.inputs, "label", day
        )
    )
    cutoff_day = (
        loans.groupBy("day")
        .count()
        .agg(percentile("day", 1 - holdout_fraction, col("count")))
        .first()[0]
    )
    is_holdout = col("day") > cutoff_day
    return loans.filter(~is_holdout).drop("day"), loans.filter(is_holdout)


def _clip_to_limits(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: when(
                is_finite(name),
                least(greatest(name, lit(lower_bound)), lit(upper_bound)),
            )
            for name, (lower_bound, upper_bound) in FEATURE_RANGES.items()
        }
    )


def _evaluate_on_loans(model: LogisticModel, loans: DataFrame) -> Row:
    metrics = evaluate_predictions(
        Scores.of_margins(model.score(loans)), sigmoid("score") > model.threshold
    )
    return metrics.select("n_good", "n_bad", "auc", accuracy(), approval_rate()).first()
