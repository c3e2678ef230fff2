"""Model diagnostics: convergence, regularization, feature ablation, out-of-time validation and the baseline."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    date_from_unix_date,
    explode,
    expr,
    isnotnull,
    lit,
    unix_date,
)

from riskframe.concurrency import run_concurrently
from riskframe.evaluation.quality import evaluate_predictions, evaluate_margins
from riskframe.evaluation.scores import Scores
from riskframe.functions.dates import month_start
from riskframe.functions.metrics import accuracy
from riskframe.lending import FEATURES, PENALTIES, SCORECARD, split_labelled
from riskframe.models.families import fit_regularization_path, fit_feature_ablations
from riskframe.models.model import PARAMETERS_COLUMN, LogisticModel, margin
from riskframe.models.training import train, training_set
from riskframe.operators.labelling import has_valid_label
from riskframe.operators.quantiles import exact_median
from riskframe.sources.records import from_records
from riskframe.sources.tables import read_table
from riskframe.workspace import materialize

# Set high enough that lasso fits converge before reaching the iteration limit.
_LASSO_MAX_ITER = 1_000


def fit_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial and per-iteration training objective, to check whether the iteration limit is sufficient."""
    train_df, _ = split_labelled(read_table(spark, data_dir, "applicants"))
    return from_records(
        spark,
        enumerate(train(train_df, FEATURES).objectives),
        "iteration int, objective double",
    )


def penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularization path: the coefficients at each ridge penalty in the parameter grid."""
    train_df, _ = split_labelled(read_table(spark, data_dir, "applicants"))
    with training_set(train_df, FEATURES) as dataset:
        models = [
            LogisticModel(dataset.encoder, coefficients)
            for coefficients in fit_regularization_path(dataset, PENALTIES)
        ]
    return _coefficients_by_penalty(spark, models)


def lasso_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model with lasso (L1) penalties, which shrink the coefficients of unneeded features to exactly 0."""
    train_df, _ = split_labelled(read_table(spark, data_dir, "applicants"))
    with training_set(train_df, FEATURES) as dataset:
        fit_fns = (
            partial(dataset.fit, penalty, l1_ratio=1.0, max_iter=_LASSO_MAX_ITER)
            for penalty in PENALTIES
        )
        fits = run_concurrently(spark, *fit_fns)
    return _coefficients_by_penalty(spark, [fit.model for fit in fits])


def drop_one_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a feature ablation: refit without each feature in turn and report holdout AUC and log loss.

    The row where ``dropped`` is ``'none'`` is the full model.
    """
    train_df, holdout_df = split_labelled(read_table(spark, data_dir, "applicants"))
    with training_set(train_df, FEATURES) as dataset:
        fits = [
            fit.as_struct(dropped=feature or "none")
            for feature, fit in fit_feature_ablations(dataset).items()
        ]
    encoded_df = dataset.encoder.encode(holdout_df.filter(FEATURES.is_scorable()))
    scored_df = (
        materialize(encoded_df.select(*FEATURES.names, "label"))
        .withColumn(PARAMETERS_COLUMN, explode(array(*fits)))
        .select(
            f"{PARAMETERS_COLUMN}.dropped",
            "label",
            margin(FEATURES.names).alias("margin"),
        )
    )
    metrics_df = evaluate_margins(Scores.of_margins(scored_df, ["dropped"]))
    ablations_df = from_records(spark, zip((*FEATURES.names, "none")), "dropped string")
    return ablations_df.join(metrics_df, "dropped", "left").select(
        "dropped", "auc", "log_loss"
    )


def out_of_time_validation(
    spark: SparkSession, data_dir: str, n_months: int = 6
) -> DataFrame:
    """Train on older applicants and evaluate on each of the last ``n_months`` months to check stability over time."""
    applicants_df = read_table(spark, data_dir, "applicants").filter(
        has_valid_label() & isnotnull("applied_on")
    )
    cutoff_day = applicants_df.agg(
        unix_date(add_months(F.max(month_start("applied_on")), 1 - n_months))
    ).first()[0]
    is_before_cutoff = col("applied_on") < date_from_unix_date(lit(cutoff_day))

    scored_df = train(applicants_df.filter(is_before_cutoff), FEATURES).model.score(
        applicants_df.filter(~is_before_cutoff)
    )
    monthly_scores = Scores.of_margins(
        scored_df.withColumn("month_start", month_start("applied_on")), ["month_start"]
    )
    good_rate = expr("n_good / n_rows AS good_rate")
    return evaluate_margins(monthly_scores).select(
        "month_start", "n_rows", good_rate, "mean_prob", "auc"
    )


def scorecard_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline, a fixed scorecard with a median cutoff, against observed outcomes."""
    scores = Scores.of(
        read_table(spark, data_dir, "applicants").withColumn(
            "score", SCORECARD.score()
        ),
        "score",
    )
    median = lit(exact_median(scores.rows, "score")).cast("double")
    metrics_df = evaluate_predictions(scores, col("score") > median)
    return metrics_df.select(
        "n_rows", median.alias("median_score"), accuracy().alias("accuracy"), "auc"
    )


def _coefficients_by_penalty(
    spark: SparkSession, models: Sequence[LogisticModel]
) -> DataFrame:
    terms = [
        (penalty, *term)
        for penalty, model in zip(PENALTIES, models)
        for term in model.terms()
    ]
    return from_records(spark, terms, "penalty double, term string, coefficient double")
