"""Fit a separate model per branch or scorer, for any number and size of groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import any_value, avg, col, count, expr, isnotnull, least

from riskframe.evaluation.quality import evaluate_margins
from riskframe.evaluation.scores import Scores
from riskframe.functions.numeric import log_loss, logit
from riskframe.lending import FEATURES, filter_valid_scores
from riskframe.models.encoding import encode_by_group, fit_group_codes
from riskframe.models.model import PARAMETERS_COLUMN
from riskframe.models.per_group import GroupedRows
from riskframe.operators.labelling import has_valid_label
from riskframe.reporting import log_metrics
from riskframe.sources.outputs import OutputFolder
from riskframe.sources.tables import read_table
from riskframe.workspace import materialize

# Minimum number of usable rows per label required to fit a branch model.
MIN_ROWS_PER_LABEL = 10

# Recalibration clips probabilities this far from 0 and 1, and applies this ridge penalty to the slope.
PROBABILITY_CLIP = 0.001
CALIBRATION_PENALTY = 0.001


def models_per_branch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a model for each branch with enough data, using per-branch categorical encoding and scaling.

    Writes ``branch_codes``, ``branch_models`` and ``branches_without_model``, and returns each
    model's log loss and AUC on its own training data.
    """
    output = OutputFolder(spark, output_dir)
    branch_col = "branch_id"
    applicants_df = read_table(spark, data_dir, "applicants").filter(
        isnotnull(branch_col)
    )
    labelled_df = applicants_df.filter(has_valid_label())
    codes_df = output.write_table(
        "branch_codes", fit_group_codes(labelled_df, FEATURES, branch_col)
    )
    encoded_df = encode_by_group(
        labelled_df.filter(FEATURES.is_scorable()), FEATURES, branch_col, codes_df
    )
    branches = GroupedRows(
        materialize(encoded_df.select(branch_col, *FEATURES.names, "label")),
        branch_col,
        FEATURES.names,
    )

    stats_df = branches.statistics()
    has_enough_rows = least("n_good", "n_bad") >= MIN_ROWS_PER_LABEL
    models_df = output.write_table(
        "branch_models", branches.fit(stats_df.filter(has_enough_rows))
    )

    counts_df = (
        applicants_df.select(branch_col)
        .distinct()
        .join(stats_df.select(branch_col, "n_good", "n_bad"), branch_col, "left")
    )
    skipped_df = output.write_table(
        "branches_without_model", counts_df.fillna(0).filter(~has_enough_rows)
    )
    log_metrics("branch models", branches_without_model=skipped_df.count())

    metrics_df = evaluate_margins(
        Scores.of_margins(branches.with_margins(models_df), [branch_col])
    )
    return metrics_df.select(branch_col, "n_good", "n_bad", "log_loss", "auc")


def recalibrate_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each scorer's probabilities to observed outcomes with logistic regression (Platt scaling).

    The calibrated log-odds are ``slope * log_odds + intercept``. Scorers with only one class are excluded.
    """
    valid_scores_df = filter_valid_scores(read_table(spark, data_dir, "score_log"))
    log_odds_df = valid_scores_df.select(
        "scorer", "label", logit("prob_good", PROBABILITY_CLIP).alias("log_odds")
    )
    scorers = GroupedRows(log_odds_df, "scorer", ("log_odds",))
    calibrators_df = scorers.fit(
        scorers.statistics().filter("n_good > 0 AND n_bad > 0"), CALIBRATION_PENALTY
    )

    slope = expr(
        f"coalesce(try_divide({PARAMETERS_COLUMN}.weights[0], {PARAMETERS_COLUMN}.deviations[0]), 0d)"
    )
    good, bad = col("label"), 1 - col("label")
    return (
        scorers.with_margins(calibrators_df)
        .groupBy("scorer")
        .agg(
            count("*").alias("n_rows"),
            any_value(slope).alias("slope"),
            any_value(f"{PARAMETERS_COLUMN}.intercept").alias("intercept"),
            avg(log_loss(col("log_odds"), good, bad)).alias("log_loss_before"),
            avg(log_loss(col("margin"), good, bad)).alias("log_loss_after"),
        )
    )
