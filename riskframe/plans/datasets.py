"""Build, label and export datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskframe.functions.numeric import round_half_even
from riskframe.lending import AGE_BANDS, FEATURES, SCORECARD
from riskframe.operators.labelling import (
    label_by_cutoff,
    label_by_approx_median,
    label_by_median,
)
from riskframe.operators.ordering import with_row_numbers
from riskframe.operators.profiling import class_count_aggs
from riskframe.operators.quantiles import exact_median
from riskframe.reporting import log_metrics
from riskframe.sources.outputs import OutputFolder
from riskframe.sources.tables import read_with_inferred_schema, read_table
from riskframe.workspace import materialize, scratch_scope


def build_labelled_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the labelled CSV dataset from raw credit profiles.

    Each profile gets an age band and a scorecard score, and is labelled good if the score is strictly
    above the exact median. Writes ``dataset`` and returns the derived columns for every profile.
    """
    labelled_df = label_profiles(read_table(spark, data_dir, "credit_profiles"))
    publish_dataset(labelled_df, OutputFolder(spark, output_dir))
    return labelled_df.select(
        "profile_id", "credit_utilization", "age_group", "score", "label"
    )


def median_label_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer using their branch's exact median scorecard score as the cutoff.

    Profiles without a branch or a finite score are excluded.
    """
    scored_df = _load_scored_profiles(spark, data_dir).filter("branch_id IS NOT NULL")
    return label_by_median(scored_df, "score", ["branch_id"]).withColumnRenamed(
        "cutoff", "branch_median"
    )


def approx_median_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label customers using the approximate median scorecard score, which takes one pass instead of three."""
    return label_by_approx_median(
        _load_scored_profiles(spark, data_dir).drop("branch_id"), "score"
    )


def export_applicants_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the applicant table as CSV that round-trips without data loss.

    Writes ``applicants_csv`` and returns the data read back from it.
    """
    return OutputFolder(spark, output_dir).write_csv(
        "applicants_csv", read_with_inferred_schema(spark, data_dir, "applicants")
    )


def sorted_class_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bad applicants, numbered from 1 by ascending loan amount (nulls first) and then by ID."""
    value_cols = ["loan_amount", "income", "repayment_history"]
    bad_df = (
        read_table(spark, data_dir, "applicants")
        .filter("label = 0")
        .select("applicant_id", *value_cols)
    )
    return with_row_numbers(bad_df, ["loan_amount", "applicant_id"], "row_no").select(
        "applicant_id", "row_no", *value_cols
    )


def label_profiles(profiles_df: DataFrame) -> DataFrame:
    """Round utilization to two decimals, add ``age_group``, ``score`` and ``label``, and log the class counts.

    Scores are materialized in one scan, so computing the median and counts does not rescan the profiles.
    """
    derived_cols = {
        "credit_utilization": round_half_even("credit_utilization", 2),
        "age_group": AGE_BANDS.of("age"),
    }
    scored_df = profiles_df.withColumns(derived_cols).withColumn(
        "score", SCORECARD.score("score_offset")
    )
    with scratch_scope(profiles_df.sparkSession):
        scores_df = materialize(scored_df.select("score"))
        median = lit(exact_median(scores_df, "score"))
        log_metrics(
            "labelled dataset",
            **label_by_cutoff(scores_df, "score", median)
            .agg(*class_count_aggs())
            .first()
            .asDict(),
        )
    return label_by_cutoff(scored_df, "score", median)


def publish_dataset(labelled_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write labelled profiles as CSV and read them back. The score is excluded to prevent label leakage."""
    return output.write_csv(
        "dataset", labelled_df.select("profile_id", *FEATURES.inputs, "label")
    )


def _load_scored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    scored_df = read_table(spark, data_dir, "credit_profiles").withColumn(
        "score", SCORECARD.score("score_offset")
    )
    return scored_df.select("profile_id", "branch_id", "score").filter(
        "score IS NOT NULL"
    )
