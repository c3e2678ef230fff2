"""The lender's input tables: ``<data_dir>/<name>.parquet``, each a Parquet file or directory."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

_NUMERIC_SCHEMA = (
    "age bigint, income bigint, loan_amount bigint, credit_utilization double, "
    "repayment_history bigint, num_existing_loans bigint"
)
ATTRIBUTES_SCHEMA = f"{_NUMERIC_SCHEMA}, employment_type string, age_group string"

# The fields of an applicant CSV file, in order.
APPLICANT_FILE_SCHEMA = f"applicant_id bigint, {ATTRIBUTES_SCHEMA}, label int"

SCHEMAS = {
    "credit_profiles": f"profile_id bigint, branch_id bigint, {_NUMERIC_SCHEMA}, employment_type string, score_offset double",
    "applicants": f"applicant_id bigint, branch_id bigint, applied_on date, {ATTRIBUTES_SCHEMA}, label int",
    "applicant_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "applications": (
        "application_id bigint, revision int, branch_id bigint, submitted_at timestamp_ntz, "
        f"received_at timestamp_ntz, {ATTRIBUTES_SCHEMA}, remarks string"
    ),
    "loan_outcomes": "outcome_id bigint, application_id bigint, reported_at timestamp_ntz, label int",
    "score_log": (
        "applicant_id bigint, scorer string, branch_id bigint, scored_at timestamp_ntz, prob_good double, label int"
    ),
    "saved_models": (
        "model_id bigint, live_from timestamp_ntz, threshold double, intercept double, weights array<double>, "
        "deviations array<double>, employment_levels array<string>, age_group_levels array<string>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding the file reads needed for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that profile or copy it."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stream(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    # A file stream source must be a directory or a glob pattern; a glob also works for a single file.
    pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(pattern)
    )
