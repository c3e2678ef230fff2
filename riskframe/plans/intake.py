"""Validate incoming files and applications, and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, when
from pyspark.sql.types import StructType

from riskframe.lending import (
    FEATURES,
    FEATURE_RANGES,
    REVISION_KEY,
    load_distinct_revisions,
    model_registry,
)
from riskframe.operators.csv_lines import infer_types, parse_lines
from riskframe.operators.validation import ROUTE_COL, find_validation_issues, with_route
from riskframe.sources.outputs import OutputFolder
from riskframe.sources.tables import APPLICANT_FILE_SCHEMA, read_table


def load_applicant_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw CSV exports into a typed applicant table, quarantining lines that do not match the schema.

    Writes ``loaded_applicants``: the ``route=accepted`` partition holds the typed rows, and ``route=quarantine``
    holds each rejected line with its file name, line number, text and ``status``. Returns every data line's
    status and values.
    """
    routed = route_lines(
        read_table(spark, data_dir, "applicant_lines").filter(is_data_line())
    )
    stored = OutputFolder(spark, output_dir).write_table(
        "loaded_applicants", routed, ROUTE_COL
    )
    return stored.drop("file_name", "line_no", "line_text", ROUTE_COL)


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV export from all its values to detect schema drift."""
    lines = read_table(spark, data_dir, "applicant_lines")
    column_names = StructType.fromDDL(APPLICANT_FILE_SCHEMA).names
    return infer_types(
        lines, when(is_data_line(), col("line_text")), column_names, ["file_name"]
    )


def validate_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag missing, infinite or out-of-range application values, and categories unseen by the latest model.

    Writes ``checked_applications``: scorable revisions go to the ``route=accepted`` partition and the
    rest to ``route=quarantine``, each with its ``problems``. Returns one row per validation issue.
    """
    encoder = model_registry(spark, data_dir).newest().model.encoder
    revisions = load_distinct_revisions(spark, data_dir)
    is_known = {
        name: col(index_col) < encoder.codes[name].size
        for name, index_col in FEATURES.categories.items()
    }
    issues = find_validation_issues(FEATURE_RANGES, is_known).alias("problems")
    validated = with_route(
        encoder.encode(revisions).select(*revisions.columns, issues),
        FEATURES.is_scorable(),
    )
    stored = OutputFolder(spark, output_dir).write_table(
        "checked_applications", validated, ROUTE_COL
    )
    return stored.select(*REVISION_KEY, inline("problems"))


def is_data_line() -> Column:
    """Return a predicate that excludes header, null and empty lines."""
    return expr("line_no != 1 AND line_text IS NOT NULL AND line_text != ''")


def route_lines(lines: DataFrame) -> DataFrame:
    """Parse applicant CSV lines and mark each as accepted or quarantined. Only rejected lines keep their raw text."""
    is_valid = col("status") == "ok"
    parsed = parse_lines(lines, "line_text", StructType.fromDDL(APPLICANT_FILE_SCHEMA))
    return with_route(parsed, is_valid).withColumn(
        "line_text", when(~is_valid, col("line_text"))
    )
