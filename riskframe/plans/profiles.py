"""Profile the training table and monitor new applications for feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lag, lit

from riskframe.functions.dates import month_start
from riskframe.lending import (
    AGE_BANDS,
    MISSING_SEGMENT,
    NUMERIC_COLUMNS,
    OUTCOME_ORDER,
    load_latest_applications,
)
from riskframe.operators import profiling
from riskframe.operators.correlation import compute_correlations
from riskframe.operators.drift import compute_psi
from riskframe.operators.labelling import has_valid_label
from riskframe.operators.lookup import lookup_join
from riskframe.operators.ordering import cumulative_sum
from riskframe.operators.versions import newest
from riskframe.reporting import log_metrics
from riskframe.sources.tables import read_with_inferred_schema, read_table
from riskframe.workspace import materialize

# Columns included in the profile's summary statistics, and percentiles estimated by approx_quantiles.
SUMMARY_COLUMNS = ("income", "loan_amount", "credit_utilization", "repayment_history")
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def profile_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training table before modelling: size, statistics, missing values and rows per label."""
    return profile_table(read_with_inferred_schema(spark, data_dir, "applicants"))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the training table's stored columns and types, with its row and column counts."""
    return profiling.shape(read_with_inferred_schema(spark, data_dir, "applicants"))


def preview_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five applicants with the lowest ids."""
    return profiling.preview(
        read_with_inferred_schema(spark, data_dir, "applicants"), "applicant_id"
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, good, bad and unlabelled applicant counts as a single row."""
    return profiling.compute_class_balance(read_table(spark, data_dir, "applicants"))


def good_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the class balance across age bands and employment types.

    The band is derived from ``age`` because the stored age group is entered manually.
    """
    segments = [
        coalesce(AGE_BANDS.of("age"), lit(MISSING_SEGMENT)).alias("age_band"),
        coalesce("employment_type", lit(MISSING_SEGMENT)).alias("employment_type"),
    ]
    labelled = read_table(spark, data_dir, "applicants").filter(has_valid_label())
    return profiling.compute_class_balance(labelled, segments).drop("n_rows", "n_other")


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class summary statistics for every numeric attribute, including exact medians."""
    return profiling.describe_by_class(
        read_table(spark, data_dir, "applicants"), NUMERIC_COLUMNS
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles of every numeric attribute using quantile sketches to avoid a sort."""
    return profiling.approx_percentiles(
        read_table(spark, data_dir, "applicants"), NUMERIC_COLUMNS, PERCENTILES
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly population stability index (PSI) of new applications against the training table.

    Each application is counted once, using its latest revision, in the month that revision was received.
    """
    applications = load_latest_applications(spark, data_dir).withColumn(
        "month_start", month_start("received_at")
    )
    return compute_psi(
        read_table(spark, data_dir, "applicants"),
        applications,
        NUMERIC_COLUMNS,
        ["month_start"],
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric attributes and the label, for labelled applicants."""
    return compute_correlations(
        read_table(spark, data_dir, "applicants").filter(has_valid_label()),
        [*NUMERIC_COLUMNS, "label"],
    )


def vintage_bad_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative bad rate of each monthly application vintage by outcome reporting month.

    An application's vintage is the month it was first received. It counts as good or bad according to its
    latest outcome as of each month end, so a correction reclassifies it without restating earlier months.
    """
    by_application = read_table(spark, data_dir, "applications").groupBy(
        "application_id"
    )
    vintages = materialize(
        by_application.agg(F.min(month_start("received_at")).alias("vintage_start"))
    )
    vintage_sizes = vintages.groupBy("vintage_start").agg(
        count("*").alias("n_applications")
    )

    outcomes = read_table(spark, data_dir, "loan_outcomes").filter(has_valid_label())
    with_month = outcomes.withColumn("month_start", month_start("reported_at"))
    prev_label = lag("label").over(
        Window.partitionBy("application_id").orderBy("month_start")
    )
    transitions = newest(
        with_month, ["application_id", "month_start"], OUTCOME_ORDER
    ).withColumn("before", prev_label)
    labels = {"n_good": 1, "n_bad": 0}
    deltas = (
        expr(f"count_if(label = {n}) - count_if(before = {n}) AS {name}")
        for name, n in labels.items()
    )
    monthly_deltas = (
        transitions.join(vintages, "application_id")
        .groupBy("vintage_start", "month_start")
        .agg(*deltas)
    )

    vintage_window = Window.partitionBy("vintage_start").orderBy("month_start")
    cumulative_counts = monthly_deltas.withColumns(
        {name: cumulative_sum(name, vintage_window) for name in labels}
    )
    return lookup_join(cumulative_counts, vintage_sizes, ["vintage_start"]).selectExpr(
        "vintage_start",
        "month_start",
        "int(months_between(month_start, vintage_start)) AS months_on_book",
        "n_applications",
        *labels,
        "n_bad / (n_good + n_bad) AS bad_rate",
    )


def profile_table(applicants: DataFrame) -> DataFrame:
    """Log the schema and five sample rows of an applicant table, and return its profile."""
    log_metrics("schema", columns=dict(applicants.dtypes))
    log_metrics("sample", rows=[row.asDict() for row in applicants.take(5)])
    return profiling.profile(
        applicants, described=SUMMARY_COLUMNS, checked=NUMERIC_COLUMNS
    )
