"""Incrementally update the decision table and the next training table in monthly batches.

When rerun with the same ``output_dir``, these jobs resume from the existing table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from riskframe.functions.dates import month_start
from riskframe.lending import (
    FEATURES,
    OUTCOME_ORDER,
    REVISION_KEY,
    load_latest_applications,
    model_registry,
)
from riskframe.operators.labelling import has_valid_label
from riskframe.operators.lookup import lookup_join
from riskframe.operators.versions import newest
from riskframe.sources.maintained import UpsertTable
from riskframe.sources.outputs import OutputFolder
from riskframe.sources.tables import read_table


def upsert_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each application's latest decision into the ``decisions`` table and return the table.

    A higher revision replaces the stored decision, even when the new revision cannot be scored.
    """
    scored_df = (
        model_registry(spark, data_dir)
        .newest()
        .score_all(read_table(spark, data_dir, "applications"))
    )
    status = when(isnull("prob_good"), "unscorable").otherwise("scored").alias("status")
    month = month_start("received_at").alias("month")
    updates_df = scored_df.select(
        *REVISION_KEY, status, "prob_good", "prediction", month
    )

    path = OutputFolder(spark, output_dir).path("decisions")
    decisions_table = UpsertTable(
        spark, path, updates_df.drop("month").schema, key=["application_id"]
    )
    decisions_table.merge_by_period(updates_df, "month", version=["revision"])
    return decisions_table.read()


def merge_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late and corrected loan outcomes into the ``labelled_applications`` table and return the table.

    Outcomes with an invalid label or an unknown application are written to ``outcomes_set_aside`` with
    a rejection reason. They are retried on every run.
    """
    output = OutputFolder(spark, output_dir)
    outcomes = read_table(spark, data_dir, "loan_outcomes")
    valid_df = outcomes.filter(has_valid_label()).withColumn(
        "month", month_start("reported_at")
    )
    latest_per_month_df = newest(valid_df, ["application_id", "month"], OUTCOME_ORDER)
    applications = load_latest_applications(spark, data_dir).select(
        *REVISION_KEY, *FEATURES.inputs
    )
    updates_df = applications.join(latest_per_month_df, "application_id")

    output.write_table(
        "outcomes_set_aside",
        _find_rejected_outcomes(outcomes, read_table(spark, data_dir, "applications")),
    )
    path = output.path("labelled_applications")
    labelled_table = UpsertTable(
        spark, path, updates_df.drop("month").schema, key=["application_id"]
    )
    labelled_table.merge_by_period(
        updates_df, "month", version=[*OUTCOME_ORDER, "revision"]
    )
    return labelled_table.read().drop("reported_at")


def _find_rejected_outcomes(outcomes: DataFrame, applications: DataFrame) -> DataFrame:
    referenced_ids, known_ids = (
        df.select("application_id").distinct() for df in (outcomes, applications)
    )
    unmatched_df = referenced_ids.join(
        known_ids, "application_id", "left_anti"
    ).withColumn("reason", lit("unknown_application"))
    flagged_df = lookup_join(outcomes, unmatched_df, ["application_id"], "left")
    reason = when(has_valid_label(), col("reason")).otherwise("unusable_label")
    return (
        flagged_df.withColumn("reason", reason).filter(isnotnull("reason")).distinct()
    )
