"""Streaming metrics for application data quality and scorer performance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, count_if, inline, lit, struct

from riskframe.evaluation import confusion
from riskframe.evaluation.scores import Scores
from riskframe.functions.dates import week_start
from riskframe.functions.metrics import weighted_metrics
from riskframe.functions.numeric import finite_value, is_missing
from riskframe.lending import (
    NUMERIC_COLUMNS,
    REVISION_KEY,
    THRESHOLD,
    filter_valid_scores,
)
from riskframe.sources.maintained import UpsertTable
from riskframe.sources.outputs import OutputFolder
from riskframe.sources.tables import read_stream
from riskframe.streaming.deliveries import deduplicate_stream
from riskframe.streaming.runner import AVAILABLE_NOW, Pace, run_stream

# A revision is late if it is received more than this many hours after it was submitted.
LATE_AFTER_HOURS = 24


def stream_daily_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Profile the application stream by day: volume, late arrivals, missing values and mean/min/max.

    Each revision is counted once, on the day it was submitted (or received, if that is unknown), so late
    data updates its original event day. Returns the ``daily_profile`` table.
    """
    applications = read_stream(
        spark, data_dir, "applications", pace.max_batch_bytes
    ).selectExpr(
        *REVISION_KEY,
        *NUMERIC_COLUMNS,
        "date(coalesce(submitted_at, received_at)) AS event_day",
        f"received_at > submitted_at + INTERVAL {LATE_AFTER_HOURS} HOURS AS is_late",
    )
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if("is_late").alias("n_late"),
            count_if(is_missing(name)).alias("n_missing"),
            avg(finite_col).alias("mean"),
            F.min(finite_col).alias("min_value"),
            F.max(finite_col).alias("max_value"),
        )
        for name, finite_col in zip(NUMERIC_COLUMNS, map(finite_value, NUMERIC_COLUMNS))
    )
    daily_stats = (
        deduplicate_stream(applications, REVISION_KEY)
        .groupBy("event_day")
        .agg(array(*column_stats).alias("columns"))
    )
    profile = daily_stats.select("event_day", inline("columns"))
    return _upsert_aggregates(
        profile,
        ["event_day", "column_name"],
        OutputFolder(spark, output_dir),
        "daily_profile",
        pace,
    )


def stream_class_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each scorer's weekly confusion matrix and classification metrics in the ``weekly_metrics`` table."""
    valid_scores = filter_valid_scores(
        read_stream(spark, data_dir, "score_log", pace.max_batch_bytes)
    )
    scores_with_week = valid_scores.withColumn("week_start", week_start("scored_at"))
    scores = Scores.of(scores_with_week, "prob_good", ["scorer", "week_start"])
    metrics = (
        confusion.cells(scores, THRESHOLD)
        .withColumns(weighted_metrics())
        .drop("weighted_recall")
    )
    return _upsert_aggregates(
        metrics, scores.by, OutputFolder(spark, output_dir), "weekly_metrics", pace
    )


def _upsert_aggregates(
    agg_df: DataFrame,
    key_cols: Sequence[str],
    output: OutputFolder,
    name: str,
    pace: Pace,
) -> DataFrame:
    """Upsert the groups updated by each micro-batch into a stored table and return its contents."""
    spark = agg_df.sparkSession
    table = UpsertTable(spark, output.path(name), agg_df.schema, key_cols)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(table.apply)
    run_stream(spark, writer, output.path(f"{name}_checkpoint"), pace)
    return table.read()
