"""Recommended SparkSession settings for the jobs. All are optional and none affects results."""

from __future__ import annotations

from pyspark.sql import SparkSession


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder for a non-interactive job, leaving the master and resource sizing to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        # A job plans dozens of wide queries. These settings reduce plan construction, explain and codegen overhead.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
    )
