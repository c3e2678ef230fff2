"""Limit the disk and memory usage of multi-step operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskframe.workspace import scratch_scope

_SPARK_CONF = {
    # Intermediate results are materialized as tables in the shared directory, so shuffle files are never reread.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process text in small chunks, so larger Arrow batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch_scope`` with small Arrow batches and shuffle file cleanup after each action."""
    original_conf = {name: spark.conf.get(name) for name in _SPARK_CONF}
    try:
        _configure(spark, _SPARK_CONF)
        with scratch_scope(spark) as persist_result:
            yield persist_result
    finally:
        _configure(spark, original_conf)


def _configure(spark: SparkSession, settings: dict[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, value)
