"""Deduplicate tables with multiple versions per key, where a version may be delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number


def newest(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, comparing ``version_cols`` in order.

    Spark plans this as a top-1 window, which reduces each key to one row per task before the
    shuffle. A key with millions of versions or duplicates therefore does not overload one task.
    """
    latest_first = Window.partitionBy(*key_cols).orderBy(*map(desc, version_cols))
    return (
        df.withColumn("_recency", row_number().over(latest_first))
        .filter("_recency = 1")
        .drop("_recency")
    )


def deduplicate_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per key, assuming that rows with the same key are identical."""
    return newest(df, key_cols, key_cols)
