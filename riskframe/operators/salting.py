"""Salted join for two large tables, one of which may be heavily skewed on the join key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    when,
)

# Keys with more than this fraction of the rows are salted. At most 1 / _HOT_KEY_FRACTION keys qualify.
_HOT_KEY_FRACTION = 0.05


def salted_left_join(
    df: DataFrame, dimension_df: DataFrame, join_key: str
) -> DataFrame:
    """Left-join a dimension table with unique keys, salting the hot keys of ``df`` to spread them across tasks.

    Hot keys are detected in one pass over the join key, and only their dimension rows are replicated.
    Milder skew is left to adaptive query execution (AQE).
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot_key = isnull(join_key) | col(join_key).isin(
        df.freqItems([join_key], _HOT_KEY_FRACTION).first()[0]
    )
    # Salt by partition ID because, unlike a random value, it is stable across task retries.
    salt = when(is_hot_key, spark_partition_id() % n_salts).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot_key, n_salts - 1).otherwise(0)))
    replicated_df = dimension_df.filter(isnotnull(join_key)).withColumn(
        "_salt", all_salts
    )
    return (
        df.withColumn("_salt", salt)
        .join(replicated_df, [join_key, "_salt"], "left")
        .drop("_salt")
    )
