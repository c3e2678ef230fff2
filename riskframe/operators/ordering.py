"""Running totals and row numbers over groups that are too large for one task.

An ordered window over a whole group runs in a single task. To avoid this, values are bucketed into
contiguous ranges of similar size. Windows run within each range, and the group-level window
processes only one summary row per range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    first,
    isnotnull,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from riskframe.functions.numeric import is_finite
from riskframe.operators.lookup import lookup_join
from riskframe.workspace import materialize

RANGE_COL = "_range"

_RANGES_PER_PARTITION = 8
_MIN_RANGES = 256
_MAX_RANGES = 32_768
_SAMPLES_PER_RANGE = 8

# monotonically_increasing_id() stores the row position in this many low bits and the partition ID above them.
_POSITION_BITS = 33


@dataclass(frozen=True)
class ValueRanges:
    """Range boundaries that distribute a column's values across tasks. They do not affect results."""

    cuts: tuple[float, ...]

    @classmethod
    def balanced(
        cls, df: DataFrame, value_col: str, by: Sequence[str] = ()
    ) -> ValueRanges:
        """Build ranges with roughly equal numbers of distinct (group, value) pairs.

        Pairs are hashed into a fixed number of buckets, and the pair with the lowest hash is sampled
        from each. This takes one pass, bounds the sample size and is not biased by duplicates.
        """
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_ranges = min(
            max(n_partitions * _RANGES_PER_PARTITION, _MIN_RANGES), _MAX_RANGES
        )
        hashed_df = df.select(
            col(value_col).cast("double").alias("value"),
            xxhash64(*by, value_col).alias("hash"),
        )
        bucket = pmod("hash", lit(n_ranges * _SAMPLES_PER_RANGE))
        sample_df = (
            hashed_df.groupBy(bucket)
            .agg(min_by("value", "hash").alias("probe"))
            .filter(is_finite("probe"))
        )
        values = sorted(sample_df.toArrow()["probe"].to_pylist())
        return cls(tuple(dict.fromkeys(values[::_SAMPLES_PER_RANGE])) or (0.0,))

    def assign(self, df: DataFrame, value_col: str) -> DataFrame:
        """Add ``RANGE_COL``, a range index that is non-decreasing in ``value_col``."""
        splits = [-math.inf, *self.cuts, math.inf]
        bucketizer = Bucketizer(
            splits=splits, inputCol="_value", outputCol=RANGE_COL, handleInvalid="keep"
        )
        # Adding zero normalizes -0.0 to 0.0, so that equal values always fall in the same range.
        bucketed_df = bucketizer.transform(
            df.withColumn("_value", col(value_col) + 0.0)
        )
        return bucketed_df.select(
            *df.columns, col(RANGE_COL).cast("int").alias(RANGE_COL, metadata={})
        )


def cumulative_sum(column: str, window: WindowSpec) -> Column:
    """Return the sum up to and including the current row."""
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def partition_sum(column: str, window: WindowSpec) -> Column:
    """Return the sum over the entire window partition, reusing the window's sort."""
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def with_running_totals(
    df: DataFrame, value_col: str, count_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add running totals of the count columns within each group, in descending value order.

    ``df`` must have one row per group and value, and a ``RANGE_COL`` column. For each count column
    ``c``, adds ``c_so_far`` (including the current row), ``c_total`` (the group total) and ``c_next``
    (the count at the next lower value, null on the last row).

    Totals from other ranges are passed to each range in an extra carry row that sorts first. This
    avoids a join or broadcast, regardless of the number of groups.
    """
    range_totals_df = df.groupBy(*by, RANGE_COL).agg(
        *(F.sum(name).alias(name) for name in count_cols),
        *(max_by(name, value_col).alias(f"{name}_first") for name in count_cols),
    )
    group_window = Window.partitionBy(*by).orderBy(desc(RANGE_COL))
    range_window = Window.partitionBy(RANGE_COL, *by).orderBy(
        desc_nulls_first(value_col)
    )
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    carry_exprs, totals = [], {}
    for name in count_cols:
        carry_exprs += [
            (cumulative_sum(name, group_window) - col(name)).alias(name),
            partition_sum(name, group_window).alias(f"{name}_total"),
            lead(f"{name}_first").over(group_window).alias(f"{name}_next"),
        ]
        totals[f"{name}_so_far"] = F.sum(name).over(running_window)
        totals[f"{name}_total"] = first(f"{name}_total").over(running_window)
        totals[f"{name}_next"] = coalesce(
            lead(name).over(range_window), first(f"{name}_next").over(running_window)
        )

    carry_df = range_totals_df.select(*by, RANGE_COL, *carry_exprs)
    return (
        df.unionByName(carry_df, allowMissingColumns=True)
        .withColumns(totals)
        .filter(isnotnull(value_col))
    )


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group. The ordering must have no ties.

    Rows are range-partitioned on the full sort key, so a skewed leading key is still spread across
    tasks. They are materialized with their positions, because range boundaries differ between runs.
    """
    sort_keys = [*by, *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("_part", shiftright(output_col, _POSITION_BITS))

    partitions_df = indexed_df.groupBy(*by, "_part").agg(
        count("*").alias("_size"), F.max(output_col).alias("_last")
    )
    last_row_number = cumulative_sum("_size", Window.partitionBy(*by).orderBy("_part"))
    offsets_df = partitions_df.select(
        *by, "_part", (last_row_number - col("_last")).alias("_shift")
    )
    joined_df = lookup_join(indexed_df, offsets_df, [*by, "_part"])
    return joined_df.select(
        *df.columns, (col(output_col) + col("_shift")).alias(output_col)
    )
