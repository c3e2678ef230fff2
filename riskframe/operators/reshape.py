"""Reshape summaries into dense, long-format tables for reports and charts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    size,
    stack,
    struct,
)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a ``stack`` expression for ``select`` that emits one row per record.

    Each record maps output column names to columns or literals.
    """
    records = list(records)
    names = list(records[0])
    values = (lit(record[name]) for record in records for name in names)
    return stack(lit(len(records)), *values).alias(*names)


def fill_empty_bins(binned_df: DataFrame, by: Sequence[str], n_bins: int) -> DataFrame:
    """Return a row per group for every ``bin`` from 0 to ``n_bins - 1``, filling missing bins with zeros.

    ``binned_df`` must have at most one row per group and bin, and all of its other columns must be sums.
    """
    sum_cols = [name for name in binned_df.columns if name not in (*by, "bin")]
    sums_by_bin = map_from_entries(collect_list(struct("bin", struct(*sum_cols))))
    return (
        binned_df.groupBy(*by)
        .agg(sums_by_bin.alias("filled"))
        .filter(size("filled") > 0)
        .withColumn("bin", explode(sequence(lit(0), lit(n_bins - 1))))
        .select(
            *by,
            "bin",
            *(
                expr(f"coalesce(filled[bin].`{name}`, 0) AS `{name}`")
                for name in sum_cols
            ),
        )
    )
