"""Utilities for summary tables that are usually small but unbounded, such as one row per branch or scorer."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, equal_null, expr, struct, when
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from riskframe.workspace import materialize

MAX_SMALL_ROWS = 100_000
MAX_SMALL_BYTES = 32 * 1024 * 1024

_FIXED_WIDTH_TYPES = (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect the rows as an Arrow table, or return None if they exceed ``max_rows`` or ``MAX_SMALL_BYTES``.

    For rows whose variable-width columns exceed the per-row byte budget, only the size is fetched
    at first. This bounds the data sent to the driver regardless of row size.
    """
    limited_df = rows.limit(max_rows + 1)
    row_size = _estimate_variable_width_bytes(rows)
    if row_size is None:
        table = limited_df.toArrow()
    else:
        is_small_row = col("size") <= MAX_SMALL_BYTES // (max_rows + 1)
        sized_df = limited_df.select(struct("*").alias("row"), row_size.alias("size"))
        probe = sized_df.select(
            "size", when(is_small_row, array("row")).alias("modest")
        ).toArrow()
        if (
            probe.num_rows > max_rows
            or probe["size"].to_numpy().sum() > MAX_SMALL_BYTES
        ):
            return None
        small_rows = probe["modest"].combine_chunks()
        table = (
            limited_df.toArrow()
            if small_rows.null_count
            else pa.Table.from_struct_array(small_rows.flatten())
        )
    return (
        table
        if table.num_rows <= max_rows and table.nbytes <= MAX_SMALL_BYTES
        else None
    )


def _estimate_variable_width_bytes(rows: DataFrame) -> Column | None:
    """Estimate the bytes per row in variable-width columns, or return None if there are no such columns."""
    variable_width_cols = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    size_exprs = [
        f"coalesce(octet_length(string(`{name}`)), 0L)" for name in variable_width_cols
    ]
    return expr(" + ".join(size_exprs)) if size_exprs else None


def materialize_summary(rows: DataFrame) -> DataFrame:
    """Materialize a summary so that it can be reused without recomputation.

    A small result becomes a local DataFrame (``isLocal()`` is true); a large one is written to a
    table in the shared directory.
    """
    local_table = collect_if_small(rows, MAX_SMALL_ROWS)
    return (
        materialize(rows)
        if local_table is None
        else rows.sparkSession.createDataFrame(local_table, rows.schema)
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table to the rows using null-safe equality, matching how ``groupBy`` treats null keys.

    A small lookup table is broadcast to avoid a shuffle. A larger one is materialized first, because
    adaptive query execution (AQE) can split skewed keys when both join inputs are plain scans.
    """
    materialized_df = materialize_summary(lookup_df)
    key_aliases = {key: f"_lookup_{key}" for key in on}
    right_df = materialized_df.withColumnsRenamed(key_aliases)
    if materialized_df.isLocal():
        right_df = broadcast(right_df)
    join_condition = [equal_null(key, alias) for key, alias in key_aliases.items()]
    return rows.join(right_df, join_condition, how).drop(*key_aliases.values())
