"""Deterministic, bounded-size sampling for fitting models and indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest hash of ``key_cols``.

    Prefilters to about twice that many rows, so that every task does not send its own top N to a single task.
    """
    key_hash = xxhash64(*key_cols)
    n_rows = max(df.count(), 1)
    cutoff = min(2**64 * (2 * max_rows + 50) // n_rows, 2**64 - 1) - 2**63
    return df.filter(key_hash <= cutoff).orderBy(key_hash).limit(max_rows)
