"""Incrementally updated Parquet tables with one row per key.

Each batch writes only its own changes, which are merged on read. To keep reads cheap, every 32 batches
are compacted into one digest, every 32 such digests into a larger one, and so on. With this tiered
compaction, a row is rewritten only a few times over the table's lifetime.
"""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64
from pyspark.sql.types import StructType

from riskframe.operators.versions import newest
from riskframe.reporting import log_metrics
from riskframe.sources.batch_log import BATCH_COL, BatchLog
from riskframe.workspace import materialize, scratch_scope


class IncrementalTable(ABC):
    """Base class for merge-on-read tables. Batch IDs are consecutive and start at 0."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        digest_every: int = 32,
    ) -> None:
        self._changes = BatchLog(spark, posixpath.join(root, "changes"))
        self._digests = BatchLog(spark, posixpath.join(root, "digests"))
        self._schema = schema
        self._key = list(key)
        self._digest_every = digest_every

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._folded(range(self._changes.next_number()))

    def apply(self, changes: DataFrame, batch_id: int, tag: str | None = None) -> None:
        """Commit a batch of changes with one row per key. Idempotent for a given batch ID."""
        self._changes.append(changes.select(*self._schema.names), batch_id, tag)
        compaction_range = self._covered_by_digest(batch_id)
        if len(compaction_range) > 1:
            self._digests.append(self._folded(compaction_range), batch_id)

    def changes_in(self, batch_ids: range) -> DataFrame:
        """Read the changes in the given batches with their batch IDs, using compacted digests where available."""
        digest_ids = []
        uncompacted_ids = []
        batch_id = batch_ids.stop - 1
        while batch_id in batch_ids:
            compaction_range = self._covered_by_digest(batch_id)
            if (
                len(compaction_range) > 1
                and compaction_range.start in batch_ids
                and self._digests.has(batch_id)
            ):
                digest_ids.append(batch_id)
                batch_id = compaction_range.start - 1
            else:
                uncompacted_ids.append(batch_id)
                batch_id -= 1
        changes = self._changes.read(self._schema, uncompacted_ids)
        return (
            changes.union(self._digests.read(self._schema, digest_ids))
            if digest_ids
            else changes
        )

    def _covered_by_digest(self, batch_id: int) -> range:
        n_batches = 1
        while (batch_id + 1) % (n_batches * self._digest_every) == 0:
            n_batches *= self._digest_every
        return range(batch_id + 1 - n_batches, batch_id + 1)

    def _folded(self, batch_ids: range) -> DataFrame:
        return self._fold(self.changes_in(batch_ids)).select(*self._schema.names)

    @abstractmethod
    def _fold(self, changes: DataFrame) -> DataFrame:
        """Reduce changes, which include their batch IDs, to one row per key."""


class TotalsTable(IncrementalTable):
    """A table of running totals: each batch's values are added to the existing values for the same key."""

    def _fold(self, changes: DataFrame) -> DataFrame:
        value_cols = [name for name in self._schema.names if name not in self._key]
        return changes.groupBy(*self._key).agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )


class UpsertTable(IncrementalTable):
    """A table in which each batch's rows replace existing rows with the same key."""

    def merge(
        self,
        df: DataFrame,
        version: Sequence[str],
        tag: str | None = None,
        key_range: Sequence | None = None,
    ) -> None:
        """Upsert rows: insert new keys, and update existing keys only with a strictly higher version.

        Merges are idempotent and order-independent. The key and version columns must not be null.
        Only those columns are read from the existing rows. Pass ``key_range``, the minimum and maximum
        of the first key column in ``df``, to limit the scan to that range.
        """
        batch_id = self._changes.next_number()
        existing_df = self.changes_in(range(batch_id))
        if key_range:
            existing_df = existing_df.filter(col(self._key[0]).between(*key_range))
        existing_df = existing_df.selectExpr(
            *(f"`{name}` AS `_stored_{name}`" for name in (*self._key, *version))
        )
        stale_conditions = [col(name) == col(f"_stored_{name}") for name in self._key]
        stale_conditions.append(
            struct(*version) <= struct(*(f"_stored_{name}" for name in version))
        )
        # Use a sort-merge join, never a broadcast: the batch is already sorted by key and the existing side only grows.
        self.apply(
            newest(df, self._key, version).join(
                existing_df.hint("merge"), stale_conditions, "left_anti"
            ),
            batch_id,
            tag,
        )

    def merge_by_period(
        self, df: DataFrame, period_col: str, version: Sequence[str]
    ) -> None:
        """Merge rows one calendar period at a time, skipping periods that are unchanged since they were merged.

        An interrupted run therefore resumes where it stopped, and a later run merges only the periods
        with new rows. These are detected from keys and versions alone, and only they are computed in full.
        """
        # Cast to string so that periods outside Python's date range can be collected and matched to their rows.
        period_str = col(period_col).cast("string")
        checksum_expr = F.sum(xxhash64(*self._key, *version).cast("decimal(28)"))
        period_stats_df = df.groupBy(period_str).agg(
            count("*"), checksum_expr, F.min(self._key[0]), F.max(self._key[0])
        )
        merged_tags = self._changes.tags()
        pending_periods = {}
        for period, n_rows, checksum, *key_range in sorted(period_stats_df.collect()):
            tag = f"{n_rows}-{int(checksum) % 2**64:016x}"
            if tag in merged_tags:
                log_metrics("batch", period=period, rows=n_rows, skipped=True)
            else:
                pending_periods[period] = n_rows, tag, key_range
        if not pending_periods:
            return
        with scratch_scope(df.sparkSession):
            pending_df = materialize(
                df.filter(period_str.isin(list(pending_periods))), [period_col]
            )
            for period, (n_rows, tag, key_range) in pending_periods.items():
                self.merge(
                    pending_df.filter(period_str == period), version, tag, key_range
                )
                log_metrics("batch", period=period, rows=n_rows, skipped=False)

    def _fold(self, changes: DataFrame) -> DataFrame:
        return newest(changes, self._key, [BATCH_COL])
