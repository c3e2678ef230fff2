"""Stateful operators for streams with duplicate rows and out-of-order updates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit each key once over the stream's lifetime, assuming rows with the same key are duplicates."""
    return _deduplicate_map_side(stream, key_cols).dropDuplicates(list(key_cols))


def to_changelog(
    stream: DataFrame, key_col: str, version_col: str, n_blocks: int
) -> DataFrame:
    """Convert versioned rows to a changelog whose signed sums reflect the latest version of each key.

    A new highest version is emitted with ``sign`` 1, and the version it replaces is retracted with
    ``sign`` -1. Duplicates and stale versions are dropped. All columns must be non-null
    integers.

    State is hash-partitioned by key into ``n_blocks`` blocks, so Python is called once per block regardless
    of the key distribution. ``n_blocks`` must not change for the lifetime of a checkpoint.
    """
    columns = [
        key_col,
        version_col,
        *(name for name in stream.columns if name not in (key_col, version_col)),
    ]

    def update_block_state(
        _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = np.frombuffer(
            state.get[0] if state.exists else b"", np.int64
        ).reshape(-1, len(columns))
        current = previous
        is_new = np.zeros(len(previous), bool)
        for batch in batches:
            rows = np.vstack([current, batch[columns].to_numpy(np.int64)])
            # A stable sort keeps a stored row ahead of its duplicates.
            order = np.argsort(-rows[:, 1], kind="stable")
            latest_indices = order[np.unique(rows[order, 0], return_index=True)[1]]
            current = rows[latest_indices]
            is_new = np.append(is_new, np.ones(len(batch), bool))[latest_indices]
        if is_new.any():
            state.update((current.tobytes(),))
            added = current[is_new]
            retracted = previous[np.isin(previous[:, 0], added[:, 0])]
            signs = np.repeat([1, -1], [len(added), len(retracted)])
            yield pd.DataFrame(
                np.column_stack([np.vstack([added, retracted]), signs]),
                columns=[*columns, "sign"],
            )

    schema = ", ".join(f"`{name}` bigint" for name in (*columns, "sign"))
    block_id = pmod(xxhash64(key_col), lit(n_blocks))
    blocks = (
        _deduplicate_map_side(stream, [key_col], version_col)
        .withColumn("_block", block_id)
        .groupBy("_block")
    )
    return blocks.applyInPandasWithState(
        update_block_state, schema, "rows binary", "append", GroupStateTimeout.NoTimeout
    )


def _deduplicate_map_side(
    stream: DataFrame, key_cols: Sequence[str], version_col: str | None = None
) -> DataFrame:
    """Deduplicate each Arrow batch by key, keeping the highest version if ``version_col`` is given.

    Stateful operators have no map-side combine. This step shrinks a hot key's rows by a factor of
    thousands before the shuffle sends them all to a single task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = (
                batch.sort_by([(version_col, "descending")]) if version_col else batch
            )
            keys = pa.table(sorted_batch.select(list(key_cols))).append_column(
                "_row", [np.arange(len(sorted_batch))]
            )
            first_indices = keys.group_by(list(key_cols), use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield sorted_batch.take(first_indices["_row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema)
