"""Remove passages that occur more than once in a corpus, using a count-min sketch as a prefilter.

Documents are shuffled once into blocks, and word windows are hash-partitioned into shards. Each block
then makes two round trips to the shards, each returning a bitmask with one bit per window:

1. The block sends its count-min sketch in sparse form, 4 bytes per window. Each shard merges the sketches
   from all blocks and flags candidate duplicates. The sketch never undercounts, so none are missed.
2. The block sends 128-bit fingerprints for the candidates only. Each shard groups them to confirm duplicates.

The merged sketch stays sharded, so it scales with the corpus, never saturates and is never
broadcast. A block emits the same window at most twice, so frequent passages cannot skew a shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from riskframe.llm.arrays import (
    sizes_to_offsets,
    owners,
    run_start_mask,
    mix64,
    to_list_array,
    window_hashes,
    window_starts,
)
from riskframe.llm.words import Words, select_id_and_text, text_chunks

_MIN_BLOCK_BYTES = 4 << 20
_MAX_BLOCK_BYTES = 64 << 20
_BLOCKS_PER_SHARD = 4

_SKETCHES_SCHEMA = "block int, shard int, keys binary"
_DUPLICATE_FLAGS_SCHEMA = "block int, shard int, marks binary"
_CANDIDATES_SCHEMA = "block int, shard int, marks binary, fingerprints binary"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start:long,end:long>>, kept_text binary"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, block_bytes: int | None = None
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including those
    within one document and in duplicate rows. Duplicates are detected on the original input, and two
    windows are considered equal when their 128-bit fingerprints match.

    Each input row, even with a null id, produces one row with ``doc_id``, ``n_words``, ``n_removed``,
    ``removed`` (ranges of word positions, end exclusive) and ``kept_text`` (the remaining words, joined by
    single spaces). A null text has no words, and nothing is removed from a text shorter than the window.

    ``block_bytes`` is the amount of text a task processes at a time; it needs about 30 times that in memory.
    By default it scales from 4 MB to 64 MB with the corpus size, to limit the number of block-to-shard rows.
    """
    texts = select_id_and_text(docs)
    total_bytes = texts.agg(F.sum(length("text") + 1)).first()[0] or 1
    block_bytes = block_bytes or min(
        max(32 * math.isqrt(total_bytes), _MIN_BLOCK_BYTES), _MAX_BLOCK_BYTES
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    processor = _BlockProcessor(window, math.ceil(n_blocks / _BLOCKS_PER_SHARD))

    # All three passes reuse this shuffle.
    block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int")
    blocks = texts.withColumn("block", block_id).repartition("block").groupBy("block")

    sketches = blocks.applyInArrow(
        lambda rows: processor.sketch(rows), _SKETCHES_SCHEMA
    )
    candidate_flags = (
        sketches.groupBy("shard")
        .applyInArrow(_flag_candidate_duplicates, _DUPLICATE_FLAGS_SCHEMA)
        .groupBy("block")
    )
    candidates = blocks.cogroup(candidate_flags).applyInArrow(
        lambda rows, flags: processor.suspects(rows, flags), _CANDIDATES_SCHEMA
    )
    duplicate_flags = (
        candidates.groupBy("shard")
        .applyInArrow(_confirm_duplicates, _DUPLICATE_FLAGS_SCHEMA)
        .groupBy("block")
    )
    cleaned = blocks.cogroup(duplicate_flags).applyInArrow(
        lambda rows, flags: processor.remove(rows, flags), _RESULT_SCHEMA
    )
    return cleaned.withColumn("kept_text", col("kept_text").cast("string"))


class CountMinSketch:
    """A count-min sketch in which each 32-bit key hashes to one counter per row."""

    def __init__(self, width: int, depth: int = 4) -> None:
        self._counters = np.zeros((depth, width), np.uint32)
        self._factors = mix64(np.arange(depth)) | np.uint64(1)

    def merge(self, keys: np.ndarray) -> None:
        """Merge another sketch, given in sparse form as the keys it counted."""
        for row, buckets in zip(self._counters, self._cells(keys)):
            np.add.at(row, buckets, np.uint32(1))

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Return an upper bound on the count of each key."""
        return np.minimum.reduce(
            [
                row.take(buckets)
                for row, buckets in zip(self._counters, self._cells(keys))
            ]
        )

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        return _hash_to_bucket(
            self._factors[:, None] * mix64(keys), self._counters.shape[1]
        )


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map hashes to buckets in ``[0, n_buckets)``, preserving sort order."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )


def _pack_bits(mask: np.ndarray) -> bytes:
    return np.packbits(mask).tobytes()


def _unpack_bits(bitmask: bytes, count: int | None = None) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmask, np.uint8), count=count).view(bool)


def _flag_candidate_duplicates(sketches: pa.Table) -> pa.Table:
    """Merge one shard's sketches and flag the windows with an estimated count above 1."""
    keys_by_block = [
        np.frombuffer(keys, np.uint32) for keys in sketches["keys"].to_pylist()
    ]
    # With a width of two counters per key, about 1 in 40 unique windows is a false positive.
    merged = CountMinSketch(width=2 * sum(map(len, keys_by_block)))
    for keys in keys_by_block:
        merged.merge(keys)
    bitmasks = [_pack_bits(merged.estimate(keys) > 1) for keys in keys_by_block]
    return sketches.select(["block", "shard"]).append_column(
        "marks", pa.array(bitmasks, pa.binary())
    )


def _confirm_duplicates(suspects: pa.Table) -> pa.Table:
    """Group one shard's candidates by fingerprint and clear the flags of those that occur only once."""
    fingerprints_by_block = [
        np.frombuffer(part, np.uint64).reshape(-1, 2)
        for part in suspects["fingerprints"].to_pylist()
    ]
    high, low = np.concatenate(fingerprints_by_block).T
    order = np.lexsort((low, high))
    group_ids = np.cumsum(run_start_mask(high[order], low[order]))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = np.bincount(group_ids)[group_ids] > 1

    bitmasks = []
    split_offsets = sizes_to_offsets([len(part) for part in fingerprints_by_block])[
        1:-1
    ]
    for bitmask, block_flags in zip(
        suspects["marks"].to_pylist(), np.split(is_duplicate, split_offsets)
    ):
        mask = _unpack_bits(bitmask)
        mask[np.flatnonzero(mask)] = block_flags
        bitmasks.append(_pack_bits(mask))
    return suspects.select(["block", "shard"]).append_column(
        "marks", pa.array(bitmasks, pa.binary())
    )


class _WindowIndex:
    """An index of a block's windows, sorted by fingerprint, with at most two entries per fingerprint.

    The entries are independent of row order, so every pass rebuilds the same ones.
    """

    def __init__(self, rows: pa.Table, window: int, n_shards: int) -> None:
        hashes_by_seed, n_words = ([], []), []
        for chunk in text_chunks(rows.to_batches()):
            words = Words.verbatim(chunk["text"].to_pylist())
            starts, _ = window_starts(words.bounds, window)
            n_words.append(np.diff(words.bounds))
            for seed, hashes in enumerate(hashes_by_seed):
                hashes.append(window_hashes(words.hashes(seed), window)[starts])
        high, low = map(np.concatenate, hashes_by_seed)

        order = np.argsort(high)
        is_run_start = run_start_mask(high[order], low[order])
        if not np.array_equal(is_run_start, run_start_mask(high[order])):
            # Distinct windows collide on the high 64 bits, so sort by the full fingerprint.
            order = np.lexsort((low, high))
            is_run_start = run_start_mask(high[order], low[order])

        self.word_bounds = sizes_to_offsets(np.concatenate(n_words))
        self._order = order
        self._is_entry = is_run_start | np.roll(is_run_start, 1)
        self.high, self.low = high[order[self._is_entry]], low[order[self._is_entry]]
        self.shard_bounds = np.searchsorted(
            _hash_to_bucket(self.high, n_shards), np.arange(n_shards + 1)
        )

    def marked(self, shard: int, bitmask: bytes) -> np.ndarray:
        """Return the indices of the entries flagged in a shard's bitmask."""
        start, end = self.shard_bounds[shard : shard + 2]
        return start + np.flatnonzero(_unpack_bits(bitmask, end - start))

    def marked_windows(self, flags: pa.Table) -> np.ndarray:
        """Return a boolean mask, in text order, of the windows whose entries are flagged."""
        is_flagged = np.zeros(len(self.high), bool)
        for row in flags.to_pylist():
            is_flagged[self.marked(row["shard"], row["marks"])] = True
        window_mask = np.empty(len(self._order), bool)
        window_mask[self._order] = is_flagged[np.cumsum(self._is_entry) - 1]
        return window_mask


@dataclass(frozen=True)
class _BlockProcessor:
    """Per-block logic for the three passes: build the sketch, fingerprint candidates and remove duplicates."""

    window: int
    n_shards: int

    def sketch(self, rows: pa.Table) -> pa.Table:
        index = _WindowIndex(rows, self.window, self.n_shards)
        keys = index.low.astype(np.uint32)
        offsets = index.shard_bounds
        shards = np.flatnonzero(np.diff(offsets))
        return _build_shard_rows(
            rows,
            shards,
            keys=[
                keys[offsets[shard] : offsets[shard + 1]].tobytes() for shard in shards
            ],
        )

    def suspects(self, rows: pa.Table, candidate_flags: pa.Table) -> pa.Table:
        index = _WindowIndex(rows, self.window, self.n_shards)
        shards = candidate_flags["shard"].to_pylist()
        bitmasks = candidate_flags["marks"].to_pylist()
        candidates_by_shard = map(index.marked, shards, bitmasks)
        fingerprints = [
            np.column_stack((index.high[entries], index.low[entries])).tobytes()
            for entries in candidates_by_shard
        ]
        return _build_shard_rows(
            rows, shards, marks=bitmasks, fingerprints=fingerprints
        )

    def remove(self, rows: pa.Table, duplicate_flags: pa.Table) -> pa.Table:
        index = _WindowIndex(rows, self.window, self.n_shards)
        offsets = index.word_bounds
        starts = window_starts(offsets, self.window)[0][
            index.marked_windows(duplicate_flags)
        ]
        coverage_deltas = np.zeros(offsets[-1] + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self.window] -= 1
        is_kept = np.cumsum(coverage_deltas[:-1]) == 0

        kept_texts = [
            b" ".join(compress(text.split(), is_kept[start:end].tobytes()))
            for text, start, end in zip(rows["text"].to_pylist(), offsets, offsets[1:])
        ]
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": np.diff(sizes_to_offsets(~is_kept)[offsets]),
                "removed": _removed_ranges(is_kept, offsets),
                "kept_text": pa.array(kept_texts, pa.binary()),
            }
        )


def _build_shard_rows(
    rows: pa.Table, shards: np.ndarray | list[int], **payload_columns: list[bytes]
) -> pa.Table:
    """Build one row per shard for this block, with the given binary payload columns."""
    key_columns = {
        "block": pa.repeat(rows["block"][0], len(shards)),
        "shard": pa.array(shards, pa.int32()),
    }
    return pa.table(
        key_columns
        | {
            name: pa.array(values, pa.binary())
            for name, values in payload_columns.items()
        }
    )


def _removed_ranges(is_kept: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    doc_indices = owners(offsets)
    run_starts = np.flatnonzero(run_start_mask(is_kept, doc_indices))
    is_removed = ~is_kept[run_starts]
    starts = run_starts[is_removed]
    ends = np.append(run_starts, len(is_kept))[1:][is_removed]
    doc_starts = offsets[doc_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(starts, offsets))
