"""Pack pieces into fixed-capacity sequences using bulk-synchronous best-fit bin packing.

Each superstep sorts the pending pieces and the gaps (free space in open sequences) by descending size
and matches them with a stack: each gap is pushed, and each piece pops the top gap, the smallest that
fits it. The stack is never materialized. The sorted rows are split into ranges, a prefix sum over the
range counts gives each range's starting depth, and a row's rank within its range gives the stack
level that it pushes or pops. Rows of the same size and kind thus get different levels, and a piece's gap
is the preceding row on its level. Gaps are then updated, and unmatched pieces carry over to the next superstep.

A gap is pushed once for each copy it could hold of the largest pending piece that fits it, and new
sequences are opened only when a lower bound proves them necessary. The number of supersteps is
therefore small, and does not grow with the number of pieces.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from riskframe.llm.staging import working_space
from riskframe.operators.ordering import partition_sum, cumulative_sum
from riskframe.workspace import materialize

_RUN_KEYS = ["size", "is_piece"]
_RANGE_KEYS = [*_RUN_KEYS, "stripe"]

_STRIPES_PER_PARTITION = 2


def pack_best_fit(
    pieces: DataFrame, capacity: int, min_stripe_rows: int = 500
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are filled contiguously from offset 0 up to at most ``capacity``. Existing columns with these
    two names are replaced; all others are preserved. Duplicate rows are packed separately, and ties are
    broken by input order. Rows whose length is null, below 1 or above the capacity get nulls.
    To limit skew, frequent sizes are salted into stripes for ranking. The target stripe size is half an
    average shuffle partition or ``min_stripe_rows``, whichever is larger.
    """
    spark = pieces.sparkSession
    length = when(col("length").between(1, capacity), col("length").cast("long"))
    wrapped = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), length.alias("size")
    )
    with working_space(spark) as persist:
        indexed = persist(wrapped.withColumn("id", monotonically_increasing_id()))
        state = indexed.filter(isnotnull("size")).select(
            "id", "size", lit(True).alias("is_piece")
        )
        assignment_dfs = [
            spark.range(0).select(
                "id", col("id").alias("sequence_id"), col("id").alias("offset")
            )
        ]
        n_sequences = 0
        while (counts := _count_by_size(state, capacity))[1].any():
            gap_counts, piece_counts = counts
            n_new = _min_new_sequences(gap_counts, piece_counts)
            new_gaps = spark.range(n_sequences, n_sequences + n_new).select(
                "id", lit(capacity), lit(False)
            )
            n_sequences += n_new
            gap_counts[capacity] += n_new

            active = state.union(new_gaps).filter(
                col("size") >= int(np.flatnonzero(piece_counts)[0])
            )
            updated = materialize(
                _fill_gaps(
                    active,
                    _match_pieces_to_gaps(
                        active, gap_counts, piece_counts, min_stripe_rows
                    ),
                    capacity,
                )
            )
            assignment_dfs.append(
                updated.filter(isnotnull("offset")).select(
                    "id", "sequence_id", "offset"
                )
            )
            state = updated.filter(isnull("offset")).select("id", "size", "is_piece")
        assignments = persist(reduce(lambda acc, df: acc.union(df), assignment_dfs))
    # A shuffle hash join built on the narrow side avoids sorting the payload columns.
    return indexed.join(assignments.hint("shuffle_hash"), "id", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its pieces' concatenated ``ids`` and their ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = (
        packed.filter(isnotnull("sequence_id")).groupBy("sequence_id").agg(parts)
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _count_by_size(df: DataFrame, capacity: int) -> np.ndarray:
    """Return size histograms of the gaps (row 0) and pieces (row 1), for sizes up to ``capacity``."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for size, is_piece, count in df.groupBy(*_RUN_KEYS).count().collect():
        counts[int(is_piece), size] = count
    return counts


def _min_new_sequences(gap_counts: np.ndarray, piece_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed for the larger pieces, based on total size and count.

    Much smaller pieces are excluded for now, so that they can fill the gaps left by the larger ones.
    """
    sizes = np.arange(len(gap_counts))
    capacity = len(gap_counts) - 1
    max_size = np.flatnonzero(piece_counts)[-1]
    piece_counts = piece_counts * (
        sizes > (capacity // 2 if max_size > capacity // 2 else max_size // 3)
    )
    deficit, n_pieces, n_gaps = (
        np.cumsum(x[::-1])[::-1]
        for x in ((piece_counts - gap_counts) * sizes, piece_counts, gap_counts)
    )
    count_bounds = (
        (n_pieces[size] - n_gaps[size::size].sum()) / (capacity // size)
        for size in np.flatnonzero(piece_counts)
    )
    return math.ceil(max(0, deficit.max() / capacity, *count_bounds))


def _match_pieces_to_gaps(
    df: DataFrame,
    gap_counts: np.ndarray,
    piece_counts: np.ndarray,
    min_stripe_rows: int,
) -> DataFrame:
    """Return each piece with the ``sequence_id`` of its best-fit gap, or null if no remaining gap fits it."""
    striped, ranges = _split_into_ranges(
        df, np.stack((gap_counts, piece_counts)), min_stripe_rows
    )
    depths = df.sparkSession.createDataFrame(_stack_depths(ranges, piece_counts))
    rank = row_number().over(Window.partitionBy(*_RANGE_KEYS).orderBy("id")) - 1
    ranked = striped.withColumn("rank", rank).join(broadcast(depths), _RANGE_KEYS)

    depth = col("depth") + col("rank") * col("step")
    min_level = greatest(depth, "floor") + 1
    max_level = depth + col("step")
    levels = when(col("is_piece"), array(depth)).when(
        min_level <= max_level, sequence(min_level, max_level)
    )
    level_window = Window.partitionBy("level").orderBy(desc("size"), "is_piece")
    prev_gap_id = lag(when(~col("is_piece"), col("id"))).over(level_window)
    events = ranked.select("id", *_RUN_KEYS, explode(levels).alias("level"))
    return events.select("id", *_RUN_KEYS, prev_gap_id.alias("sequence_id")).filter(
        "is_piece"
    )


def _split_into_ranges(
    df: DataFrame, counts: np.ndarray, min_stripe_rows: int
) -> tuple[DataFrame, pa.Table]:
    """Salt frequent sizes with a ``stripe`` column. Return the salted rows and the ``count`` of each range."""
    kinds, sizes = np.nonzero(counts)
    runs = {"size": sizes, "is_piece": kinds == 1}
    target_stripes = _STRIPES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_stripes = -(
        -counts[kinds, sizes] // max(min_stripe_rows, counts.sum() // target_stripes)
    )
    if n_stripes.max() == 1:
        ranges = pa.table(
            runs | {"stripe": np.zeros_like(sizes), "count": counts[kinds, sizes]}
        )
        return df.withColumn("stripe", lit(0)), ranges
    striped = df.join(
        broadcast(df.sparkSession.createDataFrame(pa.table(runs | {"n": n_stripes}))),
        _RUN_KEYS,
    )
    striped = striped.select(
        "id", *_RUN_KEYS, pmod(xxhash64("id"), "n").alias("stripe")
    )
    return striped, striped.groupBy(*_RANGE_KEYS).count().toArrow()


def _stack_depths(ranges: pa.Table, piece_counts: np.ndarray) -> pa.Table:
    """Compute each range's starting ``depth``, depth change per row (``step``) and minimum later depth (``floor``).

    Levels at or below ``floor`` are never popped, so gaps need not be replicated to them.
    """
    ranges = ranges.sort_by(
        [("size", "descending"), ("is_piece", "ascending"), ("stripe", "ascending")]
    )
    sizes, is_piece, counts = (
        ranges[name].to_numpy() for name in ("size", "is_piece", "count")
    )
    largest_fitting = np.maximum.accumulate(
        np.where(piece_counts > 0, np.arange(len(piece_counts)), 0)
    )[sizes]
    pushes = np.where(largest_fitting > 0, sizes // np.maximum(largest_fitting, 1), 0)
    steps = np.where(is_piece, -1, pushes)
    end_depths = np.cumsum(steps * counts)
    cols = {
        "depth": end_depths - steps * counts,
        "step": steps,
        "floor": np.minimum.accumulate(end_depths[::-1])[::-1],
    }
    return pa.table({name: ranges[name] for name in _RANGE_KEYS} | cols)


def _fill_gaps(df: DataFrame, matched: DataFrame, capacity: int) -> DataFrame:
    """Assign matched pieces an ``offset`` and update each gap's ``size``. Gaps and unmatched pieces get null offsets."""
    is_piece, size = col("is_piece"), col("size")
    combined = matched.unionByName(
        df.filter(~is_piece).withColumn("sequence_id", col("id"))
    )
    loads = combined.withColumn("load", when(is_piece, size).otherwise(capacity - size))
    # Give each unmatched piece its own window partition to avoid skew on the null key.
    null_salt = when(isnull("sequence_id"), col("id"))
    sequence_window = Window.partitionBy("sequence_id", "alone").orderBy(
        "is_piece", desc("size"), "id"
    )
    offset = when(
        is_piece & isnull("alone"), cumulative_sum("load", sequence_window) - size
    )
    new_size = when(is_piece, size).otherwise(
        capacity - partition_sum("load", sequence_window)
    )
    return loads.withColumn("alone", null_salt).select(
        "id", "is_piece", "sequence_id", offset.alias("offset"), new_size.alias("size")
    )
