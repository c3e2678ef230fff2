"""Cluster near-duplicate documents, using Order MinHash to find candidates and banded alignment to verify them.

Exact duplicates are collapsed first. Texts that share a sketch form an LSH bucket, and buckets with
the same minimum id (the ``leader``) are merged into a candidate group, so each text is shuffled a few
times rather than once per sketch. A task compares the texts in a bounded-size tile and emits only a
spanning set of edges.

A small group fits in one tile. An oversized group is split into blocks that each include the leader,
which connects large numbers of near duplicates at linear cost. To avoid missing edges between blocks,
texts outside the group's largest cluster are then compared with every block, unless too few of their
shingles occur in other clusters. This filter is exact and prunes texts that share only boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from riskframe.llm.arrays import to_list_array
from riskframe.llm.components import connected_components
from riskframe.llm.order_minhash import (
    ROUNDING_TOLERANCE,
    OrderMinHash,
    label_occurrences,
)
from riskframe.llm.staging import working_space
from riskframe.llm.words import select_id_and_text, text_chunks
from riskframe.operators.lookup import lookup_join
from riskframe.workspace import materialize

# When sizing blocks, this many shingles count as one additional text.
_SHINGLES_PER_TEXT = 2048


def near_duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash(), block_texts: int = 512
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its connected component of near duplicates.

    Null and empty texts are duplicates of each other. Rows with a null id are ignored, and duplicate rows
    produce duplicate results. If an id has several texts, the edges of all of them apply to that id.
    ``block_texts`` sets the block size; it does not change which candidates are compared.
    """
    texts = select_id_and_text(docs).filter(isnotnull("doc_id"))
    with working_space(docs.sparkSession) as persist:
        schema = "doc_id long, digest binary, size long, sketches array<long>"
        sketches = materialize(
            texts.mapInArrow(lambda batches: _compute_sketches(batches, method), schema)
        )
        deduplicated = sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            first("size").alias("size"),
            first("sketches").alias("sketches"),
        )
        unique_docs = materialize(deduplicated)
        members = materialize(_assign_lsh_buckets(unique_docs))
        candidate_texts = materialize(
            lookup_join(
                texts, members.select("doc_id").distinct(), ["doc_id"], "left_semi"
            )
        )

        block_counts = materialize(_count_blocks(members, block_texts, "n_blocks"))
        members = materialize(members.join(block_counts, "leader"))
        roots = connected_components(
            _find_duplicate_edges(_build_block_tiles(members), candidate_texts, method)
        )

        oversized_groups = members.filter(col("n_blocks") > 1)
        if not oversized_groups.isEmpty():
            oversized_groups = materialize(
                _with_class_id(oversized_groups, "doc_id", roots)
            )
            tiles = _build_cross_tiles(
                oversized_groups,
                _find_merge_candidates(oversized_groups, candidate_texts, method),
                block_texts,
            )
            roots = connected_components(
                roots.union(_find_duplicate_edges(tiles, candidate_texts, method))
            )

        clusters = materialize(
            _with_class_id(unique_docs, "doc_id", roots).select("digest", "class_id")
        )
        return persist(sketches.join(clusters, "digest").select("doc_id", "class_id"))


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row per cluster, the one with the lowest id, with all its columns. Rows with a null id are dropped."""
    clusters = near_duplicate_classes(docs, method)
    # Anti-join on the ids to drop, the smaller set, which avoids shuffling the texts as long as it is small enough.
    duplicate_ids = clusters.filter(col("doc_id") != col("class_id")).select("doc_id")
    packed_rows = docs.filter(isnotnull("doc_id")).select(
        "doc_id", struct("*").alias("row")
    )
    deduplicated = lookup_join(packed_rows, duplicate_ids, ["doc_id"], "left_anti")
    has_repeated_ids = (
        not clusters.groupBy("doc_id").count().filter(col("count") > 1).isEmpty()
    )
    return (
        deduplicated.dropDuplicates(["doc_id"]) if has_repeated_ids else deduplicated
    ).select("row.*")


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], method: OrderMinHash
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        shingles, offsets = method.shingles(chunk["text"].to_pylist())
        sketches = method.sketches(shingles, offsets)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "digest": [
                    xxhash.xxh3_128_digest(doc_shingles)
                    for doc_shingles in np.split(shingles, offsets[1:-1])
                ],
                "size": np.diff(offsets),
                "sketches": to_list_array(
                    sketches.ravel(), np.arange(len(chunk) + 1) * method.n_sketches
                ),
            }
        )


def _assign_lsh_buckets(unique_docs: DataFrame) -> DataFrame:
    """Pair each text with the ``leader`` of every bucket that it shares with another text."""
    entries = unique_docs.select("doc_id", "size", explode("sketches").alias("sketch"))
    buckets = entries.groupBy("sketch").agg(
        F.min("doc_id").alias("leader"), count("*").alias("count")
    )
    # Materialize first, because AQE only splits skewed keys when both sides of the join are plain inputs.
    shared_buckets = materialize(buckets.filter(col("count") > 1).drop("count"))
    return (
        entries.join(shared_buckets, "sketch")
        .select("leader", "doc_id", "size")
        .distinct()
    )


def _count_blocks(members: DataFrame, block_texts: int, output_col: str) -> DataFrame:
    weight = F.sum(1 + col("size") / _SHINGLES_PER_TEXT)
    return members.groupBy("leader").agg(ceil(weight / block_texts).alias(output_col))


def _block_id(count_col: str) -> Column:
    return pmod(xxhash64("leader", "doc_id"), col(count_col))


def _all_block_ids(count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_col) - 1)


def _with_class_id(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, col(node_col) == col("node"), "left")
    return joined.select(*df.columns, coalesce("root", node_col).alias("class_id"))


def _build_block_tiles(members: DataFrame) -> DataFrame:
    is_leader = col("doc_id") == col("leader")
    block_ids = when(is_leader, _all_block_ids("n_blocks")).otherwise(
        array(_block_id("n_blocks"))
    )
    assignments = members.withColumn("block", explode(block_ids))
    return assignments.select(
        xxhash64("leader", "block").alias("tile"),
        "doc_id",
        col("doc_id").alias("class_id"),
    )


def _find_merge_candidates(
    oversized_groups: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the members outside their group's largest cluster that could still match another cluster."""
    cluster_sizes = oversized_groups.groupBy("leader", "class_id").count()
    largest_clusters = cluster_sizes.groupBy("leader").agg(
        F.max(struct("count", "class_id"))["class_id"].alias("class_id")
    )
    candidates = oversized_groups.join(
        materialize(largest_clusters), ["leader", "class_id"], "left_anti"
    )

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            shingles, offsets = method.shingles(chunk["text"].to_pylist())
            labelled = to_list_array(label_occurrences(shingles, offsets), offsets)
            yield chunk.select(["doc_id", "class_id"]).append_column(
                "shingles", labelled
            )

    member_texts = texts.join(
        materialize(oversized_groups.select("doc_id", "class_id").distinct()), "doc_id"
    )
    shingle_arrays = member_texts.mapInArrow(
        extract_shingles, "doc_id long, class_id long, shingles array<long>"
    )
    doc_shingles = shingle_arrays.select(
        "doc_id", "class_id", explode("shingles").alias("shingle")
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("class_id") < F.max("class_id")).alias("in_several")
    )
    shared_shingles = materialize(shingle_flags.filter("in_several").select("shingle"))
    overlap_counts = (
        doc_shingles.join(shared_shingles, "shingle", "left_semi")
        .groupBy("doc_id")
        .count()
    )
    meets_threshold = (
        col("count") >= method.similarity * col("size") - ROUNDING_TOLERANCE
    )
    return materialize(
        candidates.join(overlap_counts, "doc_id").filter(meets_threshold).drop("count")
    )


def _build_cross_tiles(
    oversized_groups: DataFrame, candidates: DataFrame, block_texts: int
) -> DataFrame:
    """Build one tile for each pair of merge-candidate block (``party``) and member block within a group."""
    candidate_block_counts = materialize(
        _count_blocks(candidates, block_texts, "n_parties")
    )
    member_rows = oversized_groups.join(candidate_block_counts, "leader").withColumn(
        "block", _block_id("n_blocks")
    )
    member_rows = member_rows.withColumn("party", explode(_all_block_ids("n_parties")))
    candidate_rows = candidates.join(candidate_block_counts, "leader").withColumn(
        "party", _block_id("n_parties")
    )
    candidate_rows = candidate_rows.withColumn(
        "block", explode(_all_block_ids("n_blocks"))
    )
    return member_rows.unionByName(candidate_rows).select(
        xxhash64("leader", "block", "party").alias("tile"), "doc_id", "class_id"
    )


def _find_duplicate_edges(
    tiles: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return edges between clusters that have near duplicates in the same tile."""

    def iter_shingled_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for chunk in text_chunks(batches):
            shingles, offsets = method.shingles(chunk["text"].to_pylist())
            yield from zip(
                chunk["tile"].to_pylist(),
                chunk["class_id"].to_pylist(),
                np.split(shingles, offsets[1:-1]),
            )

    def compare_within_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tile_rows in groupby(iter_shingled_rows(batches), itemgetter(0)):
            _, cluster_ids, sequences = zip(*tile_rows)
            if edges := list(method.links(cluster_ids, sequences)):
                yield pa.record_batch(
                    [list(endpoints) for endpoints in zip(*edges)], ["node", "root"]
                )

    tile_texts = (
        tiles.join(texts, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "class_id")
    )
    return tile_texts.mapInArrow(compare_within_tiles, "node long, root long")
