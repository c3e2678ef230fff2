"""Detect benchmark items in training documents, including edited or reworded copies, using seed-and-extend.

Seeds are an item's rare word n-grams: their words are so infrequent in the corpus that a chance match
is unlikely. Rarity is deliberately not based on the n-gram's own count, which is highest for the most
leaked items, or on the number of items containing it, since many items may share a passage.
Passages around seed hits are joined to all items with those seeds, and each candidate pair is scored
by word-level Smith-Waterman alignment.

The corpus is scanned twice and never shuffled. The benchmark can be any size, because only Bloom
filters of its words and seeds are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from riskframe.llm.alignment import MATCH, best_local_alignment
from riskframe.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    concat_ranges,
    run_start_mask,
    to_list_array,
    window_hashes,
    window_starts,
)
from riskframe.llm.bloom import BloomFilter
from riskframe.llm.staging import working_space
from riskframe.llm.words import Words, select_id_and_text, text_chunks, utf8_text
from riskframe.operators.lookup import lookup_join
from riskframe.workspace import materialize

# Context searched on either side of the seed hits, as a multiple of the item's length.
_CONTEXT_LENGTH_FACTOR = 1.5
# Items that share a seed are hash-partitioned into blocks of roughly this size.
_ITEMS_PER_BLOCK = 16

_PASSAGES_SCHEMA = "doc_id long, words array<long>, starts array<int>, ends array<int>, seeds array<long>, places array<long>"


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for seed selection and leak detection.

    A seed is an n-gram of ``seed_words`` words. An n-gram qualifies if the product of its words' corpus
    frequencies is at most ``max_chance``, or if it is the rarest in some window of ``min_words`` words,
    which guarantees a seed in every such window. Each item's ``min_seeds`` rarest n-grams always qualify.
    Seeds are selected independently for each item.

    A matching word scores 2; a substitution, insertion or deletion costs 1. A leak must score at least
    ``min_similarity`` times the item's self-alignment score, and at least as much as ``min_words`` matching
    words (or the whole item, if shorter). A score equivalent to ``sure_words`` matches is always a leak.
    """

    seed_words: int = 3
    max_chance: float = 1e-8
    min_seeds: int = 4
    min_similarity: float = 0.4
    min_words: int = 8
    sure_words: int = 13


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the best alignment for each (``doc_id``, ``item_id``) pair where the item leaks into the document.

    Each row has a ``score``, a ``similarity`` from 0 to 1, and ``start`` and ``end`` code point offsets in
    the document. Ties go to the earliest match. Words are case-insensitive runs of letters and digits.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items with the same word sequence are
    deduplicated, keeping the lowest id. Items that are null or shorter than a seed never match. Rows
    that share a ``doc_id``, including null, are reported together.
    """
    texts = select_id_and_text(docs)
    with working_space(docs.sparkSession) as persist_result:
        items = materialize(_deduplicate_items(benchmark, rules.seed_words))
        seeds = materialize(_select_rare_seeds(items, texts, rules))
        seed_filter = BloomFilter.of(seeds, "seed")
        context_size = math.ceil(
            _CONTEXT_LENGTH_FACTOR
            * (items.agg(F.max(size("item_words"))).first()[0] or 0)
        )
        extracted = texts.mapInArrow(
            lambda batches: _extract_passages(
                batches, seed_filter, rules.seed_words, context_size
            ),
            _PASSAGES_SCHEMA,
        )
        passages = materialize(
            extracted.withColumn("passage", monotonically_increasing_id())
        )

        pairs = _find_candidate_pairs(passages, seeds)
        candidates = pairs.join(passages.drop("seeds", "places"), "passage").join(
            items.drop("ngrams"), "item"
        )
        aligned = candidates.mapInArrow(
            _align,
            "doc_id long, item_id long, full long, score long, start long, end long",
        )

        min_score = greatest(
            rules.min_similarity * col("full"), lit(MATCH * rules.min_words)
        )
        leaks = aligned.filter(
            col("score") >= least(min_score, col("full"), lit(MATCH * rules.sure_words))
        )
        alignment = struct(
            "score", (col("score") / col("full")).alias("similarity"), "start", "end"
        )
        best = min_by(alignment, struct(-col("score"), "start", "end", "full")).alias(
            "best"
        )
        return persist_result(
            leaks.groupBy("doc_id", "item_id")
            .agg(best)
            .select("doc_id", "item_id", "best.*")
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop rows whose ``doc_id`` has a benchmark leak, preserving all columns. Null is treated as a single id."""
    contaminated_ids = find_leaks(docs, benchmark, rules).select("doc_id").distinct()
    packed_rows = docs.select("doc_id", struct("*").alias("row"))
    return lookup_join(packed_rows, contaminated_ids, ["doc_id"], "left_anti").select(
        "row.*"
    )


def _deduplicate_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    def tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = Words.folded(chunk["text"].to_pylist())
            hashes, (starts, offsets) = words.hashes(), window_starts(
                words.bounds, seed_words
            )
            list_columns = [
                to_list_array(hashes, words.bounds),
                to_list_array(window_hashes(hashes, seed_words)[starts], offsets),
            ]
            yield pa.record_batch(
                [chunk["item_id"], *list_columns], ["item_id", "item_words", "ngrams"]
            )

    texts = benchmark.select(col("item_id").cast("long"), utf8_text())
    items = texts.mapInArrow(
        tokenize_items, "item_id long, item_words array<long>, ngrams array<long>"
    )
    distinct_items = (
        items.filter(size("ngrams") > 0)
        .groupBy("item_words", "ngrams")
        .agg(F.min("item_id").alias("item_id"))
    )
    return distinct_items.withColumn("item", xxhash64("item_words"))


def _select_rare_seeds(
    items: DataFrame, texts: DataFrame, rules: LeakRules
) -> DataFrame:
    """Select each item's rare n-grams and return distinct (``seed``, ``item``) pairs."""
    tokens = items.select("item", posexplode(arrays_zip("item_words", "ngrams")))
    tokens = tokens.select(
        "item",
        "pos",
        col("col.item_words").alias("word"),
        col("col.ngrams").alias("seed"),
    )
    word_filter = BloomFilter.of(tokens, "word")
    partial_counts = texts.select("text").mapInArrow(
        lambda batches: _count_words(batches, word_filter), "word long, n long"
    )
    counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    total_words = counts.filter(isnull("word")).agg(F.sum("n")).first()[0] or 0

    item_window = Window.partitionBy("item").orderBy("pos")
    frame_offset = max(rules.min_words - rules.seed_words, 0)
    log_frequency = log((coalesce("n", lit(0)) + 1) / (total_words + 1))
    log_chance = (
        F.sum(log_frequency)
        .over(item_window.rowsBetween(0, rules.seed_words - 1))
        .alias("log_chance")
    )
    scored = (
        tokens.join(counts, "word", "left")
        .select("item", "pos", "seed", log_chance)
        .dropna()
    )

    log_chance_col = col("log_chance")
    rank = row_number().over(Window.partitionBy("item").orderBy("log_chance", "pos"))
    forward_min = F.min(log_chance_col).over(item_window.rowsBetween(0, frame_offset))
    is_window_min = log_chance_col == F.max("least_ahead").over(
        item_window.rowsBetween(-frame_offset, 0)
    )
    is_seed = (
        (log_chance_col <= math.log(rules.max_chance))
        | is_window_min
        | (rank <= rules.min_seeds)
    )
    flagged = scored.withColumn("least_ahead", forward_min).withColumn(
        "is_seed", is_seed
    )
    return flagged.filter("is_seed").select("seed", "item").distinct()


def _find_candidate_pairs(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return (``passage``, ``item``) pairs that share a seed, with their ``first_hit`` and ``last_hit`` positions.

    Seeds that belong to the same set of items form a group, and a passage is joined once per group
    regardless of how many of its seeds it contains. The join key is salted by splitting each group's items
    into blocks, which limits per-row fan-out to one block and spreads skewed seeds across tasks.
    """
    n_blocks = ceil(count("*") / _ITEMS_PER_BLOCK).alias("n_blocks")
    groups = materialize(
        seeds.groupBy("seed").agg(bit_xor("item").alias("group"), n_blocks)
    )
    members = seeds.join(groups, "seed").withColumn("block", pmod("item", "n_blocks"))
    blocks = materialize(
        members.groupBy("group", "block").agg(collect_set("item").alias("items"))
    )

    hits = passages.select(
        "passage", inline(arrays_zip("seeds", "places")).alias("seed", "place")
    )
    group_hits = hits.join(groups, "seed").groupBy("passage", "group", "n_blocks")
    group_hits = group_hits.agg(
        F.min("place").alias("first_hit"), F.max("place").alias("last_hit")
    )
    salted_hits = group_hits.withColumn(
        "block", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    pairs = (
        salted_hits.join(blocks, ["group", "block"])
        .withColumn("item", explode("items"))
        .groupBy("passage", "item")
    )
    return pairs.agg(
        F.min("first_hit").alias("first_hit"), F.max("last_hit").alias("last_hit")
    )


def _count_words(
    batches: Iterator[pa.RecordBatch], word_filter: BloomFilter
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch counts of words that pass ``word_filter``, plus the total word count under a null key."""
    for batch in batches:
        partial_counts = []
        for chunk in text_chunks([batch]):
            hashes = Words.folded(chunk["text"].to_pylist()).hashes()
            words, counts = np.unique(
                hashes[word_filter.passing(hashes)].view(np.int64), return_counts=True
            )
            partial_counts.append(pa.table({"word": words, "n": counts}))
            partial_counts.append(
                pa.table({"word": pa.nulls(1, pa.int64()), "n": [len(hashes)]})
            )
        batch_counts = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield from batch_counts.select(["word", "n_sum"]).rename_columns(
            ["word", "n"]
        ).to_batches()


def _extract_passages(
    batches: Iterator[pa.RecordBatch],
    seed_filter: BloomFilter,
    seed_words: int,
    context_size: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the passages within ``context_size`` words of a candidate seed, with the seeds and their positions."""
    for chunk in text_chunks(batches):
        words = Words.folded(chunk["text"].to_pylist())
        hashes = words.hashes()
        ngrams = window_hashes(hashes, seed_words)
        hits = seed_filter.passing(ngrams)
        doc_indices = np.searchsorted(words.bounds, hits, "right") - 1
        in_bounds = hits + seed_words <= words.bounds[doc_indices + 1]
        hits = hits[in_bounds]
        doc_indices = doc_indices[in_bounds]

        is_first_hit = run_start_mask(doc_indices)
        is_first_hit[1:] |= np.diff(hits) > 2 * context_size
        hit_offsets = np.append(np.flatnonzero(is_first_hit), len(hits))
        doc_indices = doc_indices[is_first_hit]
        passage_starts = np.maximum(
            hits[is_first_hit] - context_size, words.bounds[doc_indices]
        )
        sizes = (
            np.minimum(
                hits[hit_offsets[1:] - 1] + context_size, words.bounds[doc_indices + 1]
            )
            - passage_starts
        )
        word_indices = concat_ranges(passage_starts, sizes)
        offsets = sizes_to_offsets(sizes)
        origins = np.repeat(words.origins[doc_indices], sizes)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "words": to_list_array(hashes[word_indices], offsets),
                "starts": to_list_array(
                    (words.starts[word_indices] - origins).astype(np.int32), offsets
                ),
                "ends": to_list_array(
                    (words.ends[word_indices] - origins).astype(np.int32), offsets
                ),
                "seeds": to_list_array(ngrams[hits], hit_offsets),
                "places": to_list_array(
                    hits - np.repeat(passage_starts, np.diff(hit_offsets)), hit_offsets
                ),
            }
        )


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (words, offsets), (item_words, item_offsets) = from_list_array(
            batch["words"]
        ), from_list_array(batch["item_words"])
        starts = from_list_array(batch["starts"])[0]
        ends = from_list_array(batch["ends"])[0]
        context_sizes = np.ceil(_CONTEXT_LENGTH_FACTOR * np.diff(item_offsets)).astype(
            np.int64
        )
        search_starts = offsets[:-1] + np.maximum(
            batch["first_hit"].to_numpy() - context_sizes, 0
        )
        search_ends = np.minimum(
            offsets[:-1] + batch["last_hit"].to_numpy() + context_sizes, offsets[1:]
        )

        items = np.split(item_words, item_offsets[1:-1])
        alignments = [
            best_local_alignment(item, words[start:end])
            for item, start, end in zip(items, search_starts, search_ends)
        ]
        scores, match_starts, match_ends = np.array(alignments, np.int64).T
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "item_id": batch["item_id"],
                "full": MATCH * np.diff(item_offsets),
                "score": scores,
                "start": starts[search_starts + match_starts].astype(np.int64),
                "end": ends[search_starts + match_ends - 1].astype(np.int64),
            }
        )
