"""Test near-duplicate clustering against brute-force pairwise alignment."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import regex

from riskframe.llm.components import connected_components
from riskframe.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from riskframe.llm.order_minhash import OrderMinHash
from riskframe.sources.records import from_records
from tests.llm.corpus import (
    apply_random_edits,
    generate_words,
    table,
    with_edge_case_rows,
)
from tests.llm.test_kernels import edit_distance


def shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return (
        [hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))]
        if words
        else [hash(text or "")]
    )


def brute_force(rows):
    doc_shingles = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    cluster_ids = {doc_id: doc_id for doc_id in doc_shingles}
    for left, right in combinations(doc_shingles, 2):
        max_length = max(len(doc_shingles[left]), len(doc_shingles[right]))
        overlap = Counter(doc_shingles[left]) & Counter(doc_shingles[right])
        if (
            cluster_ids[left] != cluster_ids[right]
            and 5 * overlap.total() >= 4 * max_length
        ):
            if 5 * edit_distance(doc_shingles[left], doc_shingles[right]) <= max_length:
                min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
                cluster_ids = {
                    doc_id: min_id if label == max_id else label
                    for doc_id, label in cluster_ids.items()
                }
    return sorted(
        (doc_id, cluster_ids[doc_id]) for doc_id, _ in rows if doc_id is not None
    )


def make_corpus():
    base = generate_words(1, 120)
    boilerplate = generate_words(2, 80)
    long_doc = generate_words(3, 220)
    texts = [base, *(apply_random_edits(base, seed % 9, seed) for seed in range(45))]
    texts += [boilerplate + generate_words(seed, 30) for seed in range(100, 130)]
    texts += [long_doc[shift : shift + 100] for shift in range(0, 120, 12)]
    texts += [
        base[60:] + base[:60],
        ["la"] * 50,
        ["la"] * 46,
        ["la"] * 20,
        ["One", "two"],
        ["one,", "TWO!"],
        ["!!"],
    ]
    random.Random(0).shuffle(texts)
    return with_edge_case_rows([" ".join(words) for words in texts])


@pytest.mark.parametrize("block_texts", [512, 4])
def test_matches_brute_force_across_block_sizes(spark, block_texts):
    rows = make_corpus()
    assert sorted(
        near_duplicate_classes(table(spark, rows), block_texts=block_texts).collect()
    ) == brute_force(rows)


def test_links_pairs_that_collide_only_in_an_oversized_bucket(spark):
    minhash = OrderMinHash(sketch_size=1, n_sketches=1)
    boilerplate = generate_words(1, 70)
    texts = [
        " ".join([*boilerplate, *generate_words(doc_id // 2 + 10, 30), f"end{doc_id}"])
        for doc_id in range(60)
    ]
    buckets = minhash.sketches(*minhash.shingles([text.encode() for text in texts]))[
        :, 0
    ]
    assert Counter(buckets.tolist()).most_common(1)[0][1] >= 20
    expected = [
        (i, i - i % 2 if buckets[i] == buckets[i - i % 2] else i) for i in range(60)
    ]
    assert (
        sorted(
            near_duplicate_classes(
                table(spark, enumerate(texts)), minhash, block_texts=3
            ).collect()
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_doc = generate_words(1, 40_000)
    rows = [
        (7, " ".join(long_doc)),
        (3, " ".join(apply_random_edits(long_doc, 300, 1))),
        (9, "alone"),
        (9, "alone"),
        (None, "x"),
    ]
    docs_df = table(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and sorted(
        row[:2] for row in deduped_df.collect()
    ) == [rows[1], rows[2]]


def test_empty_table(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_sketches_are_sensitive_to_word_order_and_repetition():
    minhash = OrderMinHash(shingle_words=1, sketch_size=2, n_sketches=200)
    words = generate_words(1, 200)
    texts = [words, words[::-1], words * 4, apply_random_edits(words, 4, 1)]
    sketches = minhash.sketches(
        *minhash.shingles([" ".join(text).encode() for text in texts])
    )
    reversed_match_rate, repeated_match_rate, edited_match_rate = np.mean(
        sketches[1:] == sketches[0], axis=1
    )
    assert (
        reversed_match_rate < 0.2
        and repeated_match_rate < 0.2
        and edited_match_rate > 0.8
    )


def test_connected_components_on_long_path_and_large_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7000, 7000),
    ]
    roots = dict(
        connected_components(
            from_records(spark, edges, "one long, other long")
        ).collect()
    )
    assert roots == {node: 0 for node in range(1, 60)} | {
        node: 100 for node in [*range(101, 400), 500]
    }
