"""Test that exact and near-duplicates of benchmark items are detected without flagging clean documents."""

import pytest

from riskframe.llm import bloom
from riskframe.llm.decontamination import LeakRules, drop_contaminated, find_leaks
from tests.llm.corpus import (
    apply_random_edits,
    generate_words,
    table,
    with_edge_case_rows,
)
from tests.llm.test_kernels import local_alignment_score

ITEM_SCHEMA = "item_id long, text string"
TEMPLATE = "which of the following is true".split()
ITEMS = [TEMPLATE + generate_words(seed, 30) for seed in range(20)]


def benchmark(spark):
    edge_cases = [
        (90, None),
        (91, ""),
        (92, "of the"),
        (93, " ".join(ITEMS[0]).upper()),
        (0, " ".join(ITEMS[0])),
    ]
    return table(spark, [*enumerate(map(" ".join, ITEMS)), *edge_cases], ITEM_SCHEMA)


@pytest.mark.parametrize("filter_bits", [None, 64])
def test_matches_brute_force_alignment(spark, monkeypatch, filter_bits):
    if filter_bits:
        monkeypatch.setattr(bloom, "_MAX_BITS", filter_bits)
    texts = [
        generate_words(100 + n, 20)
        + apply_random_edits(ITEMS[n], n, n)
        + generate_words(200 + n, 20)
        for n in range(14)
    ]
    texts += [generate_words(300 + n, 5) + ITEMS[15][6:28] for n in range(40)]
    texts += [TEMPLATE + generate_words(400 + n, 30) for n in range(20)]
    texts += [
        ITEMS[16][10:22],
        ITEMS[19][10:23],
        ITEMS[17] + generate_words(500, 300) + ITEMS[18],
    ]
    scores = {
        (doc_id, item_id): local_alignment_score(ITEMS[item_id], text)
        for doc_id, text in enumerate(texts)
        for item_id in range(len(ITEMS))
    }

    leaks = find_leaks(
        table(spark, with_edge_case_rows(map(" ".join, texts))), benchmark(spark)
    ).collect()
    assert {row[:2]: row.score for row in leaks} == {
        pair: score for pair, score in scores.items() if score >= 2 * 13
    }
    assert len(leaks) == 14 + 40 + 3


@pytest.mark.parametrize("n_items", [20, 150])
def test_reports_leak_for_every_item_sharing_a_passage(
    spark, nothing_is_small, n_items
):
    # The passage, its questions and the edited copies are synthetic.
    passage = generate_words(600, 50)
    items = [passage + generate_words(700 + n, 10) for n in range(n_items)]
    texts = [
        passage,
        generate_words(601, 20) + passage + generate_words(602, 10),
        apply_random_edits(passage, 8, 0),
        passage[20:33],
        items[7],
    ]
    texts += [passage[20:32], generate_words(603, 60)]
    scores = {
        (doc_id, item_id): local_alignment_score(items[item_id], text)
        for doc_id, text in enumerate(texts)
        for item_id in range(n_items)
    }

    docs = table(spark, list(enumerate(map(" ".join, texts))))
    leaks = find_leaks(
        docs, table(spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA)
    ).collect()
    assert len(leaks) == 5 * n_items
    assert {row[:2]: row.score for row in leaks} == {
        pair: score for pair, score in scores.items() if score >= 2 * 13
    }


def test_span_uses_code_point_offsets_at_end_of_long_text(spark):
    prefix = "😀 é " + " ".join(generate_words(1000, 50_000)) + " «"
    leaked_text = ", ".join(ITEMS[3]).title()
    (leak,) = find_leaks(
        table(spark, [(1, f"{prefix}{leaked_text}».")]), benchmark(spark)
    ).collect()
    assert leak == (1, 3, 72, 1.0, len(prefix), len(prefix + leaked_text))


def test_detects_item_with_only_common_words(spark):
    item = "to be or not to be"
    docs = table(
        spark,
        [
            (1, f"so {item} then"),
            (2, "be to not or be to " * 50),
            (None, item),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(
        docs, table(spark, [(None, item)], ITEM_SCHEMA), LeakRules()
    )
    assert clean_df.columns == docs.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [2, 3]


def test_empty_tables(spark):
    assert find_leaks(table(spark, []), benchmark(spark)).collect() == []
    assert (
        drop_contaminated(
            table(spark, [(1, "some few words")]), table(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
