"""Test that exactly the words in repeated windows are removed, regardless of how the corpus is partitioned."""

from collections import Counter

import pytest

from riskframe.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import generate_words, table, with_edge_case_rows
from tests.support import assert_same_rows


def brute_force(rows, window):
    words_by_doc = [(text or "").encode().split() for _, text in rows]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        kept_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        ).decode()
        yield doc_id, len(words), len(removed_indices), sorted(
            removed_indices
        ), kept_text


def make_corpus():
    shared_passage = generate_words(1, 35)
    short_passage = generate_words(2, 34)
    texts = [
        generate_words(seed, 20) + shared_passage + generate_words(-seed - 0.5, 5)
        for seed in range(10, 70)
    ]
    texts += [
        short_passage + ["a"],
        ["b"] + short_passage,
        [word.upper() for word in shared_passage],
        ["echo"] * 36,
        ["once"] * 35,
    ]
    texts += [
        generate_words(3, 40) + ["and"] + generate_words(3, 40),
        generate_words(4, 30_000) + shared_passage,
        generate_words(5, 20),
        generate_words(5, 20),
    ]
    return with_edge_case_rows(
        [" ".join(words) for words in texts]
        + ["\t" + "\r\n ".join(shared_passage) + "\x0c"]
    )


@pytest.mark.parametrize("window, block_bytes", [(35, None), (35, 8_000), (1, 50_000)])
def test_matches_brute_force(spark, window, block_bytes):
    rows = make_corpus()
    cleaned_rows = remove_repeated_passages(
        table(spark, rows), window, block_bytes
    ).collect()
    actual = [
        (*row[:3], [i for span in row.removed for i in range(*span)], row.kept_text)
        for row in cleaned_rows
    ]
    assert_same_rows(actual, brute_force(rows, window))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_corpus_without_windows(spark, rows):
    assert_same_rows(
        remove_repeated_passages(table(spark, rows)).collect(), brute_force(rows, 35)
    )


def test_texts_are_shuffled_once(spark, small_dir):
    cleaned_df = remove_repeated_passages(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    cleaned_df.collect()
    final_plan = (
        cleaned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1 and final_plan.count("ReusedExchange") == 2
