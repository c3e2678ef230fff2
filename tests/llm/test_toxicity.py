"""Test that the classifier chain learns each toxicity category from labels and generalizes to held-out documents."""

import numpy as np
from pyspark.sql.functions import col

from riskframe.llm.toxicity import build_category_targets, fit_chain, predict_categories
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, table, with_edge_case_rows

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic examples of abusive text.
TOXIC_TEXTS = {0: "you IDIOT!", 1: "I will strangle you"}


def test_predicts_categories_for_held_out_and_edge_case_rows(spark):
    texts = [
        " ".join(
            [
                *generate_words(i, 20),
                TOXIC_TEXTS.get(i % 8, "I will thank you"),
                *generate_words(-i - 0.5, 20),
            ]
        )
        for i in range(400)
    ]
    texts.append(" ".join([*["thank you"] * 30_000, "idiotic"]))
    rows = with_edge_case_rows(texts)
    labels = [(i, int(i % 8 in TOXIC_TEXTS)) for i in range(300)] + [
        (0, 1),
        (300, None),
        (None, 1),
        (401, 1),
        (9999, 1),
    ]
    docs_df = table(spark, rows)
    chain = fit_chain(
        docs_df,
        table(spark, labels, LABEL_SCHEMA),
        build_category_targets(),
        max_rows=280,
    )

    predictions = predict_categories(docs_df, chain).collect()
    assert len(predictions) == len(rows)
    actual = {
        row.doc_id: [name[2:] for name, p in list(row.asDict().items())[1:] if p > 0.5]
        for row in predictions
    }
    expected = {0: ["insult", "toxic"], 1: ["threat", "toxic"]}
    assert [actual[doc_id] for doc_id in range(300, 401)] == [
        expected.get(doc_id % 8, []) for doc_id in range(300, 401)
    ]
    assert not any(
        actual[doc_id] for doc_id in [None, *range(401, 401 + len(EDGE_CASE_TEXTS))]
    )


def test_chain_weights_upstream_predictions_by_out_of_fold_performance(spark):
    flags = np.random.default_rng(0).random((400, 2)) < 0.2
    texts = [
        " ".join([*generate_words(i, 60), "signal" * int(has_signal)])
        for i, (_, has_signal) in enumerate(flags)
    ]
    labels_df = table(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(flags.tolist())],
        "doc_id long, coin boolean, real boolean",
    )
    targets = {
        "coin": col("coin"),
        "coin_again": col("coin"),
        "real": col("real"),
        "real_again": col("real"),
    }
    chain = fit_chain(table(spark, enumerate(texts)), labels_df, targets)
    noise_weight = chain.weights[1][-1]
    signal_weight = chain.weights[3][-1]
    assert noise_weight < 1 and signal_weight > 3


def test_empty_tables(spark):
    docs_df = table(spark, [(1, "you idiot")])
    chain = fit_chain(docs_df, table(spark, [], LABEL_SCHEMA), build_category_targets())
    assert predict_categories(docs_df, chain).collect() == [
        (1, 0.0, 0.0, 0.0, 0.0, 0.0)
    ]
    assert predict_categories(table(spark, []), chain).collect() == []
