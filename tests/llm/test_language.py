"""Test word-based language identification and its character n-gram fallback for out-of-vocabulary words."""

import math

import pytest

from riskframe.llm import language
from riskframe.llm.language import identify_languages, learn_languages
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, table, with_edge_case_rows

SCHEMA = "lang string, text string"
SYLLABLES = {
    "aa": "ka lo mi nu pe ra".split(),
    "bb": "sch ung ei ä keit ra".split(),
    "cc": "да не по ст ов".split(),
}


def make_labelled_texts(lang, seeds, n_words):
    return [
        (lang, " ".join(generate_words(seed, n_words, SYLLABLES[lang])))
        for seed in seeds
    ]


def predict(spark, model, texts):
    rows = identify_languages(
        table(spark, [(None, text) for text in texts], SCHEMA), model
    ).collect()
    assert len(rows) == len(texts)
    predictions_by_text = {row.text: tuple(row.language) for row in rows}
    return [predictions_by_text[text] for text in texts]


@pytest.mark.parametrize("max_entries", [1_000_000, 300])
def test_classifies_held_out_texts_unseen_words_and_edge_cases(spark, max_entries):
    train_rows = [
        row for lang in SYLLABLES for row in make_labelled_texts(lang, range(20), 50)
    ]
    train_rows += [
        (None, "zzz " * 500),
        ("aa", None),
        ("bb", ""),
        ("dd", "123"),
        train_rows[0],
    ]
    model = learn_languages(table(spark, train_rows, SCHEMA), max_entries=max_entries)
    assert (
        model.languages == list(SYLLABLES)
        and sum(len(keys) for keys, _, _ in model.tables) <= max_entries
    )

    held_out = [
        row
        for lang in SYLLABLES
        for row in make_labelled_texts(lang, range(100, 110), 6)
        + make_labelled_texts(lang, [0], 60_000)
    ]
    held_out += [
        (lang, "".join(syllables * 2).upper() + "!")
        for lang, syllables in SYLLABLES.items()
    ]
    non_alpha_texts = [None, "", " 12, 34! ", "😀", "́", None]
    predictions = predict(
        spark, model, [text for _, text in held_out] + non_alpha_texts
    )
    assert [lang for lang, _ in predictions[: len(held_out)]] == [
        lang for lang, _ in held_out
    ]
    assert all(0.5 < score <= 1 for _, score in predictions[: len(held_out)])
    assert predictions[len(held_out) :] == [("und", 0.0)] * len(non_alpha_texts)


def test_known_word_overrides_char_ngrams_and_ties_resolve_to_first_language(spark):
    model = learn_languages(
        table(spark, [("aa", "xxxx xxxx xxxxx xxxxx"), ("bb", "xxx oo oo oo")], SCHEMA)
    )
    word_pred, ngram_pred, char_pred, tie_pred = predict(
        spark, model, ["xxx", "xxxxxxx", "qoq", "中"]
    )
    # The word has the model's minimum frequency, so it is ten times as likely in "bb" as in "aa", where it is unseen.
    assert word_pred[0] == "bb" and math.isclose(word_pred[1], 10 / 11, rel_tol=1e-6)
    assert (ngram_pred[0], char_pred[0], tie_pred) == ("aa", "bb", ("aa", 0.5))


@pytest.mark.parametrize("max_entries", [0, 300])
def test_predictions_are_independent_of_broadcast_limit(
    spark, nothing_is_small, max_entries
):
    train_rows = [
        row for lang in SYLLABLES for row in make_labelled_texts(lang, range(20), 50)
    ]
    # Add a rare word with another language's n-grams, and a word that is frequent in one language but rare in another.
    train_rows += [("bb", "kalominupe"), ("aa", "both " * 40), ("cc", "both")]
    texts = [
        "kalominupe",
        "both",
        "both kalominupe kalominupe",
        "kalominupe",
        "kakakakakasch",
        "qkalq",
        "qkaq",
        "qäq",
    ]
    texts += [
        text
        for lang in SYLLABLES
        for _, text in make_labelled_texts(lang, range(100, 120), 2)
    ] + EDGE_CASE_TEXTS
    train_df = table(spark, train_rows, SCHEMA)
    expected = predict(spark, learn_languages(train_df), texts)

    model = learn_languages(train_df, max_entries=max_entries)
    actual = predict(spark, model, texts)
    assert actual[0][0] == "bb"
    assert actual == [
        (lang, pytest.approx(score, rel=1e-6)) for lang, score in expected
    ]
    assert identify_languages(train_df, model).columns == train_df.columns


def test_rare_words_are_looked_up_only_when_they_can_change_the_prediction(
    spark, monkeypatch
):
    looked_up_words = set()
    original_word_gains = language._word_gains

    def word_gains_spy(words, model):
        looked_up_words.update(row.text.decode() for row in words.collect())
        return original_word_gains(words, model)

    monkeypatch.setattr(language, "_word_gains", word_gains_spy)
    train_df = table(
        spark,
        [("aa", "kalo " * 50 + "minu"), ("bb", "schung " * 50 + "keit eiung äsch")],
        SCHEMA,
    )
    texts = [
        "kalo " * 200 + "keit minu unseen",
        "kalo kalo eiung",
        "kalo " * 200 + "äsch " * 600,
    ]
    expected = predict(spark, learn_languages(train_df), texts)
    confident_pred, short_text_pred, flipped_pred = actual = predict(
        spark, learn_languages(train_df, max_entries=2), texts
    )
    assert actual == [
        (lang, pytest.approx(score, rel=1e-12)) for lang, score in expected
    ]
    assert (
        confident_pred == expected[0] == ("aa", 1.0)
        and short_text_pred[1] < 1
        and flipped_pred[0] == "bb"
    )
    assert looked_up_words == {"eiung", "äsch"}


@pytest.mark.parametrize("max_entries", [1_000_000, 2])
def test_dropping_text_column_preserves_predictions_at_any_margin(spark, max_entries):
    train_df = table(
        spark, [("aa", "kalo " * 50 + "minu"), ("bb", "schung " * 50 + "keit")], SCHEMA
    )
    texts = [
        "kalo " * n_known + "schungschung " * n_unseen
        for n_known in range(0, 150, 5)
        for n_unseen in (0, 1, 5, 20, 80)
    ]
    docs_df = table(spark, with_edge_case_rows(texts))
    expected_df = identify_languages(docs_df, learn_languages(train_df)).drop("text")
    actual_df = identify_languages(
        docs_df, learn_languages(train_df, max_entries=max_entries), keep_text=False
    )
    assert (
        actual_df.dtypes == expected_df.dtypes and actual_df.count() == docs_df.count()
    )
    assert {
        row.doc_id: (*row.language, row.language.score == 1)
        for row in actual_df.collect()
    } == {
        row.doc_id: (
            row.language.lang,
            pytest.approx(row.language.score, rel=1e-5),
            row.language.score == 1,
        )
        for row in expected_df.collect()
    }


def test_empty_tables(spark):
    model = learn_languages(table(spark, [], SCHEMA))
    assert (
        predict(spark, model, ["some words"]) == [("und", 0.0)]
        and predict(spark, model, []) == []
    )
