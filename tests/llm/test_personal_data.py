"""Test that base PII spans match their regexes exactly and that weak supervision detects spans the regexes miss.

All names, addresses and numbers in this module are synthetic test data.
"""

import random
import re

import numpy as np
import pytest

from riskframe.llm.personal_data import (
    estimate_reliabilities,
    find_personal_data,
    fit_span_model,
    mask_personal_data,
)
from tests.llm.corpus import generate_words, table, with_edge_case_rows
from tests.support import assert_same_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return 12 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


BASE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}

MASKING_CASES = {
    "Dear Maria Garcia, thanks.": "Dear [NAME], thanks.",
    "Call me at (415) 555-0134 today": "Call me at [PHONE] today",
    "write to jo.doe [at] example [dot] org now": "write to [EMAIL] now",
    "SSN: 078-05-1120.": "SSN: [NATIONAL_ID].",
    "IBAN DE89 3704 0044 0532 0130 00 please": "IBAN [IBAN] please",
    "She lives at 12 Baker Street, alone": "She lives at [ADDRESS], alone",
    "﻿😀 a@example.com﻿ é +1 (415) 555-0134 😀": "﻿😀 [EMAIL]﻿ é [PHONE] 😀",
    "4111 1111 1111 1111": "[CARD]",
    "x 10.0.0.1@example.com y": "x [EMAIL] y",
}
CLEAN_TEXTS = [
    "Licensed under the GNU General Public License, version 3.",
    "The Royal Albert Hospital opened 2021-03-04, order 1234 5678 9012 3456, build 300.1.2.3.",
    "We sold 120 000 000 units in 3 Big Steps.",
]


def find_base_spans(text):
    matches = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, (pattern, is_valid)) in enumerate(BASE_PATTERNS.items())
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    names = [word.title() for word in generate_words(1, 80)]
    greetings = [
        f"Greetings, {first_name} {last_name} said so"
        for first_name, last_name in zip(["John", "Anna"] * 20, names)
    ]
    places = [
        f"{word} {first} {second} {word}"
        for word, first, second in zip(generate_words(2, 40), names[40:], names)
    ]
    return fit_span_model(
        table(
            spark,
            with_edge_case_rows([*MASKING_CASES, *CLEAN_TEXTS, *greetings, *places]),
        )
    )


def test_base_spans_match_reference_regexes_on_random_and_pathological_texts(
    spark, model
):
    rng = random.Random(0)
    fragments = [
        *"@.-+ ()_é😀\n01",
        "a",
        "b.c",
        "a@b.c",
        "255",
        "256",
        "007",
        "1.2.3.4",
        "4111111111111111",
        "+44 20 7946",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1 " * 40_000,
        "a@b" + ".c" * 40_000,
        "+1" + " " * 40_000,
        "é 1.2.3.4 " * 3_000,
    ]
    rows = with_edge_case_rows(texts)
    detections = find_personal_data(table(spark, rows), model).collect()
    actual = [
        (doc_id, [(s.kind, s.start, s.end) for s in spans if s.is_base])
        for doc_id, spans in detections
    ]
    assert_same_rows(actual, [(doc_id, find_base_spans(text)) for doc_id, text in rows])


def test_masks_only_personal_data(spark, model):
    rows = with_edge_case_rows([*MASKING_CASES, *CLEAN_TEXTS])
    docs_df = table(spark, rows)
    masked_df = mask_personal_data(docs_df, model)
    assert masked_df.columns == docs_df.columns
    assert_same_rows(
        [row[:2] for row in masked_df.collect()],
        [(doc_id, MASKING_CASES.get(text, text)) for doc_id, text in rows],
    )
    assert not re.search(
        "Python|Arrow|Pandas", masked_df._jdf.queryExecution().executedPlan().toString()
    )


def test_classifier_learns_context_cue_not_covered_by_labeling_functions(spark, model):
    docs_df = table(
        spark, [(1, "Greetings, Zorya Quill said so"), (2, "near, Zorya Quill rose up")]
    )
    assert {
        row.doc_id: len(row.spans)
        for row in find_personal_data(docs_df, model).collect()
    } == {1: 1, 2: 0}


def test_expectation_maximization_recovers_reliabilities():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1, 1, 1], (30_000, 1))
    votes = np.where(
        rng.random((30_000, 4)) < reliabilities, true_labels, -true_labels
    ) * (rng.random((30_000, 4)) < 0.7)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        reliabilities, abs=0.02
    )


def test_empty_table(spark):
    prior_model = fit_span_model(table(spark, []))
    assert (
        set(prior_model.reliabilities.values()) == {0.8}
        and find_personal_data(table(spark, []), prior_model).collect() == []
    )
