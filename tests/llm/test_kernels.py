"""The array routines inside tasks agree with plain Python."""

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    best_local_alignment,
    is_within_edit_distance,
)
from riskframe.llm.arrays import mix64, window_hashes
from riskframe.llm.logistic import SparseRows, fit_logistic, sigmoid
from riskframe.llm.repeated_passages import CountMinSketch
from riskframe.llm.words import Words

TEXTS = st.lists(st.text("aAbé7 \t\n\x0b\x00\x1c.😀中́ ", max_size=20), max_size=5)
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=70)


def same_partition(one, other):
    return len(one) == len(other) and len(set(one)) == len(set(other)) == len(
        set(zip(one, other))
    )


def edit_distance(one, other):
    row = list(range(len(other) + 1))
    for i, x in enumerate(one, 1):
        above, row = row, [i]
        for j, y in enumerate(other):
            row.append(min(above[j] + (x != y), above[j + 1] + 1, row[j] + 1))
    return row[-1]


def local_alignment_score(one, other):
    row, best = [0] * (len(other) + 1), 0
    for x in one:
        above, row = row, [0]
        for j, y in enumerate(other):
            row.append(
                max(
                    0,
                    above[j] + (MATCH if x == y else MISMATCH),
                    above[j + 1] + GAP,
                    row[j] + GAP,
                )
            )
        best = max(best, *row)
    return best


@settings(deadline=None)
@given(TEXTS)
def test_verbatim_words_have_equal_hashes_exactly_when_they_are_equal(texts):
    expected = [text.encode().split() for text in texts]
    words = Words.verbatim([text.encode() for text in texts])
    assert np.diff(words.bounds).tolist() == [len(some) for some in expected]
    assert same_partition(words.hashes().tolist(), sum(expected, []))


@settings(deadline=None)
@given(TEXTS)
def test_folded_words_are_the_lower_case_runs_of_letters_and_digits(texts):
    expected = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()) for text in texts]
    words = Words.folded([text.encode() for text in texts])
    assert words.spelled() == sum(expected, [])
    assert np.diff(words.bounds).tolist() == [len(some) for some in expected]
    assert same_partition(
        words.hashes(first_units=2).tolist(), [word[:2] for word in words.spelled()]
    )


@settings(deadline=None)
@given(SEQUENCES, st.integers(1, 9))
def test_window_hashes_are_equal_exactly_when_the_windows_are(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert same_partition(
        window_hashes(mix64(np.array(values)), width).tolist(), windows
    )


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_banded_alignment_decides_exactly_at_the_edit_distance(one, other):
    distance = edit_distance(one, other)
    assert is_within_edit_distance(np.array(one), np.array(other), distance)
    assert not is_within_edit_distance(np.array(one), np.array(other), distance - 1)


def test_band_widens_for_a_far_shift():
    values = np.arange(1, 1001)
    assert is_within_edit_distance(
        values[:900], values[100:], 200
    ) and not is_within_edit_distance(values[:900], values[100:], 199)


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_local_alignment_finds_the_best_score_within_the_span_that_it_reports(
    item, passage
):
    score, start, end = best_local_alignment(np.array(item), np.array(passage))
    assert (
        score
        == local_alignment_score(item, passage)
        == local_alignment_score(item, passage[start:end])
    )


def test_count_min_sketch_never_underestimates_and_clears_most_single_keys():
    keys = (
        np.random.default_rng(1)
        .permutation(np.r_[np.arange(20_000), np.arange(500)])
        .astype(np.uint32)
    )
    sketch = CountMinSketch(width=2 * len(keys))
    for part in np.array_split(keys, 7):
        sketch.merge(part)
    estimates = sketch.estimate(np.arange(20_000, dtype=np.uint32))
    assert (estimates >= np.bincount(keys)).all()
    assert 0 < (estimates[500:] > 1).mean() < 0.04


def test_logistic_fit_has_no_gradient_left():
    draw = np.random.default_rng(2)
    rows = SparseRows.of_indicators(
        draw.integers(0, 10, 600), np.arange(0, 601, 2), 10
    ).with_column(1.0)
    targets = draw.random(300)
    counts = draw.integers(1, 4, 300)
    weights = fit_logistic(rows, targets, counts, ridge=1.0, steps=1000)
    assert (
        np.abs(
            rows.transposed_times(counts * (sigmoid(rows.times(weights)) - targets))
            + weights
        ).max()
        < 1e-3
    )
