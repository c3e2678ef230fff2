"""Tests for column expressions using hand-written inputs."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, transform

from riskframe.functions import csv_text, metrics, numeric
from riskframe.functions.scorecard import Bands
from riskframe.functions.splits import KeyedSplit
from riskframe.lending import AGE_BANDS, SCORECARD
from riskframe.sources.records import from_records
from riskframe.sources.tables import ATTRIBUTES_SCHEMA
from tests import brute_force as brute
from tests.made_up import DEFAULT_ATTRIBUTES


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over the given values of column ``x``."""

    def apply(expression, values, data_type="double"):
        return [
            row[0]
            for row in from_records(spark, zip(values), f"x {data_type}")
            .select(expression)
            .collect()
        ]

    return apply


def test_infinity_is_neither_missing_nor_finite(evaluate):
    values = [1.0, None, math.nan, math.inf, -math.inf]
    assert evaluate(numeric.is_missing("x"), values) == [
        False,
        True,
        True,
        False,
        False,
    ]
    assert evaluate(numeric.is_finite("x"), values) == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_rounding_matches_numpy(evaluate):
    values = [i / 10_000 for i in range(-200, 10_001)]
    assert (
        evaluate(numeric.round_half_even("x", 2), values)
        == np.round(values, 2).tolist()
    )
    assert evaluate(
        numeric.round_half_even("x", 2), [0.125, 0.375, None, math.inf]
    ) == [0.12, 0.38, None, math.inf]


def test_sigmoid_and_log_loss_are_stable_for_extreme_margins(evaluate):
    assert evaluate(numeric.sigmoid("x"), [-1e6, 0.0, 1e6]) == [0.0, 0.5, 1.0]
    loss = numeric.log_loss(col("x"), n_good=lit(2), n_bad=lit(1))
    assert evaluate(loss, [-1e6, 0.0, 1e6]) == pytest.approx(
        [2e6, 3 * math.log(2), 1e6]
    )


def test_age_band_lower_bounds_are_inclusive(evaluate):
    bands = evaluate(AGE_BANDS.of("x"), [29, 30, 49, 50, None], "bigint")
    assert bands == ["Young", "Middle", "Middle", "Senior", None]
    assert evaluate(AGE_BANDS.of("x"), [math.nan]) == [None]


@pytest.mark.parametrize(
    ("edges", "names"), [((1, 2), ("a", "b")), ((2, 1), ("a", "b", "c"))]
)
def test_inconsistent_bands_are_rejected(edges, names):
    with pytest.raises(ValueError, match="rising edges"):
        Bands(edges, names)


def test_scorecard_matches_expected_values(spark):
    overrides = [
        {},
        {"offset": 0.5},
        {"employment_type": "Self-Employed"},
        {"employment_type": None},
        {"age": None},
    ]
    overrides += [
        {"income": None},
        {"offset": math.nan},
        {"credit_utilization": math.inf},
    ]
    df = from_records(
        spark,
        [DEFAULT_ATTRIBUTES | override for override in overrides],
        f"{ATTRIBUTES_SCHEMA}, offset double",
    )
    scores = [row[0] for row in df.select(SCORECARD.score("offset")).collect()]
    assert scores[:5] == pytest.approx([4.0, 4.5, 3.4, 2.2, 4.0])
    assert scores[5:] == [None] * 3


@pytest.mark.parametrize("share", [0.0, 0.03, 0.7, 1.0])
def test_keyed_split_is_determined_by_key_hash(evaluate, share):
    keys = range(-50, 300)
    split = KeyedSplit("x", train_share=share, n_folds=5)
    assert evaluate(split.is_training(), keys, "bigint") == [
        brute.hash_fraction("split", key) < share for key in keys
    ]
    assert evaluate(split.fold(), keys, "bigint") == [
        int(5 * brute.hash_fraction("fold", key)) for key in keys
    ]


def test_auc_grade_lower_bounds_are_exclusive(evaluate):
    assert evaluate(metrics.auc_grade("x"), [0.86, 0.85, 0.75, None]) == [
        "excellent",
        "good",
        "needs tuning",
        None,
    ]


def test_direction_reports_zero_coefficient_as_decreasing(evaluate):
    assert evaluate(metrics.direction("x"), [0.1, 0.0, -0.1]) == [
        "increases",
        "decreases",
        "decreases",
    ]


def test_percent_and_decimal_formatting(evaluate):
    assert evaluate(metrics.format_percent("x"), [0.8341, 1.0, None]) == [
        "83.4%",
        "100.0%",
        None,
    ]
    assert evaluate(metrics.format_decimal("x", 4), [0.83417, None]) == ["0.8342", None]
    assert evaluate(metrics.format_decimal("x", 0), [3_000_000_000_000], "bigint") == [
        "3000000000000"
    ]


def test_csv_fields_follow_strict_quoting(evaluate):
    parsed_fields = transform(csv_text.split_fields(col("x")), csv_text.field_text)
    # The last three lines are intentionally malformed.
    lines = ["a,,b ", '"a,b","",c,', '"say ""hi"""', 'a"b,c', '"a"b,c', '"a,b']
    expected = [
        ["a", None, "b "],
        ["a,b", None, "c", None],
        ['say "hi"'],
        None,
        None,
        None,
    ]
    assert evaluate(parsed_fields, lines, "string") == expected
