"""Test distributed ordering, quantile and lookup operators against pure-Python reference results."""

import math
import random
import statistics
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskframe.operators import lookup, profiling
from riskframe.operators.drift import compute_psi
from riskframe.operators.labelling import label_by_median
from riskframe.operators.ordering import (
    RANGE_COL,
    ValueRanges,
    with_row_numbers,
    with_running_totals,
)
from riskframe.operators.quantiles import exact_medians, quantile_cuts
from riskframe.sources.records import from_records
from tests.support import assert_same_rows

VALUES = st.one_of(st.sampled_from([0.0, -0.0, 1.0, None]), st.floats(-1e9, 1e9))


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), VALUES), max_size=120))
def test_exact_medians(spark, rows):
    groups = {group for group, value in rows if value is not None}
    expected = [
        (
            name,
            statistics.median(
                x for group, x in rows if group == name and x is not None
            ),
        )
        for name in groups
    ]
    assert_same_rows(
        exact_medians(
            from_records(spark, rows, "g string, x double"), "x", ["g"]
        ).collect(),
        expected,
    )


def test_quantile_cuts_preserve_duplicates(spark):
    rng = random.Random(1)
    values = sorted(rng.choice([5.0, rng.uniform(0, 10)]) for _ in range(3001))
    cuts = [values[math.ceil(k * len(values) / 10) - 1] for k in range(1, 10)]
    expected = [
        (cut, len(values), sum(value <= cut for value in values)) for cut in cuts
    ]
    assert (
        sorted(
            quantile_cuts(
                from_records(spark, zip(values), "x double"), "x", 10
            ).collect()
        )
        == expected
    )


def test_score_at_median_is_labelled_negative(spark):
    df = from_records(spark, zip([1.0, 2.0, 2.0, 3.0, None]), "score double")
    assert [row.label for row in label_by_median(df, "score").collect()] == [
        0,
        0,
        0,
        1,
        None,
    ]


def test_ranges_are_balanced_for_skewed_values(spark):
    skewed_df = spark.range(60_000).select(
        expr("if(id % 3 = 0, 0.5, if(id % 100 = 1, id, 0.7 + id * 1e-13)) AS x")
    )
    counts_df = (
        ValueRanges.balanced(skewed_df, "x")
        .assign(skewed_df.distinct(), "x")
        .groupBy(RANGE_COL)
        .count()
    )
    assert (
        counts_df.agg(F.max("count")).first()[0] < 0.04 * skewed_df.distinct().count()
    )


@pytest.mark.parametrize(
    "cuts", [(0.0,), (2.0, 2.5, 3.0, 40.0), tuple(map(float, range(50)))]
)
def test_running_totals_are_independent_of_range_boundaries(spark, cuts):
    rng, expected = random.Random(2), []
    for group in ("a", None):
        values = sorted(rng.sample(range(-5, 60), 30), reverse=True)
        counts = [rng.randint(0, 4) for _ in values]
        rows = zip(values, counts, accumulate(counts), [*counts[1:], None])
        expected += [
            (group, value, count, cumsum, sum(counts), n_next)
            for value, count, cumsum, n_next in rows
        ]
    df = from_records(
        spark, [row[:3] for row in expected], "g string, x bigint, n bigint"
    )
    totals_df = with_running_totals(
        ValueRanges(cuts).assign(df, "x"), "x", ["n"], ["g"]
    )
    assert_same_rows(
        totals_df.select("g", "x", "n", "n_so_far", "n_total", "n_next").collect(),
        expected,
    )


def test_row_numbers_are_consecutive_across_partitions(spark, session_settings):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["a", "a", "b", None]),
            rng.choice([None, 7, 7, rng.randrange(20)]),
            i,
        )
        for i in range(900)
    ]
    expected = []
    for group in ("a", "b", None):
        sorted_rows = sorted(
            (row for row in rows if row[0] == group),
            key=lambda row: (row[1] is not None, row[1:]),
        )
        expected += [
            (*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)
        ]
    numbered_df = with_row_numbers(
        from_records(spark, rows, "g string, x bigint, id bigint"),
        ["x", "id"],
        "n",
        ["g"],
    )
    assert_same_rows(numbered_df.collect(), expected)


@pytest.mark.parametrize(
    ("limit", "value"),
    [("MAX_SMALL_ROWS", 3), ("MAX_SMALL_ROWS", 2), ("MAX_SMALL_BYTES", 10)],
)
def test_lookup_join_returns_all_matches_within_and_above_size_limits(
    spark, monkeypatch, limit, value
):
    monkeypatch.setattr(lookup, limit, value)
    names_df = from_records(
        spark, [(1, "one"), (2, "two"), (None, "none")], "key bigint, name string"
    )
    assert lookup.materialize_summary(names_df).isLocal() == (value == 3)
    joined_df = lookup.lookup_join(
        from_records(spark, zip([1, 1, 2, 3, None]), "key bigint"),
        names_df,
        ["key"],
        "left",
    )
    assert_same_rows(
        joined_df.collect(),
        [(1, "one"), (1, "one"), (2, "two"), (3, None), (None, "none")],
    )


def test_profile_matches_describe_including_nan(spark):
    df = from_records(
        spark,
        [(1.0, 4, 0), (math.nan, 6, 0), (None, 11, None)],
        "x double, y bigint, outcome int",
    )
    summary_rows = df.describe("x", "y").collect()
    expected = [
        (name, row.summary, float(row[name]))
        for name in ("x", "y")
        for row in summary_rows
    ]
    expected += [("*", "rows", 3.0), ("*", "columns", 3.0), ("x", "missing", 2.0)]
    expected += [("outcome", "count_0", 2.0), ("outcome", "count_null", 1.0)]
    assert_same_rows(
        profiling.profile(
            df, described=["x", "y"], checked=["x"], label="outcome"
        ).collect(),
        expected,
    )


def test_psi_is_zero_for_identical_data_and_detects_drift(spark):
    baseline_df = spark.range(1000).selectExpr("id AS x")
    assert compute_psi(baseline_df, baseline_df, ["x"]).collect() == [
        ("x", 1000, 1000, 0.0)
    ]
    assert (
        compute_psi(baseline_df, baseline_df.selectExpr("x + 300 AS x"), ["x"])
        .first()
        .psi
        > 0.25
    )
