"""Tests that approximate and randomized jobs stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from riskframe.plans import (
    datasets,
    preparation,
    profiles,
    scorer_reports,
    scorer_reports_sql,
    shared_sql,
)
from tests import brute_force as brute
from tests.support import assert_same_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_binned_auc_is_close_to_exact_auc(spark, data_dir):
    exact = [
        row.values()
        for row in run_sql(scorer_reports_sql.GRADED_AUC, data_dir)
        .drop(["grade"])
        .to_pylist()
    ]
    assert_same_rows(
        scorer_reports.binned_auc(spark, data_dir).collect(), exact, absolute=0.002
    )


def test_downsampled_roc_curve_is_close_to_exact_curve(spark, data_dir):
    exact = (
        run_sql(scorer_reports_sql.ROC_POINTS, data_dir)
        .to_pandas()
        .dropna()
        .sort_values("point_no")
    )
    downsampled = (
        scorer_reports.thinned_roc_curve(spark, data_dir)
        .toPandas()
        .sort_values("point_no")
    )
    assert set(downsampled.scorer) == set(exact.scorer)
    for scorer, points in downsampled.groupby("scorer"):
        assert points.point_no.tolist() == list(range(201))
        assert points.fpr.tolist() == [i / 200 for i in range(201)]
        assert (
            points.tpr.is_monotonic_increasing
            and points.tpr.iloc[0] >= 0
            and points.tpr.iloc[-1] == 1
        )
        # On a monotonically increasing curve, the nearest point is the one with the same FPR + TPR.
        curve = exact[exact.scorer == scorer]
        nearest_fpr = np.interp(
            points.fpr + points.tpr, curve.fpr + curve.tpr, curve.fpr
        )
        assert np.abs(nearest_fpr - points.fpr).max() <= 0.005


def test_approximate_median_splits_scores_evenly(spark, data_dir):
    scores_sql = f"SELECT profile_id, {shared_sql.SCORECARD} + coalesce(score_offset, 0) AS score FROM credit_profiles"
    expected = run_sql(f"{scores_sql} WHERE isfinite(score)", data_dir).to_pylist()
    rows = datasets.approx_median_label(spark, data_dir).collect()
    assert {row.profile_id: row.score for row in rows} == {
        row["profile_id"]: row["score"] for row in expected
    }
    assert len({row.cutoff for row in rows}) <= 1
    assert all(row.label == (row.score > row.cutoff) for row in rows)
    assert sum(row.score < row.cutoff for row in rows) <= 0.501 * len(rows) + 1
    assert sum(row.score > row.cutoff for row in rows) <= 0.501 * len(rows) + 1


def test_approximate_percentiles_have_bounded_rank_error(spark, data_dir):
    applicants = brute.read_rows(data_dir, "applicants")
    rows = profiles.approx_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (name, pct) for name in brute.NUMERIC_COLUMNS for pct in profiles.PERCENTILES
    )
    for name, pct, n_finite, value in rows:
        finite_values = np.array(
            [
                row[name]
                for row in applicants
                if row[name] is not None and math.isfinite(row[name])
            ]
        )
        assert n_finite == len(finite_values)
        if n_finite == 0:
            assert value is None
        else:
            assert value in finite_values
            assert np.sum(finite_values < value) <= (pct / 100 + 0.001) * n_finite + 1
            assert np.sum(finite_values <= value) >= (pct / 100 - 0.001) * n_finite - 1


def test_keyless_split_is_complete_unbiased_and_deterministic(
    spark, data_dir, reported
):
    rows, rerun_rows = (
        preparation.random_split_keyless(spark, data_dir).collect() for _ in range(2)
    )
    score_log = brute.read_rows(data_dir, "score_log")
    source_counts = Counter(
        repr((row["applicant_id"], row["scorer"], row["prob_good"], row["label"]))
        for row in score_log
    )
    assert Counter(repr(row[:4]) for row in rows) == source_counts
    assert repr(rows) == repr(rerun_rows)

    n_train = sum(row.split == "train" for row in rows)
    assert reported("random split")[0] == {
        "train": n_train,
        "test": len(rows) - n_train,
    }
    for column in ("scorer", "label"):
        train_counts = Counter(row[column] for row in rows if row.split == "train")
        for value, size in Counter(row[column] for row in rows).items():
            assert abs(train_counts[value] - 0.75 * size) <= 2.5 * math.sqrt(size)
