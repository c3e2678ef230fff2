"""Tests for small hand-computed cases and the metrics that jobs report alongside their results."""

import math
from datetime import date, datetime

import pytest

from riskframe.plans import preparation, profiles, scorer_reports, scoring
from tests import brute_force as brute
from tests.made_up import (
    DEFAULT_ATTRIBUTES,
    make_application,
    outcome,
    make_saved_model,
)
from tests.support import assert_same_rows, write_tables


def make_applicant(applicant_id, label=1, **overrides):
    return (
        {"applicant_id": applicant_id, "label": label} | DEFAULT_ATTRIBUTES | overrides
    )


def make_prediction(applicant_id, prob_good, label, scorer="a", month=1):
    return {
        "applicant_id": applicant_id,
        "scorer": scorer,
        "scored_at": datetime(2024, month, 5),
        "prob_good": prob_good,
        "label": label,
    }


def test_feature_drift(spark, tmp_path):
    baseline = [make_applicant(age, age=age) for age in range(1, 11)]
    applications = [
        make_application(1, age=1),
        *(make_application(app_id, revision=2, age=99) for app_id in range(5)),
    ]
    drift_df = profiles.feature_drift(
        spark, write_tables(tmp_path, applicants=baseline, applications=applications)
    )
    # Each bin holds 0.1 of the baseline. In the new data, the last bin holds 0.55 and the other nine 0.05 each.
    psi = 0.45 * math.log(5.5) - 9 * 0.05 * math.log(0.5)
    assert_same_rows(
        drift_df.filter("column_name = 'age'").collect(),
        [(date(2025, 1, 1), "age", 10, 5, psi)],
    )


def test_decline_reasons(spark, tmp_path):
    model = make_saved_model(
        1,
        intercept=-47.0,
        weights=[1, 0, 0, 0, 2, -4, -1, -1],
        deviations=[1, 1, 1, 1, 1, 2, 1, 0],
    )
    category_overrides = {"employment_type": "Unemployed", "age_group": None}
    applications = [
        make_application(1),
        make_application(
            2, age=36, repayment_history=4, num_existing_loans=6, **category_overrides
        ),
        make_application(3, age=30),
    ]
    data_dir = write_tables(
        tmp_path,
        saved_models=[model],
        applicants=[make_applicant(1)],
        applications=applications,
    )
    expected = [
        (2, 1, "num_existing_loans", -10.0),
        (2, 2, "age", -4.0),
        (2, 3, "repayment_history", -4.0),
        (3, 1, "age", -10.0),
    ]
    assert_same_rows(scoring.decline_reasons(spark, data_dir).collect(), expected)


def test_score_with_model_in_force(spark, tmp_path):
    odds_by_model = {(9, 1): 3, (2, 5): 1 / 4, (3, 5): 1}
    models = [
        make_saved_model(model_id, day, weights=[0] * 8, intercept=math.log(odds))
        for (model_id, day), odds in odds_by_model.items()
    ]
    rows = [make_application(day, day=day) for day in (0, 1, 4, 5, 5)] + [
        make_application(6, day=6, age=None)
    ]
    scored_df = scoring.score_with_model_in_force(
        spark, write_tables(tmp_path, saved_models=models, applications=rows)
    )
    expected = [
        (0, 1, None, None, None),
        (1, 1, 9, 0.75, 1),
        (4, 1, 9, 0.75, 1),
        (5, 1, 3, 0.5, 0),
        (6, 1, 3, None, None),
    ]
    assert_same_rows(scored_df.collect(), expected)


@pytest.fixture
def four_opinions(tmp_path):
    return write_tables(
        tmp_path,
        score_log=[
            make_prediction(1, 0.9, 1),
            make_prediction(2, 0.5, 1),
            make_prediction(3, 0.5, 0),
            make_prediction(4, 0.2, 0),
        ],
    )


def test_score_deciles(spark, four_opinions):
    expected = [
        ("a", 1, 1, 0, 0.9, 0.9, 0.0, 0.0),
        ("a", 3, 2, 1, 0.5, 0.5, 0.5, 1 / 3),
        ("a", 8, 1, 1, 0.2, 0.2, 1.0, 0.5),
    ]
    assert_same_rows(
        scorer_reports.score_deciles(spark, four_opinions).collect(), expected
    )


def test_threshold_sweep(spark, four_opinions):
    expected = [
        ("a", 49, 2, 1, 0, 1, 0.75, 0.75, 1 / 3),
        ("a", 50, 1, 0, 1, 2, 0.25, 0.75, 0.0),
        ("a", 90, 0, 0, 2, 2, 0.0, 0.5, None),
    ]
    sweep_df = scorer_reports.threshold_sweep(spark, four_opinions)
    assert_same_rows(
        sweep_df.filter("threshold_pct IN (49, 50, 90)").collect(), expected
    )


def test_monthly_quality(spark, four_opinions):
    write_tables(
        four_opinions,
        score_log=[
            make_prediction(5, 0.6, 0, month=2),
            make_prediction(6, 0.6, 0, month=4),
            make_prediction(7, 0.4, 1, month=4),
        ],
    )
    expected = [
        ("a", date(2024, 1, 1), 4, 0.75, 0.875, "excellent", None),
        ("a", date(2024, 2, 1), 1, 0.0, None, None, 0.875),
        ("a", date(2024, 4, 1), 2, 0.0, 0.0, "needs tuning", None),
    ]
    assert_same_rows(
        scorer_reports.monthly_quality(spark, four_opinions).collect(), expected
    )


def test_scorer_disagreement(spark, four_opinions):
    scorer_b_predictions = [
        make_prediction(1, 0.9, 1, "b"),
        make_prediction(1, 0.1, 0, "b", month=2),
        make_prediction(2, 0.7, 0, "b"),
        make_prediction(3, 0.7, 0, "b"),
    ]
    counts_df = scorer_reports.scorer_disagreement(
        spark, write_tables(four_opinions, score_log=scorer_b_predictions)
    )
    assert sorted(counts_df.collect()) == [
        ("a", "b", 0, 1, 2, 1),
        ("a", "b", 1, 0, 1, 1),
    ]


def test_vintage_bad_rates(spark, tmp_path):
    applications = [
        make_application(1),
        make_application(1, revision=2, day=40),
        make_application(2),
        make_application(3),
    ]
    outcomes = [
        outcome(1, 1, 0, day=40),
        outcome(2, 2, 0, day=40),
        outcome(3, 2, 1, day=40),
        outcome(4, 1, 1, day=100),
    ]
    data_dir = write_tables(
        tmp_path,
        applications=applications,
        loan_outcomes=[*outcomes, outcome(5, 99, 0, day=70)],
    )
    january = date(2025, 1, 1)
    expected = [
        (january, date(2025, 2, 1), 1, 3, 1, 1, 0.5),
        (january, date(2025, 4, 1), 3, 3, 2, 0, 0.0),
    ]
    assert_same_rows(profiles.vintage_bad_rates(spark, data_dir).collect(), expected)


def test_feature_correlations(spark, tmp_path):
    rows = [
        make_applicant(1, 0, age=0),
        make_applicant(2, 0, age=1),
        make_applicant(3, 1, age=5),
        make_applicant(4, 1, income=None),
    ]
    correlations_df = profiles.feature_correlations(
        spark, write_tables(tmp_path, applicants=rows)
    )
    stats_by_pair = {row[:2]: row[2:] for row in correlations_df.collect()}
    assert stats_by_pair.pop(("age", "label")) == pytest.approx(
        (3, 3 / math.sqrt(14 * 2 / 3), math.sqrt(3) / 2)
    )
    assert list(stats_by_pair.values()) == [(3, None, None)] * 20


def test_reported_counts_schema_and_sample(spark, awkward_dir, reported):
    applicants, applications = (
        brute.read_rows(awkward_dir, name) for name in ("applicants", "applications")
    )
    for job in (
        preparation.assemble_features,
        preparation.prepare_features,
        scoring.score_with_saved_model,
        profiles.profile_applicants,
    ):
        job(spark, awkward_dir)

    def has_missing_numeric(row):
        return any(
            row[name] is None or math.isnan(row[name])
            for name in list(DEFAULT_ATTRIBUTES)[:6]
        )

    incomplete_keys = {
        (row["application_id"], row["revision"])
        for row in applications
        if has_missing_numeric(row)
    }
    n_train, n_test = (
        len(brute.filter_scorable(split_rows)) for split_rows in brute.split(applicants)
    )
    n_dropped = len(brute.labelled(applicants)) - n_train - n_test
    assert reported("assembled features") == [{"dropped": len(incomplete_keys)}]
    assert reported("prepared features") == [
        {"train": n_train, "test": n_test, "dropped": n_dropped}
    ]
    assert reported("scored applications") == [
        {"dropped": len(applications) - len(brute.filter_scorable(applications))}
    ]
    schema = reported("schema")[0]["columns"]
    sample = reported("sample")[0]["rows"]
    assert list(schema) == list(applicants[0]) and (
        schema["applied_on"],
        schema["label"],
    ) == ("date", "int")
    assert len(sample) == 5 and set(map(repr, sample)) <= set(map(repr, applicants))
