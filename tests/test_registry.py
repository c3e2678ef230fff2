"""Test that the model registry scales to many models and categories, and that challenger promotion is atomic."""

import random
import shutil

import numpy as np
import pytest

from riskframe.lending import model_registry
from riskframe.plans import intake, renewal, scoring, scoring_sql
from riskframe.sources.files import Files
from riskframe.sources.records import from_records
from riskframe.sources.tables import ATTRIBUTES_SCHEMA
from tests import brute_force as brute
from tests import made_up
from tests.made_up import make_application, outcome, make_saved_model
from tests.support import assert_matches_sql, assert_same_rows, write_tables

AGE_ONLY_WEIGHTS = [1.0] + [0.0] * 7


def write_tables_with_models(source_dir, target_dir, models, **overrides):
    tables = {
        name: brute.read_rows(source_dir, name)
        for name in ("applicants", "applications", "loan_outcomes")
    }
    return write_tables(target_dir, saved_models=models, **tables | overrides)


def test_scoring_with_1500_models(spark, tmp_path):
    rng = random.Random(1)
    models = [
        make_saved_model(key, day=rng.randrange(900) / 4, intercept=rng.uniform(-5, 0))
        for key in range(1500)
    ]
    rows = [
        make_application(key, day=key * 5.25 - 10, **made_up.generate_attributes(rng))
        for key in range(50)
    ]
    outcomes = [outcome(key, key, label=key % 2) for key in range(50)]
    data_dir = write_tables(
        tmp_path, saved_models=models, applications=rows, loan_outcomes=outcomes
    )
    assert_matches_sql(
        scoring.score_with_model_in_force(spark, data_dir),
        scoring_sql.POINT_IN_TIME_SCORES,
        data_dir,
    )
    assert_matches_sql(
        scoring.backtest_saved_models(spark, data_dir), scoring_sql.BACKTEST, data_dir
    )

    scored_df = model_registry(spark, data_dir).score_with_each(
        from_records(spark, [made_up.DEFAULT_ATTRIBUTES], ATTRIBUTES_SCHEMA)
    )
    weighted_sum = float(
        np.sum(
            np.array([40, 60_000, 20_000, 0.4, 6, 1, 0, 0])
            * models[0]["weights"]
            / models[0]["deviations"]
        )
    )
    expected = [
        (model["model_id"], model["intercept"] + weighted_sum) for model in models
    ]
    assert_same_rows(scored_df.select("model_id", "margin").collect(), expected)


def test_challenger_uses_all_training_rows_and_is_published_with_all_categories(
    spark, tmp_path
):
    rng = random.Random(2)
    applicants = [
        made_up.generate_attributes(rng) | {"employment_type": f"job {key % 1500}"}
        for key in range(2400)
    ]
    applicants = [
        row | {"label": made_up.generate_label(rng, row, dirt=0)} for row in applicants
    ]
    loans = [
        make_application(key, day=int(key >= 300), **row)
        for key, row in enumerate(applicants[2000:])
    ]
    data_dir = write_tables(
        tmp_path / "data",
        applicants=[
            row | {"applicant_id": key} for key, row in enumerate(applicants[:2000])
        ],
        applications=loans,
        loan_outcomes=[
            outcome(key, key, loan["label"]) for key, loan in enumerate(loans)
        ],
    )
    write_tables(tmp_path, saved_models=[make_saved_model(4, weights=AGE_ONLY_WEIGHTS)])
    shutil.copy(
        next(tmp_path.glob("saved_models.parquet/*")),
        tmp_path / "data" / "saved_models.parquet",
    )

    challenger = renewal.promote_better_model(spark, data_dir, data_dir).collect()[-1]
    expected = brute.fit(applicants[:2300], challenger.penalty)
    registry = model_registry(spark, data_dir)
    release = registry.newest()
    assert (
        release.model_id == 5
        and release.model.encoder.codes["employment_type"].size == 1500
    )
    assert_same_rows(release.model.terms(), expected.terms(), absolute=1e-5)

    loans.append(make_application(400, employment_type="never seen"))
    write_tables(data_dir, applications=loans[-1:])
    scorable = brute.filter_scorable(loans)
    margins = [
        (row["application_id"], 5, float(margin))
        for row, margin in zip(scorable, expected.margins(scorable))
    ]
    all_scores_df = registry.score_with_each(
        from_records(spark, scorable, f"application_id bigint, {ATTRIBUTES_SCHEMA}")
    )
    for scored_df in (
        scoring.score_with_saved_model(spark, data_dir),
        all_scores_df.filter("model_id = 5"),
    ):
        assert_same_rows(
            scored_df.select("application_id", "model_id", "margin").collect(),
            margins,
            absolute=1e-4,
        )
    unseen_df = intake.validate_applications(spark, data_dir).filter(
        "column_name = 'employment_type'"
    )
    assert [row.application_id for row in unseen_df.collect()] == [400]


def test_challenger_promotion_is_atomic_and_idempotent(
    spark, sample_dir, tmp_path, monkeypatch
):
    future_model = make_saved_model(9, day=100_000)
    data_dir = write_tables_with_models(
        sample_dir,
        tmp_path / "data",
        [make_saved_model(4, weights=AGE_ONLY_WEIGHTS), future_model],
    )

    def promote(output_dir):
        return renewal.promote_better_model(
            spark, data_dir, output_dir, clip_to_limits=True
        ).collect()

    def inject_failure(*_):
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(Files, "rename", inject_failure)
        promote(data_dir)
    assert model_registry(spark, data_dir).table.count() == 2

    incumbent, challenger = promote(str(tmp_path))
    assert (
        incumbent.model_id,
        incumbent.is_live,
        challenger.model_id,
        challenger.is_live,
    ) == (4, False, 10, True)
    loans = brute.labelled_applications(data_dir)
    cutoff_day = np.quantile([loan["received_at"].toordinal() for loan in loans], 0.75)
    holdout = brute.filter_scorable(
        loan for loan in loans if loan["received_at"].toordinal() > cutoff_day
    )
    assert incumbent.auc == pytest.approx(
        brute.auc([loan["age"] for loan in holdout], brute.get_labels(holdout))
    )
    assert challenger.auc > 0.8

    rerun_incumbent, rerun_challenger = promote(str(tmp_path))
    assert (
        rerun_incumbent.model_id,
        rerun_incumbent.is_live,
        rerun_challenger.model_id,
    ) == (10, True, None)
    assert rerun_incumbent.auc == pytest.approx(challenger.auc, abs=1e-12)
    assert [path.name for path in (tmp_path / "published_models").iterdir()] == [
        "batch=10"
    ]


def test_promotion_is_skipped_without_recent_outcomes(spark, awkward_dir, tmp_path):
    data_dir = write_tables_with_models(
        awkward_dir, tmp_path / "data", [make_saved_model(4)], loan_outcomes=[]
    )
    candidates = renewal.promote_better_model(
        spark, data_dir, str(tmp_path / "out")
    ).collect()
    actual = [(row.role, row.auc, row.is_live) for row in candidates]
    assert actual == [("incumbent", None, True), ("challenger", None, False)]
    assert not (tmp_path / "out").exists()


def test_challenger_above_random_baseline_is_promoted_without_incumbent(
    spark, small_dir, tmp_path
):
    candidates = renewal.promote_better_model(
        spark, write_tables_with_models(small_dir, tmp_path, []), min_rows_per_label=5
    ).collect()
    assert [(row.role, row.model_id, row.is_live) for row in candidates] == [
        ("challenger", 1, True)
    ]
