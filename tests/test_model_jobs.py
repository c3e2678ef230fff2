"""Test model training jobs against a brute-force reference implementation fitted on the same rows."""

import csv
import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from riskframe.models.store import load_model
from riskframe.models.training import MissingClassError
from riskframe.plans import (
    datasets_sql,
    development,
    diagnostics,
    group_models,
    handover,
    renewal,
    scoring,
    workflow,
)
from riskframe.sources.batch_log import BatchLog
from riskframe.sources.csv_files import read_csv
from tests import brute_force as brute
from tests import made_up
from tests.support import assert_same_rows, run_sql, write_tables

PENALTIES = (0.001, 0.01, 0.1)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def sides(data_dir):
    return brute.split(brute.read_rows(data_dir, "applicants"))


def assert_close(result_df, expected):
    assert_same_rows(result_df.collect(), expected, rel=1e-4, absolute=1e-4)


def compute_holdout_metrics(model, holdout):
    scorable = brute.filter_scorable(holdout)
    return model.auc(scorable), *brute.weighted_metrics(
        model.margins(scorable) > 0, brute.get_labels(scorable)
    )


def expected_tuning_results(training, holdout):
    mean_aucs = [brute.cross_validated_auc(training, penalty) for penalty in PENALTIES]
    best_idx = int(np.argmax(mean_aucs))
    best_model = brute.fit(training, PENALTIES[best_idx])
    return mean_aucs, best_idx, best_model, best_model.auc(holdout)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def test_train_model(spark, data_dir, sides):
    expected = [
        (term, index, weight, "increases" if weight > 0 else "decreases")
        for index, (term, weight) in enumerate(brute.fit(sides[0]).terms())
    ]
    assert_close(development.train_model(spark, data_dir), expected)


def test_score_holdout(spark, data_dir, sides):
    holdout = brute.filter_scorable(sides[1])
    margins = brute.fit(sides[0]).margins(holdout).tolist()
    expected = [
        (
            row["applicant_id"],
            row["label"],
            margin,
            float(brute.sigmoid(margin)),
            int(margin > 0),
        )
        for row, margin in zip(holdout, margins)
    ]
    assert_close(development.score_holdout(spark, data_dir), expected)


def test_evaluate_model(spark, data_dir, sides, reported):
    auc, *metrics = compute_holdout_metrics(brute.fit(sides[0]), sides[1])
    grade = "excellent" if auc > 0.85 else "good" if auc > 0.75 else "needs tuning"
    n_test = len(brute.filter_scorable(sides[1]))
    assert_close(
        development.evaluate_model(spark, data_dir), [(n_test, auc, grade, *metrics)]
    )
    assert sum(cell["rows"] for cell in reported("held-out rows")) == n_test


def test_model_report(spark, small_dir):
    training, holdout = brute.split(brute.read_rows(small_dir, "applicants"))
    auc, accuracy, precision, recall, f1 = compute_holdout_metrics(
        brute.fit(training), holdout
    )
    n_rows = len(brute.filter_scorable(holdout))
    expected = [
        ("Dataset", float(len(training + holdout)), str(len(training + holdout))),
        ("Features", 8.0, "8"),
        ("Records", float(n_rows), str(n_rows)),
        ("AUC-ROC", auc, f"{auc:.4f}"),
        ("Accuracy", accuracy, f"{accuracy:.1%}"),
        ("Precision", precision, f"{precision:.1%}"),
        ("Recall", recall, f"{recall:.1%}"),
        ("F1-Score", f1, f"{f1:.4f}"),
    ]
    assert_close(development.model_report(spark, small_dir), expected)


def test_key_findings(spark, data_dir, sides):
    terms = sorted(brute.fit(sides[0]).terms()[:-1], key=lambda term: -abs(term[1]))
    extremes = max(weight for _, weight in terms), min(weight for _, weight in terms)
    expected = [
        (
            feature,
            rank,
            weight,
            "increases" if weight > 0 else "decreases",
            weight in extremes,
        )
        for rank, (feature, weight) in enumerate(terms, start=1)
    ]
    assert_close(development.key_findings(spark, data_dir), expected)


def check_tune_model(spark, data_dir, output_dir):
    mean_aucs, best_idx, best_model, holdout_auc = expected_tuning_results(
        *brute.split(brute.read_rows(data_dir, "applicants"))
    )
    expected = [
        (
            i,
            PENALTIES[i // 2],
            max_iter,
            mean_aucs[i // 2],
            i == 2 * best_idx,
            holdout_auc if i == 2 * best_idx else None,
        )
        for i, max_iter in enumerate([50, 100] * 3)
    ]
    assert_same_rows(
        development.tune_model(spark, data_dir, output_dir).collect(),
        expected,
        absolute=1e-7,
    )
    assert_same_rows(
        load_model(spark, f"{output_dir}/tuned_model").terms(),
        best_model.terms(),
        absolute=1e-7,
    )


def test_tune_model(spark, data_dir, tmp_path):
    check_tune_model(spark, data_dir, str(tmp_path))


def test_tune_model_with_categories_above_inline_limit(
    spark, awkward_dir, tmp_path, nothing_is_small
):
    check_tune_model(spark, awkward_dir, str(tmp_path))


def test_deploy_and_score(spark, data_dir, sides, tmp_path, reported):
    applications = brute.current_applications(data_dir)
    scorable = brute.filter_scorable(applications)
    probabilities = brute.sigmoid(brute.fit(sides[0]).margins(scorable)).tolist()
    expected = [
        (row["application_id"], row["revision"], p, int(p > 0.5))
        for row, p in zip(scorable, probabilities)
    ]
    for _ in range(2):
        assert_close(scoring.deploy_and_score(spark, data_dir, str(tmp_path)), expected)
    assert reported("scored applications")[-1] == {
        "dropped": len(applications) - len(scorable)
    }


def test_convergence_trace_decreases_monotonically_to_minimum(spark, data_dir, sides):
    iterations, objectives = zip(
        *sorted(diagnostics.fit_convergence_trace(spark, data_dir).collect())
    )
    model = brute.fit(sides[0])
    assert iterations == tuple(range(len(iterations))) and len(iterations) <= 101
    assert list(objectives) == sorted(objectives, reverse=True)
    assert objectives[-1] == pytest.approx(
        model.log_loss(sides[0]) + 0.01 / 2 * np.sum(model.weights**2), rel=1e-8
    )


def test_penalty_path(spark, data_dir, sides):
    expected = [
        (penalty, *term)
        for penalty in PENALTIES
        for term in brute.fit(sides[0], penalty).terms()
    ]
    assert_same_rows(
        diagnostics.penalty_path(spark, data_dir).collect(), expected, absolute=1e-7
    )


def test_lasso_fit_produces_exact_zero_coefficients(spark, data_dir, sides):
    expected = [
        (penalty, *term)
        for penalty in PENALTIES
        for term in brute.fit(sides[0], 0.0, penalty).terms()
    ]
    result_df = diagnostics.lasso_fit(spark, data_dir)
    assert_close(result_df, expected)
    zero_terms = {row for row in expected if row[2] == 0}
    assert (
        zero_terms
        and {tuple(row) for row in result_df.collect() if row.coefficient == 0}
        == zero_terms
    )


def test_drop_one_feature(spark, data_dir, sides):
    models = {
        name: brute.fit(sides[0], without=name)
        for name in [*brute.FEATURE_NAMES, "none"]
    }
    expected = [
        (name, model.auc(sides[1]), model.log_loss(sides[1]))
        for name, model in models.items()
    ]
    assert_same_rows(
        diagnostics.drop_one_feature(spark, data_dir).collect(), expected, absolute=1e-7
    )


def test_out_of_time_validation(spark, data_dir):
    dated_rows = [
        row
        for row in brute.labelled(brute.read_rows(data_dir, "applicants"))
        if row["applied_on"]
    ]
    rows_by_month = group_rows(dated_rows, lambda row: row["applied_on"].replace(day=1))
    holdout_months = sorted(rows_by_month)[-6:]
    model = brute.fit(
        [row for row in dated_rows if row["applied_on"] < holdout_months[0]]
    )
    expected = []
    for month in holdout_months:
        rows = brute.filter_scorable(rows_by_month[month])
        rates = float(brute.get_labels(rows).mean()), float(
            brute.sigmoid(model.margins(rows)).mean()
        )
        expected.append((month, len(rows), *rates, model.auc(rows)))
    assert_close(diagnostics.out_of_time_validation(spark, data_dir), expected)


def check_models_per_branch(spark, data_dir, output_dir):
    rows_by_branch = group_rows(
        brute.read_rows(data_dir, "applicants"), lambda row: row["branch_id"]
    )
    rows_by_branch.pop(None)
    expected = []
    expected_params = []
    expected_codes = []
    for branch, rows in rows_by_branch.items():
        rows = brute.labelled(rows)
        n_good, n_bad = (
            int(np.sum(brute.get_labels(brute.filter_scorable(rows)) == label))
            for label in (1, 0)
        )
        if min(n_good, n_bad) >= 10:
            model = brute.fit(rows)
            expected.append(
                (branch, n_good, n_bad, model.log_loss(rows), model.auc(rows))
            )
            expected_params.append(
                (
                    branch,
                    *model.deviations.tolist(),
                    *model.weights.tolist(),
                    model.intercept,
                )
            )
            for name, levels in model.levels.items():
                expected_codes += [
                    (branch, name, category, code)
                    for code, category in enumerate(levels)
                ]

    assert_same_rows(
        group_models.models_per_branch(spark, data_dir, output_dir).collect(),
        expected,
        absolute=1e-7,
    )
    saved_models = spark.read.parquet(f"{output_dir}/branch_models").collect()
    actual_params = [
        (row.branch_id, *row.deviations, *row.weights, row.intercept)
        for row in saved_models
    ]
    assert_same_rows(actual_params, expected_params, absolute=1e-6)
    assert set(expected_codes) <= set(
        map(tuple, spark.read.parquet(f"{output_dir}/branch_codes").collect())
    )
    skipped_branches = {
        row.branch_id
        for row in spark.read.parquet(f"{output_dir}/branches_without_model").collect()
    }
    assert skipped_branches == set(rows_by_branch) - {row[0] for row in expected}


def test_models_per_branch(spark, data_dir, tmp_path):
    check_models_per_branch(spark, data_dir, str(tmp_path))


def test_models_per_branch_with_groups_above_task_limit(
    spark, awkward_dir, tmp_path, nothing_is_small
):
    check_models_per_branch(spark, awkward_dir, str(tmp_path))


def check_recalibration(spark, data_dir):
    score_log = brute.labelled(brute.read_rows(data_dir, "score_log"))
    valid_rows = [
        row
        for row in score_log
        if row["prob_good"] is not None and 0 <= row["prob_good"] <= 1
    ]
    expected = {}
    for scorer, rows in group_rows(valid_rows, lambda row: row["scorer"]).items():
        labels = brute.get_labels(rows)
        clipped = np.clip([[row["prob_good"]] for row in rows], 0.001, 0.999)
        if 0 < labels.mean() < 1:
            logits = np.log(clipped / (1 - clipped))
            stddev = brute.compute_stddevs(logits)
            weight, intercept = brute.fit_proximal_gradient(
                brute.scale(logits, stddev), labels, ridge=0.001
            )
            slope = brute.scale(weight, stddev)
            losses = brute.log_loss(logits[:, 0], labels), brute.log_loss(
                logits @ slope + intercept, labels
            )
            expected[scorer] = (scorer, len(rows), float(slope[0]), intercept, *losses)

    actual = {
        row.scorer: row
        for row in group_models.recalibrate_scorers(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    # The "neighbours" scores are one ULP apart, so rounding error dominates the slope. Compare only their row count.
    n_cols = {scorer: 2 if scorer == "neighbours" else None for scorer in actual}
    assert_same_rows(
        *(
            [result[name][: n_cols[name]] for name in result]
            for result in (actual, expected)
        ),
        1e-6,
        1e-7,
    )


def test_recalibrate_scorers(spark, data_dir):
    check_recalibration(spark, data_dir)


def test_recalibrate_scorers_with_groups_above_task_limit(
    spark, awkward_dir, nothing_is_small
):
    check_recalibration(spark, awkward_dir)


def test_retraining_preserves_previous_model_versions(spark, data_dir, tmp_path):
    loans = brute.labelled_applications(data_dir)
    terms = brute.fit(loans).terms()
    for _ in range(2):
        result_df = renewal.retrain_on_outcomes(spark, data_dir, str(tmp_path))
        assert_close(
            result_df, [(*term, len(brute.filter_scorable(loans))) for term in terms]
        )
    versions = BatchLog(spark, str(tmp_path / "retrained_models"))
    assert versions.numbers() == [0, 1]
    assert_same_rows(load_model(spark, versions.path(0)).terms(), terms, absolute=1e-4)


def test_end_to_end_run(spark, small_dir, tmp_path, reported):
    derived = {
        row["profile_id"]: row
        for row in run_sql(datasets_sql.LABELLED_DATASET, small_dir).to_pylist()
    }
    profiles = brute.read_rows(small_dir, "credit_profiles")
    applicants = [
        row | derived[row["profile_id"]] | {"applicant_id": row["profile_id"]}
        for row in profiles
    ]
    # The model is trained on the CSV dataset, where empty strings are read back as null.
    training, holdout = brute.split(
        row | {"employment_type": row["employment_type"] or None} for row in applicants
    )
    model = brute.fit(training)
    mean_aucs, best_idx, _, tuned_auc = expected_tuning_results(training, holdout)
    expected = (
        len(training) + len(holdout),
        8,
        *compute_holdout_metrics(model, holdout),
        max(mean_aucs),
        tuned_auc,
    )

    (tmp_path / "notes.txt").write_text("not an output of the job")
    for _ in range(2):
        assert_close(
            workflow.end_to_end_run(spark, small_dir, str(tmp_path)), [expected]
        )

    assert (tmp_path / "notes.txt").exists()
    assert read_csv(spark, str(tmp_path / "dataset")).count() == len(profiles)
    assert_same_rows(
        load_model(spark, str(tmp_path / "model")).terms(), model.terms(), absolute=1e-4
    )
    expected_counts = {
        "application_scores/route=accepted": len(
            brute.filter_scorable(brute.current_applications(small_dir))
        ),
        "feature_ranking": 8,
        "holdout_scores": len(brute.filter_scorable(holdout)),
        "candidates": 6,
        "summary": 6,
        "confusion_matrix": 2,
        "histograms": 60,
    }
    assert {
        name: spark.read.parquet(str(tmp_path / name)).count()
        for name in expected_counts
    } == expected_counts
    roc_curve = (
        spark.read.parquet(str(tmp_path / "roc_points")).orderBy("point_no").toPandas()
    )
    assert np.trapezoid(roc_curve.tpr, roc_curve.fpr) == pytest.approx(
        expected[2], abs=1e-3
    )
    assert reported("profile")[0]["*.rows"] == len(profiles)
    best_df = (
        spark.read.parquet(str(tmp_path / "candidates"))
        .where("is_best")
        .select("penalty", "holdout_auc")
    )
    assert_close(best_df, [(PENALTIES[best_idx], tuned_auc)])
    assert_close(
        spark.read.parquet(str(tmp_path / "quality")).select("auc", "grade"),
        [(expected[2], "excellent")],
    )


def test_run_on_csv_without_id_column_recovers_synthetic_signal(spark, tmp_path):
    rng = random.Random(3)
    # Synthetic applicants whose label depends only on income and repayment history.
    rows = [made_up.generate_attributes(rng, dirt=0) for _ in range(1500)]
    with open(tmp_path / "applicants.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, [*rows[0], "label"])
        writer.writeheader()
        writer.writerows(
            row | {"label": made_up.generate_label(rng, row, dirt=0)} for row in rows
        )

    result = workflow.run_on_csv(
        spark, str(tmp_path / "applicants.csv"), str(tmp_path / "out")
    ).first()
    assert (
        result.n_records == len(rows)
        and min(result.auc, result.best_cv_auc, result.tuned_auc) > 0.8
    )
    top_features = (
        spark.read.parquet(str(tmp_path / "out" / "feature_ranking"))
        .where("importance_rank <= 2")
        .collect()
    )
    assert {row.feature for row in top_features if row.direction == "increases"} == {
        "income",
        "repayment_history",
    }

    new_lines = [
        "30,20000,9000,0.5,1,2,Student,Young",
        "50,140000,9000,0.5,9,2,Salaried,Senior",
        "50,,9000,0.5,9,2,,",
    ]
    (tmp_path / "new.csv").write_text("\n".join([",".join(rows[0]), *new_lines]))
    scored_df = scoring.score_csv(
        spark, str(tmp_path / "out" / "model"), str(tmp_path / "new.csv")
    )
    assert scored_df.columns == [*rows[0], "prob_good", "prediction"]
    assert [row.prediction for row in scored_df.collect()] == [0, 1, None]


def test_run_on_pandas_csv_with_missing_values_counts_all_labelled_rows(
    spark, tmp_path, reported
):
    rng = random.Random(5)
    path = str(tmp_path / "applicants.csv")
    rows = [made_up.generate_attributes(rng, dirt=0) for _ in range(300)]
    pandas_df = pd.DataFrame(
        row | {"label": made_up.generate_label(rng, row, dirt=0)} for row in rows
    )
    pandas_df.loc[0, "label"] = pandas_df.loc[1, "income"] = math.nan
    pandas_df.to_csv(path, index=False, na_rep="NA")

    with pytest.raises(ValueError, match="income holds 'NA'"):
        workflow.run_on_csv(spark, path)
    assert (
        workflow.run_on_csv(spark, path, str(tmp_path), null_marker="NA")
        .first()
        .n_records
        == 299
    )
    assert reported("profile")[0]["label.count_1"] == pandas_df.label.sum()
    with pytest.raises(ValueError, match="income holds 'NA'"):
        scoring.score_csv(spark, str(tmp_path / "model"), path)
    scored_df = scoring.score_csv(
        spark, str(tmp_path / "model"), path, null_marker="NA"
    )
    assert scored_df.dropna(subset="prediction").count() == 299
    pandas_df.drop(columns="age").to_csv(path, index=False)
    with pytest.raises(ValueError, match="no column age"):
        workflow.run_on_csv(spark, path)


def test_build_points_scorecard(spark, data_dir):
    training = brute.labelled(brute.read_rows(data_dir, "applicants"))
    applications = brute.current_applications(data_dir)
    labels = brute.get_labels(training)
    woe_columns = []
    for name, default_value in made_up.DEFAULT_ATTRIBUTES.items():
        bins = [row[name] for row in training + applications]
        if not isinstance(default_value, str):
            bins = [
                value if value is not None and math.isfinite(value) else None
                for value in bins
            ]
            sorted_values = sorted(
                value for value in bins[: len(training)] if value is not None
            )
            cuts = [
                sorted_values[-(-k * len(sorted_values) // 10) - 1]
                for k in range(1, 10)
            ]
            bins = [
                None if value is None else sum(cut < value for cut in cuts)
                for value in bins
            ]
        odds_by_bin = {
            key: (sum(label for _, label in rows) + 0.5)
            / (sum(1 - label for _, label in rows) + 0.5)
            for key, rows in group_rows(zip(bins, labels), lambda pair: pair[0]).items()
        }
        overall_odds = labels.sum() / (1 - labels).sum()
        woe_columns.append(
            [
                math.log(odds_by_bin.get(key, overall_odds) / overall_odds)
                for key in bins
            ]
        )

    x_train, x_new = np.split(np.array(woe_columns).T, [len(training)])
    weights, intercept = brute.fit_proximal_gradient(
        brute.scale(x_train, brute.compute_stddevs(x_train)), labels, ridge=0.01
    )
    scores = 600 + 20 * (
        brute.scale(x_new, brute.compute_stddevs(x_train)) @ weights + intercept
    ) / math.log(2)
    expected = [
        (row["application_id"], row["revision"], float(score))
        for row, score in zip(applications, scores)
    ]
    assert_same_rows(
        handover.build_points_scorecard(spark, data_dir).collect(),
        expected,
        absolute=1e-3,
    )


def test_deploy_and_score_returns_no_rows_without_applications(
    spark, awkward_dir, tmp_path
):
    data_dir = write_tables(
        tmp_path, applicants=brute.read_rows(awkward_dir, "applicants"), applications=[]
    )
    assert scoring.deploy_and_score(spark, data_dir).count() == 0


def test_holdout_rows_do_not_leak_into_training(spark, awkward_dir, tmp_path):
    training, holdout = brute.split(brute.read_rows(awkward_dir, "applicants"))
    altered = [
        row | {"label": 1 - row["label"], "income": 10**9, "employment_type": "Other"}
        for row in holdout
    ]
    altered_dir = write_tables(tmp_path, applicants=training + altered)
    results = (
        development.train_model(spark, input_dir).collect()
        for input_dir in (awkward_dir, altered_dir)
    )
    assert_same_rows(*results, absolute=1e-8)


def test_metrics_are_null_for_empty_holdout(spark, awkward_dir, tmp_path):
    data_dir = write_tables(
        tmp_path, applicants=brute.split(brute.read_rows(awkward_dir, "applicants"))[0]
    )
    assert development.evaluate_model(spark, data_dir).collect() == [(0, *[None] * 6)]
    assert [
        row[1:] for row in diagnostics.drop_one_feature(spark, data_dir).collect()
    ] == [(None, None)] * 9


@pytest.mark.parametrize(
    "job",
    [
        development.train_model,
        development.tune_model,
        diagnostics.out_of_time_validation,
        handover.build_points_scorecard,
    ],
)
def test_training_raises_on_missing_class(spark, awkward_dir, empty_dir, tmp_path, job):
    positive_rows = [
        row | {"label": 1} for row in brute.read_rows(awkward_dir, "applicants")
    ]
    for data_dir in (write_tables(tmp_path, applicants=positive_rows), empty_dir):
        with pytest.raises(MissingClassError):
            job(spark, data_dir)
