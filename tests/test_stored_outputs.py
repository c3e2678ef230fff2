"""What batch jobs write, and what happens when they run again or were stopped."""

from datetime import datetime

import pytest
from pyspark.ml import PipelineModel

from riskframe.plans import (
    datasets,
    handover,
    handover_sql,
    intake,
    scorer_reports,
    scorer_reports_sql,
    upkeep,
    upkeep_sql,
)
from riskframe.sources.csv_files import read_csv
from riskframe.sources.files import Files
from tests import brute_force as brute
from tests.made_up import make_application, outcome, make_saved_model
from tests.support import assert_matches_sql, write_tables

SQL_BY_MERGE_JOB = {
    upkeep.upsert_decisions: upkeep_sql.CURRENT_DECISIONS,
    upkeep.merge_outcomes: upkeep_sql.LABELLED_APPLICATIONS,
}


def test_labelled_dataset_has_no_score_and_replaces_earlier_output(
    spark, awkward_dir, tmp_path, reported
):
    for _ in range(2):
        labels = [
            row.label
            for row in datasets.build_labelled_dataset(
                spark, awkward_dir, str(tmp_path)
            ).collect()
        ]
    written = read_csv(spark, str(tmp_path / "dataset"))
    assert written.columns == [
        "profile_id",
        *brute.NUMERIC_COLUMNS,
        *brute.CATEGORICAL_COLUMNS,
        "label",
    ]
    assert written.count() == len(labels)
    counts = {
        "n_rows": len(labels),
        "n_good": labels.count(1),
        "n_bad": labels.count(0),
    }
    assert reported("labelled dataset")[-1] == counts


def test_rejected_lines_keep_their_place_text_and_reason(
    spark, small_dir, awkward_dir, tmp_path
):
    for data_dir in (small_dir, awkward_dir):
        loaded = intake.load_applicant_files(spark, data_dir, str(tmp_path))
    status_of = dict(loaded.select("line_id", "status").collect())
    lines = {
        line["line_id"]: line
        for line in brute.read_rows(awkward_dir, "applicant_lines")
    }
    rejected = [
        (*lines[key].values(), status)
        for key, status in status_of.items()
        if status != "ok"
    ]
    quarantine = spark.read.parquet(
        str(tmp_path / "loaded_applicants" / "route=quarantine")
    )
    assert sorted(row[:5] for row in quarantine.collect()) == sorted(rejected)
    accepted = spark.read.parquet(
        str(tmp_path / "loaded_applicants" / "route=accepted")
    )
    assert accepted.count() == len(status_of) - len(rejected)


def test_only_blocking_problems_send_a_revision_to_quarantine(spark, tmp_path):
    rows = [
        make_application(1),
        make_application(1),
        make_application(2, age=99, age_group="Old"),
        make_application(3, income=None),
    ]
    data_dir = write_tables(
        tmp_path, applications=rows, saved_models=[make_saved_model(1)]
    )
    intake.validate_applications(spark, data_dir, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "checked_applications"))
    assert sorted(
        stored.select("application_id", "route", "problems.problem").collect()
    ) == [
        (1, "accepted", []),
        (2, "accepted", ["out_of_range", "unseen"]),
        (3, "quarantine", ["missing"]),
    ]


def test_evaluation_report_replaces_an_earlier_one(
    spark, small_dir, awkward_dir, tmp_path
):
    for data_dir in (small_dir, awkward_dir):
        scorer_reports.publish_evaluation_report(spark, data_dir, str(tmp_path))
    statements = {
        "summary": scorer_reports_sql.REPORT_SUMMARY,
        "roc_points": scorer_reports_sql.ROC_POINTS,
        "confusion_matrix": scorer_reports_sql.CONFUSION_MATRIX,
        "histograms": scorer_reports_sql.PROBABILITY_HISTOGRAMS,
    }
    for name, statement in statements.items():
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / name)), statement, awkward_dir
        )


@pytest.mark.parametrize("job", SQL_BY_MERGE_JOB, ids=lambda job: job.__name__)
def test_merging_resumes_after_a_stop_and_ignores_a_replay(
    spark, awkward_dir, tmp_path, monkeypatch, reported, job
):
    statement = SQL_BY_MERGE_JOB[job]
    rename = Files.rename

    def stop_before_second_commit(files, source, target):
        if target.endswith("batch=1"):
            raise RuntimeError("stopped by the test")
        rename(files, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(Files, "rename", stop_before_second_commit)
        job(spark, awkward_dir, str(tmp_path))

    assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), statement, awkward_dir)
    assert [batch["skipped"] for batch in reported("batch")][:3] == [False, True, False]
    files = set(tmp_path.glob("*/changes/**/*"))
    assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), statement, awkward_dir)
    assert set(tmp_path.glob("*/changes/**/*")) == files


def test_later_runs_pick_up_late_rows_of_a_merged_month(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", saved_models=[make_saved_model(1)])
    output_dir = str(tmp_path / "out")
    early = [make_application(1, 2, day=40), make_application(2)]
    late = [make_application(1, 1, day=70), make_application(2, 2, age=None)]
    for arriving in (early, late):
        write_tables(data_dir, applications=arriving)
        result = upkeep.upsert_decisions(spark, data_dir, output_dir)
    assert sorted(row[:3] for row in result.collect()) == [
        (1, 2, "scored"),
        (2, 2, "unscorable"),
    ]


def test_absurd_receipt_dates_are_merged_like_any_other(spark, tmp_path):
    rows = [
        make_application(1, received_at=datetime.min),
        make_application(2, received_at=datetime.max),
    ]
    data_dir = write_tables(
        tmp_path, applications=rows, saved_models=[make_saved_model(1)]
    )
    assert_matches_sql(
        upkeep.upsert_decisions(spark, data_dir), upkeep_sql.CURRENT_DECISIONS, data_dir
    )


def test_outcomes_are_set_aside_until_they_can_be_used(spark, tmp_path):
    outcomes = [
        outcome(1, 1, label=1),
        outcome(2, 1, label=2, day=140),
        outcome(3, 5, label=0),
        outcome(3, 5, label=0),
    ]
    data_dir = write_tables(
        tmp_path / "data", applications=[make_application(1)], loan_outcomes=outcomes
    )

    def merged_and_set_aside():
        merged = upkeep.merge_outcomes(spark, data_dir, str(tmp_path)).select(
            "application_id", "revision", "label"
        )
        set_aside = spark.read.parquet(str(tmp_path / "outcomes_set_aside")).select(
            "outcome_id", "reason"
        )
        return sorted(merged.collect()), sorted(set_aside.collect())

    assert merged_and_set_aside() == (
        [(1, 1, 1)],
        [(2, "unusable_label"), (3, "unknown_application")],
    )
    write_tables(
        data_dir, applications=[make_application(5), make_application(1, revision=2)]
    )
    assert merged_and_set_aside() == ([(1, 2, 1), (5, 1, 0)], [(2, "unusable_label")])


def test_quarantined_and_accepted_revisions_keep_their_remarks(spark, tmp_path):
    rows = [
        make_application(1, remarks="fine"),
        make_application(2, age=None, remarks="no age"),
    ]
    intake.validate_applications(
        spark,
        write_tables(tmp_path, applications=rows, saved_models=[make_saved_model(1)]),
        str(tmp_path),
    )
    stored = spark.read.parquet(str(tmp_path / "checked_applications"))
    assert dict(stored.select("route", "remarks").collect()) == {
        "accepted": "fine",
        "quarantine": "no age",
    }


def test_an_export_replaces_the_earlier_one_and_loads_as_a_stock_pipeline(
    spark, tmp_path
):
    rows = [
        make_application(1),
        make_application(2, employment_type=None, income=10**9),
        make_application(3, income=-(10**9)),
    ]
    edges = [
        make_saved_model(7, threshold=0.0, employment_levels=[]),
        make_saved_model(8, threshold=-1.0),
        make_saved_model(9, threshold=1.0),
    ]
    for models in ([make_saved_model(1)], edges):
        data_dir = write_tables(
            tmp_path / str(len(models)), applications=rows, saved_models=models
        )
        scores = handover.export_portable_models(spark, data_dir, str(tmp_path))
        assert_matches_sql(scores, handover_sql.ALL_MODEL_SCORES, data_dir)
    folder = tmp_path / "portable_models" / "pipelines"
    assert sorted(path.name for path in folder.iterdir()) == ["7", "8", "9"]
    assert all(
        type(stage).__module__.startswith("pyspark.")
        for stage in PipelineModel.load(str(folder / "7")).stages
    )
