"""Tests that streaming results are independent of batching, arrival order and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from riskframe.plans import intake_sql
from riskframe.sources.batch_log import BatchLog
from riskframe.streaming import decisions, loading, monitoring, results_sql
from riskframe.streaming.runner import Pace
from tests import brute_force as brute
from tests import made_up
from tests.made_up import make_application, outcome, make_saved_model
from tests.support import assert_matches_sql, write_tables

ONE_FILE_PER_BATCH = Pace(max_batch_bytes=1)

SQL_BY_JOB = {
    loading.stream_load_files: results_sql.FILE_LINE_COUNTS,
    decisions.stream_score_applications: results_sql.REVISION_SCORES,
    decisions.stream_branch_approvals: results_sql.BRANCH_TOTALS,
    decisions.stream_join_outcomes: results_sql.LABELLED_PREDICTIONS,
    monitoring.stream_daily_profile: results_sql.DAILY_PROFILE,
    monitoring.stream_class_metrics: results_sql.WEEKLY_METRICS,
}
JOBS_WITH_CUSTOM_SINK = [
    job for job in SQL_BY_JOB if job is not decisions.stream_score_applications
]


def name_of(job):
    return job.__name__


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=name_of)
def test_stream_resumes_after_new_files_arrive(spark, tmp_path, job):
    tables = made_up.edge_case_tables()
    output_dir = str(tmp_path / "out")
    data_dir = write_tables(tmp_path / "data", saved_models=tables.pop("saved_models"))
    for half in (0, 1):
        write_tables(
            data_dir,
            n_files=2,
            **{name: rows[half::2] for name, rows in tables.items()},
        )
        assert_matches_sql(
            job(spark, data_dir, output_dir, ONE_FILE_PER_BATCH),
            SQL_BY_JOB[job],
            data_dir,
        )
    assert_matches_sql(job(spark, data_dir, output_dir), SQL_BY_JOB[job], data_dir)


@pytest.mark.parametrize("job", JOBS_WITH_CUSTOM_SINK, ids=name_of)
def test_batch_replay_after_sink_commit_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    original_commit = BatchLog.commit

    def commit_then_fail(log, batch_id, *args):
        original_commit(log, batch_id, *args)
        if batch_id == 1:
            raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(BatchLog, "commit", commit_then_fail)
        job(spark, awkward_dir, str(tmp_path), ONE_FILE_PER_BATCH)
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path), ONE_FILE_PER_BATCH),
        SQL_BY_JOB[job],
        awkward_dir,
    )


def test_streamed_lines_are_parsed_or_quarantined(spark, awkward_dir, tmp_path):
    loading.stream_load_files(spark, awkward_dir, str(tmp_path), ONE_FILE_PER_BATCH)
    output_df = spark.read.parquet(str(tmp_path / "streamed_applicants"))
    data_lines_df = output_df.filter("route != 'skipped'").drop(
        "file_name", "line_no", "line_text", "batch", "route"
    )
    assert_matches_sql(data_lines_df, intake_sql.LOADED_LINES, awkward_dir)
    assert output_df.filter(
        "route = 'quarantine' AND (line_text IS NULL OR status = 'ok')"
    ).isEmpty()


def test_unscorable_revisions_are_quarantined_once_with_their_reason(spark, tmp_path):
    invalid_row = make_application(2, age=None, credit_utilization=float("inf"))
    rows = [make_application(1), invalid_row, invalid_row]
    data_dir = write_tables(
        tmp_path, n_files=2, applications=rows, saved_models=[make_saved_model(1)]
    )
    decisions.stream_score_applications(
        spark, data_dir, str(tmp_path / "out"), ONE_FILE_PER_BATCH
    )
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out" / "streamed_scores")
    ).filter("route = 'quarantine'")
    assert quarantine_df.select("application_id", "at_fault").collect() == [
        (2, "age,credit_utilization")
    ]


def test_superseded_revision_is_retracted_from_branch_totals(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", saved_models=[make_saved_model(1)])
    steps = [
        (make_application(1, revision=2, branch_id=7), [(7, 1, 0, 0, 20_000)]),
        (make_application(1, revision=1, branch_id=9), [(7, 1, 0, 0, 20_000)]),
        (make_application(1, revision=3, branch_id=8, income=None), [(8, 0, 0, 1, 0)]),
        (make_application(1, revision=4, branch_id=None), []),
    ]
    for revision, expected_totals in steps:
        write_tables(data_dir, applications=[revision])
        assert (
            decisions.stream_branch_approvals(
                spark, data_dir, str(tmp_path / "out")
            ).collect()
            == expected_totals
        )


def test_outcome_is_buffered_until_its_application_arrives(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", saved_models=[make_saved_model(1)], applications=[]
    )
    steps = [
        ({"loan_outcomes": [outcome(10, 1, label=1)]}, set()),
        ({"loan_outcomes": [outcome(11, 1, label=None)]}, set()),
        ({"applications": [make_application(1)]}, {(10, 1)}),
        (
            {
                "applications": [make_application(1, 2)],
                "loan_outcomes": [outcome(12, 1, label=0)],
            },
            {(10, 1), (10, 2), (12, 1), (12, 2)},
        ),
    ]
    for new_rows, expected_pairs in steps:
        joined_df = decisions.stream_join_outcomes(
            spark, write_tables(data_dir, **new_rows), str(tmp_path / "out")
        )
        assert sorted(row[:2] for row in joined_df.collect()) == sorted(expected_pairs)


@pytest.fixture
def progress(monkeypatch):
    """Collect each streaming query's micro-batch progress reports when it is stopped."""
    reports, stop = [], StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: reports.extend(query.recentProgress) or stop(query),
    )
    return reports


def test_state_lookups_for_late_outcomes_do_not_grow_with_history(
    spark, small_dir, tmp_path, progress
):
    data_dir = write_tables(
        tmp_path,
        **{
            name: brute.read_rows(small_dir, name)
            for name in ("applications", "saved_models")
        },
    )
    write_tables(
        data_dir, n_files=12, loan_outcomes=brute.read_rows(small_dir, "loan_outcomes")
    )
    joined_df = decisions.stream_join_outcomes(spark, data_dir, pace=ONE_FILE_PER_BATCH)
    assert_matches_sql(joined_df, results_sql.LABELLED_PREDICTIONS, data_dir)

    late_batches = progress[1:]
    lookups = [
        sum(state.customMetrics["rocksdbGetCount"] for state in batch.stateOperators)
        for batch in late_batches
    ]
    assert len(late_batches) == 11 and max(lookups) < 1.5 * min(lookups)
    assert all(
        n_lookups <= 3 * batch.numInputRows
        for n_lookups, batch in zip(lookups, late_batches)
    )


def test_sparse_ids_use_fixed_state_block_count_across_restarts(
    spark, sample_dir, tmp_path, progress
):
    rows = brute.read_rows(sample_dir, "applications")
    rows = [
        row
        | {
            "application_id": random.Random(row["application_id"]).getrandbits(64)
            - 2**63
        }
        for row in rows
    ]
    data_dir = write_tables(
        tmp_path / "data", saved_models=brute.read_rows(sample_dir, "saved_models")
    )
    for half, n_blocks in enumerate((40, 7)):
        write_tables(data_dir, applications=rows[half::2])
        totals_df = decisions.stream_branch_approvals(
            spark, data_dir, str(tmp_path / "out"), n_blocks=n_blocks
        )
    assert_matches_sql(totals_df, results_sql.BRANCH_TOTALS, sample_dir)
    assert [batch.stateOperators[0].numRowsUpdated for batch in progress] == [40, 40]


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    rows = made_up.edge_case_tables()["score_log"]
    data_dir = write_tables(tmp_path / "data", score_log=rows[::2])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            monitoring.stream_class_metrics,
            spark,
            data_dir,
            pace=Pace(interval="1 second"),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            write_tables(data_dir, score_log=rows[1::2])
            # The first call may return after a trigger that listed files before the write.
            query.processAllAvailable()
            query.processAllAvailable()
            query.stop()
    assert_matches_sql(future.result(), results_sql.WEEKLY_METRICS, data_dir)


def test_streams_leave_session_config_unchanged(spark, empty_dir):
    original_conf = spark.conf.getAll
    monitoring.stream_class_metrics(spark, empty_dir)
    assert spark.conf.getAll == original_conf
