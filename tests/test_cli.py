"""Tests for the command-line interface."""

import pytest

from riskframe import cli
from riskframe.streaming.runner import Pace


def test_find_jobs_includes_jobs_and_excludes_helpers():
    jobs = cli.find_jobs()
    assert {
        "end_to_end_run",
        "run_on_csv",
        "roc_curve",
        "stream_join_outcomes",
    } <= jobs.keys()
    assert (
        not {"deploy", "run_stream", "read_table", "publish_charts", "candidate_table"}
        & jobs.keys()
    )


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    assert "random_split_keyless" in parser.format_help()
    for name in cli.find_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out


def test_job_parameters_become_typed_options():
    parser = cli.build_parser()
    assert (
        parser.parse_args(
            ["promote_better_model", "data", "--min-gain", "0.01"]
        ).min_gain
        == 0.01
    )
    assert (
        parser.parse_args(["run_on_csv", "data.csv", "--multi-line"]).multi_line is True
    )
    assert parser.parse_args(
        ["stream_load_files", "data", "--every", "1 minute"]
    ).pace == Pace(interval="1 minute")


def test_job_prints_and_saves_result(spark, small_dir, tmp_path, capsys):
    cli.main(
        [
            "sorted_class_extract",
            small_dir,
            "--result",
            str(tmp_path / "result"),
            "--show",
            "3",
        ]
    )
    assert "row_no" in capsys.readouterr().out
    row_numbers = sorted(
        row.row_no for row in spark.read.parquet(str(tmp_path / "result")).collect()
    )
    assert row_numbers and row_numbers == list(range(1, len(row_numbers) + 1))
