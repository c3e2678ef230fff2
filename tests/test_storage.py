"""Tests for CSV I/O, incrementally maintained tables and the shared workspace."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe import workspace
from riskframe.concurrency import run_concurrently
from riskframe.operators import lookup
from riskframe.sources.csv_files import read_csv, write_csv
from riskframe.sources.files import Files, resolve_current_folder, recover_folder
from riskframe.sources.maintained import TotalsTable, UpsertTable
from riskframe.sources.records import from_records

TEXTS = st.one_of(
    st.none(), st.text(" \t\r\n,\"'\\#a\x00﻿"), st.text(st.characters(codec="utf-8"))
)
ROWS = st.lists(
    st.tuples(TEXTS, st.none() | st.floats(), st.none() | st.dates(), TEXTS),
    min_size=30,
    max_size=60,
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(ROWS)
def test_csv_round_trip(spark, rows):
    rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    df = from_records(
        spark, rows, "id int, first string, x double, day date, last string"
    )
    path = workspace.new_temp_path(spark, "csv")
    write_csv(df, path)
    actual = read_csv(spark, path, df.schema).toArrow().sort_by("id").to_pylist()
    expected = [
        (row_id, first or None, x, day, last or None)
        for row_id, first, x, day, last in rows
    ]
    assert [repr(tuple(row.values())) for row in actual] == list(map(repr, expected))


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "people.csv").write_bytes(
        b'age,share,job\r\n28,0.75,"a, b"\r\n45,,c\r\n'
    )
    df = read_csv(spark, str(tmp_path / "people.csv"))
    assert df.dtypes == [("age", "int"), ("share", "double"), ("job", "string")]
    assert df.collect() == [(28, 0.75, "a, b"), (45, None, "c")]


def test_output_is_overwritten_only_after_successful_write(spark, tmp_path):
    path = str(tmp_path / "numbers")
    write_csv(spark.range(2), path)
    with pytest.raises(Exception, match="stopped by the test"):
        write_csv(
            spark.range(3).selectExpr(
                "if(id < 2, id, raise_error('stopped by the test')) AS id"
            ),
            path,
        )
    assert read_csv(spark, path).count() == 2
    write_csv(spark.range(5), path)
    assert read_csv(spark, path).count() == 5
    assert len(list(tmp_path.glob(".replaced-numbers-*"))) == 1


@pytest.mark.parametrize("is_killed", [False, True])
def test_output_is_recoverable_after_failure_between_renames(
    spark, tmp_path, monkeypatch, is_killed
):
    path = str(tmp_path / "numbers")
    original_rename = Files.rename

    def failing_rename(fs, source, target):
        # A killed process cannot roll back to the previous output either.
        if target == path and (is_killed or ".draft-" in source):
            raise RuntimeError("stopped by the test")
        original_rename(fs, source, target)

    write_csv(spark.range(2), path)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(Files, "rename", failing_rename)
        write_csv(spark.range(5), path)
    assert (
        Path(path).exists() != is_killed
        and read_csv(spark, resolve_current_folder(Files(spark, path), path)).count()
        == 2
    )
    recover_folder(Files(spark, path), path)
    assert read_csv(spark, path).count() == 2


def test_from_records_accepts_sequences_and_mappings(spark):
    assert from_records(
        spark, [(1, "a"), {"name": "b"}], "id int, name string"
    ).collect() == [(1, "a"), (None, "b")]
    with pytest.raises(ValueError, match="shorter"):
        from_records(spark, [(1,)], "id int, name string")


@pytest.mark.parametrize("order", [(0, 1, 2, 1, 0), (2, 2, 1, 0, 1)])
def test_upsert_is_unaffected_by_batch_order_replays_and_compaction(
    spark, tmp_path, order
):
    batch_rows = [
        [(1, 1, "old"), (2, 5, "kept")],
        [(1, 2, "new"), (1, 2, "new"), (2, 4, "stale")],
        [(3, 1, "added")],
    ]
    batches = [
        from_records(spark, rows, "id int, version int, note string")
        for rows in batch_rows
    ]
    table = UpsertTable(
        spark, str(tmp_path), batches[0].schema, key=["id"], digest_every=2
    )
    assert table.read().isEmpty()
    for index in order:
        table.merge(batches[index], version=["version"])
    assert sorted(table.read().collect()) == [
        (1, 2, "new"),
        (2, 5, "kept"),
        (3, 1, "added"),
    ]
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def test_totals_count_each_batch_once(spark, tmp_path):
    batch_df = from_records(spark, [("a", 2), (None, -1)], "name string, amount bigint")
    table = TotalsTable(
        spark, str(tmp_path), batch_df.schema, key=["name"], digest_every=2
    )
    for batch_id in (0, 1, 1, 2, 1, 2):
        table.apply(batch_df, batch_id)
    assert dict(table.read().collect()) == {"a": 6, None: -3}


def test_read_uses_largest_digests_and_tolerates_missing_digest(spark, tmp_path):
    batch_df = from_records(spark, [("a", 1)], "name string, amount bigint")
    table = TotalsTable(
        spark, str(tmp_path), batch_df.schema, key=["name"], digest_every=2
    )
    # A writer that skips compaction simulates a run that failed just before writing a digest.
    non_compacting_table = TotalsTable(
        spark, str(tmp_path), batch_df.schema, key=["name"], digest_every=100
    )
    for batch_id in range(9):
        (non_compacting_table if batch_id == 7 else table).apply(batch_df, batch_id)
    assert table.read().collect() == [("a", 9)]
    folders = {"/".join(Path(path).parts[-3:-1]) for path in table.read().inputFiles()}
    assert folders == {
        "digests/batch=3",
        "digests/batch=5",
        "changes/batch=6",
        "changes/batch=7",
        "changes/batch=8",
    }


def get_table_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_scope_deletes_only_its_own_unretained_tables(spark):
    existing_dir = get_table_folder(workspace.materialize(spark.range(3)))
    with workspace.scratch_scope(spark) as retain:
        scratch_dir = get_table_folder(workspace.materialize(spark.range(3)))
        retained_dir = get_table_folder(retain(spark.range(3)))
        (concurrent_dir,) = run_concurrently(
            spark, lambda: get_table_folder(workspace.materialize(spark.range(3)))
        )
        assert scratch_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert (
        existing_dir.exists()
        and retained_dir.exists()
        and not scratch_dir.exists()
        and not concurrent_dir.exists()
    )


def test_concurrent_scratch_scopes_are_isolated(spark):
    barrier = Barrier(2, timeout=60)

    def run_longer_job():
        barrier.wait()
        with workspace.scratch_scope(spark):
            df = workspace.materialize(spark.range(3))
            barrier.wait()
            barrier.wait()
            return df.count()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_longer_job)
        with workspace.scratch_scope(spark):
            barrier.wait()
            barrier.wait()
        barrier.wait()
        assert future.result() == 3


def test_collect_if_small_checks_byte_limit_before_fetching_rows(spark, monkeypatch):
    df = spark.range(50).selectExpr("id", "array(repeat('x', int(id) * 100)) AS texts")
    original_to_arrow, fetched = type(df).toArrow, []
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda self: fetched.append(original_to_arrow(self)) or fetched[-1],
    )
    monkeypatch.setattr(lookup, "MAX_SMALL_BYTES", 10_000)
    assert lookup.collect_if_small(df, 100) is None
    assert sum(table.nbytes for table in fetched) < 10_000
    for n_rows in (0, 1, 5):
        small_df = df.filter(f"id < {n_rows}")
        assert (
            lookup.collect_if_small(small_df, 100).to_pylist()
            == original_to_arrow(small_df).to_pylist()
        )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
