"""Verify each corpus job's output against the stored tables."""

import hashlib
import re
import zlib

import pytest

from riskframe.llm import jobs, jobs_sql
from tests.llm import (
    test_archive,
    test_near_duplicates,
    test_packing,
    test_personal_data,
)
from tests.llm.corpus import read_rows
from tests.support import assert_matches_sql, assert_same_rows

SQL_BY_JOB = {
    jobs.nearest_embeddings: jobs_sql.NEAREST_EMBEDDINGS,
    jobs.repeated_passage_report: jobs_sql.REPEATED_PASSAGES,
}


def documents(data_dir):
    return [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), SQL_BY_JOB[job], sample_dir)


def test_personal_data_report_counts_and_lists_base_spans(spark, sample_dir):
    report = {
        row.doc_id: row
        for row in jobs.personal_data_report(spark, sample_dir).collect()
    }
    for doc_id, text in documents(sample_dir):
        spans, row = test_personal_data.find_base_spans(text), report.pop(doc_id)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [
            [span[0] for span in spans].count(kind)
            for kind in test_personal_data.BASE_PATTERNS
        ]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(formatted_spans).encode()).hexdigest(),
        )
        assert [
            span for span in row.spans.split(",") if span in formatted_spans
        ] == formatted_spans
        assert spans or re.search("[0-9]{12}", text or "") or row.spans == ""
    assert not report


def test_toxicity_report_flags_unlabelled_abuse_and_matches_labels(spark, sample_dir):
    predictions = {
        row.doc_id: row.toxic
        for row in jobs.toxicity_report(spark, sample_dir).collect()
    }
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")}
    assert sum(
        predictions[doc_id] == label for doc_id, label in labels.items()
    ) >= 0.98 * len(labels)
    unlabelled_ids = [
        doc_id
        for doc_id, text in documents(sample_dir)
        if doc_id not in labels and " idiot" in text
    ]
    assert (
        sum(predictions[doc_id] for doc_id in unlabelled_ids)
        >= 0.9 * len(unlabelled_ids)
        > 0
    )


def test_contamination_report_flags_documents_containing_benchmark_items(
    spark, sample_dir
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(row["text"]) for row in read_rows(sample_dir, "benchmark")]
    exact_match_ids = {
        doc_id
        for doc_id, text in documents(sample_dir)
        if any(map(normalize(text).__contains__, items))
    }
    report = jobs.contamination_report(spark, sample_dir).collect()
    assert len(report) == len(documents(sample_dir))
    assert (
        {row.doc_id for row in report if row.similarity == 1}
        == exact_match_ids
        != set()
    )
    assert all(
        row.contaminated == (row.similarity >= 0.4) == (row.n_items > 0)
        for row in report
    )


def test_packing_plan_places_every_token_once(spark, small_dir):
    plan = jobs.packing_plan(spark, small_dir).collect()
    pieces = test_packing.expected_pieces(
        documents(small_dir), test_packing.tokenizer_path(), 2048
    )
    assert_same_rows(
        [row[:5] for row in plan],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    baseline_count = test_packing.best_fit_decreasing(
        [row.length for row in plan], 2048
    )
    assert test_packing.count_valid_sequences(plan, 2048) <= baseline_count + 1


def test_license_report_detects_notices(spark, sample_dir):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    expected = {
        doc_id: ",".join(
            name for name, notice in notices.items() if notice in text.split("\n")
        )
        for doc_id, text in documents(sample_dir)
    }
    assert {
        row.doc_id: row.licenses
        for row in jobs.license_report(spark, sample_dir).collect()
    } == expected


def test_near_duplicate_report_matches_brute_force(spark, small_dir):
    expected = [
        (doc_id, canonical_id, doc_id != canonical_id)
        for doc_id, canonical_id in test_near_duplicates.brute_force(
            documents(small_dir)
        )
    ]
    assert sorted(jobs.near_duplicate_report(spark, small_dir).collect()) == expected


def test_language_report_is_accurate_on_held_out_documents(spark, sample_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    report = jobs.language_report(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in report} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in languages
    }
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in report if row.held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_archived_pages_round_trip(spark, small_dir, tmp_path):
    pages = [tuple(row.values()) for row in read_rows(small_dir, "pages")]
    assert_same_rows(
        jobs.archive_pages(spark, small_dir, str(tmp_path)).collect(),
        test_archive.expected_records(pages),
    )
    assert list((tmp_path / "archive" / "headers" / "pages").glob("*.parquet"))
