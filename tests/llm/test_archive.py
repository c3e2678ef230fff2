"""Test that records round-trip byte for byte through the archive and WARC files."""

import base64
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from riskframe.llm.archive import Archive
from riskframe.llm.warc import (
    describe_pages,
    page_records,
    read_warc_files,
    write_warc_files,
)
from tests.llm.corpus import table
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages and records, some of them deliberately malformed.
PAGES = [
    *(
        (page_id, f"http://example.com/{page_id}", "<p>é 😀</p>")
        for page_id in range(30)
    ),
    (40, None, None),
    (41, "http://example.com/a b\r\nWARC-Type: revisit", ""),
    (42, "http://example.com/ü", "\r\n\r\nWARC/1.1\r\nPage-ID: 7\r\n\r\n\x00"),
    (43, "http://example.com/long", "long " * 400_000),
    *[(44, "http://example.com/twice", "twice")] * 2,
    (None, "http://example.com/no-id", "twice"),
]
RESOURCE_RECORD = b"WARC/1.0\r\nwarc-type:  resource\r\nX-Odd: \xff\r\ncontent-length: 6\r\n\r\n\xfe\r\n\r\n\x00\r\n\r\n"


def expected_records(pages, min_revisit_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        latest_id = max(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        )
        is_revisit = (
            page_id is not None
            and page_id < latest_id
            and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("revisit", latest_id) if is_revisit else ("response", None)
        )


def collect_record_bytes(records):
    return sorted(bytes(row.record) for row in records.collect())


def make_records_df(spark, *records):
    return table(spark, [(record,) for record in records], "record binary")


@pytest.mark.parametrize("pages, min_revisit_bytes", [(PAGES, 0), (PAGES, 1), ([], 0)])
def test_pages_round_trip_as_response_and_revisit_records(
    spark, tmp_path, pages, min_revisit_bytes
):
    archive = Archive(spark, str(tmp_path))
    archive.add(
        "crawl",
        page_records(
            table(spark, pages, PAGE_SCHEMA), min_revisit_bytes=min_revisit_bytes
        ),
    )
    assert_same_rows(
        describe_pages(archive.records()).collect(),
        expected_records(pages, min_revisit_bytes),
    )


def test_preserves_arbitrary_bytes_and_deduplicates_payloads_across_crawls(
    spark, tmp_path
):
    first_crawl = [RESOURCE_RECORD, RESOURCE_RECORD, b"", b"no record"]
    second_crawl = [RESOURCE_RECORD.replace(b"X-Odd", b"X-New")]
    archive = Archive(spark, str(tmp_path))
    assert archive.records().collect() == []
    archive.add("first", make_records_df(spark, *first_crawl, None))
    for _ in range(2):
        archive.add("second", make_records_df(spark, *second_crawl))
    assert collect_record_bytes(archive.records()) == sorted(first_crawl + second_crawl)
    assert sorted(pq.read_table(tmp_path / "payloads")["payload"].to_pylist()) == [
        b"",
        b"\xfe\r\n\r\n\x00",
    ]


def test_rejects_payload_with_digest_mismatch(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.add("crawl", make_records_df(spark, RESOURCE_RECORD))
    payloads = pq.read_table(tmp_path / "payloads")
    (tmp_path / "payloads" / "damaged").mkdir()
    pq.write_table(
        payloads.set_column(1, "payload", pa.array([b"other"])),
        tmp_path / "payloads" / "damaged" / "part",
    )
    with pytest.raises(PySparkException, match="damaged payload"):
        archive.records().collect()


def test_round_trip_through_warc_files(spark, tmp_path):
    records = page_records(table(spark, PAGES, PAGE_SCHEMA)).union(
        make_records_df(spark, RESOURCE_RECORD).select("record")
    )
    write_warc_files(records, str(tmp_path / "out"), records_per_file=10)
    expected = collect_record_bytes(records)
    assert (
        collect_record_bytes(read_warc_files(spark, str(tmp_path / "out"))) == expected
    )
    contents = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out").glob("*.warc.gz")
    ]
    assert sum(map(len, contents)) == sum(map(len, expected))


def test_rejects_truncated_warc_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(RESOURCE_RECORD + RESOURCE_RECORD[:-5])
    with pytest.raises(PySparkException, match="incomplete WARC record"):
        read_warc_files(spark, str(tmp_path)).collect()
