"""Build, parse, read and write WARC records (ISO 28500) as DataFrame rows.

Each value of the binary ``record`` column contains WARC headers, a content block and two CRLFs. A record's
``head`` is everything before the ``payload``, including the HTTP headers of a response.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    substring_index,
    translate,
    when,
)

from riskframe.llm.expressions import let
from riskframe.operators.lookup import lookup_join
from riskframe.sources.files import Files, replace_folder
from riskframe.workspace import materialize

BLANK_LINE = b"\r\n\r\n"
PAGE_ID_HEADER = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*([0-9]+)", re.IGNORECASE | re.MULTILINE
)
_GZIP_MAGIC = b"\x1f\x8b"
_RECORDS_PER_BATCH = 256


def base32_sha1(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""

    def hex_to_base32(digest: Column) -> Column:
        groups = (
            lpad(conv(substring(digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
        return translate(
            concat(*groups),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return let(sha1(payload), hex_to_base32)


def page_records(
    pages: DataFrame,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Build a WARC ``record`` from each row's ``page_id``, ``url`` and ``html``, ignoring other columns.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest ID becomes a response record and the rest become revisit records.
    Duplicate rows produce identical records, and a page with a null ID is always a response. A null URL
    becomes ``about:blank``; spaces, tabs and line breaks in URLs are percent-encoded.
    """
    payload = coalesce("html", lit("")).cast("binary")
    df = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    by_digest = df.filter(length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.max("page_id").alias("latest"), F.count("*").alias("count")
    ).filter(col("count") > 1)
    df = lookup_join(df, materialize(duplicates.drop("count")), ["digest"], "left")

    is_revisit = coalesce(col("page_id") < col("latest"), lit(False))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("payload"),
    }
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    df = df.withColumn(
        "block", concat(_header_lines("HTTP/1.1 200 OK", http_fields), body)
    )

    target_uri = coalesce("url", lit("about:blank"))
    for character in " \t\r\n":
        target_uri = replace(target_uri, lit(character), lit(f"%{ord(character):02X}"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(
            coalesce(col("page_id").cast("string"), concat(lit("at "), target_uri))
        ),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": concat(lit("sha1:"), base32_sha1(col("payload"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("latest").cast("string"))),
        PAGE_ID_HEADER: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length("block"),
    }
    return df.select(
        concat(_header_lines("WARC/1.1", warc_fields), "block", lit(BLANK_LINE)).alias(
            "record"
        )
    )


def _header_lines(start_line: str, fields: dict[str, Column]) -> Column:
    """Serialize the start line and non-null fields as a header block terminated by a blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(
        concat_ws("\r\n", lit(start_line), *lines).cast("binary"), lit(BLANK_LINE)
    )


def _record_id(page_key: Column) -> Column:
    """Derive a UUID from the page key and payload digest, so a revisit can reference its response without a lookup."""
    hashed = md5(concat_ws(" ", page_key, "digest"))
    return regexp_replace(
        hashed, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def header(head: Column | str, name: str) -> Column:
    """Extract a WARC header value from a record's head, or null if absent. HTTP headers are not searched."""
    lines = substring_index(decode(head, "ISO-8859-1"), BLANK_LINE.decode(), 1)
    return get(
        regexp_extract_all(
            lines, lit(rf"\r\n(?i:{re.escape(name)}):[ \t]*+([^\r\n]*+)"), 1
        ),
        0,
    )


def split_records(records: DataFrame) -> DataFrame:
    """Split each non-null record into ``head``, ``payload`` and ``tail``, which concatenate to the original bytes."""
    record = col("record")
    separator_len = len(BLANK_LINE)
    # The string cast preserves the raw bytes, and searching for a blank line does not decode them.
    warc_headers, all_headers = (
        substring_index(record.cast("string"), BLANK_LINE.decode(), count)
        for count in (1, 2)
    )
    headers = when(
        warc_headers.rlike(r"\r\n(?i:content-type:[ \t]*application/http)"), all_headers
    ).otherwise(warc_headers)
    block_end = greatest(length(record) - separator_len, lit(0))
    offsets = least(octet_length(headers) + separator_len, block_end).alias(
        "start"
    ), block_end.alias("end")
    start, end = col("start"), col("end")
    # Drop nulls with a generator so that Spark does not recompute each record for a null filter.
    with_offsets = records.select(
        record, inline(when(record.isNotNull(), array(struct(*offsets))))
    )
    return with_offsets.select(
        substring(record, 1, start).alias("head"),
        substring(record, start + 1, end - start).alias("payload"),
        substring(record, end + 1, separator_len).alias("tail"),
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata from each record produced by ``page_records``.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. For a
    revisit, the payload columns describe the referenced response and ``refers_to`` is that response's page ID.
    """
    metadata = materialize(
        split_records(records).select(
            header("head", PAGE_ID_HEADER).try_cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            base32_sha1(col("payload")).alias("payload_digest"),
            header("head", "WARC-Type").alias("record_type"),
            coalesce(
                header("head", "WARC-Refers-To"), header("head", "WARC-Record-ID")
            ).alias("response_id"),
        )
    )
    is_revisit = col("record_type") == "revisit"
    responses = (
        metadata.filter(~is_revisit)
        .withColumnRenamed("page_id", "holder")
        .drop("record_type")
        .distinct()
    )
    resolved = metadata.drop("payload_bytes", "payload_digest").join(
        materialize(responses), "response_id", "left"
    )
    refers_to = when(is_revisit, col("holder")).alias("refers_to")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write non-null records to a directory of ``.warc.gz`` files, one gzip member per record."""

    # Spark's text writer appends a separator to every row, so use the gzip member's trailing NUL byte as that separator.
    def gzip_without_trailing_nul(record: bytes) -> bytes:
        member = gzip.compress(record, mtime=0)
        return (
            member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0)
        )[:-1]

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = map(
                gzip_without_trailing_nul, batch["record"].drop_null().to_pylist()
            )
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    def write(output_dir: str) -> None:
        members = (
            records.select("record")
            .mapInArrow(compress, "member binary")
            .select(col("member").cast("string"))
        )
        members.write.option("maxRecordsPerFile", records_per_file).text(
            output_dir, "none", lineSep="\0"
        )
        fs = Files(records.sparkSession, output_dir)
        for part_file in fs.matching(f"{output_dir}/*.txt"):
            fs.rename(part_file, f"{part_file.removesuffix('.txt')}.warc.gz")

    replace_folder(records.sparkSession, path, write)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files. Each task holds one raw file in memory at a time.

    A truncated file or a record without a Content-Length header fails the job.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for content in batch["content"]
            for record in _parse_records(content.as_py())
        )
        while chunk := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.record_batch({"record": chunk})

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(parse, "record binary")
    )


def _parse_records(content: bytes) -> Iterator[bytes]:
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    while headers := stream.readline():
        while not headers.endswith(BLANK_LINE) and (line := stream.readline()):
            headers += line
        length_match = _CONTENT_LENGTH.search(headers)
        if (
            not length_match
            or len(body := stream.read(size := int(length_match[1]) + len(BLANK_LINE)))
            < size
        ):
            raise ValueError(f"incomplete WARC record: {headers[:200]!r}")
        yield headers + body
