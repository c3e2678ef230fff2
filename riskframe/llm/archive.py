"""A content-addressed archive of WARC records, with payloads deduplicated by SHA-256 digest."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, sha2, when

from riskframe.llm.staging import working_space
from riskframe.llm.warc import split_records
from riskframe.sources.files import Files, replace_folder

_SCHEMAS = {
    "payloads": "digest string, payload binary",
    "headers": "digest string, head binary, tail binary",
}


class Archive:
    """A directory with two Parquet tables, ``payloads`` and ``headers``. Concurrent writers are not supported.

    Each write commits with two renames, payloads first, so an interruption never leaves orphaned headers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def add(self, crawl_name: str, records: DataFrame) -> None:
        """Store the ``record`` column under ``crawl_name``, overwriting any existing crawl with that name.

        Null records are skipped. Duplicate records each keep their headers, and malformed records are
        preserved. Payloads are deduplicated byte by byte within the crawl, and by digest against those
        already stored. A digest collision among the new payloads raises ``ValueError``.
        """
        parts = split_records(records)
        digest = sha2("payload", 256).alias("digest")

        def write_payloads(output_dir: str) -> None:
            payloads = parts.select("payload").distinct().select(digest, "payload")
            payloads.join(self._table("payloads"), "digest", "left_anti").write.parquet(
                output_dir
            )
            written = self._spark.read.schema(_SCHEMAS["payloads"]).parquet(
                posixpath.join(output_dir, "*.parquet")
            )
            if (
                collision := written.groupBy("digest")
                .count()
                .filter(col("count") > 1)
                .first()
            ):
                raise ValueError(
                    f"different payloads have the digest {collision.digest}"
                )

        with working_space(self._spark):
            replace_folder(
                self._spark,
                posixpath.join(self._path, "payloads", uuid.uuid4().hex),
                write_payloads,
            )
            write_headers = parts.select(digest, "head", "tail").write.parquet
            replace_folder(
                self._spark,
                posixpath.join(self._path, "headers", crawl_name),
                write_headers,
            )

    def records(self) -> DataFrame:
        """Return every stored ``record`` byte for byte. Reading fails on a missing payload or digest mismatch."""
        joined = self._table("headers").join(self._table("payloads"), "digest", "left")
        integrity_error = raise_error(
            concat(lit("missing or damaged payload "), "digest")
        )
        payload = when(sha2("payload", 256) == col("digest"), col("payload")).otherwise(
            integrity_error
        )
        return joined.select(concat("head", payload, "tail").alias("record"))

    def _table(self, name: str) -> DataFrame:
        committed_paths = Files(self._spark, self._path).matching(
            posixpath.join(self._path, name, "[^.]*")
        )
        table = self._spark.read.schema(_SCHEMAS[name]).parquet(*committed_paths)
        return table if committed_paths else table.limit(0)
