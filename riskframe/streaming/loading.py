"""Streaming ingestion of CSV export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from riskframe.operators.validation import ROUTE_COL
from riskframe.plans.intake import is_data_line, route_lines
from riskframe.sources.batch_log import BatchLog
from riskframe.sources.maintained import TotalsTable
from riskframe.sources.outputs import OutputFolder
from riskframe.sources.tables import read_stream
from riskframe.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_SKIPPED = "skipped"


def stream_load_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest CSV exports as a stream and maintain counts of accepted and rejected lines per file.

    Lines are appended to the ``streamed_applicants`` table, partitioned by route: ``accepted`` (typed
    rows), ``quarantine`` (raw text and reason) and ``skipped`` (headers and empty lines). Returns the
    ``file_tally`` table.
    """
    output = OutputFolder(spark, output_dir)
    lines = read_stream(
        spark, data_dir, "applicant_lines", pace.max_batch_bytes
    ).withColumn("_is_data", is_data_line())
    skip_overrides = {
        name: when(col("_is_data"), col(name)).otherwise(_SKIPPED)
        for name in ("status", ROUTE_COL)
    }
    routed_df = route_lines(lines).withColumns(skip_overrides).drop("_is_data")

    batch_log = BatchLog(spark, output.path("streamed_applicants"))
    line_counts = TotalsTable(
        spark,
        output.path("file_tally"),
        _count_lines_by_file(routed_df).schema,
        key=["file_name"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_log.append(batch_df, batch_id, partition_by=[ROUTE_COL])
        line_counts.apply(
            _count_lines_by_file(batch_log.read(batch_df.schema, [batch_id])), batch_id
        )

    run_stream(
        spark,
        routed_df.writeStream.foreachBatch(write_batch),
        output.path("file_tally_checkpoint"),
        pace,
    )
    return line_counts.read()


def _count_lines_by_file(lines: DataFrame) -> DataFrame:
    statuses = (_SKIPPED, "bad_shape", "bad_number", "ok")
    counts = (
        count_if(col("status") == status).alias(f"n_{status}") for status in statuses
    )
    return lines.groupBy("file_name").agg(*counts)
