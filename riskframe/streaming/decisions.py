"""Streaming credit decisions, using the latest model available when the stream starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, isnotnull, isnull, when

from riskframe.functions.numeric import is_finite
from riskframe.lending import FEATURES, NUMERIC_COLUMNS, REVISION_KEY, model_registry
from riskframe.operators.labelling import has_valid_label
from riskframe.operators.validation import (
    ACCEPTED,
    ROUTE_COL,
    filter_by_route,
    with_route,
)
from riskframe.sources.batch_log import BatchLog
from riskframe.sources.files import Files
from riskframe.sources.maintained import TotalsTable
from riskframe.sources.outputs import OutputFolder
from riskframe.sources.tables import read_stream, read_table
from riskframe.streaming.deliveries import deduplicate_stream, to_changelog
from riskframe.streaming.joins import join_streams
from riskframe.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_UNSCORABLE = -1
_INITIAL_ROWS_PER_BLOCK = 500
_MIN_BLOCKS = 256


def stream_score_applications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score each incoming application revision exactly once and return all scores so far.

    Scores are appended to ``streamed_scores`` under ``route=accepted``. Revisions that cannot be
    scored go to ``route=quarantine``, with the names of their invalid columns.
    """
    invalid_columns = concat_ws(
        ",", *(when(~is_finite(name), name) for name in NUMERIC_COLUMNS)
    )
    scores = _score_application_stream(spark, data_dir, pace).select(
        *REVISION_KEY,
        "model_id",
        "prob_good",
        "prediction",
        when(isnull("prob_good"), invalid_columns).alias("at_fault"),
    )
    routed_df = with_route(
        deduplicate_stream(scores, REVISION_KEY), isnotnull("prob_good")
    )

    output = OutputFolder(spark, output_dir)
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy(ROUTE_COL)
        .option("path", output.path("streamed_scores"))
    )
    run_stream(spark, writer, output.path("streamed_scores_checkpoint"), pace)
    stored_df = spark.read.schema(routed_df.schema).parquet(
        output.path("streamed_scores")
    )
    return filter_by_route(stored_df, ACCEPTED).drop("at_fault")


def stream_branch_approvals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    n_blocks: int = 0,
) -> DataFrame:
    """Maintain approval counts and approved loan totals per branch as revisions supersede earlier decisions.

    Each application is counted once, under the branch of its highest revision. A new revision retracts
    the previous one's contribution, so a batch's cost scales with its changes. Returns the
    ``branch_totals`` table.

    Current decisions are hash-partitioned by application ID into ``n_blocks`` state blocks. Allow one block
    per few thousand expected applications. The count is fixed on the first run; if 0, it defaults to
    one block per 500 rows in the source at that time, with a minimum of 256.
    """
    output = OutputFolder(spark, output_dir)
    decisions = _score_application_stream(spark, data_dir, pace).selectExpr(
        *REVISION_KEY,
        "int(branch_id IS NOT NULL) AS has_branch",
        "coalesce(branch_id, 0) AS branch_id",
        f"coalesce(prediction, {_UNSCORABLE}) AS decision",
        "if(prediction = 1, loan_amount, 0) AS approved_amount",
    )
    changelog = to_changelog(
        decisions,
        "application_id",
        "revision",
        _get_or_init_block_count(spark, data_dir, output, n_blocks),
    )
    totals = TotalsTable(
        spark,
        output.path("branch_totals"),
        _aggregate_branch_deltas(changelog).schema,
        key=["branch_id"],
    )
    writer = changelog.writeStream.foreachBatch(
        lambda batch_df, batch_id: totals.apply(
            _aggregate_branch_deltas(batch_df), batch_id
        )
    )
    run_stream(spark, writer, output.path("branch_totals_checkpoint"), pace)
    return totals.read().filter("n_approved + n_declined + n_unscorable > 0")


def stream_join_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join incoming loan outcomes to their applications' scores, regardless of arrival order.

    Each outcome with a valid label is joined once to every scorable revision of its application.
    The joined rows are appended to ``labelled_predictions``, which is returned.
    """
    output = OutputFolder(spark, output_dir)
    scorable_df = _score_application_stream(spark, data_dir, pace).filter(
        FEATURES.is_scorable()
    )
    scores = scorable_df.select(*REVISION_KEY, "prob_good", "prediction")
    valid_outcomes = read_stream(
        spark, data_dir, "loan_outcomes", pace.max_batch_bytes
    ).filter(has_valid_label())
    outcomes = valid_outcomes.select("outcome_id", "application_id", "label")

    joined_df = join_streams(
        outcomes, scores, "application_id", ("outcome_id", "revision")
    )
    batch_log = BatchLog(spark, output.path("labelled_predictions"))
    writer = joined_df.writeStream.foreachBatch(batch_log.append)
    run_stream(spark, writer, output.path("labelled_predictions_checkpoint"), pace)
    stored_df = batch_log.read(joined_df.schema)
    return stored_df.select(
        "outcome_id", "revision", "application_id", "label", "prob_good", "prediction"
    )


def _score_application_stream(
    spark: SparkSession, data_dir: str, pace: Pace
) -> DataFrame:
    applications = read_stream(spark, data_dir, "applications", pace.max_batch_bytes)
    return model_registry(spark, data_dir).newest().score_all(applications)


def _get_or_init_block_count(
    spark: SparkSession, data_dir: str, output: OutputFolder, requested_blocks: int
) -> int:
    """Return the state block count recorded in a marker file's name, creating the marker on the first run."""
    fs = Files(spark, output.root)
    marker_prefix = output.path("branch_totals_blocks=")
    if markers := fs.matching(f"{marker_prefix}*"):
        return int(markers[0].rpartition("=")[2])
    n_blocks = requested_blocks or max(
        read_table(spark, data_dir, "applications").count() // _INITIAL_ROWS_PER_BLOCK,
        _MIN_BLOCKS,
    )
    fs.touch(f"{marker_prefix}{n_blocks}")
    return n_blocks


def _aggregate_branch_deltas(changelog: DataFrame) -> DataFrame:
    decision_codes = {"n_approved": 1, "n_declined": 0, "n_unscorable": _UNSCORABLE}
    counts = (
        expr(f"sum(if(decision = {code}, sign, 0)) AS {name}")
        for name, code in decision_codes.items()
    )
    amount = expr("sum(sign * approved_amount) AS approved_amount")
    return changelog.filter("has_branch = 1").groupBy("branch_id").agg(*counts, amount)
