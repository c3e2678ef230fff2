"""Test that query plans scale: pruned scans, no Python UDFs, and hot keys reduced or split to limit skew."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from riskframe.models.encoding import apply_encoders, fit_encoders
from riskframe.models.features import FeatureSet
from riskframe.operators.lookup import lookup_join
from riskframe.operators.salting import salted_left_join
from riskframe.operators.versions import newest
from riskframe.plans import (
    datasets,
    preparation,
    profiles,
    scorer_reports,
    scoring,
    upkeep,
)
from tests.support import assert_matches_sql, assert_same_rows
from tests.test_jobs_match_sql import SQL_BY_JOB

RANKING_JOBS = [
    scorer_reports.exact_auc_graded,
    scorer_reports.roc_curve,
    scorer_reports.best_cutoff,
    scorer_reports.score_deciles,
    scorer_reports.quality_by_segment,
    scoring.backtest_saved_models,
]
JOBS_WITH_JOINS = [
    datasets.median_label_by_branch,
    datasets.sorted_class_extract,
    preparation.category_codes,
    preparation.prepare_features,
    profiles.describe_by_class,
    profiles.feature_correlations,
    profiles.feature_drift,
    profiles.vintage_bad_rates,
    scorer_reports.probability_histogram,
    scorer_reports.quality_by_segment,
    scoring.score_with_model_in_force,
    upkeep.merge_outcomes,
]


def name_of(job):
    return job.__name__


@pytest.fixture
def plan_of(capsys, session_settings):
    session_settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [*RANKING_JOBS, *JOBS_WITH_JOINS, scorer_reports.scorer_disagreement],
    ids=name_of,
)
def test_no_cross_joins_or_python_udfs(spark, small_dir, plan_of, job):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InArrow|InPandas",
        plan_of(job(spark, small_dir)),
    )


@pytest.mark.parametrize("job", RANKING_JOBS, ids=name_of)
def test_score_windows_are_partitioned_by_value_range(spark, small_dir, plan_of, job):
    windows = re.findall(
        r"windowspecdefinition\(([^)]*\bscore#\d+ (?:ASC|DESC))",
        plan_of(job(spark, small_dir)),
    )
    assert windows and all(window.startswith("_range#") for window in windows)


@pytest.mark.parametrize("job", JOBS_WITH_JOINS, ids=name_of)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_dir, plan_of, nothing_is_small, job
):
    result_df = job(spark, awkward_dir)
    assert_matches_sql(result_df, SQL_BY_JOB[job], awkward_dir)
    assert "Broadcast" not in plan_of(result_df)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(scorer_reports.confusion_counts(spark, small_dir))
    assert "ReadSchema: struct<scorer:string,prob_good:double,label:int>" in plan
    assert "In(label, [0,1])" in plan and "LessThanOrEqual(prob_good,1.0)" in plan


def test_scoring_avoids_shuffle_and_prunes_remarks_column(spark, small_dir, plan_of):
    plan = plan_of(scoring.score_with_saved_model(spark, small_dir))
    assert "Exchange" not in plan and "remarks" not in plan


def test_deduplication_applies_window_group_limit_before_shuffle(spark, plan_of):
    plan = plan_of(
        newest(
            spark.range(100).selectExpr("id % 2 AS key", "id AS version"),
            ["key"],
            ["version"],
        )
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_segment_join_prunes_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(scorer_reports.quality_by_segment(spark, small_dir))
    assert "scored_at" not in plan and "income" not in plan


@pytest.mark.parametrize("hot_key", ["7", "null"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, session_settings, hot_key
):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(0, 9_000, 1, 8).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    names_df = spark.range(8_000).selectExpr("id AS key", "string(id) AS name")
    joined_rows = (
        salted_left_join(df, names_df, "key")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_same_rows(
        [row[:3] for row in joined_rows], df.join(names_df, "key", "left").collect()
    )
    assert max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 4


def test_lookup_join_uses_aqe_skew_join_when_too_large_to_broadcast(
    spark, plan_of, session_settings, nothing_is_small
):
    session_settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 9_000, 1, 8).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert Counter(row["count"] for row in joined_df.collect()) == {
        1: 6_000,
        3_000: 3_000,
    }
    assert "skew=true" in plan_of(joined_df)


def test_fold_encoders_share_one_join_and_distribute_hot_category(
    spark, plan_of, session_settings, nothing_is_small
):
    session_settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    df = spark.range(0, 10_000, 1, 16).selectExpr(
        "id", "if(id % 5 < 3, 'hot', string(id div 7)) AS job"
    )
    fold_filters = [col("id") % 3 != fold for fold in range(4)]
    encoders = fit_encoders(df, FeatureSet((), {"job": "code"}), fold_filters)
    encoded_df = apply_encoders(df, encoders).withColumn("task", spark_partition_id())
    assert plan_of(encoded_df).count("Join ") == 1
    encoded_rows = encoded_df.collect()
    assert (
        max(Counter(row.task for row in encoded_rows).values()) < len(encoded_rows) / 4
    )
    for fold, encoder in enumerate(encoders):
        assert {row.id: row[f"code_{fold}"] for row in encoded_rows} == dict(
            encoder.encode(df).select("id", "code").collect()
        )
