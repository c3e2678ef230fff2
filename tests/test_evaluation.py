"""Tests for evaluation operators against hand-computed results, Spark ML and NumPy."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql.functions import col

from riskframe.evaluation import binned, confusion, distribution, roc
from riskframe.evaluation.quality import evaluate_predictions
from riskframe.evaluation.scores import Scores
from riskframe.functions.metrics import weighted_metrics
from riskframe.sources.records import from_records

SAMPLE_SCORES = [(0.9, 1), (0.8, 1), (0.8, 0), (0.4, 1), (0.2, 0), (0.1, 0)]


@pytest.fixture
def scores_of(spark):
    return lambda rows: Scores.of(
        from_records(spark, rows, "p double, y int"), "p", label="y"
    )


@pytest.fixture(scope="module")
def random_rows():
    rng = random.Random(5)
    labels = [int(rng.random() < 0.6) for _ in range(4000)]
    return [
        (round((rng.random() + 0.3 * label) / 1.3, rng.choice([1, 9])), label)
        for label in labels
    ]


def test_roc_points_match_expected_values(scores_of):
    points = sorted(roc.roc_points(scores_of(SAMPLE_SCORES)).collect())
    expected = [
        (0, math.inf, 0, 0),
        (1, 0.9, 1, 0),
        (2, 0.8, 2, 1),
        (3, 0.4, 3, 1),
        (4, 0.1, 3, 3),
    ]
    assert [row[:4] for row in points] == expected
    assert (
        roc.roc_points(scores_of(SAMPLE_SCORES), drop_intermediate=False).count() == 6
    )


def test_exact_auc_ignores_invalid_rows(scores_of):
    invalid_rows = [(None, 1), (math.nan, 0), (0.5, None), (0.5, 2)]
    assert roc.exact_auc(scores_of(SAMPLE_SCORES + invalid_rows)).collect() == [
        (3, 3, 5 / 6)
    ]


def test_single_class_has_no_auc_or_optimal_threshold(scores_of):
    positive_scores = scores_of([(0.2, 1), (0.7, 1)])
    assert roc.exact_auc(positive_scores).collect() == [(2, 0, None)]
    assert roc.find_optimal_thresholds(positive_scores).isEmpty()


def test_count_products_exceeding_64_bits_do_not_overflow(spark):
    large_count = 10**12
    counts = [(0.9, 3 * large_count, large_count), (0.1, large_count, 3 * large_count)]
    aggregated_scores = Scores(
        from_records(spark, counts, "score double, good long, bad long")
    )
    assert roc.exact_auc(aggregated_scores).first().auc == 0.75
    assert roc.find_optimal_thresholds(aggregated_scores).collect() == [
        (0.9, 0.75, 0.25, 0.5)
    ]


def test_trapezoidal_roc_area_matches_exact_auc(scores_of, random_rows):
    curve = roc.roc_points(scores_of(random_rows)).orderBy("point_no").toPandas()
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(
        roc.exact_auc(scores_of(random_rows)).first().auc
    )


def test_evaluation_metrics_match_spark_ml(spark, scores_of, random_rows):
    metrics = (
        evaluate_predictions(scores_of(random_rows), col("score") > 0.5)
        .withColumns(weighted_metrics())
        .first()
    )
    rows = [(score, float(label), float(score > 0.5)) for score, label in random_rows]
    predictions = from_records(
        spark, rows, "rawPrediction double, label double, prediction double"
    )
    assert metrics.auc == pytest.approx(
        BinaryClassificationEvaluator(numBins=0).evaluate(predictions)
    )
    for column, spark_metric in zip(
        weighted_metrics(), ("accuracy", "weightedPrecision", "weightedRecall", "f1")
    ):
        evaluator = MulticlassClassificationEvaluator(metricName=spark_metric)
        assert metrics[column] == pytest.approx(evaluator.evaluate(predictions))


def test_confusion_metrics_handle_class_with_no_predictions(scores_of):
    scores = scores_of([(0.1, 0), (0.2, 0), (0.5, 0), (0.5, 1)])
    assert confusion.matrix(scores, ["bad", "good"]).collect() == [
        ("bad", 3, 0),
        ("good", 1, 0),
    ]
    assert confusion.observed_pairs(scores).collect() == [(0, 0, 3), (1, 0, 1)]
    metrics = confusion.cells(scores).select(*weighted_metrics().values()).first()
    assert list(metrics) == pytest.approx([0.75, 0.5625, 0.75, 9 / 14])


@pytest.mark.parametrize("n_bins", [1, 2, 30, 32])
def test_histograms_match_numpy(scores_of, n_bins):
    scores_by_label = {1: [i / 100 for i in range(5, 96)], 0: [0.3, 0.3]}
    rows = [
        (value, label) for label, values in scores_by_label.items() for value in values
    ]
    bins = sorted(distribution.histogram_by_class(scores_of(rows), n_bins).collect())
    for label, values in scores_by_label.items():
        counts, edges = np.histogram(values, n_bins)
        assert [row[2:] for row in bins if row.label == label] == list(
            zip(edges, edges[1:], counts)
        )


def test_approx_auc_is_exact_for_tightly_clustered_scores(scores_of):
    clustered_scores = scores_of(
        [(0.7002 + score * 1e-6, label) for score, label in SAMPLE_SCORES]
    )
    assert binned.approx_auc(clustered_scores).first().auc == 5 / 6
    assert binned.approx_auc(clustered_scores, tolerance=0.5).first().auc == 0.5
