"""Model explainability: feature importance and per-applicant adverse action reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
)

from riskframe.functions.metrics import direction
from riskframe.models.features import feature_means
from riskframe.models.model import LogisticModel
from riskframe.sources.records import from_records


def rank_features(
    models: DataFrame, feature_names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Rank each row's ``weights`` from 1 by descending magnitude, preserving signs. Ties follow feature order."""
    sorted_by_magnitude = expr(
        "sort_array(transform(weights, (weight, index) -> (-abs(weight) AS size, index AS index)))"
    )
    return (
        models.select(
            *keep, "weights", posexplode(sorted_by_magnitude).alias("position", "entry")
        )
        .select(
            *keep,
            get(lit(list(feature_names)), "entry.index").alias("feature"),
            expr("position + 1 AS importance_rank"),
            expr("weights[entry.index] AS coefficient"),
        )
        .withColumn("direction", direction("coefficient"))
    )


def feature_ranking(spark: SparkSession, model: LogisticModel) -> DataFrame:
    """Apply ``rank_features`` to a single fitted model."""
    weights = from_records(
        spark, [(model.coefficients.weights,)], "weights array<double>"
    )
    return rank_features(weights, model.features.names)


def adverse_reasons(
    scored: DataFrame,
    model: LogisticModel,
    population: DataFrame,
    key_col: str,
    n_reasons: int = 3,
) -> DataFrame:
    """Return the features that reduced each scored row's log-odds the most.

    A feature's ``contribution`` is the change in log-odds relative to the mean of the scorable rows in
    ``population``. Only negative contributions are reported; ``reason_no`` 1 is the most negative.
    """
    features = model.features
    coefficients = model.coefficients
    baseline = model.encoder.encode(population.filter(features.is_scorable()))
    means = baseline.agg(feature_means(features.names)).first()[0]

    contributions = []
    for index, name in enumerate(features.names):
        weight = coefficients.weights[index]
        stddev = coefficients.deviations[index]
        contribution = (
            weight * (col(name) - lit(means[index])) / stddev if stddev else lit(0.0)
        )
        contributions.append(
            struct(contribution.alias("contribution"), lit(index).alias("index"))
        )
    top_reasons = F.slice(sort_array(array(*contributions)), 1, n_reasons)
    return (
        scored.select(key_col, posexplode(top_reasons).alias("position", "reason"))
        .filter("reason.contribution < 0")
        .select(
            key_col,
            expr("position + 1 AS reason_no"),
            get(lit(list(features.names)), "reason.index").alias("feature"),
            "reason.contribution",
        )
    )
