"""Points-based scorecards: attributes are binned, and a row's score is the base points plus its bin points.

A scorecard is a table of ``attribute``, ``kind``, ``above``, ``up_to``, ``category`` and ``points``. ``kind``
is ``base``, ``range`` (a numeric bin, ``above`` < value <= ``up_to``), ``missing`` (a null or non-finite
number) or ``text`` (a categorical bin, whose ``category`` may be null). Unlisted bins score 0 points.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    lit,
    log,
    map_from_arrays,
    when,
)

from riskframe.functions.numeric import finite_value, is_finite, total
from riskframe.models.features import FeatureSet
from riskframe.models.training import require_both_labels, train
from riskframe.operators.labelling import has_valid_label
from riskframe.operators.lookup import lookup_join, materialize_summary
from riskframe.operators.profiling import class_count_aggs, value_counts
from riskframe.operators.quantiles import quantile_cuts
from riskframe.sources.records import from_records


def fit_scorecard(
    df: DataFrame,
    features: FeatureSet,
    n_bins: int = 10,
    offset: float = 600.0,
    pdo: float = 20.0,
) -> DataFrame:
    """Fit a scorecard to rows labelled 0 or 1, using ridge logistic regression on weight of evidence (WoE).

    Numeric features are binned at exact quantiles. ``offset`` is the score at 1:1 odds, and ``pdo`` is
    the points to double the odds. Raises ``MissingClassError`` if either class is missing.
    """
    labelled_df = df.filter(has_valid_label(features.label)).select(
        *features.inputs, features.label
    )
    totals = labelled_df.agg(*class_count_aggs(features.label)).first()
    require_both_labels(totals)
    woe = log((col("n_good") + 0.5) / (col("n_bad") + 0.5)) - math.log(
        totals.n_good / totals.n_bad
    )
    bins_df = materialize_summary(
        _count_bins(labelled_df, features, n_bins)
        .withColumn("points", woe)
        .drop("n_good", "n_bad")
    )

    woe_df = _replace_with_points(labelled_df, bins_df, features)
    coefficients = train(
        woe_df, FeatureSet(features.inputs, label=features.label)
    ).model.coefficients
    scale = pdo / math.log(2)
    factors = [
        scale * weight / std if std else 0.0
        for weight, std in zip(coefficients.weights, coefficients.deviations)
    ]
    factor = map_from_arrays(lit(list(features.inputs)), lit(factors))[col("attribute")]
    base_df = from_records(
        df.sparkSession,
        [("base", offset + scale * coefficients.intercept)],
        "kind string, points double",
    )
    return bins_df.withColumn("points", factor * col("points")).unionByName(
        base_df, allowMissingColumns=True
    )


def apply_scorecard(
    df: DataFrame, scorecard_df: DataFrame, features: FeatureSet, score_col: str
) -> DataFrame:
    """Replace each attribute with its points and add the total score as ``score_col``. No rows are dropped."""
    base = lit(scorecard_df.filter("kind = 'base'").first().points)
    return _replace_with_points(df, scorecard_df, features).withColumn(
        score_col, total([base, *map(col, features.inputs)])
    )


def _count_bins(labelled_df: DataFrame, features: FeatureSet, n_bins: int) -> DataFrame:
    """Return the ``n_good`` and ``n_bad`` counts for each non-empty bin."""
    label = col(features.label)
    value = col("value")
    counts_df = value_counts(
        labelled_df, features.numbers, [features.label]
    ).withColumn("value", finite_value("value"))
    cuts_df = quantile_cuts(counts_df, "value", n_bins, ["column_name"], "count")
    bin_edges_df = cuts_df.groupBy("column_name").agg(
        collect_list("value").alias("cuts")
    )
    lower_bound = coalesce(
        array_max(F.filter("cuts", lambda cut: cut < value)), lit(-math.inf)
    )
    upper_bound = coalesce(
        array_min(F.filter("cuts", lambda cut: cut >= value)), lit(math.inf)
    )
    grouped = lookup_join(counts_df, bin_edges_df, ["column_name"], "left").groupBy(
        col("column_name").alias("attribute"),
        when(value.isNull(), "missing").otherwise("range").alias("kind"),
        when(value.isNotNull(), lower_bound).alias("above"),
        when(value.isNotNull(), upper_bound).alias("up_to"),
        lit(None).cast("string").alias("category"),
    )
    bins_df = grouped.agg(
        F.sum(col("count") * label).alias("n_good"),
        F.sum(col("count") * (1 - label)).alias("n_bad"),
    )
    for column in features.categories:
        category_df = (
            labelled_df.groupBy(col(column).alias("category"))
            .agg(*class_count_aggs(features.label))
            .drop("n_rows")
        )
        category_bins_df = category_df.withColumns(
            {"attribute": lit(column), "kind": lit("text")}
        )
        bins_df = bins_df.unionByName(category_bins_df, allowMissingColumns=True)
    return bins_df


def _replace_with_points(
    df: DataFrame, scorecard_df: DataFrame, features: FeatureSet
) -> DataFrame:
    """Map attributes to points, inlining the few numeric bins and joining the potentially many categorical ones."""
    points = {name: when(lit(False), 0.0) for name in features.numbers}
    for row in scorecard_df.filter(col("kind").isin("range", "missing")).collect():
        value = finite_value(row.attribute)
        is_in_bin = (
            ~is_finite(row.attribute)
            if row.kind == "missing"
            else (value > row.above) & (value <= row.up_to)
        )
        points[row.attribute] = points[row.attribute].when(is_in_bin, row.points)
    df = df.withColumns(
        {name: case_expr.otherwise(0.0) for name, case_expr in points.items()}
    )

    for column in features.categories:
        lookup_df = scorecard_df.filter(col("attribute") == column).selectExpr(
            f"category AS `{column}`", "points AS _own"
        )
        df = (
            lookup_join(df, lookup_df, [column], "left")
            .withColumn(column, coalesce("_own", lit(0.0)))
            .drop("_own")
        )
    return df
