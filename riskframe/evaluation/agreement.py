"""Pairwise agreement between scorers on the same applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    posexplode,
    sort_array,
    struct,
)


def pairwise_agreement(
    df: DataFrame, subject_col: str, scorer_col: str = "scorer"
) -> DataFrame:
    """Count the subjects shared by each pair of scorers, for each combination of their predictions.

    ``df`` has one row per subject and scorer, with a ``prediction`` and a ``label``. ``n_good``
    sums the labels from the first scorer's rows.

    Subjects are first aggregated by prediction pattern, an array with one entry per scorer. Scorer
    pairs are generated once per distinct pattern, which avoids per-subject pairs and a self-join.
    """
    prediction = struct(col(scorer_col).alias("scorer"), "prediction", "label")
    patterns_df = (
        df.groupBy(subject_col)
        .agg(sort_array(collect_list(prediction)).alias("pattern"))
        .groupBy("pattern")
        .count()
    )
    return (
        patterns_df.select("*", posexplode("pattern").alias("position", "a"))
        .selectExpr(
            "a", "count", "explode(slice(pattern, position + 2, size(pattern))) AS b"
        )
        .groupBy(
            expr("a.scorer AS scorer_a"),
            expr("b.scorer AS scorer_b"),
            expr("a.prediction AS prediction_a"),
            expr("b.prediction AS prediction_b"),
        )
        .agg(F.sum("count").alias("n_subjects"), expr("sum(count * a.label) AS n_good"))
    )
