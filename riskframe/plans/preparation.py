"""Create train/test splits and prepare model features."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from riskframe.functions.numeric import as_double, is_missing
from riskframe.functions.splits import random_split, split_name
from riskframe.lending import (
    FEATURES,
    NUMERIC_COLUMNS,
    REVISION_KEY,
    SPLIT,
    split_labelled,
)
from riskframe.models.encoding import code_usage, fit_encoder
from riskframe.models.features import feature_deviations, scaled
from riskframe.operators.labelling import has_valid_label
from riskframe.reporting import log_metrics
from riskframe.sources.tables import read_table


def split_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign labelled applicants to a 75/25 train/test split and three cross-validation folds."""
    fold = when(col("split") == "train", SPLIT.fold())
    return _load_labelled_with_split(spark, data_dir).select(
        "applicant_id", "split", fold.alias("fold")
    )


def random_split_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the score log, which has no primary key, into 75% training and 25% test rows."""
    score_log = read_table(spark, data_dir, "score_log").select(
        "applicant_id", "scorer", "prob_good", "label"
    )
    with_split = score_log.withColumn(
        "split", random_split(SPLIT.train_share, SPLIT.seed)
    )
    counts = dict(with_split.groupBy("split").count().collect())
    log_metrics(
        "random split", train=counts.get("train", 0), test=counts.get("test", 0)
    )
    return with_split


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the codes of employment type and age group, and count the training and held-out rows of each."""
    labelled = read_table(spark, data_dir, "applicants").filter(has_valid_label())
    return code_usage(labelled, list(FEATURES.categories), SPLIT.is_training())


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eight unscaled features of each application revision, using an encoder fitted on the training set.

    Revisions with a null or NaN numeric value are dropped; those with infinite values or unseen categories are kept.
    """
    training, _ = split_labelled(read_table(spark, data_dir, "applicants"))
    applications = read_table(spark, data_dir, "applications")
    has_missing = is_missing(*NUMERIC_COLUMNS)
    log_metrics(
        "assembled features",
        dropped=applications.filter(has_missing)
        .select(*REVISION_KEY)
        .distinct()
        .count(),
    )
    encoded = fit_encoder(training, FEATURES).encode(applications.filter(~has_missing))
    return encoded.select(
        *REVISION_KEY, *map(as_double, FEATURES.names)
    ).dropDuplicates(list(REVISION_KEY))


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and scale labelled applicants, fitting the encoder and standard deviations on the training set only."""
    labelled = _load_labelled_with_split(spark, data_dir)
    encoded = fit_encoder(labelled.filter("split = 'train'"), FEATURES).encode(labelled)

    split_or_dropped = (
        when(FEATURES.is_scorable(), col("split")).otherwise("dropped").alias("fate")
    )
    summary = (
        encoded.groupBy(split_or_dropped)
        .agg(count("*"), feature_deviations(FEATURES.names))
        .collect()
    )
    counts = Counter({split: n_rows for split, n_rows, _ in summary})
    log_metrics(
        "prepared features",
        train=counts["train"],
        test=counts["test"],
        dropped=counts["dropped"],
    )

    train_stddevs = next(
        (stddevs for split, _, stddevs in summary if split == "train"),
        [0.0] * len(FEATURES.names),
    )
    scaled_cols = [
        scaled(feature, stddev).alias(f"{source}_scaled")
        for source, feature, stddev in zip(
            FEATURES.inputs, FEATURES.names, train_stddevs
        )
    ]
    return encoded.filter(FEATURES.is_scorable()).select(
        "applicant_id", "split", "label", *scaled_cols
    )


def _load_labelled_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = read_table(spark, data_dir, "applicants").filter(has_valid_label())
    return labelled.withColumn("split", split_name(SPLIT.is_training()))
