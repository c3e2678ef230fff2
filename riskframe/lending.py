"""Lending configuration and table loaders shared across jobs."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.scorecard import Bands, CategoryPoints, Scorecard
from riskframe.functions.splits import KeyedSplit
from riskframe.models.features import FeatureSet
from riskframe.models.registry import ModelRegistry
from riskframe.models.tuning import build_param_grid
from riskframe.operators.labelling import has_valid_label
from riskframe.operators.versions import newest, deduplicate_by_key
from riskframe.sources.batch_log import BatchLog
from riskframe.sources.tables import read_table

# Numeric columns in feature order, with the inclusive ranges the models support.
FEATURE_RANGES = {
    "age": (21, 64),
    "income": (15_000, 149_999),
    "loan_amount": (5_000, 79_999),
    "credit_utilization": (0.05, 0.95),
    "repayment_history": (0, 9),
    "num_existing_loans": (0, 5),
}
NUMERIC_COLUMNS = tuple(FEATURE_RANGES)
FEATURES = FeatureSet(
    NUMERIC_COLUMNS,
    {"employment_type": "employment_indexed", "age_group": "age_group_indexed"},
)

# The edges are the inclusive lower bounds of the second and third age bands.
AGE_BANDS = Bands(edges=(30, 50), names=("Young", "Middle", "Senior"))

# Fixed scorecard: points per unit of each numeric feature, plus points by employment type.
SCORECARD = Scorecard(
    weights={
        "income": 0.00003,
        "loan_amount": -0.000005,
        "credit_utilization": -1.5,
        "repayment_history": 0.4,
        "num_existing_loans": -0.3,
    },
    categories={
        "employment_type": CategoryPoints(
            {"Salaried": 0.8, "Self-Employed": 0.2}, default=-1.0
        )
    },
)

# Display names for labels 0 and 1, and the probability above which an application is approved.
CLASS_NAMES = ("Bad Credit", "Good Credit")
THRESHOLD = 0.5

# Train/test split, cross-validation folds and hyperparameter grid for model development.
SPLIT = KeyedSplit("applicant_id", train_share=0.75, n_folds=3, seed=42)
PENALTIES = (0.001, 0.01, 0.1)
PARAM_GRID = build_param_grid(PENALTIES, max_iters=(50, 100))

# Segment name used in reports for rows with a missing value.
MISSING_SEGMENT = "(missing)"

REVISION_KEY = ("application_id", "revision")
OUTCOME_ORDER = ("reported_at", "outcome_id")


def split_labelled(applicants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The labelled applicants as training rows and held-out rows."""
    labelled = applicants.filter(has_valid_label())
    is_training = SPLIT.is_training()
    return labelled.filter(is_training), labelled.filter(~is_training)


def load_distinct_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all application revisions, deduplicated by application id and revision."""
    return deduplicate_by_key(read_table(spark, data_dir, "applications"), REVISION_KEY)


def load_latest_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest revision of each application."""
    return newest(
        read_table(spark, data_dir, "applications"), ["application_id"], ["revision"]
    )


def labelled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each application's latest revision to its latest valid outcome, dropping those without one."""
    outcomes = read_table(spark, data_dir, "loan_outcomes").filter(has_valid_label())
    labels = newest(outcomes, ["application_id"], OUTCOME_ORDER)
    return load_latest_applications(spark, data_dir).join(labels, "application_id")


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Keep the logged scores that can be evaluated: a label of 0 or 1 and a probability in [0, 1]."""
    return score_log.filter(has_valid_label()).filter(
        "prob_good >= 0 AND prob_good <= 1"
    )


def model_registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    """Build the registry from the ``saved_models`` table and any models later published to ``data_dir``."""
    level_columns = {
        "employment_type": "employment_levels",
        "age_group": "age_group_levels",
    }
    registry = ModelRegistry(
        read_table(spark, data_dir, "saved_models"), FEATURES, level_columns
    )
    return registry.with_published(published_models(spark, data_dir))


def published_models(spark: SparkSession, base_dir: str) -> BatchLog:
    """Return the log of models published under ``base_dir``, keyed by model id."""
    return BatchLog(spark, posixpath.join(base_dir, "published_models"))
