"""Save and load a model as a self-contained directory.

The directory is one Parquet table with a parameter row and one row per known category. Both are committed
in a single write, so one model's category codes can never be read with another model's weights.
"""

from __future__ import annotations

import posixpath
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from riskframe.models.encoding import Encoder
from riskframe.models.features import FeatureSet
from riskframe.models.model import Coefficients, LogisticModel
from riskframe.models.spark_ml import from_pipeline
from riskframe.sources.files import Files, resolve_current_folder, replace_folder
from riskframe.sources.records import from_records

_PARAMETERS_SCHEMA = (
    "numbers array<string>, text_columns array<string>, code_features array<string>, label string, "
    "deviations array<double>, weights array<double>, intercept double, threshold double"
)
_CODES_SCHEMA = "column_name string, code bigint, category string"


def save_model(spark: SparkSession, model: LogisticModel, path: str) -> None:
    """Write the category codes, scales, weights and threshold to ``path``, overwriting any existing model."""
    features = model.features
    params = {
        "numbers": features.numbers,
        "text_columns": list(features.categories),
        "code_features": list(features.categories.values()),
        "label": features.label,
        "threshold": model.threshold,
        **asdict(model.coefficients),
    }
    model_df = from_records(spark, [params], _PARAMETERS_SCHEMA)
    for column, codes in model.encoder.codes.items():
        codes_df = codes.as_table(spark).withColumn("column_name", lit(column))
        model_df = model_df.unionByName(codes_df, allowMissingColumns=True)
    replace_folder(spark, path, model_df.hint("rebalance").write.parquet)


def load_model(spark: SparkSession, path: str) -> LogisticModel:
    """Load a model written by ``save_model``, or a saved Spark ML pipeline supported by ``from_pipeline``."""
    fs = Files(spark, path)
    path = resolve_current_folder(fs, path)
    if fs.exists(posixpath.join(path, "stages")):
        return from_pipeline(PipelineModel.load(path))
    model_df = spark.read.schema(f"{_PARAMETERS_SCHEMA}, {_CODES_SCHEMA}").parquet(path)
    param_rows = model_df.filter("intercept IS NOT NULL").take(2)
    if len(param_rows) != 1:
        raise ValueError(f"{path} does not hold exactly one model")
    params = param_rows[0]
    features = FeatureSet(
        tuple(params.numbers),
        dict(zip(params.text_columns, params.code_features)),
        params.label,
    )
    coefficients = Coefficients(
        tuple(params.deviations), tuple(params.weights), params.intercept
    )
    return LogisticModel(
        Encoder.from_table(features, model_df), coefficients, params.threshold
    )
