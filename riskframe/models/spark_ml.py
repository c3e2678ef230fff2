"""Take over a model that was built as a Spark ML pipeline, and hand one over as such a pipeline."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import StandardScalerModel, StringIndexerModel, VectorAssembler
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import SparkSession

from riskframe.models.encoding import Encoder, InlineCodes
from riskframe.models.features import FeatureSet
from riskframe.models.model import Coefficients, LogisticModel

_FINAL_STAGE_TYPES = [VectorAssembler, StandardScalerModel, LogisticRegressionModel]


def from_pipeline(pipeline: PipelineModel) -> LogisticModel:
    """The model that scores like a fitted pipeline, so that it can be stored, explained and released here.

    The stages must be string indexers that keep unseen values, an assembler that lists the numbers
    before the codes, a scaler that divides without centring, and a binary logistic regression.
    """
    if [type(stage) for stage in pipeline.stages[-3:]] != _FINAL_STAGE_TYPES:
        raise ValueError(
            "expected indexers, an assembler, a scaler and a logistic regression"
        )
    *indexers, assembler, scaler, fit = pipeline.stages
    if scaler.getWithMean() or not scaler.getWithStd():
        raise ValueError("the scaler must divide by the deviation and not centre")

    indexed = [
        column for indexer in indexers for column in _get_indexed_columns(indexer)
    ]
    names = tuple(assembler.getInputCols())
    source_of = {feature: column for column, feature, _ in indexed}
    features = FeatureSet(
        numbers=tuple(name for name in names if name not in source_of),
        categories={source_of[name]: name for name in names if name in source_of},
        label=fit.getLabelCol(),
    )
    if features.names != names:
        raise ValueError(
            "the assembler must list the numbers before the category codes"
        )

    encoder = Encoder(
        features, {column: InlineCodes(tuple(levels)) for column, _, levels in indexed}
    )
    deviations, weights = (
        tuple(vector.toArray().tolist()) for vector in (scaler.std, fit.coefficients)
    )
    return LogisticModel(
        encoder, Coefficients(deviations, weights, fit.intercept), fit.getThreshold()
    )


def to_pipeline(spark: SparkSession, model: LogisticModel) -> PipelineModel:
    """A fitted pipeline of stock stages that scores raw attributes like the model. Nothing is refitted.

    That format holds all of a text column's values in one list, so they must fit in memory.
    """
    features = model.features
    coefficients = model.coefficients
    indexers = []
    for column, feature in features.categories.items():
        levels = (
            model.encoder.codes[column]
            .as_table(spark)
            .toArrow()
            .sort_by("code")["category"]
            .to_pylist()
        )
        indexers.append(
            StringIndexerModel.from_labels(
                levels, column, feature, handleInvalid="keep"
            )
        )
    assembler = VectorAssembler(
        inputCols=list(features.names), outputCol="unscaled", handleInvalid="skip"
    )
    scaler = _build_fitted_stage(
        spark, StandardScalerModel, coefficients.deviations, [0.0] * len(features.names)
    )
    fit = _build_fitted_stage(
        spark, LogisticRegressionModel, coefficients.weights, coefficients.intercept
    )
    fit.setThreshold(min(max(model.threshold, 0.0), 1.0))
    if model.threshold >= 0:
        # Without this column, Spark ML compares the probability itself with the threshold, not its log-odds.
        fit.setRawPredictionCol("")
    return PipelineModel(
        [
            *indexers,
            assembler,
            scaler.setInputCol("unscaled").setOutputCol("features"),
            fit,
        ]
    )


def _build_fitted_stage(
    spark: SparkSession, stage: type[JavaModel], *state: Sequence[float] | float
) -> JavaModel:
    """A stage with the given vectors and numbers as its fitted state. Only its JVM class has such a constructor."""

    def for_jvm(value: Sequence[float] | float) -> object:
        if not isinstance(value, Sequence):
            return float(value)
        return spark._jvm.org.apache.spark.mllib.linalg.Vectors.parse(
            str([float(x) for x in value])
        ).asML()

    constructor = getattr(
        spark._jvm,
        f"{stage.__module__.replace('pyspark', 'org.apache.spark')}.{stage.__name__}",
    )
    return stage(
        constructor(f"{stage.__name__}_{uuid.uuid4().hex[:12]}", *map(for_jvm, state))
    )


def _get_indexed_columns(
    indexer: StringIndexerModel,
) -> list[tuple[str, str, list[str]]]:
    """Each input column of an indexer, with its output column and its values in code order."""
    if not isinstance(indexer, StringIndexerModel):
        raise ValueError(f"unsupported stage: {type(indexer).__name__}")
    if indexer.getHandleInvalid() != "keep":
        raise ValueError(
            f"an indexer must keep unseen values, but its handleInvalid is {indexer.getHandleInvalid()!r}"
        )
    if indexer.isSet("inputCols"):
        return list(
            zip(indexer.getInputCols(), indexer.getOutputCols(), indexer.labelsArray)
        )
    return [(indexer.getInputCol(), indexer.getOutputCol(), indexer.labelsArray[0])]
