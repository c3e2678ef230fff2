"""Test feature encoding, model training and persistence, including with non-lending feature sets."""

import random

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from riskframe.lending import FEATURES, SPLIT, model_registry, split_labelled
from riskframe.models import newton
from riskframe.models.encoding import Encoder, InlineCodes, TableCodes, fit_encoder
from riskframe.models.features import FeatureSet
from riskframe.models.model import Coefficients, LogisticModel
from riskframe.models.spark_ml import from_pipeline, to_pipeline
from riskframe.models.store import load_model, save_model
from riskframe.models.training import MissingClassError, train
from riskframe.models.tuning import cross_validate, build_param_grid
from riskframe.sources.records import from_records
from riskframe.sources.tables import read_table
from tests.made_up import make_application
from tests.support import assert_same_rows, write_tables

SHOP_FEATURES = FeatureSet(("basket", "flat_fee"), {"town": "town_code"}, label="paid")


@pytest.fixture(scope="module")
def orders(spark):
    """Return synthetic orders with a constant fee, where larger baskets are less likely to be paid."""
    rng = random.Random(4)
    baskets = [rng.uniform(0, 100) for _ in range(600)]
    rows = [
        (i, x, 0.1, rng.choice("aaabbcde"), int(x + rng.gauss(0, 30) < 60))
        for i, x in enumerate(baskets)
    ]
    return from_records(
        spark, rows, "id int, basket float, flat_fee double, town string, paid int"
    )


@pytest.fixture(scope="module")
def finite_sides(spark, small_dir):
    return split_labelled(
        read_table(spark, small_dir, "applicants").filter(FEATURES.is_scorable())
    )


def spark_ml_pipeline():
    indexers = [
        StringIndexer(inputCol=col, outputCol=code_col, handleInvalid="keep")
        for col, code_col in FEATURES.categories.items()
    ]
    assembler = VectorAssembler(inputCols=list(FEATURES.names), outputCol="unscaled")
    scaler = StandardScaler(inputCol="unscaled", outputCol="features")
    return Pipeline(
        stages=[
            *indexers,
            assembler,
            scaler,
            LogisticRegression(regParam=0.01, tol=1e-12),
        ]
    )


def check_codes(spark):
    train_df = from_records(spark, zip([*"zzzbbaa", None]), "town string")
    test_df = from_records(spark, zip(["z", "a", "b", "A", None]), "town string")
    encoded_df = fit_encoder(train_df, SHOP_FEATURES).encode(test_df)
    assert dict(encoded_df.collect()) == {"z": 0, "a": 1, "b": 2, "A": 3, None: 3}


def test_category_codes_are_ordered_by_frequency_then_alphabetically(spark):
    check_codes(spark)


def test_lookup_table_codes_match_inline_codes(spark, nothing_is_small):
    check_codes(spark)


def test_constant_feature_has_zero_weight(orders):
    coefficients = train(orders, SHOP_FEATURES).model.coefficients
    assert coefficients.weights[0] < -1
    assert coefficients.deviations[1] == coefficients.weights[1] == 0


def test_probability_at_threshold_predicts_negative_class(spark):
    model = LogisticModel(
        Encoder(FeatureSet(("x",)), {}), Coefficients((2.0,), (1.0,), -1.0)
    )
    scored_df = model.score_all(from_records(spark, zip([2.0, None]), "x double"))
    assert scored_df.collect() == [(2.0, 0.0, 0.5, 0), (None, None, None, None)]


def test_model_save_load_round_trip(spark, orders, tmp_path):
    path = str(tmp_path / "model")
    for features in (SHOP_FEATURES, FeatureSet(("basket",), label="paid")):
        model = train(orders, features, threshold=0.3).model
        save_model(spark, model, path)
        assert load_model(spark, path) == model


def test_model_save_load_round_trip_with_high_cardinality_feature(
    spark, orders, tmp_path, nothing_is_small
):
    model = train(orders, SHOP_FEATURES).model
    save_model(spark, model, str(tmp_path / "model"))
    reloaded = load_model(spark, str(tmp_path / "model"))
    assert isinstance(reloaded.encoder.codes["town"], TableCodes)
    assert sorted(reloaded.score(orders).collect()) == sorted(
        model.score(orders).collect()
    )


def test_trained_and_imported_models_match_spark_ml_scores(
    spark, finite_sides, tmp_path
):
    train_df, holdout_df = finite_sides
    pipeline = spark_ml_pipeline().fit(train_df)
    pipeline.save(str(tmp_path / "pipeline"))
    columns = [
        "applicant_id",
        vector_to_array("probability")[1],
        F.col("prediction").cast("int"),
    ]
    expected = pipeline.transform(holdout_df).select(columns).collect()
    trained_model = train(train_df, FEATURES).model
    loaded_model = load_model(spark, str(tmp_path / "pipeline"))
    for model, tolerance in ((trained_model, 1e-5), (loaded_model, 1e-12)):
        scored_df = model.score(holdout_df).select(
            "applicant_id", "prob_good", "prediction"
        )
        assert_same_rows(scored_df.collect(), expected, absolute=tolerance)


def test_from_pipeline_rejects_unsupported_pipelines(spark):
    with pytest.raises(ValueError, match="expected indexers"):
        from_pipeline(PipelineModel([VectorAssembler()]))


@pytest.mark.parametrize("handling", ["skip", "error"])
def test_from_pipeline_requires_handle_invalid_keep(spark, handling):
    encoder = Encoder(SHOP_FEATURES, {"town": InlineCodes(("b", "a"))})
    model = LogisticModel(
        encoder, Coefficients((2.0, 0.0, 1e-7), (1.0, 0.0, -0.5), 0.25), threshold=0.3
    )
    pipeline = to_pipeline(spark, model)
    restored = from_pipeline(pipeline)
    assert (restored.encoder.codes, restored.coefficients, restored.threshold) == (
        encoder.codes,
        model.coefficients,
        0.3,
    )
    pipeline.stages[0].setHandleInvalid(handling)
    with pytest.raises(ValueError, match=handling):
        from_pipeline(pipeline)


def test_cross_validation_matches_spark_ml(finite_sides):
    train_df = finite_sides[0].withColumn("fold", SPLIT.fold())
    pipeline = spark_ml_pipeline()
    validator = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(pipeline.getStages()[-1].regParam, [0.001, 1.0])
        .build(),
        evaluator=BinaryClassificationEvaluator(numBins=0),
        foldCol="fold",
        parallelism=2,
    )
    cv_result = cross_validate(
        train_df, FEATURES, build_param_grid([0.001, 1.0], [100]), F.col("fold"), 3
    )
    assert list(cv_result.mean_aucs) == pytest.approx(
        validator.fit(train_df).avgMetrics, abs=1e-5
    )


def test_cross_validation_respects_max_iter_and_breaks_ties_by_grid_order(orders):
    cv_result = cross_validate(
        orders,
        SHOP_FEATURES,
        build_param_grid([0.01], [0, 50, 100]),
        F.col("id") % 4,
        4,
    )
    assert (
        cv_result.mean_aucs[0] == 0.5 < cv_result.mean_aucs[1] == cv_result.mean_aucs[2]
    )
    assert cv_result.best == 1


def test_cross_validation_raises_on_fold_with_missing_class(orders):
    fold = when(F.col("paid") == 1, F.col("id") % 3).otherwise(F.col("id") % 2)
    with pytest.raises(MissingClassError, match="fold 2"):
        cross_validate(orders, SHOP_FEATURES, build_param_grid([0.01], [50]), fold, 3)


def test_newton_solver_recovers_from_overshooting():
    matrix = np.array([[-1.0, -1.0, 1.0, 1.0], [1.0] * 4])
    labels = np.array([0.0, 1.0, 0.0, 1.0])
    solver = newton.NewtonSolver(n_features=1, penalty=1e-4, max_iter=100)
    solver.trial = np.array([6.0, 0.0])
    while not solver.done:
        solver.advance(newton.likelihood_sums(matrix, labels, solver.trial))
    assert solver.trial == pytest.approx([0, 0], abs=1e-8)


def test_empty_registry_returns_null_scores(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, saved_models=[], applications=[make_application(1)]
    )
    registry = model_registry(spark, data_dir)
    scored_df = registry.score_as_of(
        read_table(spark, data_dir, "applications"), "received_at"
    )
    assert scored_df.select("model_id", "prob_good").collect() == [(None, None)]
    with pytest.raises(ValueError, match="no model"):
        registry.newest()
