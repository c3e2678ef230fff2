"""Fit many ridge logistic regressions in a few shared passes over the data.

Spark ML fits one model at a time and scans the data a dozen times or more for each. Tuning, feature
ablation and per-group models need tens to millions of fits, so they share about six passes instead.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from riskframe.models import newton
from riskframe.models.model import Coefficients
from riskframe.models.newton import Design
from riskframe.models.training import DEFAULT_MAX_ITER, DEFAULT_PENALTY, TrainingSet
from riskframe.workspace import cached, get_parallelism

# Pickle the solver module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(newton)

_PART_COLUMN = "_part"
_BLOCK_SCHEMA = "part bigint, block binary"
_SUMS_SCHEMA = "model bigint, slot bigint, value double"


@dataclass(frozen=True)
class ModelSpec:
    """The design and hyperparameters of a model to fit."""

    design: Design
    penalty: float
    max_iter: int = DEFAULT_MAX_ITER


def build_design(
    statistics: Row, columns: Sequence[str], subset_ids: Sequence[int] = (0,)
) -> Design:
    """Build a design that standardizes the columns using a row of ``feature_statistics``."""
    return Design(
        tuple(columns),
        tuple(statistics.means),
        tuple(statistics.deviations),
        tuple(subset_ids),
    )


def fit_models(
    df: DataFrame,
    specs: Sequence[ModelSpec],
    label_col: str,
    subset_id: Column | None = None,
) -> list[list[Coefficients]]:
    """Fit all models together and return each model's coefficients at initialization and after every iteration.

    Input columns must be numeric and finite. ``subset_id`` assigns rows to the subsets selected by
    ``Design.parts``. The input is scanned once and cached as blocks; only fixed-size partial sums are shuffled.
    """
    columns = (
        *dict.fromkeys(name for spec in specs for name in spec.design.columns),
        label_col,
    )
    train_df = df.select(
        *columns, (lit(0) if subset_id is None else subset_id).alias(_PART_COLUMN)
    )
    solvers = [
        newton.NewtonSolver(len(spec.design.columns), spec.penalty, spec.max_iter)
        for spec in specs
    ]

    with cached(
        train_df.mapInArrow(
            partial(newton.pack_partition, columns, _PART_COLUMN), _BLOCK_SCHEMA
        )
    ) as blocks:
        while active_indices := [
            index for index, solver in enumerate(solvers) if not solver.done
        ]:
            trials = defaultdict(dict)
            for index in active_indices:
                trials[specs[index].design][index] = solvers[index].trial
            model_sums = _aggregate_likelihood_sums(
                blocks, columns, dict(trials)
            ).reshape(len(active_indices), -1)
            for index, sums in zip(active_indices, model_sums):
                solvers[index].advance(sums)

    return [
        [
            Coefficients(spec.design.deviations, *spec.design.uncentre(solution))
            for solution in solver.path
        ]
        for spec, solver in zip(specs, solvers)
    ]


def fit_regularization_path(
    training_set: TrainingSet, penalties: Sequence[float]
) -> list[Coefficients]:
    """Fit one ridge model per penalty."""
    features = training_set.encoder.features
    specs = [
        ModelSpec(build_design(training_set.statistics, features.names), penalty)
        for penalty in penalties
    ]
    return [
        history[-1] for history in fit_models(training_set.rows, specs, features.label)
    ]


def fit_feature_ablations(
    training_set: TrainingSet, penalty: float = DEFAULT_PENALTY
) -> dict[str | None, Coefficients]:
    """Fit one ridge model per excluded feature, plus the full model under the key ``None``."""
    features = training_set.encoder.features
    full_design = build_design(training_set.statistics, features.names)

    def build_ablation_spec(feature: str | None) -> ModelSpec:
        stddevs = (
            0.0 if name == feature else stddev
            for name, stddev in zip(full_design.columns, full_design.deviations)
        )
        return ModelSpec(full_design._replace(deviations=tuple(stddevs)), penalty)

    excluded = [*features.names, None]
    histories = fit_models(
        training_set.rows,
        [build_ablation_spec(feature) for feature in excluded],
        features.label,
    )
    return {feature: history[-1] for feature, history in zip(excluded, histories)}


def _aggregate_likelihood_sums(
    blocks: DataFrame, columns: Sequence[str], trials: dict[Design, dict]
) -> np.ndarray:
    """Aggregate ``likelihood_sums`` for every trial solution in one pass, returning a flat array ordered by model."""
    # Each task emits one set of partial sums, so coalesce to a few tasks per core.
    n_tasks = 4 * get_parallelism(blocks.sparkSession)
    partial_sums = blocks.coalesce(n_tasks).mapInArrow(
        partial(newton.sum_partition, trials, columns), _SUMS_SCHEMA
    )
    totals = (
        partial_sums.groupBy("model", "slot")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    return totals.sort_by([("model", "ascending"), ("slot", "ascending")])[
        "value"
    ].to_numpy()
