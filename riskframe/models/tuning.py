"""Tune the ridge penalty and iteration limit by cross-validated AUC.

Category codes, scales and weights are refitted for every fold, but the data is encoded only once and
all folds and candidates are trained in the same passes over it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, get

from riskframe.evaluation.roc import exact_auc
from riskframe.evaluation.scores import Scores
from riskframe.functions.numeric import as_double
from riskframe.models.encoding import apply_encoders, fit_encoders
from riskframe.models.families import ModelSpec, build_design, fit_models
from riskframe.models.features import FeatureSet, feature_statistics
from riskframe.models.model import (
    PARAMETERS_COLUMN,
    Coefficients,
    LogisticModel,
    margin,
)
from riskframe.models.newton import Design
from riskframe.models.training import require_both_labels
from riskframe.operators.labelling import has_valid_label
from riskframe.operators.reshape import explode_records
from riskframe.workspace import materialize

_FOLD_COL = "validation_fold"


class Candidate(NamedTuple):
    """A hyperparameter combination to evaluate."""

    penalty: float
    max_iter: int


def build_param_grid(
    penalties: Sequence[float], max_iters: Sequence[int]
) -> tuple[Candidate, ...]:
    """Return every combination of penalty and iteration limit."""
    return tuple(Candidate(*params) for params in product(penalties, max_iters))


@dataclass(frozen=True)
class TuningResult:
    """Each candidate's mean AUC and its model refitted on the full dataset."""

    mean_aucs: tuple[float, ...]
    refits: tuple[LogisticModel, ...]

    @property
    def best(self) -> int:
        """The index of the first candidate with the highest mean AUC."""
        return self.mean_aucs.index(max(self.mean_aucs))

    @property
    def model(self) -> LogisticModel:
        """The best candidate's model, refitted on the full dataset."""
        return self.refits[self.best]


@dataclass(frozen=True)
class FoldFits:
    """Encoded data with each candidate's per-fold fits and full-data refit. Refits are usable before validation."""

    rows: DataFrame
    without_folds: tuple[tuple[Coefficients, ...], ...]
    refits: tuple[LogisticModel, ...]

    def validate(self) -> TuningResult:
        """Evaluate each fit on its held-out fold."""
        return TuningResult(
            _compute_mean_aucs(self.rows, self.refits[0].features, self.without_folds),
            self.refits,
        )


def cross_validate(
    df: DataFrame,
    features: FeatureSet,
    candidates: Sequence[Candidate],
    fold: Column,
    n_folds: int,
) -> TuningResult:
    """Cross-validate the candidates on the labelled rows, using ``fold`` as the zero-based fold index.

    Raises ``MissingClassError`` if a fold is missing either class.
    """
    return fit_folds(df, features, candidates, fold, n_folds).validate()


def fit_folds(
    df: DataFrame,
    features: FeatureSet,
    candidates: Sequence[Candidate],
    fold: Column,
    n_folds: int,
) -> FoldFits:
    """Run the training step of ``cross_validate`` without evaluating the models."""
    labelled_df = df.filter(has_valid_label(features.label)).withColumn(_FOLD_COL, fold)
    # Training set k holds out fold k. There is no fold n_folds, so the last set is the full dataset.
    encoders = fit_encoders(
        labelled_df,
        features,
        [col(_FOLD_COL) != holdout for holdout in range(n_folds + 1)],
    )
    encoded_df = apply_encoders(labelled_df.filter(features.is_scorable()), encoders)
    columns = dict.fromkeys(
        name
        for holdout in range(n_folds + 1)
        for name in _get_fold_feature_columns(features, holdout)
    )

    train_df = materialize(
        encoded_df.select(_FOLD_COL, *map(as_double, (*columns, features.label))),
        [_FOLD_COL],
    )
    fits = _fit_candidates(
        train_df,
        _build_designs(train_df, features, n_folds),
        candidates,
        features.label,
    )
    refits = tuple(
        LogisticModel(encoders[-1], candidate_fits[-1]) for candidate_fits in fits
    )
    return FoldFits(
        train_df, tuple(candidate_fits[:-1] for candidate_fits in fits), refits
    )


def _get_fold_feature_columns(features: FeatureSet, holdout: int) -> tuple[str, ...]:
    return (
        *features.numbers,
        *(f"{code}_{holdout}" for code in features.categories.values()),
    )


def _build_designs(df: DataFrame, features: FeatureSet, n_folds: int) -> list[Design]:
    """Build the ``Design`` for every training set in a single pass."""
    fold_encodings = explode_records(
        {
            "_left_out": holdout,
            **{code: col(f"{code}_{holdout}") for code in features.categories.values()},
        }
        for holdout in range(n_folds + 1)
    )
    train_df = df.select("*", fold_encodings).filter(f"{_FOLD_COL} != _left_out")
    stats_df = feature_statistics(
        train_df, features.names, features.label, ["_left_out"]
    )
    stats = {row["_left_out"]: row for row in stats_df.collect()}

    designs = []
    for holdout in range(n_folds + 1):
        require_both_labels(stats.get(holdout), f"training data outside fold {holdout}")
        train_folds = [fold for fold in range(n_folds) if fold != holdout]
        designs.append(
            build_design(
                stats[holdout],
                _get_fold_feature_columns(features, holdout),
                train_folds,
            )
        )
    return designs


def _fit_candidates(
    df: DataFrame,
    designs: Sequence[Design],
    candidates: Sequence[Candidate],
    label_col: str,
) -> list[tuple[Coefficients, ...]]:
    """Fit each candidate to each design. Candidates that differ only in ``max_iter`` share one solver run."""
    max_iter = max(candidate.max_iter for candidate in candidates)
    runs = list(
        dict.fromkeys(
            (design, candidate.penalty)
            for candidate in candidates
            for design in designs
        )
    )
    specs = [ModelSpec(design, penalty, max_iter) for design, penalty in runs]
    histories = dict(zip(runs, fit_models(df, specs, label_col, col(_FOLD_COL))))
    return [
        tuple(histories[design, penalty][: n_iter + 1][-1] for design in designs)
        for penalty, n_iter in candidates
    ]


def _compute_mean_aucs(
    df: DataFrame, features: FeatureSet, fits: Sequence[tuple[Coefficients, ...]]
) -> tuple[float, ...]:
    """Compute each candidate's mean out-of-fold AUC. Candidates with identical fits are evaluated once."""
    unique_fits = list(dict.fromkeys(fits))
    folds = range(len(fits[0]))

    def select_by_fold(fold_values: Sequence[Column | str]) -> Column:
        return get(array(*fold_values), _FOLD_COL)

    fold_codes = {
        code: select_by_fold([f"{code}_{fold}" for fold in folds])
        for code in features.categories.values()
    }
    fold_params = select_by_fold(
        [
            array(
                *(
                    fit[fold].as_struct(fit=index)
                    for index, fit in enumerate(unique_fits)
                )
            )
            for fold in folds
        ]
    )
    scored_df = (
        df.withColumns(fold_codes)
        .withColumn(PARAMETERS_COLUMN, explode(fold_params))
        .select(
            col(f"{PARAMETERS_COLUMN}.fit"),
            _FOLD_COL,
            features.label,
            margin(features.names).alias("margin"),
        )
    )
    auc_rows = exact_auc(
        Scores.of_margins(scored_df, ["fit", _FOLD_COL], features.label)
    ).collect()
    results = {(row.fit, row[_FOLD_COL]): row for row in auc_rows}
    for fold in folds:
        require_both_labels(results.get((0, fold)), f"fold {fold}")
    return tuple(
        fmean(results[unique_fits.index(fit), fold].auc for fold in folds)
        for fit in fits
    )
