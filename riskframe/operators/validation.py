"""Validate rows against a model's required inputs, expected ranges and known categories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, isnull, lit, named_struct, when

from riskframe.functions.numeric import is_finite, is_missing

# Validated output is partitioned by this column, so accepted and quarantined rows are written in a
# single pass and commit and always come from the same run.
ROUTE_COL = "route"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def with_route(df: DataFrame, is_accepted: Column) -> DataFrame:
    """Add ``ROUTE_COL``, marking each row as accepted or quarantined."""
    return df.withColumn(ROUTE_COL, when(is_accepted, ACCEPTED).otherwise(QUARANTINE))


def filter_by_route(df: DataFrame, route: str) -> DataFrame:
    """Return the rows for one route. On a stored table, partition pruning skips the other route."""
    return df.filter(col(ROUTE_COL) == route).drop(ROUTE_COL)


def find_validation_issues(
    bounds: Mapping[str, tuple[float, float]], category_checks: Mapping[str, Column]
) -> Column:
    """Return each row's issues as an array of ``column_name``, ``problem`` and ``blocks_scoring`` structs.

    A numeric value is flagged as ``'missing'`` or ``'infinite'``, both of which block scoring, or as
    ``'out_of_range'`` if it is outside its inclusive bounds. A categorical value is flagged as
    ``'missing'``, or as ``'unseen'`` if its predicate in ``category_checks`` is false.
    """

    def build_issue(
        column: str, issue_type: str, blocks_scoring: bool = False
    ) -> Column:
        fields = (
            "column_name",
            column,
            "problem",
            issue_type,
            "blocks_scoring",
            blocks_scoring,
        )
        return array(named_struct(*map(lit, fields)))

    checks = [
        when(is_missing(name), build_issue(name, "missing", blocks_scoring=True))
        .when(~is_finite(name), build_issue(name, "infinite", blocks_scoring=True))
        .when(~col(name).between(lower, upper), build_issue(name, "out_of_range"))
        for name, (lower, upper) in bounds.items()
    ]
    checks += [
        when(isnull(name), build_issue(name, "missing")).when(
            ~is_known, build_issue(name, "unseen")
        )
        for name, is_known in category_checks.items()
    ]
    return concat(*(check.otherwise(array()) for check in checks))
