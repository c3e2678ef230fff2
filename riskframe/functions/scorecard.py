"""Rule-based scoring: named numeric bands and additive scorecards."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from riskframe.functions.numeric import is_missing, total


@dataclass(frozen=True)
class Bands:
    """Named consecutive intervals. A value equal to an edge belongs to the upper band."""

    edges: tuple[float, ...]
    names: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.names) != len(self.edges) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError("bands need rising edges and one name more than edges")

    def of(self, column: str) -> Column:
        """Return the band name for each value, or null if the value is null or NaN."""
        band = when(is_missing(column), None)
        for edge, name in zip(self.edges, self.names):
            band = band.when(col(column) < edge, name)
        return band.otherwise(self.names[-1])


@dataclass(frozen=True)
class CategoryPoints:
    """Points per category, by exact string match. Unknown categories and nulls get ``default``."""

    points: Mapping[str, float]
    default: float = 0.0

    def of(self, column: str) -> Column:
        """Map the column's categories to their points."""
        cases = (
            when(col(column) == category, float(points))
            for category, points in self.points.items()
        )
        return coalesce(*cases, lit(float(self.default)))


@dataclass(frozen=True)
class Scorecard:
    """A weighted sum of numeric columns plus points for categories."""

    weights: Mapping[str, float]
    categories: Mapping[str, CategoryPoints]

    def score(self, offset_col: str | None = None) -> Column:
        """Return the score, or null if a numeric input is null or the sum is not finite.

        ``offset_col`` is a column of per-row adjustments, with nulls treated as 0. Terms are added
        in declaration order, so equal inputs produce identical scores on any engine.
        """
        terms = [col(name) * float(weight) for name, weight in self.weights.items()]
        terms += [points.of(name) for name, points in self.categories.items()]
        if offset_col is not None:
            terms.append(coalesce(offset_col, lit(0.0)))
        score = total(terms)
        return when(F.abs(score) < math.inf, score)
