"""Common input type for all evaluation operators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskframe.functions.numeric import is_missing, sigmoid
from riskframe.operators.labelling import has_valid_label
from riskframe.operators.ordering import RANGE_COL, ValueRanges
from riskframe.workspace import materialize


@dataclass(frozen=True)
class Scores:
    """Scores and their observed outcomes, evaluated separately for each group.

    ``rows`` contains the ``by`` columns, a ``score`` that is higher for better applicants, and the
    ``good`` and ``bad`` outcome counts. A row can represent one or many applicants, so every
    operator supports both raw and pre-aggregated scores.
    """

    rows: DataFrame
    by: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        scored_df: DataFrame,
        score: str,
        by: Sequence[str] = (),
        label: str = "label",
    ) -> Scores:
        """Build ``Scores`` from the rows with a non-missing score and a label of 0 or 1."""
        return cls._labelled(scored_df.filter(~is_missing(score)), score, by, label)

    @classmethod
    def of_margins(
        cls, scored_df: DataFrame, by: Sequence[str] = (), label: str = "label"
    ) -> Scores:
        """Build ``Scores`` from labelled model output. Skips the null check to avoid computing ``margin`` twice."""
        return cls._labelled(scored_df, "margin", by, label)

    @classmethod
    def _labelled(
        cls, scored_df: DataFrame, score: str, by: Sequence[str], label: str
    ) -> Scores:
        select_exprs = [
            f"double(`{score}`) AS score",
            f"bigint(`{label}`) AS good",
            f"bigint(1 - `{label}`) AS bad",
        ]
        return cls(
            scored_df.filter(has_valid_label(label)).select(
                *by, *map(expr, select_exprs)
            ),
            tuple(by),
        )

    def count_by(self, key: Column | str, *agg_exprs: Column) -> DataFrame:
        """Count ``good`` and ``bad`` outcomes per group and key, along with any additional aggregates."""
        return self.rows.groupBy(*self.by, key).agg(
            F.sum("good").alias("good"), F.sum("bad").alias("bad"), *agg_exprs
        )

    def ranked(self, ranges: ValueRanges | None = None) -> Scores:
        """Aggregate to one row per group and distinct score, and assign each row to a value range.

        Tied scores are aggregated before sorting. Computing the range boundaries takes a pass over
        the scores; supply ``ranges`` if they can be derived from a cheaper table.
        """
        if RANGE_COL in self.rows.columns:
            return self
        ranges = ranges or ValueRanges.balanced(self.rows, "score", self.by)
        return Scores(ranges.assign(self.count_by("score"), "score"), self.by)

    def stored(self) -> Scores:
        """Like ``ranked``, but materializes the counts. Use for scores that are expensive to compute or reused."""
        counts_df = materialize(self.count_by("score"))
        return Scores(
            ValueRanges.balanced(counts_df, "score", self.by).assign(
                counts_df, "score"
            ),
            self.by,
        )

    def as_probabilities(self) -> Scores:
        """Convert log-odds to probabilities.

        The result is unranked because distinct log-odds can round to the same probability.
        """
        return Scores(
            self.rows.select(*self.by, sigmoid("score").alias("score"), "good", "bad"),
            self.by,
        )
