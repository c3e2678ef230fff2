"""Fit one ridge logistic regression per group, scaling from millions of small groups to a few very large ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, struct

from riskframe.functions.numeric import as_double
from riskframe.models import newton
from riskframe.models.families import ModelSpec, build_design, fit_models
from riskframe.models.features import feature_statistics
from riskframe.models.model import PARAMETERS_COLUMN, margin
from riskframe.models.training import DEFAULT_MAX_ITER, DEFAULT_PENALTY
from riskframe.operators.lookup import lookup_join, materialize_summary
from riskframe.sources.records import from_records
from riskframe.workspace import get_parallelism

# Groups up to this size are fitted in a single task (about 20 MB with eight features).
MAX_ROWS_PER_TASK = 250_000
# Larger groups are fitted in batches of this size to limit the aggregates collected per pass.
MAX_GROUPS_PER_PASS = 5_000


@dataclass(frozen=True)
class GroupedRows:
    """Training data with a group key, finite numeric features and a 0/1 label."""

    rows: DataFrame
    group: str
    feature_names: tuple[str, ...]
    label: str = "label"

    def statistics(self) -> DataFrame:
        """Compute and materialize ``feature_statistics`` for each group."""
        return materialize_summary(
            feature_statistics(self.rows, self.feature_names, self.label, [self.group])
        )

    def fit(self, stats_df: DataFrame, penalty: float = DEFAULT_PENALTY) -> DataFrame:
        """Fit each group in ``stats_df`` and return its ``deviations``, ``weights`` and ``intercept``.

        Every listed group must contain both classes. Small groups are each fitted in a single task.
        Large groups use distributed passes, so they are never shuffled into one partition.
        """
        is_small = col("n_rows") <= MAX_ROWS_PER_TASK
        models_df = self._fit_in_tasks(
            stats_df.filter(is_small).select(self.group), penalty
        )
        large_groups = stats_df.filter(~is_small).toLocalIterator()
        while batch := list(islice(large_groups, MAX_GROUPS_PER_PASS)):
            models_df = models_df.union(self._fit_in_passes(batch, penalty))
        return models_df

    def with_margins(self, models_df: DataFrame) -> DataFrame:
        """Add ``PARAMETERS_COLUMN`` and ``margin`` to each row, dropping groups that have no model."""
        params_df = models_df.select(
            self.group,
            struct("deviations", "weights", "intercept").alias(PARAMETERS_COLUMN),
        )
        return lookup_join(self.rows, params_df, [self.group]).withColumn(
            "margin", margin(self.feature_names)
        )

    def _fit_in_tasks(self, groups_df: DataFrame, penalty: float) -> DataFrame:
        group = self.group
        names = self.feature_names
        label = self.label

        def fit_group(table: pa.Table) -> pa.Table:
            coefficients = newton.fit_arrow_table(
                table, names, label, penalty, DEFAULT_MAX_ITER
            )
            return pa.table({group: table[group][:1], **coefficients})

        train_df = lookup_join(self.rows, groups_df, [group], "left_semi").select(
            group, *map(as_double, (*names, label))
        )
        # Fitting is CPU-bound, so set the partition count explicitly to stop AQE from coalescing by size.
        repartitioned_df = train_df.repartition(
            get_parallelism(train_df.sparkSession), group
        )
        return repartitioned_df.groupBy(group).applyInArrow(
            fit_group, self._model_schema()
        )

    def _fit_in_passes(self, group_stats: Sequence[Row], penalty: float) -> DataFrame:
        spark = self.rows.sparkSession
        keys = [row[self.group] for row in group_stats]
        group_index_df = from_records(
            spark, enumerate(keys), f"_group_no int, {self._group_field()}"
        )
        # Sort within partitions to produce fewer, larger blocks.
        train_df = lookup_join(
            self.rows, group_index_df, [self.group]
        ).sortWithinPartitions("_group_no")
        specs = [
            ModelSpec(build_design(row, self.feature_names, [index]), penalty)
            for index, row in enumerate(group_stats)
        ]
        histories = fit_models(train_df, specs, self.label, col("_group_no"))
        models = [
            {self.group: key, **asdict(history[-1])}
            for key, history in zip(keys, histories)
        ]
        return from_records(spark, models, self._model_schema())

    def _group_field(self) -> str:
        return f"`{self.group}` {dict(self.rows.dtypes)[self.group]}"

    def _model_schema(self) -> str:
        return f"{self._group_field()}, deviations array<double>, weights array<double>, intercept double"
