"""Model registry for publishing, loading and scoring with released models."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from riskframe.functions.dates import epoch_seconds
from riskframe.models.encoding import Encoder, InlineCodes, TableCodes, category_index
from riskframe.models.features import FeatureSet
from riskframe.models.model import (
    PARAMETERS_COLUMN,
    Coefficients,
    LogisticModel,
    with_scores,
)
from riskframe.operators.lookup import lookup_join
from riskframe.operators.ordering import RANGE_COL, ValueRanges
from riskframe.sources.batch_log import BatchLog
from riskframe.sources.records import from_records

_CODES_SCHEMA = "column_name string, code bigint, category string"

# Models are hashed into buckets (lanes), and each row is replicated once per bucket to join with all of them.
_MAX_LANES = 1_024


class Release(NamedTuple):
    """A model and its registry ID."""

    model_id: int
    model: LogisticModel

    def score_all(self, df: DataFrame) -> DataFrame:
        """Apply the model's ``score_all`` and add a ``model_id`` column."""
        return self.model.score_all(df).withColumn(
            "model_id", lit(self.model_id).cast("bigint")
        )


@dataclass(frozen=True)
class ModelRegistry:
    """A registry of models that share a feature set.

    ``table`` has ``model_id`` (higher is newer), ``live_from``, ``threshold``, ``intercept``,
    ``weights`` and ``deviations``. ``level_columns`` maps each categorical column to the array column
    holding its levels in code order. For high-cardinality columns that array is null, and ``long_lists``
    holds one row per level with ``model_id``, ``column_name``, ``code`` and ``category``.
    """

    table: DataFrame
    features: FeatureSet
    level_columns: Mapping[str, str]
    long_lists: DataFrame | None = None

    def newest(self) -> Release:
        """Load the model with the highest ID."""
        row = self.table.orderBy(desc("model_id")).drop("live_from").first()
        if row is None:
            raise ValueError("the registry holds no model")
        return self._restore(row)

    def in_force(self, as_of: Column) -> Release | None:
        """Load the model active at ``as_of``, if any. Ties on ``live_from`` are broken by highest ID."""
        live_df = self.table.filter(col("live_from") <= as_of)
        row = (
            live_df.orderBy(desc("live_from"), desc("model_id"))
            .drop("live_from")
            .first()
        )
        return row and self._restore(row)

    def releases(self) -> Iterator[Release]:
        """Iterate over all releases, loading each lazily."""
        return map(self._restore, self.table.drop("live_from").toLocalIterator())

    def next_id(self) -> int:
        """Return the next available model ID."""
        return (self.table.agg(F.max("model_id")).first()[0] or 0) + 1

    def score_as_of(self, df: DataFrame, time_col: str) -> DataFrame:
        """Score each row with the model that was active at its ``time_col``.

        Rows that predate every model get a null ``model_id`` and null scores. The as-of join buckets time into
        periods of a few releases each, and checks only those in a row's period plus the latest one before it.
        """
        releases_df = self.table.groupBy("live_from").agg(
            F.max("model_id").alias("model_id")
        )
        releases_df = releases_df.withColumns(
            {
                "start": struct("live_from", "model_id"),
                "_at": epoch_seconds("live_from"),
            }
        )
        periods = ValueRanges.balanced(releases_df, "_at")
        period_releases_df = (
            periods.assign(releases_df, "_at")
            .groupBy(RANGE_COL)
            .agg(collect_list("start").alias("starts"))
        )
        periods_df = df.sparkSession.range(len(periods.cuts) + 1).select(
            col("id").cast("int").alias(RANGE_COL)
        )
        preceding_window = Window.orderBy(RANGE_COL).rowsBetween(
            Window.unboundedPreceding, -1
        )
        previous_release = F.max(array_max("starts")).over(preceding_window)
        candidates = array_append(coalesce("starts", array()), previous_release).alias(
            "_choices"
        )
        candidates_df = periods_df.join(period_releases_df, RANGE_COL, "left").select(
            RANGE_COL, candidates
        )

        bucketed_df = periods.assign(
            df.withColumn("_at", epoch_seconds(time_col)), "_at"
        )
        joined_df = lookup_join(bucketed_df, candidates_df, [RANGE_COL], "left")
        active_release = array_max(
            F.filter("_choices", lambda release: release["live_from"] <= col(time_col))
        )
        return self._score(
            joined_df.select(*df.columns, active_release["model_id"].alias("_key")),
            col("model_id"),
            "left",
        )

    def score_with_each(self, df: DataFrame) -> DataFrame:
        """Score every row once per model, adding that model's ``model_id`` and ``threshold``."""
        n_buckets = min(max(self.table.count(), 1), _MAX_LANES)
        replicated_df = df.withColumn(
            "_key", explode(sequence(lit(0), lit(n_buckets - 1)))
        )
        return self._score(
            replicated_df, pmod(F.hash("model_id"), lit(n_buckets)), "inner"
        )

    def publish(self, release: Release, live_from: Column, log: BatchLog) -> None:
        """Commit a model and its category codes to a dedicated directory with a single rename."""
        spark = self.table.sparkSession
        model = release.model
        record = {"threshold": model.threshold, **asdict(model.coefficients)}
        code_tables = []
        for column, codes in model.encoder.codes.items():
            if isinstance(codes, InlineCodes):
                record[self.level_columns[column]] = codes.levels
            else:
                code_tables.append(codes.table.withColumn("column_name", lit(column)))
        model_df = from_records(spark, [record], self._published_schema()).withColumn(
            "live_from", live_from
        )
        for codes_df in code_tables:
            model_df = model_df.unionByName(codes_df, allowMissingColumns=True)
        log.commit(
            release.model_id,
            model_df.withColumn(
                "model_id", lit(release.model_id).cast("bigint")
            ).write.parquet,
        )

    def with_published(self, log: BatchLog) -> ModelRegistry:
        """Return a registry that also includes the models committed to ``log`` by ``publish``."""
        if not (model_ids := log.numbers()):
            return self
        published_df = log.read(self._published_schema(), model_ids)
        models_df = self.table.union(
            published_df.filter(isnull("column_name")).select(*self.table.columns)
        )
        codes_df = published_df.filter(isnotnull("column_name")).select(
            "model_id", "column_name", "code", "category"
        )
        return replace(
            self,
            table=models_df,
            long_lists=(
                codes_df if self.long_lists is None else self.long_lists.union(codes_df)
            ),
        )

    def _published_schema(self) -> StructType:
        return StructType(
            [*self.table.schema.toNullable(), *StructType.fromDDL(_CODES_SCHEMA)]
        )

    def _restore(self, row: Row) -> Release:
        codes = {}
        for column, levels_col in self.level_columns.items():
            if row[levels_col] is None:
                codes_df = (
                    self._long_list(column)
                    .filter(col("model_id") == row.model_id)
                    .select("code", "category")
                )
                codes[column] = TableCodes(codes_df, codes_df.count())
            else:
                codes[column] = InlineCodes(tuple(row[levels_col]))
        coefficients = Coefficients(
            tuple(row.deviations), tuple(row.weights), row.intercept
        )
        return Release(
            row.model_id,
            LogisticModel(Encoder(self.features, codes), coefficients, row.threshold),
        )

    def _long_list(self, column: str) -> DataFrame:
        return self.long_lists.filter(col("column_name") == column)

    def _score(self, df: DataFrame, join_key: Column, how: str) -> DataFrame:
        """Score each row with the models whose ``join_key`` matches its ``_key`` column."""
        params = struct(
            "threshold",
            "intercept",
            "weights",
            "deviations",
            *self.level_columns.values(),
        )
        models_df = self.table.select(
            join_key.alias("_key"),
            "model_id",
            "threshold",
            params.alias(PARAMETERS_COLUMN),
        )
        df = lookup_join(df, models_df, ["_key"], how).drop("_key")
        for column, feature in self.features.categories.items():
            df = self._encode(df, column, feature)
        return with_scores(df, self.features).drop(PARAMETERS_COLUMN)

    def _encode(self, df: DataFrame, column: str, feature: str) -> DataFrame:
        levels = col(f"{PARAMETERS_COLUMN}.{self.level_columns[column]}")
        if self.long_lists is None:
            return df.withColumn(feature, category_index(levels, column))
        codes_df = self._long_list(column).selectExpr(
            "model_id", f"category AS `{column}`", "code AS _code"
        )
        cardinality_df = codes_df.groupBy("model_id").agg(count("*").alias("_size"))
        df = lookup_join(
            lookup_join(df, codes_df, ["model_id", column], "left"),
            cardinality_df,
            ["model_id"],
            "left",
        )
        code = when(isnull(levels), coalesce("_code", "_size")).otherwise(
            category_index(levels, column)
        )
        return df.withColumn(feature, code).drop("_code", "_size")
