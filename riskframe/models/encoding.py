"""Ordinal encoding by descending training frequency, starting at 0, with ties broken in code point order.

Strings are matched exactly. With ``k`` known categories, nulls and unseen values are encoded as ``k``.
Spark's ``StringIndexer`` follows the same rule but collects all distinct values on one node, which fails
for high-cardinality free-text columns. Here small mappings are inlined and large ones remain lookup tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    when,
)

from riskframe.models.features import FeatureSet
from riskframe.operators.lookup import (
    collect_if_small,
    lookup_join,
    materialize_summary,
)
from riskframe.operators.ordering import with_row_numbers
from riskframe.operators.salting import salted_left_join
from riskframe.sources.records import from_records
from riskframe.workspace import materialize

MAX_INLINE_LEVELS = 1_000


def category_index(levels: Column, column: str) -> Column:
    """Return the value's zero-based index in ``levels``, or the array length for null and unseen values."""
    position = coalesce(array_position(levels, col(column)), lit(0))
    return pmod(position - 1, F.size(levels) + 1).cast("double")


@dataclass(frozen=True)
class InlineCodes:
    """Known categories in code order, few enough to inline in the query as a literal."""

    levels: tuple[str, ...]

    @property
    def size(self) -> int:
        """The number of known categories, which is also the code for null and unseen values."""
        return len(self.levels)

    def encode(self, rows: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the column's category code as a double."""
        return rows.withColumn(
            output_col,
            category_index(lit(list(self.levels)).cast("array<string>"), column),
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row of ``code`` and ``category`` per known category."""
        return from_records(
            spark, enumerate(self.levels), "code bigint, category string"
        )


@dataclass(frozen=True)
class TableCodes:
    """Known categories as a lookup table of ``code`` and ``category`` with ``size`` rows."""

    table: DataFrame
    size: int

    def encode(self, rows: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the column's category code as a double."""
        codes = self.table.select(
            col("category").alias(column), col("code").alias("_code")
        )
        joined = lookup_join(rows, codes, [column], "left")
        return joined.withColumn(
            output_col, coalesce("_code", lit(self.size)).cast("double")
        ).drop("_code")

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row of ``code`` and ``category`` per known category."""
        return self.table


@dataclass(frozen=True)
class Encoder:
    """Fitted category codes for every categorical column in a feature set."""

    features: FeatureSet
    codes: Mapping[str, InlineCodes | TableCodes]

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the encoded feature columns without dropping any rows."""
        for column, feature in self.features.categories.items():
            rows = self.codes[column].encode(rows, column, feature)
        return rows

    @classmethod
    def from_table(cls, features: FeatureSet, table: DataFrame) -> Encoder:
        """Load an encoder from a stored table of ``column_name``, ``code`` and ``category``."""
        codes = {}
        for column in features.categories:
            column_codes = table.filter(col("column_name") == column).select(
                "code", "category"
            )
            local_codes = collect_if_small(column_codes, MAX_INLINE_LEVELS)
            if local_codes is None:
                codes[column] = TableCodes(column_codes, column_codes.count())
            else:
                codes[column] = InlineCodes(
                    tuple(local_codes.sort_by("code")["category"].to_pylist())
                )
        return cls(features, codes)


def fit_encoder(train_df: DataFrame, features: FeatureSet) -> Encoder:
    """Fit an encoder on all input rows, including those with missing numeric features."""
    return fit_encoders(train_df, features, [lit(True)])[0]


def fit_encoders(
    rows: DataFrame, features: FeatureSet, subset_filters: Sequence[Column]
) -> list[Encoder]:
    """Fit one encoder per subset of the rows in a single pass."""
    if not features.categories:
        return [Encoder(features, {}) for _ in subset_filters]
    count_filters = {
        f"n_{index}": condition for index, condition in enumerate(subset_filters)
    }
    counts = _count_categories(rows, list(features.categories), count_filters).filter(
        "category IS NOT NULL"
    )

    local_counts = collect_if_small(counts, MAX_INLINE_LEVELS)
    if local_counts is not None:
        return [
            _build_inline_encoder(features, local_counts.to_pylist(), count_col)
            for count_col in count_filters
        ]
    counts = materialize(counts)
    return [
        _build_table_encoder(features, counts, count_col) for count_col in count_filters
    ]


def apply_encoders(rows: DataFrame, encoders: Sequence[Encoder]) -> DataFrame:
    """Add each encoder's output columns, suffixed with the encoder's index, e.g. ``town_code_2``.

    Each categorical column is joined at most once, to a lookup table with one code column per encoder.
    If that table is too large to broadcast, the most frequent join keys are salted.
    """
    for column, feature in encoders[0].features.categories.items():
        tables = {}
        for index, encoder in enumerate(encoders):
            codes = encoder.codes[column]
            output_col = f"{feature}_{index}"
            if isinstance(codes, TableCodes):
                tables[output_col] = codes
            else:
                rows = codes.encode(rows, column, output_col)
        if tables:
            rows = _join_code_tables(rows, column, tables)
    return rows


def code_usage(
    rows: DataFrame, columns: Sequence[str], is_training: Column
) -> DataFrame:
    """Count the training and test rows for each column and category code.

    Each column's last code has a null ``category`` and represents null and unseen values.
    """
    counts = materialize_summary(
        _count_categories(
            rows, columns, {"n_train": is_training, "n_test": ~is_training}
        )
    )
    is_known = expr("category IS NOT NULL AND n_train > 0")
    zero_counts = from_records(
        rows.sparkSession,
        [(column, None, 0, 0) for column in columns],
        counts.schema.toNullable(),
    )
    unknown_counts = (
        counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            count_if(is_known).alias("code"),
            *(
                F.sum(when(~is_known, col(count_col))).alias(count_col)
                for count_col in ("n_train", "n_test")
            ),
        )
    )
    all_codes = _with_codes(counts.filter(is_known), "n_train").unionByName(
        unknown_counts, allowMissingColumns=True
    )
    return all_codes.select(
        "column_name", col("code").cast("int"), "category", "n_train", "n_test"
    )


def fit_group_codes(rows: DataFrame, features: FeatureSet, group_col: str) -> DataFrame:
    """Fit category codes per group, returning the group column, ``column_name``, ``category`` and ``code``.

    If a group contains null values, a row with a null category maps them to the first unused code.
    """
    counts = _count_categories(
        rows, list(features.categories), {"n_rows": lit(True)}, [group_col]
    )
    return _with_codes(counts, "n_rows", [group_col]).drop("n_rows")


def encode_by_group(
    rows: DataFrame, features: FeatureSet, group_col: str, codes: DataFrame
) -> DataFrame:
    """Add the encoded feature columns. ``codes`` must come from ``fit_group_codes`` on the same rows."""
    for column, feature in features.categories.items():
        lookup = codes.filter(col("column_name") == column)
        lookup = lookup.select(
            group_col,
            col("category").alias(column),
            col("code").cast("double").alias(feature),
        )
        rows = lookup_join(rows, lookup, [group_col, column])
    return rows


def _join_code_tables(
    rows: DataFrame, column: str, tables: Mapping[str, TableCodes]
) -> DataFrame:
    tagged = (
        codes.table.withColumn("output", lit(output_col))
        for output_col, codes in tables.items()
    )
    grouped = reduce(DataFrame.unionByName, tagged).groupBy(
        col("category").alias(column)
    )
    lookup = materialize_summary(grouped.pivot("output", list(tables)).max("code"))
    joined = (
        rows.join(broadcast(lookup), column, "left")
        if lookup.isLocal()
        else salted_left_join(rows, lookup, column)
    )
    return joined.withColumns(
        {name: coalesce(name, lit(float(codes.size))) for name, codes in tables.items()}
    )


def _count_categories(
    rows: DataFrame,
    columns: Sequence[str],
    count_filters: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    flagged = rows.select(
        *by,
        *columns,
        *(condition.alias(name) for name, condition in count_filters.items()),
    )
    unpivoted = flagged.unpivot(
        [*by, *count_filters], list(columns), "column_name", "category"
    )
    return unpivoted.groupBy(*by, "column_name", "category").agg(
        *(count_if(name).alias(name) for name in count_filters)
    )


def _with_codes(counts: DataFrame, count_col: str, by: Sequence[str] = ()) -> DataFrame:
    partition_cols = [*by, "column_name"]
    order_cols = [isnull("category"), desc(count_col), "category"]
    counts = materialize_summary(counts)
    if counts.isLocal():
        ranked = counts.withColumn(
            "code",
            row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_cols)),
        )
    else:
        ranked = with_row_numbers(counts, order_cols, "code", partition_cols)
    return ranked.withColumn("code", expr("bigint(code) - 1"))


def _build_inline_encoder(
    features: FeatureSet, counts: list[dict], count_col: str
) -> Encoder:
    ranked = sorted(
        (row for row in counts if row[count_col]),
        key=lambda row: (-row[count_col], row["category"]),
    )
    codes = {
        column: InlineCodes(
            tuple(row["category"] for row in ranked if row["column_name"] == column)
        )
        for column in features.categories
    }
    return Encoder(features, codes)


def _build_table_encoder(
    features: FeatureSet, counts: DataFrame, count_col: str
) -> Encoder:
    codes = _with_codes(counts.filter(col(count_col) > 0), count_col)
    return Encoder.from_table(features, materialize(codes))
