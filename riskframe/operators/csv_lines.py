"""Validate, parse and profile CSV exports loaded as one row per line of text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StructType

from riskframe.functions.csv_text import field_text, parse_text, split_fields
from riskframe.operators.reshape import fill_empty_bins

# Ordered from narrowest to widest: each type accepts every value that the previous one does.
_WIDENING_TYPES = ["int", "bigint", "double", "string"]


def parse_lines(lines_df: DataFrame, text_col: str, schema: StructType) -> DataFrame:
    """Parse each line, adding a ``status`` and the schema's columns. Supports streaming DataFrames.

    The status is ``'bad_shape'`` for a malformed line or wrong field count, ``'bad_number'`` if a field
    cannot be parsed as its type, and otherwise ``'ok'``. Parsed columns are null unless it is ``'ok'``.
    """
    raw_values = {field.name: col(f"_text_{field.name}") for field in schema}
    parsed_df = (
        lines_df.withColumn("_fields", split_fields(col(text_col)))
        .withColumns(
            {
                f"_text_{name}": field_text(get("_fields", index))
                for index, name in enumerate(raw_values)
            }
        )
        .withColumns(
            {
                field.name: parse_text(raw_values[field.name], field.dataType)
                for field in schema
            }
        )
    )
    status = when(~equal_null(size("_fields"), lit(len(schema))), "bad_shape")
    for name, raw_value in raw_values.items():
        status = status.when(isnotnull(raw_value) & isnull(name), "bad_number")
    is_valid = col("status") == "ok"
    return parsed_df.withColumn("status", status.otherwise("ok")).select(
        *lines_df.columns,
        "status",
        *(when(is_valid, col(name)).alias(name) for name in raw_values),
    )


def infer_types(
    lines_df: DataFrame, text: Column, column_names: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Infer the narrowest type and count the non-null values for each group and column.

    Malformed lines and those with the wrong field count are ignored, but every group appears in the
    output. Columns with no values default to ``'string'``.
    """
    fields = when(size("fields") == len(column_names), col("fields")).otherwise(
        lit([""])
    )
    values_df = (
        lines_df.select(*by, split_fields(text).alias("fields"))
        .select(*by, posexplode(fields).alias("bin", "field"))
        .select(*by, "bin", field_text(col("field")).alias("value"))
        .withColumn("whole", parse_text(col("value"), LongType()))
    )
    type_index = (
        when(col("whole").between(-(2**31), 2**31 - 1), _WIDENING_TYPES.index("int"))
        .when(isnotnull("whole"), _WIDENING_TYPES.index("bigint"))
        .when(
            parse_text(col("value"), DoubleType()).isNotNull(),
            _WIDENING_TYPES.index("double"),
        )
        .when(isnotnull("value"), _WIDENING_TYPES.index("string"))
    )
    types_df = values_df.groupBy(*by, "bin").agg(
        count("value").alias("n_values"), F.max(type_index).alias("type_no")
    )
    inferred_type = when(
        col("n_values") > 0, get(lit(_WIDENING_TYPES), "type_no")
    ).otherwise("string")
    return fill_empty_bins(types_df, by, len(column_names)).select(
        *by,
        (col("bin") + 1).alias("column_no"),
        get(lit(list(column_names)), "bin").alias("column_name"),
        "n_values",
        inferred_type.alias("inferred_type"),
    )
