"""Strict parsing of CSV lines stored in a DataFrame column.

Spark's ``from_csv`` repairs stray quotes, pads short lines and accepts padded numbers. That is too
permissive for validating an export, so these expressions return null for any malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType

# Possessive quantifiers give linear-time matching and constant stack depth, regardless of line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DOUBLE_PATTERN = r"\A(?:[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|NaN|-?Inf)\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, regex_fields
    )


def field_text(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Return null if it is empty."""
    stripped = substr(field, lit(2), length(field) - 2)
    unescaped = replace(stripped, lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``. Return null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    if not isinstance(data_type, (IntegralType, DoubleType)):
        raise ValueError(f"no strict CSV form for {data_type.simpleString()}")
    pattern = (
        _INTEGER_PATTERN if isinstance(data_type, IntegralType) else _DOUBLE_PATTERN
    )
    return when(text.rlike(pattern), text.try_cast(data_type.simpleString()))
