"""Read and write CSV directories with headers, preserving values on a round trip.

Leading and trailing whitespace, commas, quotes, backslashes, line breaks, NaN and infinities are all
preserved. CSV cannot distinguish an empty string from null, so empty strings are read back as null.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.types import NumericType, StructType

from riskframe.sources.files import replace_folder

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',  # the default is NUL, which would be stripped from quoted fields
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
_MAX_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a directory of CSV files, each with a header and no index column."""
    writer = df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_MAX_ROWS_PER_FILE
    )
    replace_folder(df.sparkSession, path, writer.csv)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = True,
    null_marker: str = "",
) -> DataFrame:
    """Read a CSV file or directory, failing on a malformed record. Empty fields and ``null_marker`` become null.

    If no schema is given it is inferred, which costs an extra pass over the files. Disable
    ``multi_line`` if no field contains a line break, so Spark can split large files across tasks.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, nullValue=null_marker, mode="FAILFAST"
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def enforce_column_types(
    df: DataFrame, numeric_cols: Sequence[str], string_cols: Iterable[str]
) -> DataFrame:
    """Cast inferred columns to their required types, raising ``ValueError`` if one is missing or cannot be cast."""
    casts = {name: col(name).cast("string") for name in string_cols}
    if missing_cols := [
        name for name in (*numeric_cols, *casts) if name not in df.columns
    ]:
        raise ValueError(f"the CSV has no column {', '.join(missing_cols)}")
    for name in numeric_cols:
        if not isinstance(df.schema[name].dataType, NumericType):
            casts[name] = col(name).cast("string").try_cast("double")
            if (
                invalid_row := df.filter(isnotnull(name) & isnull(casts[name]))
                .select(name)
                .first()
            ):
                raise ValueError(
                    f"{name} holds {invalid_row[0]!r}, which is no number; if it means none, set null_marker"
                )
    return df.withColumns(casts)
