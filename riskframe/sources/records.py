"""Create typed DataFrames from in-memory records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_records(
    spark: SparkSession, records: Iterable[Sequence | Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from mappings keyed by column name or sequences in column order.

    The data is passed to Spark as a single Arrow table, so using the result starts no Python worker
    and Spark has size statistics for it.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    row_dicts = [
        (
            record
            if isinstance(record, Mapping)
            else dict(zip(schema.names, record, strict=True))
        )
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
