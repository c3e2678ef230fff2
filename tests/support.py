"""Test helpers for writing small tables and comparing results with expected rows."""

import math
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.sources.tables import SCHEMAS, table_path


def write_tables(data_dir, n_files=1, **tables):
    """Append rows, given as mappings, to the named tables as new Parquet files and return the data directory."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        path = Path(table_path(str(data_dir), name))
        path.mkdir(parents=True, exist_ok=True)
        for index in range(n_files):
            pq.write_table(
                pa.Table.from_pylist(rows[index::n_files], schema),
                path / f"{uuid.uuid4().hex}.parquet",
            )
    return str(data_dir)


def run_sql(query, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected, rel=1e-9, absolute=1e-12):
    """Assert that two collections contain the same rows in any order, comparing floats within the tolerances."""

    def sort_key(row):
        floats = [f"{value + 0.0:.4e}" for value in row if isinstance(value, float)]
        return [repr(value) for value in row if not isinstance(value, float)], floats

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=rel, abs_tol=absolute) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df, query, data_dir):
    """Assert that a DataFrame has the same columns, types and rows as the result of a DuckDB query."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )
