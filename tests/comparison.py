"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import os

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spokehouse.sources.catalog import RAW_SCHEMAS, raw_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each raw table in `data_dir`."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = raw_path(data_dir, name)
        file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
    return connection


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the raw tables in `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `actual` has the same columns, types and rows as the result of `sql`."""
    assert_same_table(actual.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables match. Only floats get a tolerance, since summation order affects rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
            matches &= pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
        else:
            matches = pc.coalesce(
                pc.equal(actual_col, expected_col),
                pc.and_(actual_col.is_null(), expected_col.is_null()),
            ).to_numpy()
        if not matches.all():
            diff_indices = np.flatnonzero(~matches)[:3]
            actual_rows = actual.take(diff_indices).to_pylist()
            expected_rows = expected.take(diff_indices).to_pylist()
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows:\n{actual_rows}\nexpected\n{expected_rows}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
