"""Helpers for computing expected results in DuckDB and comparing them with Spark output."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from adrank.plans import load_expected_sql, prepend_shared_views
from adrank.schemas import REQUIRED_COLUMNS


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for table_name in REQUIRED_COLUMNS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def get_expected_table(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run the named query's reference SQL and return the result as an Arrow table."""
    with connect(data_dir) as connection:
        return connection.sql(load_expected_sql(query_name)).to_arrow_table()


def fetch_sql_rows(query: str, data_dir: str | Path) -> list[tuple]:
    """Run a SQL query against the tables and shared views, and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(prepend_shared_views(query)).fetchall()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-10, atol=1e-12, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next((a, b) for a, b in row_pairs if a[field.name] != b[field.name])
            )
