"""Helpers for reading Spark and DuckDB results and comparing them regardless of row order."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tallyhouse.definitions import render_definition
from tests.support.rows import SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``input_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        path = Path(input_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def query_duckdb(input_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(input_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql_definition(
    result_df: DataFrame, name: str, input_dir: str
) -> None:
    """Assert that the DataFrame has the same schema and rows as the SQL definition ``name``."""
    with connect_duckdb(input_dir) as connection:
        expected = connection.sql(render_definition(name))
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal in any order, with a small tolerance for floats only."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        approx_row = [
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row


def shown(rows: DataFrame, *columns: str) -> list:
    """Return sorted rows as space-separated strings of the given columns (all by default).

    Comparing strings keeps expected dates and decimals short and exact.
    """
    sorted_rows = _sort_rows(rows.select(*(columns or ["*"])).collect())
    return [" ".join(map(str, row)) for row in sorted_rows]


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return non_float_key, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)
