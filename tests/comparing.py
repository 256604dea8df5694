"""Helpers for comparing Spark results with expected rows or reference SQL, ignoring row order."""

import json
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from bankloom.sources.tables import SCHEMAS, table_path

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def collect_sorted_rows(result: DataFrame | Iterable) -> list[tuple]:
    """Return the rows as tuples in a deterministic order that is robust to floating-point error."""
    rows = result.collect() if isinstance(result, DataFrame) else result

    def sort_key(row):
        exact = [None if type(value) is float else value for value in row]
        rounded = [
            float(f"{value:.9g}") if type(value) is float else -math.inf
            for value in row
        ]
        return json.dumps(exact, default=str), rounded

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both have the same rows, including duplicates, within floating-point tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        if got != wanted:
            assert len(got) == len(wanted) and all(
                map(_values_match, got, wanted)
            ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = table_path(data_dir, table)
        files = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.read_parquet(files).create_view(table)
    return connection


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its schema, as (name, Spark type) pairs, and its rows."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same schema and rows as a reference SQL query."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    assert_rows_equal(df, expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return the final plan chosen by adaptive query execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
