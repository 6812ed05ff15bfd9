"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same data directory."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillgate.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[dict]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).to_arrow_table().to_pylist()


def collect_spark_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_key = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in values
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=False
    ):
        assert left.keys() == right.keys(), f"{list(left)} != {list(right)}"
        assert all(
            _values_equal(left[name], right[name]) for name in left
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    assert_same_rows(collect_spark_rows(df), fetch_sql_rows(data_dir, query))
