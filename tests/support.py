"""Shared test helpers, including comparison of query results against DuckDB."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries.catalog import render_sql
from tallyhouse.sources.reports import create_report_df


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def fetch_sql_rows(data_dir, query_name: str) -> list[dict]:
    """Run the named SQL query in DuckDB and return its rows as dicts."""
    result = connect_duckdb(data_dir).sql(render_sql(query_name))
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    return create_report_df(spark, rows, schema)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter for order-independent comparison, optionally selecting columns first."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_matches_sql(
    df: DataFrame, data_dir, query_name: str, columns: Sequence[str] = ()
) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL query, with a tolerance for doubles."""
    expected = connect_duckdb(data_dir).sql(render_sql(query_name))
    expected = expected.select(*columns) if columns else expected
    assert df.columns == expected.columns
    double_mask = [dtype == "double" for _, dtype in df.dtypes]

    def sort_key(row):
        return [
            (value is not None, value)
            for value, is_double in zip(row, double_mask, strict=True)
            if not is_double
        ]

    actual_rows = sorted(df.collect(), key=sort_key)
    expected_rows = sorted(expected.fetchall(), key=sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual, wanted in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual, wanted)
        ), f"{actual} differs from {wanted}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted
