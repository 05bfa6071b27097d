"""Helpers for comparing query results with DuckDB and with each other."""

import datetime as dt
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgerwing.catalog import load_equivalent_sql, prepend_shared_tables
from ledgerwing.sources.schemas import SCHEMAS
from ledgerwing.sources.tables import table_path


def connect_duckdb(folder) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(folder, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def run_reference_sql(folder, sql: str) -> list[tuple]:
    """Run SQL in DuckDB with the library's shared SQL tables available and return the rows."""
    with connect_duckdb(folder) as connection:
        return connection.execute(prepend_shared_tables(sql)).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def explain_plan(df: DataFrame) -> str:
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query_name: str, folder) -> list[tuple]:
    """Assert that a result matches the query's reference SQL and return its rows in result order."""
    with connect_duckdb(folder) as connection:
        cursor = connection.execute(load_equivalent_sql()[query_name])
        assert result_df.columns == [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    rows = collect_rows(result_df)
    assert_same_rows(rows, expected)
    return rows


def day(iso_date: str) -> dt.date:
    return dt.date.fromisoformat(iso_date)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return got == wanted
