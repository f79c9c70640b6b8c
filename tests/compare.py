"""Helpers for comparing Spark results against DuckDB queries and expected rows."""

import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

from runledger.plans import expand_sql
from runledger.session import scoped_settings

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
    "array<struct<name:string,value:string>>": "STRUCT(name VARCHAR, value VARCHAR)[]",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection


def query(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. ``sql`` may reference the library's statements as ``{{name}}``."""
    return connect(data_dir).sql(expand_sql(sql)).fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, column types and rows match the result of a DuckDB query."""
    expected = connect(data_dir).sql(sql)
    assert actual.columns == expected.columns
    expected_types = [str(data_type).replace('"', "") for data_type in expected.types]
    assert [
        _DUCKDB_TYPES.get(data_type, data_type.upper())
        for _, data_type in actual.dtypes
    ] == expected_types
    assert_rows(actual, expected.fetchall())


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates, in any order. Doubles are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, rows), key=_row_sort_key)
        for rows in (actual.collect(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_approx_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_metrics(df: DataFrame) -> list[tuple[str, dict[str, int]]]:
    """Execute ``df`` and return the name and metrics of each physical plan node, root first."""
    with scoped_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    return list(_walk_plan(replanned_df._jdf.queryExecution().executedPlan()))


def _walk_plan(node) -> Iterator[tuple[str, dict[str, int]]]:
    yield node.nodeName(), {
        metric._1(): metric._2().value()
        for metric in _iter_scala_collection(node.metrics())
    }
    for child in _iter_scala_collection(node.children()):
        yield from _walk_plan(child)


def _iter_scala_collection(scala_collection) -> Iterator:
    iterator = scala_collection.iterator()
    while iterator.hasNext():
        yield iterator.next()


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (Row, tuple, list))
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [repr(value) for value in row if isinstance(value, float)]


def _approx_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
