"""Helpers for comparing Spark query results with their reference SQL run in DuckDB."""

from __future__ import annotations

import importlib
import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from wordtide.scaling.joins import BROADCAST_LIMIT_SETTING
from wordtide.sources.data_folder import TABLES

MODULES_WITH_SQL = (
    "words",
    "annotation",
    "feed",
    "lexicons",
    "trends",
    "relations",
    "streams",
)

# Force the large-input code paths by disabling broadcast joins and partition coalescing.
LARGE_DATA_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def iter_queries_with_sql() -> Iterator[tuple[Callable, str]]:
    """Yield (query, SQL) pairs, matched by upper-cased name in the sibling ``_sql`` module."""
    for module in MODULES_WITH_SQL:
        queries = vars(importlib.import_module(f"wordtide.plans.{module}"))
        statements = vars(importlib.import_module(f"wordtide.plans.{module}_sql"))
        for name, query in queries.items():
            defined_in_module = (
                getattr(query, "__module__", None) == queries["__name__"]
            )
            if defined_in_module and name.upper() in statements:
                yield query, statements[name.upper()]


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC regardless of the system time zone."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in df.toArrow().columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point columns."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row!r:.600} instead of {expected_row!r:.600}"
    assert len(actual) == len(expected)


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    assert_same_rows(collect_rows(df), expected)


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    columns, expected = run_sql(statement, data_dir)
    assert df.columns == columns
    assert_rows(df, expected)


def compare_queries_concurrently(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> dict[Callable, Future]:
    """Check each ``query`` in the requesting module's selected tests against its reference SQL.

    Query planning dominates on small inputs, so running several at once takes little longer than one.
    """
    selected_queries = {
        item.callspec.params.get("query")
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    }

    def check_query(query: Callable, statement: str) -> None:
        assert_matches_sql(query(spark, data_dir), statement, data_dir)

    with ThreadPoolExecutor(8) as pool:
        return {
            q: pool.submit(check_query, q, sql)
            for q, sql in iter_queries_with_sql()
            if q in selected_queries
        }
