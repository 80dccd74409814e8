"""Exact, order-insensitive comparison of Spark results with each other and with DuckDB."""

from __future__ import annotations

import importlib
import importlib.util
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tributary.plans.catalog import JOBS


def _get_expected_sql(name: str) -> str | None:
    module_name = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


EXPECTED_SQL = {name: sql for name in JOBS if (sql := _get_expected_sql(name))}


def run_duckdb(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def to_multiset(table: pa.Table | DataFrame) -> Counter:
    """Return the rows as a multiset of tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def assert_tables_equal(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows (including duplicates) match, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"unexpected {extra[:3]}, missing {missing[:3]}"


def assert_job_matches_sql(spark, name: str, data_dir: Path) -> None:
    assert_tables_equal(
        JOBS[name](spark, str(data_dir)), run_duckdb(EXPECTED_SQL[name], data_dir)
    )
