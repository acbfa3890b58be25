"""Helpers for comparing Spark results against reference SQL run on DuckDB."""

import importlib
import pkgutil
from pathlib import Path

import duckdb
import pytest

import tillbook
from tillbook.registry import all_jobs


def sql_by_job() -> dict[str, str]:
    """Map each job to its SQL, defined by the upper-case constant of the same name in a ``_sql`` module."""
    module_names = [
        module.name for module in pkgutil.walk_packages(tillbook.__path__, "tillbook.")
    ]
    modules = [
        importlib.import_module(name) for name in module_names if name.endswith("_sql")
    ]
    return {
        job: getattr(module, job.upper())
        for job in all_jobs()
        for module in modules
        if hasattr(module, job.upper())
    }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
        )
    return connection


def _sorted_rows(table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (value is None, value) for value in row if not isinstance(value, float)
        ],
    )


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with timestamps in UTC."""
    return _sorted_rows(df.toArrow())


def _get_column_types(table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).replace("large_", "").partition("[")[0])
        for field in table.schema
    ]


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, with a small relative tolerance for doubles."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
                for value in expected_row
            )


def read_file_contents(directory: str) -> dict[str, bytes]:
    """Recursively read all files in a local directory and return their contents keyed by relative path."""
    root = Path(directory.removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }
