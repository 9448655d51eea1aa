"""Test helpers for order-insensitive row comparison and running reference SQL in DuckDB."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from jamgauge.plans import catalog
from jamgauge.sources.inputs import SCHEMAS


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    return _to_tuples(_to_arrow(result))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding error can't reorder rows that differ in them."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_rows(
    result: DataFrame | pa.Table,
    expected_rows: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    actual = sorted(collect_rows(result), key=_sort_key)
    expected = sorted(expected_rows, key=_sort_key)
    for a, b in zip(actual, expected):
        assert all(
            _values_match(x, y, tolerance) for x, y in zip(a, b, strict=True)
        ), f"{a} != {b}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sql_table(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = str(path / "*.parquet" if path.is_dir() else path)
                connection.read_parquet(files).create(name)
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _to_tuples(_sql_table(data_dir, sql))


def statement_rows(data_dir: str, name: str) -> list[tuple]:
    """Run the named SQL statement from the catalog and return its rows."""
    return sql_rows(data_dir, catalog.load_statement(name))


def assert_matches_statement(
    result: DataFrame | pa.Table, data_dir: str, name: str
) -> int:
    """Assert column names, types and rows match the named SQL statement. Return the row count."""
    actual = _to_arrow(result)
    expected = _sql_table(data_dir, catalog.load_statement(name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, _to_tuples(expected))
    return expected.num_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including per-operator details."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
