"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gridtide.plans.sql import with_dependencies
from gridtide.schemas import SCHEMAS
from gridtide.sources.tables import table_location


def run_duckdb(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            location = Path(table_location(data_dir, name))
            files = location / "*.parquet" if location.is_dir() else location
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def query(statement: str, dependencies: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB along with the library queries it depends on."""
    return run_duckdb(
        with_dependencies(f"-- uses: {dependencies}\n{statement}"), data_dir
    )


def records(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    selected = (_drop_time_zone(table[name]) for name in columns or table.column_names)
    return list(zip(*(column.to_pylist() for column in selected)))


def sorted_records(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the result of `records`, sorted with nulls first."""
    return sorted(
        records(rows, *columns), key=lambda row: [(v is not None, v) for v in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match in any order, with a tolerance for floats only."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    types = _column_types(actual)
    assert types == _column_types(expected), set(types.items()) ^ set(
        _column_types(expected).items()
    )
    columns = sorted(types, key=lambda name: pa.types.is_floating(types[name]))
    left = sorted_records(actual, *columns)
    right = sorted_records(expected, *columns)
    for left_row, right_row in zip(left, right):
        assert all(
            map(_values_match, left_row, right_row)
        ), f"{columns}\n{left_row}\n{right_row}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def physical_plan(rows: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def utc(text: str) -> datetime:
    """Parse an ISO string as a naive UTC datetime, for comparison with `records` output."""
    return datetime.fromisoformat(text)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _column_types(table: pa.Table) -> dict[str, pa.DataType]:
    return {name: _drop_time_zone(table[name]).type for name in table.column_names}


def _drop_time_zone(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )
