"""Assertions that compare tables, ignoring row order and small floating-point differences."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.sources.schemas import SCHEMAS

TOLERANCE = 1e-6


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = data_dir / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, types and rows."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    left, right = (from_arrow_schema(t.schema, True).simpleString() for t in tables)
    assert left == right, f"{left} != {right}"
    left, right = (
        sorted(t.to_pylist(maps_as_pydicts="strict"), key=_order) for t in tables
    )
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    mismatches = [(a, b) for a, b in zip(left, right) if a != b and not _is_close(a, b)]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(left)} rows differ, such as {mismatches[0]}"


def assert_matches_sql(result: pa.Table, sql: str, data_dir: Path) -> None:
    assert_tables_equal(
        _parse_json_bodies(result), _parse_json_bodies(run_sql(sql, data_dir))
    )


def _parse_json_bodies(table: pa.Table) -> pa.Table:
    """Parse the JSON `body` column, if present, so that comparisons ignore its formatting."""
    if "body" not in table.column_names:
        return table
    bodies = pa.array([json.loads(body) for body in table["body"].to_pylist()])
    return table.drop_columns("body").append_column("body", bodies)


def _order(row: dict) -> str:
    return repr(
        [v for v in row.values() if not isinstance(v, float | list | dict)]
    ) + repr([round(v, 3) for v in row.values() if isinstance(v, float)])


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_is_close(a[key], b[key]) for key in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return a == b
