"""Run SQL on a snapshot with DuckDB and compare results regardless of row order."""

import json
import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def _normalize_value(column, value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    if column == "payload" and value is not None:
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return json.dumps(value)
    return value


def _sorted_rows(table):
    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    rows = [
        [_normalize_value(*cell) for cell in row.items()] for row in table.to_pylist()
    ]
    return sorted(rows, key=sort_key)


def _columns(table):
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows, ignoring row order."""
    assert _columns(actual) == _columns(expected), (
        _columns(actual),
        _columns(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )
