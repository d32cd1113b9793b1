"""Helpers for comparing a Spark result with a DuckDB query over the same snapshot."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmart.schemas import SNAPSHOT_TABLES


def run_sql(sql: str, snapshot_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SNAPSHOT_TABLES:
            path = Path(snapshot_dir, f"{name}.parquet")
            # Parquet statistics exclude NaN, so without can_have_nan DuckDB would infer that there are no NaN values.
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{path}', can_have_nan = true)"
            )
        return connection.sql(sql).to_arrow_table()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]


def _rows(table: pa.Table) -> list[tuple]:
    columns = (
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row: tuple) -> tuple[str, str]:
    floats = [f"{value:.6g}" for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), repr(floats)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    df: DataFrame, sql: str, snapshot_dir: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the SQL result, comparing floats to nine significant digits."""
    actual = df.toArrow()
    expected = run_sql(sql, snapshot_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"got {_column_types(actual)}, expected {_column_types(expected)}"
    assert_same_rows(_rows(actual), _rows(expected), ordered)
