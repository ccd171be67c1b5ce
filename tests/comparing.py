"""Helpers for comparing Spark results with DuckDB or pure Python reference results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from loanlake.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the standard tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, so by default DuckDB assumes there are no NaN values.
            scan = f"read_parquet('{files}', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {name} AS FROM {scan}")
        return pa.table(connection.sql(sql))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(_strip_timezone(column).to_pylist() for column in table.columns)))


def _strip_timezone(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _sort_key(row: Sequence) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    non_float_key = [
        "number" if isinstance(value, float) else repr(value) for value in row
    ]
    return non_float_key, [
        (True, 0.0) if math.isnan(value) else (False, value) for value in floats
    ]


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows and duplicate counts match in any order, with a tolerance for floats."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        mismatches = [
            pair
            for pair in zip(actual_row, expected_row, strict=True)
            if not _values_equal(*pair)
        ]
        assert not mismatches, f"{mismatches} in {actual_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    schemas = [
        [(name, _strip_timezone(table[name]).type) for name in table.column_names]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
