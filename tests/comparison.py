"""Helpers for comparing a DataFrame with a DuckDB query result over the same data directory."""

import json
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def run_duckdb(
    statement: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``statement`` and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(statement)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(
    result: DataFrame, statement: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that columns, types and rows match, ignoring JSON formatting in ``payload``."""
    expected_dtypes, expected = run_duckdb(statement, data_dir)
    assert result.dtypes == expected_dtypes
    actual = [tuple(row) for row in result.collect()]
    if "payload" in result.columns:
        payload_index = result.columns.index("payload")
        actual, expected = (
            [_normalize_payload(row, payload_index) for row in rows]
            for rows in (actual, expected)
        )
    assert_same_rows(actual, expected, ordered)


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that rows match, tolerating floating-point error caused by summation order."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _normalize_payload(row: tuple, payload_index: int) -> tuple:
    payload = json.loads(row[payload_index])
    return (
        *row[:payload_index],
        json.dumps(payload, sort_keys=True),
        *row[payload_index + 1 :],
    )


def _sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row if not isinstance(value, float)]


def _values_match(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-11)
    return actual == wanted
