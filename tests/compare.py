"""Compare results as multisets of rows, ignoring row order."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: tuple) -> str:
    return repr(
        [value for value in row if not isinstance(value, (float, list)) and value != 0]
    )


def _values_match(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual: DataFrame, expected) -> None:
    """Assert that rows match in any order, comparing integers and strings exactly and floats within a tolerance."""
    expected = (
        collect_rows(expected)
        if isinstance(expected, DataFrame)
        else map(tuple, expected)
    )
    actual_rows, expected_rows = (
        sorted(rows, key=lambda row: (_sort_key(row), repr(row)))
        for rows in (collect_rows(actual), expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or _values_match(
            row, expected_row
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)
