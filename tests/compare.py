"""Compare results as multisets of rows."""

import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps converted to UTC."""
    return _sort_rows(df.toArrow().to_pylist(), df.columns)


def assert_same_rows(actual: DataFrame, expected: Iterable[dict | tuple]) -> None:
    """Assert rows match ``expected`` (dicts or tuples in column order), comparing ``*_json`` columns as parsed JSON."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = _sort_rows(expected, actual.columns)
    for row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            name: pair
            for name, *pair in zip(actual.columns, row, expected_row)
            if not _values_match(*pair)
        }
        assert not mismatches, f"{mismatches} in {row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(rows: Iterable[dict | tuple], columns: list[str]) -> list[tuple]:
    normalised = []
    for row in rows:
        if isinstance(row, dict):
            assert list(row) == columns
            row = row.values()
        normalised.append(
            tuple(
                _normalise_value(name, value)
                for name, value in zip(columns, row, strict=True)
            )
        )
    return sorted(normalised, key=lambda row: [_sort_key(value) for value in row])


def _normalise_value(column: str, value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return (
        json.loads(value) if column.endswith("_json") and value is not None else value
    )


def _sort_key(value):
    if isinstance(value, list | dict):
        value = json.dumps(value, sort_keys=True, default=str)
    return value is not None, value


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected
