"""Helpers for order-insensitive row comparison and for running reference SQL with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import chain
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets. Floats use a tolerance because summation order can vary."""
    actual_rows, expected_rows = _sort_rows(actual, expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]} / {expected_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns and rows match the result of running ``sql`` on ``data_dir``."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert actual.columns == list(expected.columns)
    assert_same_rows(actual, expected.fetchall())


def _sort_rows(*tables: DataFrame | Iterable[Sequence]) -> list[list[tuple]]:
    collected = [
        [
            tuple(row)
            for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
        ]
        for rows in tables
    ]
    float_indexes = {
        index
        for row in chain(*collected)
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            (value is None, value)
            for index, value in enumerate(row)
            if index not in float_indexes
        ]
        return exact_keys, [
            _float_sort_key(row[index]) for index in sorted(float_indexes)
        ]

    return [sorted(rows, key=sort_key) for rows in collected]


def _float_sort_key(value: float | None) -> tuple[int, float]:
    if value is None:
        return 2, 0.0
    return (1, 0.0) if math.isnan(value) else (0, value)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
