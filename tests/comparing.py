"""Assertion helpers that compare results as multisets of rows, with a floating-point tolerance."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from wiresift.queries.sql import build_statement
from wiresift.schemas import TABLES


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        str(value.timestamp() if isinstance(value, datetime) else value)
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_reference_sql(query_name: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(build_statement(query_name)).to_arrow_table()


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, query_name: str, data_dir: str | Path
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_reference_sql(query_name, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)


def assert_gradient_matches_numerical(
    loss_and_gradient, weights: np.ndarray, batch: list
) -> None:
    rng = np.random.default_rng(0)
    _, gradient = loss_and_gradient(weights, batch, np.random.default_rng(1))
    for direction in rng.normal(size=(5, len(weights))):
        loss_plus, loss_minus = (
            loss_and_gradient(
                weights + step * direction, batch, np.random.default_rng(1)
            )[0]
            for step in (1e-7, -1e-7)
        )
        assert gradient @ direction == pytest.approx(
            (loss_plus - loss_minus) / 2e-7, rel=1e-3
        )
