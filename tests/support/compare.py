"""Compare query results as multisets of rows, with a floating-point tolerance."""

import math
import re
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_duckdb_query(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        relation = connection.sql(sql)
        return [
            dict(zip(relation.columns, row, strict=True)) for row in relation.fetchall()
        ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this shows the final AQE plan."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_executed_operators(df: DataFrame) -> Counter:
    """Execute ``df`` and count the operators in the final AQE plan by type."""
    df.collect()
    final_plan = get_physical_plan(df).split("== Initial Plan ==")[0]
    return Counter(re.findall(r"[+:]- (?:\* )?(\w+)", final_plan))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_duckdb_query(sql, data_dir)
    assert expected, "the data should give the query something to return"
    assert df.columns == list(expected[0])
    assert_same_rows(df, expected)


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows (dicts or tuples) match in any order, comparing values by position."""
    actual_rows, expected_rows = (
        sorted(
            map(
                _normalise_value,
                collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _normalise_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        exact_values_first = sorted(
            value, key=lambda item: item is None or isinstance(item, float)
        )
        return (1, [(str(_sort_key(item))) for item in exact_values_first])
    if isinstance(value, float):
        return (1, float(round(value, 5)) + 0.0)
    return (0, 0) if value is None else (1, value)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
