"""Helpers for comparing Spark results with DuckDB queries and expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Maps DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "hugeint": "bigint",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def run_duckdb(data_dir: str, sql: str) -> tuple[dict[str, str], list[tuple]]:
    """Run ``sql`` over the Parquet tables in ``data_dir`` and return the schema (as Spark types) and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(name, name)
            for name in map(str.lower, map(str, result.types))
        ]
        return dict(zip(result.columns, types, strict=True)), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same schema and rows as the result of ``sql``, ignoring row order."""
    schema, expected = run_duckdb(data_dir, sql)
    assert df.dtypes == list(schema.items()), f"{df.dtypes} instead of {schema}"
    assert_same_rows(df, expected)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]}"
    for row, wanted in zip(actual, expected, strict=True):
        assert len(row) == len(wanted) and all(
            map(_values_match, row, wanted)
        ), f"{row} instead of {wanted}"


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, int | float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(value) and math.isnan(wanted)
        )
    return value == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot reorder rows."""
    exact = tuple(
        "" if value is None or isinstance(value, float) else f"={value}"
        for value in row
    )
    doubles = tuple(
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    )
    return exact, doubles
