"""Helpers for comparing tables regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from chartcoder.sources.tables import SCHEMAS


def run_duckdb(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        optional_tables = (
            ["documents"] if Path(data_dir, "documents.parquet").exists() else []
        )
        for table in [*SCHEMAS, *optional_tables]:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(query).arrow())


def _sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(df, expected, tolerance: float = 1e-9) -> None:
    """Assert that the DataFrame contains exactly the expected rows, comparing doubles with a relative tolerance."""
    actual = sorted(_to_tuples(df.toArrow()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in pairs
        ), f"{actual_row!r:.600} instead of {expected_row!r:.600}"


def assert_matches_sql(df, query: str, data_dir: str) -> None:
    expected = run_duckdb(query, data_dir)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    try:
        assert_rows_equal(df, _to_tuples(expected))
    except AssertionError as error:
        error.add_note(f"on the tables in {data_dir}")
        raise
