"""Helpers for comparing job output with DuckDB reference results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmart.cross_check import load_statements
from tests.tables import sort_rows

INPUT_TABLES = [
    "weather_raw",
    "station_status_raw",
    "station_information_raw",
    "feed_responses",
    "transform_runs",
]


def run_duckdb_query(data_dir: str | Path, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def run_reference_query(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run the library's named reference query in DuckDB."""
    return run_duckdb_query(data_dir, load_statements()[query_name])


def get_reference_rows(query_name: str, data_dir: str | Path) -> list[tuple]:
    return sort_rows(
        tuple(row.values())
        for row in run_reference_query(query_name, data_dir).to_pylist()
    )


def assert_matches_reference(
    result_df: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    assert_same_rows(result_df, run_reference_query(query_name, data_dir))


def assert_same_rows(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Doubles use a tolerance for summation order."""
    actual = result_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    double_cols = [field.name for field in actual.schema if field.type == pa.float64()]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in double_cols)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if name in double_cols:
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=2e-9,
                equal_nan=True,
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    left == right
                    for left, right in zip(
                        actual_col.to_pylist(), expected_col.to_pylist()
                    )
                ]
            )
        mismatches = np.flatnonzero(~matches)[:2]
        assert (
            matches.all()
        ), f"{name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"
