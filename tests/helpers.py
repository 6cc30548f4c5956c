"""Helpers for reading input tables without Spark and comparing results."""

import math
import tracemalloc
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from latentframe.sources.inputs import SCHEMAS
from latentframe.sql_equivalents import sql_equivalents

SQL_STATEMENTS = sql_equivalents()


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table_name)
        return pa.table(connection.sql(query))


def to_column_arrays(table: pa.Table | DataFrame, *columns: str) -> list[np.ndarray]:
    """Return the given columns as NumPy arrays, with rows sorted by the first one."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sorted_table = table.sort_by(columns[0])
    return [np.array(sorted_table[column].to_pylist()) for column in columns]


def read_output_lines(output_dir: Path) -> list[str]:
    """Read all lines from the part files in a Spark output directory, in file name order."""
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def measure_peak_memory(func: Callable, *args: object) -> tuple[object, int]:
    """Call `func` and return its result and peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def assert_matches_sql(result_df: DataFrame, job_name: str, data_dir: str) -> None:
    assert_same_rows(
        result_df.toArrow(), query_duckdb(data_dir, SQL_STATEMENTS[job_name])
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    assert actual.schema.names == expected.schema.names
    assert _normalize_types(actual) == _normalize_types(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def _normalize_types(table: pa.Table) -> list:
    return [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


def _sorted_rows(table: pa.Table) -> list[list]:
    def sort_key(row: list) -> tuple[str, str]:
        exact = [value for value in row if not isinstance(value, float | list)]
        rounded = [round(value, 6) + 0.0 for value in row if isinstance(value, float)]
        return repr(exact), repr(rounded)

    return sorted((list(row.values()) for row in table.to_pylist()), key=sort_key)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
