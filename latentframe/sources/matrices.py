"""Readers and writers for matrices stored as headerless CSV, one line per row."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, posexplode, split

from latentframe.frames import create_local_dataframe
from latentframe.functions.text import split_fields, to_number
from latentframe.operators.ordering import with_row_number
from latentframe.sources.lines import read_text
from latentframe.storage import claim_output_path


def write_matrix(
    df: DataFrame, folder: str, name: str, order_by: Sequence[str], vector_column: str
) -> str:
    """Write a vector column as CSV, sorted by `order_by` across part files in name order."""
    path = claim_output_path(df.sparkSession, f"{folder}/{name}.csv")
    line = array_join(col(vector_column).cast("array<string>"), ",")
    df.orderBy(*order_by).select(line).write.mode("overwrite").text(path)
    return path


def write_local_matrix(
    spark: SparkSession, matrix: np.ndarray, folder: str, name: str
) -> str:
    """Write a NumPy matrix of fitted parameters in the same format as `write_matrix`."""
    df = create_local_dataframe(
        spark, enumerate(matrix), "row_idx bigint, cells array<double>"
    )
    return write_matrix(df.coalesce(1), folder, name, ["row_idx"], "cells")


def read_written_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read a matrix written by `write_matrix` as `row_idx` and `cells`."""
    cells = split("line", ",").cast("array<double>")
    return read_text(spark, path).select(
        col("line_no").alias("row_idx"), cells.alias("cells")
    )


def parse_matrix_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines, one per matrix row, into `row_idx`, `col_idx` and `value` entries.

    Non-numeric fields have a null value.
    """
    cells = with_row_number(
        lines.select("line_no", "line"), "number", ["line_no"]
    ).select(
        (col("number") - 1).alias("row_idx"),
        posexplode(split_fields(col("line"), ",")).alias("col_idx", "text"),
    )
    return cells.select("row_idx", "col_idx", to_number(col("text")).alias("value"))


def to_local_matrix(cells: DataFrame, n_rows: int, n_columns: int) -> np.ndarray:
    """Collect cells into a NumPy matrix of the given shape.

    Missing and null cells default to 0; out-of-bounds cells are ignored.
    """
    in_bounds = cells.filter((col("row_idx") < n_rows) & (col("col_idx") < n_columns))
    row_indices, col_indices, values = (
        column.to_numpy() for column in in_bounds.dropna().toArrow().columns
    )
    matrix = np.zeros((n_rows, n_columns))
    matrix[row_indices, col_indices] = values
    return matrix
