"""Path resolution and schemas for job inputs.

A job takes either a folder containing `<table>.parquet` for each table it reads, or a mapping
from table names to paths. A path that ends in `.parquet` is a table with the schema below. Any
other path, folder or glob pattern is read as raw files.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Inputs = str | Mapping[str, str]

SCHEMAS = {
    "ratings": "line_no bigint, user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "rating_lines": "line_no bigint, file_name string, line string",
    "movies": "line_no bigint, movie_id bigint, title string, flags array<int>",
    "movie_lines": "line_no bigint, line binary",
    "genre_lines": "line_no bigint, line string",
    "user_profiles": "user_id bigint, age int, gender string, occupation string, zip_code string",
    "user_vectors": "user_id bigint, features array<double>",
    "movie_vectors": "movie_id bigint, features array<double>",
    "page_lines": "line_no bigint, line string",
    "rental_lines": "line_no bigint, file_name string, line string",
    "face_files": "file_path string, file_bytes binary",
    "basis_lines": "line_no bigint, line string",
}


def table_path(folder: str, table: str) -> str:
    """Return the path of a Parquet table within `folder`."""
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def locate(inputs: Inputs, table: str) -> str:
    """Resolve the path of the named input."""
    if not isinstance(inputs, Mapping):
        return table_path(inputs, table)
    if table not in inputs:
        raise ValueError(f"this job needs a path for the input {table!r}")
    return str(inputs[table])


def is_table(inputs: Inputs, table: str) -> bool:
    """Return whether an input is a Parquet table rather than raw files."""
    return locate(inputs, table).rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, inputs: Inputs, table: str) -> DataFrame:
    """Read a Parquet input using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(locate(inputs, table))
