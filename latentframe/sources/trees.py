"""Recursive file listing that includes the files Spark's built-in sources skip.

Spark ignores empty files and names starting with `_` or `.`, which some cameras produce. Trees are
therefore listed through the file system API, and hidden files are read from renamed staging copies.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from latentframe.frames import create_local_dataframe
from latentframe.sources.sinks import read_table_or_empty
from latentframe.storage import (
    copy_file,
    glob_paths,
    new_temp_path,
    qualify_path,
    walk_files,
)

LISTING_SCHEMA = "file_path string, n_bytes bigint, is_hidden boolean"
LISTING_BATCH_SIZE = 200_000


@dataclass(frozen=True)
class ReadableFiles:
    """A listing of `files` (file_path, n_bytes, read_path) and the `paths` to load them from."""

    files: DataFrame
    paths: list[str]


def list_directory_tree(
    spark: SparkSession, pattern: str, descend: bool = True
) -> DataFrame:
    """List `file_path`, `n_bytes` and `is_hidden` for a glob's matches, recursing if `descend`."""
    return _stored(spark, walk_files(spark, pattern, descend), LISTING_SCHEMA)


def stage_hidden_files(
    listing: DataFrame, visible_paths: Iterable[str]
) -> ReadableFiles:
    """Copy the non-empty hidden files in `listing` to a shared staging directory."""
    spark = listing.sparkSession
    staging_dir = qualify_path(spark, new_temp_path(spark))

    def copy_hidden_files() -> Iterator[tuple[str, str]]:
        for row in listing.filter("is_hidden AND n_bytes > 0").toLocalIterator():
            staged_path = f"{staging_dir}/{uuid.uuid4().hex}"
            copy_file(spark, row.file_path, staged_path)
            yield row.file_path, staged_path

    staged_files = _stored(spark, copy_hidden_files(), "file_path string, copy string")
    files = listing.join(staged_files, "file_path", "left")
    files = files.selectExpr(
        "file_path", "n_bytes", "coalesce(copy, file_path) AS read_path"
    )
    return ReadableFiles(files, [*visible_paths, *glob_paths(spark, staging_dir)])


def _stored(spark: SparkSession, rows: Iterator[tuple], schema: str) -> DataFrame:
    """Write rows to a temporary table, in batches to bound driver memory, and return it."""
    temp_dir = new_temp_path(spark)
    while batch := list(islice(rows, LISTING_BATCH_SIZE)):
        create_local_dataframe(spark, batch, schema).coalesce(1).write.mode(
            "append"
        ).parquet(temp_dir)
    return read_table_or_empty(spark, temp_dir, schema)
