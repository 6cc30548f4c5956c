"""Readers that load text files as DataFrames of numbered lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from latentframe.operators.joins import lookup_join
from latentframe.operators.ordering import with_running_totals
from latentframe.sources.inputs import Inputs, is_table, locate, read_table
from latentframe.storage import materialize

FILE_SPLIT_COLUMNS = ["path", "split_start"]
LINE_COLUMNS = ["line_no", "file_name", "line"]
LINE_ID_COLUMNS = ["origin", "position"]


def read_lines(
    spark: SparkSession, inputs: Inputs, table: str, in_order: bool = True
) -> DataFrame:
    """Read an input of raw lines as `line_no`, `line` and, where available, `file_name`.

    Numbering text files in order materializes them. Without `in_order`, their line numbers are
    unique but not sequential.
    """
    if is_table(inputs, table):
        return read_table(spark, inputs, table)
    return read_text(spark, locate(inputs, table), in_order)


def read_text(spark: SparkSession, path: str, in_order: bool = True) -> DataFrame:
    """Read text files as `line_no`, `file_name` and `line`.

    With `in_order`, lines are numbered from 0 across all files, ordered by path.
    """
    lines = with_file_metadata(spark.read.text(path))
    if in_order:
        return number_lines(lines)
    return lines.select(
        monotonically_increasing_id().alias("line_no"), "file_name", "line"
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text source with their file and split offset."""
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("line"),
    )


def read_deliveries(spark: SparkSession, inputs: Inputs, table: str) -> DataFrame:
    """Read like `read_lines`, adding `origin` and `position` to identify each line across runs.

    For text files, these are the file path and the line number within that file. For tables,
    `origin` is empty and `position` is the existing `line_no`.
    """
    if is_table(inputs, table):
        id_columns = {"origin": lit(""), "position": col("line_no")}
        return read_table(spark, inputs, table).withColumns(id_columns)
    lines = with_file_metadata(spark.read.text(locate(inputs, table)))
    numbered = _with_line_counters(lines, {"line_no": [], "position": ["path"]})
    return numbered.withColumnRenamed("path", "origin").select(
        *LINE_COLUMNS, *LINE_ID_COLUMNS
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the rows from `with_file_metadata` in file order, regardless of split size."""
    return _with_line_counters(lines, {"line_no": []}).select(*LINE_COLUMNS)


def _with_line_counters(
    lines: DataFrame, counters: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a zero-based line number column per entry in `counters`, partitioned by its keys.

    Each split is read sequentially by one task, so only the per-split line counts need sorting.
    Two scans may be split differently, so counts and lines both come from one materialized scan.
    """
    lines = materialize(lines.withColumn("place", monotonically_increasing_id()))
    splits = lines.groupBy(*FILE_SPLIT_COLUMNS).agg(
        count("*").alias("n_lines"), F.max("place").alias("last")
    )
    for name, keys in counters.items():
        splits = with_running_totals(
            materialize(splits), {name: col("n_lines")}, FILE_SPLIT_COLUMNS, keys
        )
    numbered = lookup_join(lines, materialize(splits), FILE_SPLIT_COLUMNS)
    offset_from_end = col("last") + 1 - col("place")
    return numbered.withColumns(
        {name: col(name) - offset_from_end for name in counters}
    )
