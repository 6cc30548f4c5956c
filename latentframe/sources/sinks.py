"""Writing results. Each goes to its own named child of an output folder, which a rerun replaces."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    inline,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from latentframe.frames import create_local_dataframe
from latentframe.sources.inputs import table_path
from latentframe.storage import claim_output_path, glob_paths


def write_table(df: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    """Write `df` to `<output_dir>/<table_name>.parquet` and return the written table.

    The output directory can then be used as another job's input directory.
    """
    path = claim_output_path(df.sparkSession, table_path(output_dir, table_name))
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not glob_paths(spark, path):
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def write_sorted_sets(
    sorted_df: DataFrame,
    output_dir: str,
    name: str,
    partitions: Column,
    fields: Sequence[str],
) -> None:
    """Write overlapping subsets of sorted rows as partitioned, headerless TSV, preserving order.

    `partitions` is an array of structs listing each row's output partitions; the struct fields
    become partition columns. Each row is formatted once, before it is exploded.
    """
    line = array_join(array(*[col(field).cast("string") for field in fields]), "\t", "")
    lines = sorted_df.select(
        partitions.alias("sets"),
        monotonically_increasing_id().alias("place"),
        line.alias("line"),
    )
    exploded = lines.select("place", "line", inline("sets"))
    partition_cols = exploded.drop("place", "line").columns
    writer = (
        exploded.sortWithinPartitions(*partition_cols, "place")
        .drop("place")
        .write.partitionBy(*partition_cols)
    )
    path = claim_output_path(sorted_df.sparkSession, f"{output_dir}/{name}")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").text(path)
