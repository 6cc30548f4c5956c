"""Helpers for creating, collecting and combining small DataFrames and for tuning parallelism."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted parameters, that is read without running tasks."""
    struct = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising ValueError instead of truncating if they exceed `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows:,} {description}")
    return rows


def total(df: DataFrame, column: str | Column) -> int:
    """Return the sum of an integer column, or 0 if the DataFrame is empty."""
    return df.agg(F.sum(column)).collect()[0][0] or 0


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, storing each name in `label_column`. Missing columns are null."""
    labelled_dfs = (
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
    return _union_by_name(labelled_dfs)


def combine_summaries(
    summaries: Sequence[DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Merge summary columns without a join. Each summary must have at most one row per group."""
    df = _union_by_name(summaries)
    return df.groupBy(*by).agg(
        *[F.max(name).alias(name) for name in df.drop(*by).columns]
    )


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def repartition_across_cores(df: DataFrame, unique_key: str) -> DataFrame:
    """Ensure at least one partition per core, for inputs that are small but compute-intensive."""
    parallelism = get_parallelism(df)
    return (
        df.repartition(parallelism, unique_key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
