"""Jobs for matrix CSV export, import and dimensionality reduction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, size

from latentframe import report
from latentframe.functions.text import has_fields, split_fields
from latentframe.operators.blocks import Blocks
from latentframe.operators.decomposition import fit_pca
from latentframe.sources.inputs import Inputs
from latentframe.sources.lines import read_lines
from latentframe.sources.matrices import (
    parse_matrix_lines,
    read_written_matrix,
    write_matrix,
)
from latentframe.sources.vectors import DEFAULT_RANK, read_vectors
from latentframe.storage import output_folder


def write_matrix_csv(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    rank: int = DEFAULT_RANK
) -> DataFrame:
    """Export the valid user vectors to `matrix.csv`, sorted by user ID, and read them back."""
    vectors = read_vectors(spark, inputs, "user_vectors", rank)
    path = write_matrix(
        vectors, output_folder(spark, output), "matrix", ["user_id"], "features"
    )
    return read_written_matrix(spark, path)


def read_matrix_csv(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load a headerless CSV matrix as one row per cell, with its row and column indices.

    Lines without fields are skipped.
    """
    lines = read_lines(spark, inputs, "basis_lines")
    n_fields = size(split_fields(col("line"), ","))
    (shape,) = lines.agg(
        count_if(n_fields > 0), coalesce(F.max(n_fields), lit(0))
    ).collect()
    report.shape("the matrix", *shape)
    return parse_matrix_lines(lines.filter(has_fields(col("line"), ",")))


def reduce_user_vectors(
    spark: SparkSession, inputs: Inputs, *, k: int = 10, rank: int = DEFAULT_RANK
) -> DataFrame:
    """Project each valid user vector onto the top `k` principal components."""
    vectors = read_vectors(spark, inputs, "user_vectors", rank)
    basis = fit_pca(Blocks(vectors.select("features"), rank), k)
    return basis.project(vectors).drop("residual")
