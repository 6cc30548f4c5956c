"""Read and write the factor tables used by scoring jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from latentframe.functions.vectors import is_finite
from latentframe.operators.factors import Factors
from latentframe.sources.inputs import Inputs, read_table
from latentframe.sources.sinks import write_table

DEFAULT_RANK = 50


def read_vectors(
    spark: SparkSession, inputs: Inputs, table_name: str, rank: int
) -> DataFrame:
    """Read a factor table in double precision, keeping rows with exactly `rank` finite values."""
    vectors = read_table(spark, inputs, table_name)
    return vectors.filter((size("features") == rank) & is_finite(col("features")))


def read_factors(spark: SparkSession, inputs: Inputs, rank: int) -> Factors:
    """Read the valid rows of the user and movie factor tables."""
    return Factors(
        read_vectors(spark, inputs, "user_vectors", rank),
        read_vectors(spark, inputs, "movie_vectors", rank),
    )


def write_factors(factors: Factors, output_dir: str) -> Factors:
    """Write both tables in the layout `read_factors` expects, and return the written tables."""
    return Factors(
        write_table(factors.users, output_dir, "user_vectors"),
        write_table(factors.movies, output_dir, "movie_vectors"),
    )
