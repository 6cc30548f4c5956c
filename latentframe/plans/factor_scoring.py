"""Scoring jobs for externally supplied factor tables. Invalid vectors are treated as missing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from latentframe.frames import repartition_across_cores
from latentframe.functions.vectors import is_zero
from latentframe.operators.als import solve_users
from latentframe.operators.factors import (
    Factors,
    predict_pairs,
    recommend,
    find_similar_movies,
)
from latentframe.operators.regression import error_metrics
from latentframe.operators.scaling import column_summary, table_shape
from latentframe.sources.catalog import read_entries, with_titles
from latentframe.sources.inputs import Inputs, read_table
from latentframe.sources.ratings import is_valid_rating, read_ratings
from latentframe.sources.vectors import DEFAULT_RANK, read_factors, read_vectors
from latentframe.storage import materialize

DEFAULT_RECALL = 0.96


def vector_table_shape(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count total, invalid and all-zero vectors in both factor tables, by vector length."""
    factors = Factors(
        read_table(spark, inputs, "user_vectors"),
        read_table(spark, inputs, "movie_vectors"),
    )
    return table_shape(factors.stacked(), by=["side"])


def factor_column_summary(
    spark: SparkSession, inputs: Inputs, *, rank: int = DEFAULT_RANK
) -> DataFrame:
    """Compute user and movie factor means and variances, to check if clustering needs scaling."""
    summary = column_summary(read_factors(spark, inputs, rank).stacked(), by=["side"])
    return summary.withColumnRenamed("n_examples", "n_vectors")


def score_pairs_from_factors(
    spark: SparkSession, inputs: Inputs, *, rank: int = DEFAULT_RANK
) -> DataFrame:
    """Add a prediction to each valid rating whose user and movie both have factor vectors."""
    ratings = repartition_across_cores(
        read_ratings(spark, inputs).filter(is_valid_rating()).drop("rated_at"),
        "line_no",
    )
    return predict_pairs(ratings, read_factors(spark, inputs, rank))


def rating_error_from_factors(
    spark: SparkSession, inputs: Inputs, *, rank: int = DEFAULT_RANK
) -> DataFrame:
    """Compute prediction coverage of valid ratings and the squared error of those scored."""
    ratings = repartition_across_cores(
        read_ratings(spark, inputs).filter(is_valid_rating()).drop("rated_at"),
        "line_no",
    )
    scored = predict_pairs(
        ratings, read_factors(spark, inputs, rank), keep_unknown=True
    )
    return scored.agg(
        count("*").alias("n_usable"), *error_metrics(col("prediction"), col("rating"))
    )


def top_movies_from_factors(
    spark: SparkSession, inputs: Inputs, *, k: int = 10, rank: int = DEFAULT_RANK
) -> DataFrame:
    """Return the exact top `k` movies by score for each user, with titles."""
    catalog = read_entries(spark, inputs)
    top_k = materialize(recommend(read_factors(spark, inputs, rank), k))
    return with_titles(top_k, catalog).select(
        "user_id", "rank", "movie_id", "title", "score"
    )


def top_unseen_movies_from_factors(
    spark: SparkSession, inputs: Inputs, *, k: int = 10, rank: int = DEFAULT_RANK
) -> DataFrame:
    """Return the top `k` movies by score for each user, excluding those in their rating history."""
    top_k = recommend(
        read_factors(spark, inputs, rank), k, seen=read_ratings(spark, inputs)
    )
    return top_k.select("user_id", "rank", "movie_id", "score")


def approx_top_movies(
    spark: SparkSession,
    inputs: Inputs,
    *,
    k: int = 10,
    recall: float = DEFAULT_RECALL,
    rank: int = DEFAULT_RANK,
) -> DataFrame:
    """Return the approximate top `k` movies for each user, targeting the given `recall`."""
    top_k = recommend(read_factors(spark, inputs, rank), k, recall=recall)
    return top_k.select(
        "user_id", "rank", "movie_id", col("rounded_score").alias("score")
    )


def cosine_neighbours(
    spark: SparkSession, inputs: Inputs, *, k: int = 10, rank: int = DEFAULT_RANK
) -> DataFrame:
    """Find each movie's exact `k` nearest neighbours by cosine similarity, including itself."""
    neighbours = find_similar_movies(
        read_vectors(spark, inputs, "movie_vectors", rank), k
    )
    return neighbours.select(
        "movie_id", "rank", "neighbour_id", col("score").alias("similarity")
    )


def approx_cosine_neighbours(
    spark: SparkSession,
    inputs: Inputs,
    *,
    k: int = 10,
    recall: float = DEFAULT_RECALL,
    rank: int = DEFAULT_RANK,
) -> DataFrame:
    """Find each movie's `k` approximate nearest neighbours, targeting the given `recall`.

    Self-matches are excluded, as are all-zero vectors, whose cosine similarity is undefined.
    """
    movies = read_vectors(spark, inputs, "movie_vectors", rank).filter(
        ~is_zero(col("features"))
    )
    neighbours = find_similar_movies(movies, k, include_self=False, recall=recall)
    return neighbours.select(
        "movie_id", "rank", "neighbour_id", col("rounded_score").alias("similarity")
    )


def solve_user_factors(
    spark: SparkSession,
    inputs: Inputs,
    *,
    penalty: float = 0.1,
    rank: int = DEFAULT_RANK,
) -> DataFrame:
    """Fit each user's factor vector to their ratings, holding the movie factors fixed.

    This folds in new users without retraining.
    """
    ratings = read_ratings(spark, inputs).filter(is_valid_rating())
    return solve_users(
        ratings, read_vectors(spark, inputs, "movie_vectors", rank), penalty
    )
