"""Ranking metrics for evaluating recommendations against held-out movies."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    element_at,
    least,
    lit,
    log2,
)

from latentframe.functions.vectors import vector_literal


def ranking_metrics(
    recommendations_df: DataFrame, relevant_df: DataFrame, k: int
) -> DataFrame:
    """Evaluate top-`k` recommendations (user_id, rank, movie_id) against distinct relevant pairs.

    Returns one row with `n_users`, the number of users with a relevant movie, and their mean
    `hit_rate`, `precision`, `recall` and `ndcg` (normalized discounted cumulative gain). Users
    without recommendations score 0. The result is empty if there are no relevant pairs.
    """
    ranked_df = relevant_df.join(recommendations_df, ["user_id", "movie_id"], "left")
    per_user_df = ranked_df.groupBy("user_id").agg(
        count("*").alias("n_relevant"),
        count("rank").alias("n_hits"),
        coalesce(F.sum(1 / log2(col("rank") + 1)), lit(0.0)).alias("gain"),
    )
    ideal_dcg_by_rank = vector_literal(np.cumsum(1 / np.log2(np.arange(k) + 2)))
    ideal_dcg = element_at(ideal_dcg_by_rank, least("n_relevant", lit(k)).cast("int"))
    n_hits = col("n_hits")
    metrics_df = per_user_df.agg(
        count("*").alias("n_users"),
        avg((n_hits > 0).cast("int")).alias("hit_rate"),
        avg(n_hits / k).alias("precision"),
        avg(n_hits / col("n_relevant")).alias("recall"),
        avg(col("gain") / ideal_dcg).alias("ndcg"),
    )
    return metrics_df.filter(col("n_users") > 0)
