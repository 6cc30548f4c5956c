"""Tests for top-k search scores and approximate recall against brute-force scoring."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from latentframe.frames import create_local_dataframe
from latentframe.operators.factors import Factors, recommend
from latentframe.plans.factor_scoring import approx_cosine_neighbours, approx_top_movies
from latentframe.sources.vectors import read_factors
from tests import brute_force
from tests.helpers import assert_same_rows


def make_vectors_df(spark, id_col, vectors):
    return create_local_dataframe(
        spark, enumerate(vectors), f"{id_col} bigint, features array<double>"
    )


def check_scores_and_get_recall(result_df, query_ids, candidate_ids, exact_scores):
    """Assert that each query has ten correctly scored candidates, and return recall@10."""
    queries, ranks, candidates, actual_scores = (
        np.reshape(column, (-1, 10)) for column in zip(*sorted(result_df.collect()))
    )
    assert_array_equal(queries[:, 0], query_ids)
    assert (ranks == np.arange(1, 11)).all() and (np.diff(actual_scores) <= 0).all()
    assert all(len(set(row)) == 10 for row in candidates)
    assert_allclose(
        actual_scores,
        np.take_along_axis(exact_scores, candidate_ids.searchsorted(candidates), 1),
        atol=1e-8,
    )
    return np.mean(actual_scores >= np.sort(exact_scores)[:, [-10]] - 1e-6)


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_approximate_recommendations_reach_90_percent_recall(
    spark, request, tables, any_limits
):
    data_dir = request.getfixturevalue(tables)
    (user_ids, user_factors), (movie_ids, movie_factors) = (
        brute_force.load_valid_vectors(data_dir, entity) for entity in ("user", "movie")
    )
    assert (
        check_scores_and_get_recall(
            approx_top_movies(spark, data_dir),
            user_ids,
            movie_ids,
            user_factors @ movie_factors.T,
        )
        >= 0.9
    )


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_approximate_neighbours_reach_90_percent_recall(
    spark, request, tables, any_limits
):
    data_dir = request.getfixturevalue(tables)
    ids, vectors = brute_force.load_valid_vectors(data_dir, "movie")
    ids = ids[vectors.any(1)]
    vectors = vectors[vectors.any(1)]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    assert (
        check_scores_and_get_recall(
            approx_cosine_neighbours(spark, data_dir), ids, ids, similarities
        )
        >= 0.9
    )


def test_approximate_results_are_independent_of_limits_and_partitioning(
    spark, medium, request
):
    factors = read_factors(spark, medium, 50)
    baseline = recommend(factors, 10, recall=0.8).toArrow()
    request.getfixturevalue("tight_limits")
    repartitioned = Factors(factors.users.repartition(5), factors.movies.repartition(3))
    assert_same_rows(recommend(repartitioned, 10, recall=0.8).toArrow(), baseline)
