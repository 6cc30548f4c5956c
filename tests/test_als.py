"""Test blocked alternating least squares (ALS) against a dense reference implementation."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql.functions import col

from latentframe.frames import create_local_dataframe
from latentframe.limits import BLOCK_BYTES
from latentframe.operators.als import (
    AlsConfig,
    Factorizer,
    Variant,
    fit_factors,
    fit_variants,
)
from latentframe.operators.factors import (
    Factors,
    predict_pairs,
    build_pair_predictor,
    recommend,
)
from latentframe.plans.factor_scoring import solve_user_factors
from latentframe.sources.ratings import is_valid_rating, read_ratings
from tests import brute_force
from tests.helpers import to_column_arrays

SMALL_ALS = AlsConfig(rank=6, iterations=3)


def assert_vectors_close(df, id_col, expected, tolerance):
    ids, features = to_column_arrays(df, id_col, "features")
    assert_array_equal(ids, list(expected))
    assert_allclose(features, list(expected.values()), atol=tolerance)


def test_fit_matches_dense_reference(spark, odd, any_limits):
    _, users, movies, ratings = brute_force.load_valid_ratings(odd)
    factors = fit_factors(
        read_ratings(spark, odd).filter(is_valid_rating()), 0.1, SMALL_ALS
    )
    user_factors, movie_factors = brute_force.factorize(
        users, movies, ratings, 0.1, 6, 3
    )
    assert_vectors_close(factors.users, "user_id", user_factors, 1e-4)
    assert_vectors_close(factors.movies, "movie_id", movie_factors, 1e-4)
    counts = to_column_arrays(factors.users, "user_id", "n_ratings")
    assert_array_equal(counts, np.unique(users, return_counts=True))


def test_joint_fit_matches_separate_fit_per_variant(spark, odd, any_limits):
    line_numbers, *columns = brute_force.load_valid_ratings(odd)
    ratings_df = (
        read_ratings(spark, odd)
        .filter(is_valid_rating())
        .selectExpr("*", "pmod(line_no, 20) AS part")
    )
    variants = [Variant(0.05, (0,)), Variant(0.3, tuple(range(1, 20)))]
    factors = fit_variants(ratings_df, variants, SMALL_ALS)
    for index, variant in enumerate(variants):
        train_columns = [
            column[np.isin(line_numbers % 20, variant.parts)] for column in columns
        ]
        user_factors, movie_factors = brute_force.factorize(
            *train_columns, variant.penalty, 6, 3
        )
        assert_vectors_close(
            factors.users.filter(col("variant") == index), "user_id", user_factors, 1e-4
        )
        assert_vectors_close(
            factors.movies.filter(col("variant") == index),
            "movie_id",
            movie_factors,
            1e-4,
        )


def test_user_factors_are_solved_exactly_for_fixed_movie_factors(
    spark, odd, any_limits
):
    _, users, movies, ratings = brute_force.load_valid_ratings(odd)
    ids, vectors = brute_force.load_valid_vectors(odd, "movie")
    result_df = solve_user_factors(spark, odd)
    expected = brute_force.solve_als_factors(
        users, movies, ratings, dict(zip(ids, vectors)), 0.1
    )
    assert_vectors_close(result_df, "user_id", expected, 1e-10)
    counts = np.unique(users[np.isin(movies, ids)], return_counts=True)
    assert_array_equal(to_column_arrays(result_df, "user_id", "n_ratings"), counts)


def test_accepts_missing_values_and_32_bit_types(spark):
    rows = [
        (1, 2, 4.0),
        (None, 2, 1.0),
        (1, None, 1.0),
        (1, 3, None),
        (5, 2, float("nan")),
    ]
    ratings_df = create_local_dataframe(
        spark, rows, "user_id int, movie_id int, rating float"
    )
    factors = fit_factors(ratings_df, 0.001, AlsConfig(rank=2, iterations=1))
    movies_df = factors.movies.withColumn(
        "features", col("features").cast("array<float>")
    )
    (recommendation,) = recommend(Factors(factors.users, movies_df), k=3).collect()
    assert recommendation[:4] == pytest.approx((1, 1, 2, 4.0), abs=0.01)


def test_predictions_preserve_double_precision(spark):
    users_df = create_local_dataframe(
        spark, [(1, [0.1, 1e100])], "user_id bigint, features array<double>"
    )
    movies_df = create_local_dataframe(
        spark, [(2, [0.5, 0.0])], "movie_id bigint, features array<double>"
    )
    pairs_df = create_local_dataframe(
        spark, [(1, 2), (1, 3)], "user_id bigint, movie_id bigint"
    )
    predictions_df = predict_pairs(
        pairs_df, Factors(users_df, movies_df), keep_unknown=True
    )
    assert sorted(predictions_df.collect()) == [(1, 2, 0.05), (1, 3, None)]


@pytest.mark.parametrize(
    "make",
    [lambda: AlsConfig(rank=0), lambda: AlsConfig(iterations=0), lambda: Variant(0)],
)
def test_invalid_config_raises_value_error(make):
    with pytest.raises(ValueError):
        make()


def test_splitting_ids_does_not_change_the_factors(spark, odd, request):
    def fit_user_factors():
        ratings_df = read_ratings(spark, odd).filter(is_valid_rating())
        factors = fit_factors(ratings_df, 0.01, AlsConfig(iterations=3))
        return to_column_arrays(factors.users, "user_id", "features")

    expected = fit_user_factors()
    request.getfixturevalue("tight_limits")
    assert_allclose(fit_user_factors()[1], expected[1], atol=1e-5, rtol=0)


def test_splitting_ids_does_not_add_checkpoints(spark, odd, request, monkeypatch):
    checkpoints, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        checkpoints.append(df)
        return checkpoint(df)

    def count_split_ids_and_checkpoints():
        with Factorizer.of(
            read_ratings(spark, odd).filter(is_valid_rating()), 1
        ) as factorizer:
            checkpoints.clear()
            factorizer.fit([Variant(0.1)], SMALL_ALS)
            return (
                factorizer.by_user.n_split_ids + factorizer.by_movie.n_split_ids,
                len(checkpoints),
            )

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    assert count_split_ids_and_checkpoints() == (0, 3)
    request.getfixturevalue("tight_limits")
    n_split_ids, n_checkpoints = count_split_ids_and_checkpoints()
    assert n_split_ids > 0 and n_checkpoints == 3


def test_block_count_increases_with_rank(spark, odd, request):
    def count_blocks(rank):
        with Factorizer.of(
            read_ratings(spark, odd).filter(is_valid_rating()), 1, rank
        ) as factorizer:
            return factorizer.by_user.n_blocks

    spark.conf.set(BLOCK_BYTES.setting, 16_000)
    request.addfinalizer(lambda: spark.conf.unset(BLOCK_BYTES.setting))
    assert count_blocks(rank=100) > count_blocks(rank=2) == 2


def test_block_aggregated_errors_match_per_rating_errors(spark, odd, any_limits):
    line_numbers, users, movies, ratings = brute_force.load_valid_ratings(odd)
    ratings_df = read_ratings(spark, odd).filter(is_valid_rating())
    with Factorizer.of(
        ratings_df.selectExpr("*", "sign(pmod(line_no, 20)) AS part"), 1
    ) as factorizer:
        error_stats = factorizer.errors([Variant(0.1, (0,))], SMALL_ALS).collect()
    split = np.sign(line_numbers % 20)
    train_columns = [column[split == 0] for column in (users, movies, ratings)]
    user_factors, movie_factors = brute_force.factorize(*train_columns, 0.1, 6, 3)
    has_factors = np.isin(users, list(user_factors)) & np.isin(
        movies, list(movie_factors)
    )
    assert not has_factors.all() and len(error_stats) == 2
    for row in error_stats:
        mask = has_factors & (split == row.part)
        user_ids, movie_ids, labels = (
            column[mask] for column in (users, movies, ratings)
        )
        residuals = [
            user_factors[u] @ movie_factors[m] for u, m in zip(user_ids, movie_ids)
        ] - labels
        expected = len(labels), labels.sum(), labels @ labels, residuals @ residuals
        assert row[2:] == pytest.approx(expected, rel=1e-4)


def test_pair_predictor_reads_factors_only_once(spark, tmp_path, any_limits):
    def write_and_read_factors(id_col, vector):
        df = create_local_dataframe(
            spark, [(0, vector)], f"{id_col} bigint, features array<double>"
        )
        df.write.mode("overwrite").parquet(f"{tmp_path}/{id_col}")
        return spark.read.parquet(f"{tmp_path}/{id_col}")

    predict = build_pair_predictor(
        Factors(
            write_and_read_factors("user_id", [0.1]),
            write_and_read_factors("movie_id", [2.0]),
        )
    )
    write_and_read_factors("user_id", [7.0])
    pairs_df = create_local_dataframe(
        spark, [(0, 0), (0, 3), (None, 0)], "user_id bigint, movie_id bigint"
    )
    assert set(predict(pairs_df).collect()) == {
        (0, 0, 0.2),
        (0, 3, None),
        (None, 0, None),
    }
