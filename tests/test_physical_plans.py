"""Tests for physical plan properties that jobs rely on at scale."""

import re

import pytest

from latentframe.operators.images import ImageConversion, ImageSize
from latentframe.plans.factor_scoring import score_pairs_from_factors
from latentframe.plans.rating_splits import capped_user_holdout, random_split_ratings
from latentframe.plans.rating_tables import merge_rating_deliveries, user_top_rated
from latentframe.sources.images import pixel_vectors, read_images


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_top_ratings_push_down_filter_and_limit_and_prune_columns(spark, odd, plan_of):
    plan = plan_of(user_top_rated(spark, odd))
    assert "GreaterThanOrEqual(rating,1.0)" in plan
    assert "row_number(), 10, Partial" in plan
    assert "rated_at" not in plan and "flags" not in plan


def test_random_split_does_not_shuffle(spark, odd, plan_of):
    assert "Exchange" not in plan_of(random_split_ratings(spark, odd))


def test_capped_holdout_shuffles_two_columns_once_by_range(spark, odd, plan_of):
    plan = plan_of(capped_user_holdout(spark, odd))
    assert re.findall(r"Arguments: (\w+artition\w*\(?\w*)", plan) == [
        "hashpartitioning(_range"
    ]
    assert "ReadSchema: struct<line_no:bigint,user_id:bigint>" in plan


def test_large_factor_tables_use_salted_joins(spark, odd, tight_limits, plan_of):
    plan = plan_of(score_pairs_from_factors(spark, odd))
    assert len(re.findall(r"SortMergeJoin\nLeft keys \[2\]: .*_salt", plan)) == 2


def test_merge_uses_broadcast_anti_join_for_unaffected_ratings(spark, odd, plan_of):
    assert "BroadcastHashJoin LeftAnti" in plan_of(merge_rating_deliveries(spark, odd))


def test_images_are_vectorized_in_one_python_stage(spark, odd, plan_of):
    vectors_df = pixel_vectors(
        read_images(spark, odd, ImageConversion(ImageSize(50, 50), gray=True))
    )
    assert re.findall(
        r"^\(\d+\) (\w*(?:Arrow|Python|Pandas)\w*)", plan_of(vectors_df), re.M
    ) == ["MapInArrow"]
