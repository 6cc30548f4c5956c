"""Test that jobs return the same rows when all executor state is lost between Spark actions."""

import pytest

from latentframe.jobs import get_all_jobs
from tests.helpers import assert_same_rows


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle outputs to simulate losing the only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def with_executor_loss(action):
    def wrapper(df, *args):
        result = action(df, *args)
        simulate_executor_loss(df.sparkSession)
        return result

    return wrapper


@pytest.mark.parametrize(
    ("name", "parameters"),
    [
        ("top_unseen_movies_from_factors", {}),
        ("capped_user_holdout", {}),
        ("logistic_optimum", {}),
    ],
)
def test_result_is_unchanged_after_executor_loss(
    spark, odd, tight_limits, monkeypatch, name, parameters
):
    job = get_all_jobs()[name]
    df_class = type(spark.range(0))
    expected = job(spark, odd, **parameters).toArrow()
    for action in ("checkpoint", "collect", "count"):
        monkeypatch.setattr(
            df_class, action, with_executor_loss(getattr(df_class, action))
        )
    assert_same_rows(job(spark, odd, **parameters).toArrow(), expected)
