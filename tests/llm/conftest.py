"""Fixtures for the corpus operators."""

from collections.abc import Iterator

import pytest

from latentframe.llm import (
    near_duplicates,
    packing,
    repeats,
    similar_vectors,
    suffix_tree,
)


@pytest.fixture
def tiny_tasks(spark, tight_limits) -> Iterator[None]:
    """Lower the task size limits so that small inputs trigger sharding, salting and tiling."""
    overrides = {
        near_duplicates.BLOCK_BYTES: 6000,
        packing.GROUP_BYTES: 20_000,
        repeats.SHARD_BYTES: 3000,
        repeats.ANCHOR_TEXTS: 3,
        similar_vectors.CELL_VECTORS: 25,
        similar_vectors.TILE_VALUES: 150,
        suffix_tree.PREFIX_SUFFIXES: 5,
    }
    for limit, value in overrides.items():
        spark.conf.set(limit.setting, value)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for limit in overrides:
        spark.conf.unset(limit.setting)


@pytest.fixture(params=["usual_tasks", "tiny_tasks"])
def any_tasks(request) -> None:
    """Run a test with both default and tiny task sizes."""
    if request.param == "tiny_tasks":
        request.getfixturevalue("tiny_tasks")
