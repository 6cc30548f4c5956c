"""Shared pytest fixtures."""

import logging
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from latentframe import limits, report
from latentframe.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local SparkSession that rejects implicit cross joins."""
    conf = {"spark.sql.shuffle.partitions": "8", "spark.sql.crossJoin.enabled": "false"}
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Write small edge-case tables with nulls, ties, duplicates and malformed lines."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.rows())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write an empty table for each input schema."""
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_tables.SCHEMAS, [])
    )


@pytest.fixture
def tight_limits(spark) -> Iterator[None]:
    """Lower the size limits so that small tables exercise the large-scale code paths."""
    overrides = {
        limits.BROADCAST_BYTES: 1,
        limits.COLLECT_BYTES: 1,
        limits.HOT_KEY_ROWS: 20,
        limits.BLOCK_VECTORS: 40,
        limits.SHARD_VECTORS: 25,
    }
    for limit, value in overrides.items():
        spark.conf.set(limit.setting, value)
    yield
    for limit in overrides:
        spark.conf.unset(limit.setting)


@pytest.fixture
def set_limit(spark, request) -> Callable[[limits.Limit, int], None]:
    """Return a function that overrides a limit for the rest of the test."""

    def override_limit(limit: limits.Limit, value: int) -> None:
        spark.conf.set(limit.setting, value)
        request.addfinalizer(lambda: spark.conf.unset(limit.setting))

    return override_limit


@pytest.fixture(params=["default_limits", "tight_limits"])
def any_limits(request) -> None:
    """Run a test with default and tight limits to cover each physical strategy."""
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture
def task_functions(spark, monkeypatch) -> list[Callable]:
    """Capture the functions passed to `mapInArrow` during the test."""
    captured_funcs = []
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        captured_funcs.append(func)
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    return captured_funcs


@pytest.fixture
def reports(caplog) -> Callable[[], list[str]]:
    """Return a function that lists the report messages logged during the test."""
    caplog.set_level(logging.INFO, report.logger.name)
    return lambda: [
        record.getMessage()
        for record in caplog.records
        if record.name == report.logger.name
    ]
