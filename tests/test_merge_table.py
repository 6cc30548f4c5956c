"""Tests for upsert correctness under replays, failed writes and compaction."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from latentframe.frames import create_local_dataframe
from latentframe.sources.merge_table import MergeTable, add_up

SCHEMA = "key string, total bigint"


@pytest.fixture
def sums(spark, tmp_path):
    return MergeTable(spark, str(tmp_path), SCHEMA, ["key"], add_up, max_folders=2)


def test_upsert_skips_committed_versions(spark, sums):
    for version in (0, 0, 1, 1, 0):
        sums.upsert(
            create_local_dataframe(spark, [("a", 1), ("a", 2)], SCHEMA), version
        )
    assert sums.read().collect() == [("a", 6)]


def test_compaction_preserves_rows_and_existing_snapshots(spark, sums, any_limits):
    sums.upsert(create_local_dataframe(spark, [("a", 1)], SCHEMA))
    snapshot_df = sums.read()
    for key in "baa":
        sums.upsert(create_local_dataframe(spark, [(key, 1)], SCHEMA))
    assert sorted(sums.read().collect()) == [("a", 3), ("b", 1)]
    assert snapshot_df.collect() == [("a", 1)]
    superseded = [Path(path).name for path in sums.superseded()]
    assert superseded == ["versions-0-0", "versions-1-1", "versions-2-2"]


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, ["key"], max_folders=2)
    table.replace(
        spark.range(50_000).selectExpr("hex(id) AS key", "id AS total"), version=0
    )
    for total in (-1, -3, -2):
        table.upsert(create_local_dataframe(spark, [("7", total)], SCHEMA))
    assert table.read().count() == 50_000
    assert table.read().filter("total < 0").collect() == [("7", -2)]
    assert f"{tmp_path}/versions-0-0" not in table.superseded()


def test_failed_write_leaves_table_unchanged(spark, sums, tmp_path):
    sums.upsert(create_local_dataframe(spark, [("a", 1)], SCHEMA))
    with pytest.raises(PySparkException):
        sums.upsert(spark.range(3).selectExpr("'a' AS key", "1 DIV id AS total"))
    (tmp_path / "versions-1-1").mkdir(exist_ok=True)
    (tmp_path / "versions-1-1/part-0.parquet").write_text("half-written")
    assert sums.read().collect() == [("a", 1)]
    sums.upsert(create_local_dataframe(spark, [("a", 4)], SCHEMA))
    assert sums.read().collect() == [("a", 5)]


def test_upsert_cost_does_not_grow_with_history(spark, sums, monkeypatch):
    sums.upsert(create_local_dataframe(spark, [("a", 1)], SCHEMA))
    with monkeypatch.context() as patch:
        patch.setattr(
            MergeTable, "_stored", lambda _: pytest.fail("the history was listed")
        )
        for _ in range(7):
            sums.upsert(create_local_dataframe(spark, [("a", 1)], SCHEMA))
        assert len(sums._recorded()) <= sums.max_folders + 2
        assert sums.read().collect() == [("a", 8)]


def test_truncated_manifest_causes_no_data_loss(spark, sums, tmp_path):
    for _ in range(2):
        sums.upsert(create_local_dataframe(spark, [("a", 1)], SCHEMA))
        manifest = tmp_path / "_manifest"
        manifest.write_bytes(manifest.read_bytes()[:-3])
    assert sums.read().collect() == [("a", 2)]
