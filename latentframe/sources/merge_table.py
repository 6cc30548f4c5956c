"""Upserts on plain Parquet directories."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, lit
from pyspark.sql.types import StructType

from latentframe.frames import create_local_dataframe
from latentframe.limits import BROADCAST_BYTES
from latentframe.operators.joins import measure_size_bytes
from latentframe.operators.ordering import top_k_per_group
from latentframe.storage import (
    is_write_complete,
    glob_paths,
    read_text_file,
    stored_bytes,
    write_text_file,
)

VERSION = "table_version"
MANIFEST = "_manifest"

# Merges existing and incoming rows into the current state, given the key columns.
MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def keep_first(*order_by: Column) -> MergeFunction:
    """Return a merge function that keeps the first row per key in the given sort order."""
    return lambda rows, keys: top_k_per_group(rows, keys, order_by, 1, "_place")


def keep_newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version (last write wins)."""
    return keep_first(desc(VERSION))(rows, keys)


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge rows by summing every value column per key."""
    value_columns = rows.drop(VERSION, *keys).columns
    return rows.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in value_columns])


class _VersionRange(NamedTuple):
    """The inclusive range of versions merged into one directory."""

    first: int
    last: int


@dataclass(frozen=True)
class MergeTable:
    """A keyed merge-on-read table that writes each version to its own directory.

    The cost of an upsert scales with the changes rather than the table size. A directory is
    immutable and becomes visible only once Spark commits it, so an interrupted write leaves the
    table unchanged. Keys must not be null, and `merge` must be associative.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    merge: MergeFunction = keep_newest
    max_folders: int = 8

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        return max((versions.last for versions in self._live()), default=-1)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        `key_filter` restricts the stored rows to a subset of keys before they are merged.
        """
        ranges = self._live()
        if not ranges:
            return create_local_dataframe(self.spark, [], self.schema)
        return (
            self._merged(key_filter(self._rows(ranges)))
            if key_filter
            else self._current(ranges)
        )

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Merge rows into the table. An already committed `version` is not reapplied."""
        version = self.version + 1 if version is None else version
        if version > self.version:
            merged = self._merged(changes.withColumn(VERSION, lit(version)))
            self._write(merged, _VersionRange(version, version))
        if len(self._live()) > self.max_folders:
            self._combine_recent()

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the table with pre-merged rows, unless `version` is already committed."""
        if version > self.version:
            self._write(rows, _VersionRange(0, version))

    def superseded(self) -> list[str]:
        """List the directories that a retention job may delete once older readers have finished."""
        return [
            self._path(versions)
            for versions in sorted(set(self._stored()) - set(self._live()))
        ]

    def _current(self, ranges: list[_VersionRange]) -> DataFrame:
        """Merge version ranges, avoiding a shuffle of the base if changed keys can be broadcast."""
        base = self._rows(ranges[:1])
        if len(ranges) == 1:
            return base.drop(VERSION)
        changes = self._rows(ranges[1:])
        keys = list(self.keys)
        if measure_size_bytes(changes.select(keys)) > BROADCAST_BYTES.of(changes):
            return self._merged(base.union(changes))
        changed_keys = broadcast(changes.select(keys))
        merged = self._merged(
            base.join(changed_keys, keys, "semi").unionByName(changes)
        )
        return merged.unionByName(base.join(changed_keys, keys, "anti").drop(VERSION))

    def _combine_recent(self) -> None:
        """Compact the newest directories, stopping at one much larger than their combined size."""
        ranges = self._live()
        sizes = [stored_bytes(self.spark, self._path(versions)) for versions in ranges]
        start = len(ranges) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        self._write(
            self._current(ranges[start:]),
            _VersionRange(ranges[start].first, ranges[-1].last),
        )

    def _live(self) -> list[_VersionRange]:
        """Return the version ranges not superseded by a wider range, oldest first."""
        live = []
        for versions in sorted(self._recorded(), key=lambda r: (r.first, -r.last)):
            if not live or versions.last > live[-1].last:
                live.append(versions)
        return live

    def _recorded(self) -> list[_VersionRange]:
        """Read the committed version ranges from the manifest, whose last entry may be uncommitted.

        Falls back to a full directory listing only if the manifest is missing or unreadable.
        """
        manifest = read_text_file(self.spark, f"{self.folder}/{MANIFEST}")
        if manifest is None:
            return self._stored()
        *live, pending = (_VersionRange(*entry) for entry in json.loads(manifest))
        return (
            [*live, pending]
            if is_write_complete(self.spark, self._path(pending))
            else live
        )

    def _stored(self) -> list[_VersionRange]:
        markers = glob_paths(self.spark, f"{self.folder}/versions-*/_SUCCESS")
        return [
            _VersionRange(*map(int, marker.split("/")[-2].split("-")[1:]))
            for marker in markers
        ]

    def _path(self, versions: _VersionRange) -> str:
        return f"{self.folder}/versions-{versions.first}-{versions.last}"

    def _rows(self, ranges: list[_VersionRange]) -> DataFrame:
        read_parquet = self.spark.read.schema(self.schema).parquet
        dfs = (
            read_parquet(self._path(r)).withColumn(VERSION, lit(r.last)) for r in ranges
        )
        return reduce(DataFrame.union, dfs)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self.merge(rows, self.keys).select(
            *StructType.fromDDL(self.schema).names
        )

    def _write(self, rows: DataFrame, versions: _VersionRange) -> None:
        write_text_file(
            self.spark,
            f"{self.folder}/{MANIFEST}",
            json.dumps([*self._live(), versions]),
        )
        rows.write.mode("overwrite").parquet(self._path(versions))
