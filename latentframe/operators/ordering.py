"""Skew-resistant row numbers, running totals and order statistics.

A plain window sends a whole group, or the whole table, to one task. Here a bounded sample is used
to partition the sort keys into ranges of similar size. Each range is sorted independently, and
only one subtotal per range is needed to carry a running total across range boundaries.
"""

import json
import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from latentframe.frames import get_parallelism
from latentframe.functions.columns import array_literal, with_columns_evaluated_once
from latentframe.limits import SORT_ROWS

ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 32
TOP_K_SALTS = 1024
# Number of low bits in `monotonically_increasing_id` that hold the row offset within a partition.
ROW_OFFSET_BITS = 33


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1.

    For small `k`, Spark also applies the group limit before the shuffle, so large groups stay
    cheap. For larger `k`, the limit is first applied to salted subgroups.
    """

    def limit_per_group(
        input_df: DataFrame, *partition_cols: str | Column
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(df, *by, pmod(xxhash64(*df.columns), lit(TOP_K_SALTS)))
    return limit_per_group(df, *by)


def top_k_rows(df: DataFrame, order_by: Sequence[str | Column], k: int) -> DataFrame:
    """Return the top `k` rows with a 1-based `rank`. Each task emits at most `k` rows."""
    top_df = df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.withColumn("rank", (monotonically_increasing_id() + 1).cast("int"))


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group, ascending by `order_by` with nulls first."""
    return with_running_totals(df, {output_col: lit(1)}, order_by, by)


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running totals of integer expressions within each group, ascending by `order_by`.

    The sort key must be unique within a group. `df` is scanned several times, so materialize it
    first if it is expensive to compute.
    """
    n_rows = max(df.count(), 1)
    ranges = _Ranges.sample(df, by, order_by, n_rows)
    ranged_df = ranges.assign(df)
    in_upper_bound_group = ranges.shares_group_with_cut(F.col("_range"))
    in_lower_bound_group = ranges.shares_group_with_cut(F.col("_range") - 1)
    subtotal_exprs = [
        F.sum(when(in_upper_bound_group, value)).alias(name)
        for name, value in totals.items()
    ]
    subtotals = ranged_df.groupBy("_range").agg(*subtotal_exprs).collect()

    window = Window.partitionBy("_range", *by).orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns = {}
    for name, value in totals.items():
        range_offsets = ranges.carry(
            {row["_range"]: row[name] or 0 for row in subtotals}
        )
        range_offset = get(array_literal(range_offsets, "bigint"), F.col("_range"))
        offset = when(in_lower_bound_group, range_offset).otherwise(0)
        columns[name] = offset + F.sum(value).over(window)
    if n_tasks := _n_sorting_tasks(df, n_rows):
        ranged_df = ranged_df.repartition(n_tasks, "_range", *by)
    return ranged_df.withColumns(columns).drop("_range")


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str], n_rows_to_sort: int = 0
) -> DataFrame:
    """Range-partition and sort `df` so that rows ascend both within and across partitions.

    `n_rows_to_sort` is the total number of rows the partitions will sort, including rows replicated
    downstream. If given, enough partitions are used to bound the number of rows in each.
    """
    n_tasks = _n_sorting_tasks(df, n_rows_to_sort)
    repartition_args = [n_tasks, *order_by] if n_tasks else order_by
    return df.repartitionByRange(*repartition_args).sortWithinPartitions(*order_by)


def with_stored_row_number(
    sorted_df: DataFrame, output_col: str, group_col: str, n_groups: int
) -> DataFrame:
    """Add a 1-based row number per group, in the stored order of a materialized DataFrame.

    Group IDs must be in 1 to `n_groups`. Only one count per partition and group is shuffled.
    """
    indexed_df = sorted_df.withColumn("_stored_at", monotonically_increasing_id())
    flat_index = (
        shiftright("_stored_at", ROW_OFFSET_BITS) * n_groups + F.col(group_col) - 1
    )
    counts = np.zeros((sorted_df.rdd.getNumPartitions(), n_groups), np.int64)
    for index, count in indexed_df.groupBy(flat_index).count().collect():
        counts.flat[index] = count
    offsets = array_literal(
        (counts.cumsum(0) - counts.cumsum(1)).ravel().tolist(), "bigint"
    )
    row_offset = monotonically_increasing_id() % 2**ROW_OFFSET_BITS
    grouped_df = indexed_df.sortWithinPartitions(group_col, "_stored_at")
    return grouped_df.withColumn(output_col, row_offset + offsets[flat_index] + 1).drop(
        "_stored_at"
    )


def values_at_ranks(
    df: DataFrame, column: str, ranks: Sequence[int], n_rows: int | None = None
) -> dict[int, object]:
    """Return the exact values of `column` at the given 0-based ranks in ascending order.

    Only ranges that contain a requested rank are sorted. Out-of-bounds ranks are omitted. Pass
    `n_rows`, if known, to avoid an extra scan.
    """
    df = df.select(column)
    ranged_df = _Ranges.sample(df, [], [column], n_rows).assign(df)
    range_counts = sorted(ranged_df.groupBy("_range").count().collect())
    range_starts = [0, *accumulate(count for _, count in range_counts)]
    targets = {}
    for rank in ranks:
        if 0 <= rank < range_starts[-1]:
            index = bisect_right(range_starts, rank) - 1
            targets[rank] = (
                range_counts[index]["_range"],
                rank - range_starts[index] + 1,
            )
    if not targets:
        return {}
    target_ranges, target_positions = zip(*targets.values())
    matched_df = (
        ranged_df.filter(F.col("_range").isin(*target_ranges))
        .withColumn(
            "_place", F.row_number().over(Window.partitionBy("_range").orderBy(column))
        )
        .filter(F.col("_place").isin(*target_positions))
    )
    values = {
        (row["_range"], row["_place"]): row[column] for row in matched_df.collect()
    }
    return {rank: values[location] for rank, location in targets.items()}


def _n_sorting_tasks(df: DataFrame, n_rows: int) -> int | None:
    """Return a task count that sorts `n_rows` within `SORT_ROWS`, or None if one task suffices."""
    n_tasks = math.ceil(n_rows / SORT_ROWS.of(df))
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(n_tasks, shuffle_partitions) if n_tasks > 1 else None


@dataclass(frozen=True)
class _Ranges:
    """Ascending range boundaries over group and sort columns. Range `i` starts at `cuts[i - 1]`."""

    by: Sequence[str]
    key: Column
    cuts: Column
    cut_groups: list[tuple]

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order_by: Sequence[str | Column],
        n_rows: int | None = None,
    ) -> "_Ranges":
        fields = [
            F.col(col) if isinstance(col, str) else col for col in (*by, *order_by)
        ]
        key = struct(*[field.alias(f"c{i}") for i, field in enumerate(fields)])
        key = key if len(fields) > 1 else fields[0]
        keys_df = df.select(key.alias("key"))
        key_type = keys_df.schema.toNullable()["key"].dataType

        n_rows = n_rows or max(df.count(), 1)
        n_ranges = min(
            max(math.ceil(n_rows / ROWS_PER_RANGE), 4 * get_parallelism(df)), MAX_RANGES
        )
        sample_df = keys_df.sample(
            min(1.0, n_ranges * SAMPLES_PER_RANGE / n_rows), seed=0
        )
        sorted_keys = sort_array(collect_set("key"))
        bounds = F.filter(sorted_keys, lambda _, i: (i + 1) % SAMPLES_PER_RANGE == 0)
        bounds_json = sample_df.agg(to_json(bounds)).collect()[0][0]
        groups = [
            tuple(bound.get(f"c{i}") for i in range(len(by)))
            for bound in json.loads(bounds_json)
        ]
        return cls(
            by,
            key.cast(key_type),
            from_json(lit(bounds_json), ArrayType(key_type)),
            groups,
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `_range`, the number of boundaries at or below each row's key, by binary search."""
        df = df.withColumns({"_key": self.key, "_passed": lit(0)})
        range_index = F.col("_passed")
        for bit in reversed(range(len(self.cut_groups).bit_length())):
            step = 1 << bit
            can_advance = get(self.cuts, range_index + (step - 1)) <= F.col("_key")
            df = df.withColumn(
                "_passed", when(can_advance, range_index + step).otherwise(range_index)
            )
        return with_columns_evaluated_once(df, _range=range_index).drop(
            "_key", "_passed"
        )

    def shares_group_with_cut(self, index: Column) -> Column:
        """Return whether each row has the same group key as the boundary at `index`."""
        bound = get(self.cuts, index)
        is_same_group = lit(True)
        for i, column in enumerate(self.by):
            is_same_group &= F.col(column).eqNullSafe(bound[f"c{i}"])
        return is_same_group

    def carry(self, subtotals: Mapping[int, int]) -> list[int]:
        """Return each range's offset: the total of its first group over all preceding ranges."""
        offsets, previous_group = [0], None
        for index, group in enumerate(self.cut_groups):
            previous_total = offsets[-1] if group == previous_group else 0
            offsets.append(previous_total + subtotals.get(index, 0))
            previous_group = group
        return offsets
