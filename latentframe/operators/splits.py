"""Deterministic train/test splits that are independent of how the data is partitioned."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, conv, lit, md5, substring, when

from latentframe.operators.ordering import (
    top_k_per_group,
    values_at_ranks,
    with_row_number,
)
from latentframe.storage import persisted

# Split IDs used in the `part` column, and their names in the same order.
TRAIN, TEST = 0, 1
SPLIT_NAMES = ("train", "test")


@dataclass(frozen=True)
class RandomSplit:
    """A seeded, hash-based split on a key column. Adding rows never reassigns existing ones."""

    train_share: float = 0.6
    seed: int = 123

    def is_test(self, key_col: str) -> Column:
        """Return whether each row's key hashes into the test set."""
        digest = md5(concat(lit(f"{self.seed}:"), col(key_col).cast("string")))
        return (
            conv(substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32
            >= self.train_share
        )

    def part(self, key_col: str) -> Column:
        """Return each row's split ID, `TRAIN` or `TEST`."""
        return split_part(self.is_test(key_col))

    def sides(self, df: DataFrame, key_col: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into training and test DataFrames."""
        return df.filter(~self.is_test(key_col)), df.filter(self.is_test(key_col))


def split_name(is_test: Column) -> Column:
    """Return 'test' where `is_test` is true, and 'train' where it is false or null."""
    return when(is_test, SPLIT_NAMES[TEST]).otherwise(SPLIT_NAMES[TRAIN])


def split_part(is_test: Column) -> Column:
    """Return `TEST` where `is_test` is true, and `TRAIN` where it is false or null."""
    return when(is_test, TEST).otherwise(TRAIN)


def assign_contiguous_folds(df: DataFrame, order_col: str, n_folds: int) -> Column:
    """Return each row's 1-based fold, splitting the unique `order_col` into contiguous ranges.

    Fold sizes differ by at most one row. Only the fold boundaries are looked up, which avoids
    numbering or shuffling the full table.
    """
    n_rows = df.count()
    start_ranks = [
        (fold * n_rows + n_folds - 1) // n_folds for fold in range(1, n_folds)
    ]
    bounds = values_at_ranks(df, order_col, start_ranks, n_rows)
    conditions = [
        col(order_col) >= bounds[rank] for rank in start_ranks if rank in bounds
    ]
    return sum((condition.cast("int") for condition in conditions), lit(1))


def training_folds(n_folds: int) -> dict[int, tuple[int, ...]]:
    """Map each 1-based test fold to the remaining folds used for training."""
    folds = range(1, n_folds + 1)
    return {fold: tuple(other for other in folds if other != fold) for fold in folds}


def with_group_row_number(df: DataFrame, group_col: str, order_col: str) -> DataFrame:
    """Add `nth`, the 1-based row number within each group, or null if the group key is null."""
    numbered_df = with_row_number(df, "nth", [order_col], by=[group_col])
    return numbered_df.withColumn("nth", when(col(group_col).isNotNull(), col("nth")))


def per_group_holdout(
    df: DataFrame,
    group_col: str,
    order_col: str,
    start: int,
    stop: int,
    max_test_rows: int = 0,
) -> DataFrame:
    """Add `is_test`, true for row numbers `start` to `stop` (inclusive) within each group.

    Rows are ordered by `order_col`, which must be unique. A positive `max_test_rows` limits the
    test set to that many rows, keeping the earliest across all groups.
    """
    is_test = coalesce(col("nth").between(start, stop), lit(False))
    if max_test_rows > 0:
        non_null_df = df.filter(col(group_col).isNotNull()).select(group_col, order_col)
        top_df = top_k_per_group(non_null_df, [group_col], [order_col], stop)
        with persisted(
            top_df.filter(col("rank") >= start).select(order_col)
        ) as candidates_df:
            cutoff = values_at_ranks(candidates_df, order_col, [max_test_rows - 1]).get(
                max_test_rows - 1
            )
        if cutoff is not None:
            is_test &= col(order_col) <= cutoff
    return (
        with_group_row_number(df, group_col, order_col)
        .withColumn("is_test", is_test)
        .drop("nth")
    )
