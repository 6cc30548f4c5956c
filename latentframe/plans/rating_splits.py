"""Jobs that split all rows of the rating log, valid or not, into training and test sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct

from latentframe.operators.ordering import (
    range_partition_and_sort,
    with_stored_row_number,
)
from latentframe.operators.splits import (
    RandomSplit,
    assign_contiguous_folds,
    per_group_holdout,
    split_name,
    with_group_row_number,
)
from latentframe.sources.inputs import Inputs
from latentframe.sources.ratings import RATING_FIELDS, read_ratings
from latentframe.sources.sinks import write_sorted_sets
from latentframe.storage import materialize, output_folder

SPLIT_SORT_COLUMNS = ["user_id", "movie_id", "line_no"]


def write_five_fold_splits(
    spark: SparkSession, inputs: Inputs, *, output: str | None = None, n_folds: int = 5
) -> DataFrame:
    """Split the rating log into contiguous folds and write a test and a training set for each.

    Sets are written to `folds/fold=<n>/split=<test|train>`, sorted by user and movie. Returns every
    row with its test `fold` and its `sort_position` in that fold's test set.
    """
    ratings = read_ratings(spark, inputs)
    with_folds = ratings.withColumn(
        "test_fold", assign_contiguous_folds(ratings, "line_no", n_folds)
    )
    sorted_df = materialize(
        range_partition_and_sort(
            with_folds, SPLIT_SORT_COLUMNS, ratings.count() * n_folds
        )
    )
    split_exprs = {
        fold: split_name(col("test_fold") == fold) for fold in range(1, n_folds + 1)
    }
    _write_splits(sorted_df, output_folder(spark, output), "fold", split_exprs)
    numbered = with_stored_row_number(sorted_df, "sort_position", "test_fold", n_folds)
    return numbered.select(
        "line_no", col("test_fold").alias("fold"), "sort_position", *RATING_FIELDS
    )


def write_per_user_holdouts(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    n_held_out: int = 10,
) -> DataFrame:
    """Write two splits with disjoint test sets: each user's first and next `n_held_out` ratings.

    Sets are written to `holdouts/holdout=<a|b>/split=<test|train>`, sorted by user and movie.
    Returns every row with `nth`, its per-user row number, and its train/test label in both splits.
    """
    numbered = materialize(
        with_group_row_number(read_ratings(spark, inputs), "user_id", "line_no")
    )
    split_exprs = {
        "a": split_name(col("nth").between(1, n_held_out)),
        "b": split_name(col("nth").between(n_held_out + 1, 2 * n_held_out)),
    }
    sorted_df = range_partition_and_sort(
        numbered, SPLIT_SORT_COLUMNS, numbered.count() * len(split_exprs)
    )
    _write_splits(sorted_df, output_folder(spark, output), "holdout", split_exprs)
    split_columns = {f"split_{name}": expr for name, expr in split_exprs.items()}
    return numbered.drop("rated_at").withColumns(split_columns)


def capped_user_holdout(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    start: int = 1,
    stop: int = 10,
    max_test: int | None = None,
) -> DataFrame:
    """Hold out each user's rows `start` to `stop`, in log order, up to `max_test` rows in total.

    The limit defaults to 10% of the log; 0 disables it. If `output` is given, both sets are also
    written to `caps/cap=<limit>/split=<test|train>`, sorted by user and movie.
    """
    ratings = read_ratings(spark, inputs)
    limit = ratings.count() // 10 if max_test is None else max_test
    flagged = per_group_holdout(ratings, "user_id", "line_no", start, stop, limit)
    split_expr = split_name(col("is_test"))
    if output:
        sorted_df = range_partition_and_sort(
            flagged, SPLIT_SORT_COLUMNS, ratings.count()
        )
        _write_splits(
            sorted_df, output_folder(spark, output), "cap", {limit: split_expr}
        )
    return flagged.select("line_no", "user_id", split_expr.alias("split"))


def random_split_ratings(
    spark: SparkSession, inputs: Inputs, *, split: RandomSplit = RandomSplit()
) -> DataFrame:
    """Assign each rating to 'train' or 'test' using a seeded hash of its line number."""
    ratings = read_ratings(spark, inputs).drop("rated_at")
    return ratings.withColumn("split", split_name(split.is_test("line_no")))


def _write_splits(
    sorted_df: DataFrame,
    folder: str,
    partition_column: str,
    split_exprs: dict[object, Column],
) -> None:
    partitions = [
        struct(lit(name).alias(partition_column), expr.alias("split"))
        for name, expr in split_exprs.items()
    ]
    write_sorted_sets(
        sorted_df, folder, f"{partition_column}s", array(*partitions), RATING_FIELDS
    )
