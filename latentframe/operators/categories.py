"""Indexing and one-hot encoding for categorical columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, posexplode

from latentframe.frames import collect_bounded
from latentframe.functions.columns import array_literal
from latentframe.operators.joins import lookup_join
from latentframe.operators.ordering import with_row_number
from latentframe.storage import materialize

# Cardinality is capped because each level becomes a vector or model dimension.
MAX_LEVELS = 1_000_000


def category_index(df: DataFrame, column: str) -> DataFrame:
    """Return one row per distinct value, with its count `n_rows` and its `category_index`.

    Indices are zero-based and follow ascending value order. There is no cardinality limit.
    """
    counts = materialize(df.groupBy(column).agg(F.count("*").alias("n_rows")))
    return with_category_index(counts, column)


def with_category_index(distinct_df: DataFrame, column: str) -> DataFrame:
    """Add `category_index` to a materialized DataFrame with one row per distinct value."""
    numbered_df = with_row_number(distinct_df, "category_index", [column])
    return numbered_df.withColumn("category_index", col("category_index") - 1)


def with_one_hot(df: DataFrame, column: str) -> DataFrame:
    """Add `category_index` and the `one_hot` vector to a materialized DataFrame.

    The index is joined rather than collected, so there is no cardinality limit. Nulls propagate.
    """
    index_df = category_index(df.filter(col(column).isNotNull()), column)
    index_df = materialize(index_df.select(column, col("category_index").cast("int")))
    joined_df = lookup_join(df, index_df, [column]).select(
        *df.columns, "category_index"
    )
    return joined_df.withColumn(
        "one_hot", one_hot(col("category_index"), index_df.count())
    )


def collect_category_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Collect each column's value counts, sorted by value. All columns must have the same type."""
    values = df.select(posexplode(array(*columns))).filter(col("col").isNotNull())
    counts = collect_bounded(
        values.groupBy("pos", "col").count(), MAX_LEVELS, "category levels"
    )
    levels = {column: {} for column in columns}
    for position, value, count in sorted(counts):
        levels[columns[position]][value] = count
    return levels


def level_index(value: Column, levels: Sequence, level_type: str) -> Column:
    """Return the zero-based index of `value` in `levels`, or -1 if it is not found."""
    return (array_position(array_literal(list(levels), level_type), value) - 1).cast(
        "int"
    )


def one_hot(index: Column, width: int) -> Column:
    """One-hot encode `index` as a vector of length `width`. An index of -1 gives all zeros."""
    template = array_literal([0.0] * (width - 1) + [1.0] + [0.0] * width, "double")
    return F.slice(template, width - index, width)
