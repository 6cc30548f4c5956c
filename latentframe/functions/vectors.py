"""Column expressions for vectors stored as `array<double>`."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    forall,
    get,
    greatest,
    lit,
    size,
    sort_array,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from latentframe.functions.columns import array_literal


def vector_literal(values: np.typing.ArrayLike) -> Column:
    """Build an `array<double>` literal."""
    return array_literal(np.asarray(values, dtype=float).tolist(), "double")


def is_finite(vector: Column) -> Column:
    """Check that no element is null, NaN or infinite. True for a null or empty vector."""
    # Nulls sort first and NaN sorts last, so only the two extremes need checking.
    sorted_vector = sort_array(vector)
    min_value = get(sorted_vector, 0)
    max_value = array_max(vector)
    bounds_are_finite = (min_value > float("-inf")) & (max_value < float("inf"))
    return when(size(vector) > 0, coalesce(bounds_are_finite, lit(False))).otherwise(
        True
    )


def is_zero(vector: Column) -> Column:
    """Check whether the vector is non-empty and all zeros."""
    return (size(vector) > 0) & forall(vector, lambda value: value.eqNullSafe(0.0))


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors."""
    return _array_sum(zip_with(left, right, lambda a, b: a * b))


def cosine_similarity(left: Column, right: Column) -> Column:
    """Return the cosine similarity of two vectors, or null if either is a zero vector."""
    return try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))


def squared_distance(left: Column, right: Column) -> Column:
    """Compute the squared Euclidean distance between two vectors."""
    return _array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def equal_up_to_sign(left: Column, right: Column, tolerance: float = 1e-6) -> Column:
    """Check that two vectors have equal size and element-wise magnitudes within `tolerance`."""
    diffs = zip_with(left, right, lambda a, b: F.abs(F.abs(a) - F.abs(b)))
    return (size(left) == size(right)) & forall(diffs, lambda diff: diff < tolerance)


def clip_negative(value: Column) -> Column:
    """Clip a scalar value to a minimum of 0."""
    return greatest(value, lit(0.0))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)
