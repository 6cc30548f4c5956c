"""Tests for column expressions using small inputs with known results."""

import pytest
from pyspark.sql.functions import array_position, array_size, lit

from latentframe.frames import create_local_dataframe
from latentframe.functions import rates, text, vectors
from latentframe.functions.vectors import vector_literal
from latentframe.operators.categories import (
    MAX_LEVELS,
    level_index,
    one_hot,
    with_one_hot,
)


@pytest.fixture
def value_of(spark):
    return lambda expression: spark.range(1).select(expression).collect()[0][0]


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ("a||b||", ["a", "", "b"]),
        ("| ", ["", " "]),
        ("||", []),
        ("", []),
        (None, []),
    ],
)
def test_split_fields_drops_only_trailing_empty_fields(value_of, line, fields):
    assert value_of(text.split_fields(lit(line).cast("string"), "|")) == fields


def test_cosine_similarity_and_squared_distance(value_of):
    axis = vector_literal([1, 0])
    diagonal = vector_literal([1, 1])
    assert value_of(vectors.cosine_similarity(axis, diagonal)) == pytest.approx(
        0.5**0.5
    )
    assert value_of(vectors.cosine_similarity(axis, vector_literal([0, 0]))) is None
    assert value_of(vectors.squared_distance(axis, diagonal)) == 1


@pytest.mark.parametrize(
    ("other", "tolerance", "expected"),
    [
        ([-1, 2, -3], 1e-6, True),
        ([3, 2, 1], 1e-6, False),
        ([1, 2], 1e-6, False),
        ([1, 2, 3.01], 0.1, True),
    ],
)
def test_equality_up_to_sign(value_of, other, tolerance, expected):
    left = vector_literal([1, 2, 3])
    right = vector_literal(other)
    assert value_of(vectors.equal_up_to_sign(left, right, tolerance)) is expected


@pytest.mark.parametrize(
    ("counts", "starts_at_one", "expected"),
    [
        ((3, 1, 2, 4), False, (10, 0.7, 0.7, 0.7)),
        ((3, 1, 2, 4), True, (10, 0.7, 0.775, 0.7)),
        ((0, 0, 1, 3), False, (4, 0.75, 0.25, 0.5)),
        ((0, 0, 1, 3), True, (4, 0.75, 0.625, 0.5)),
        ((3, 0, 1, 0), False, (4, 0.75, None, None)),
        ((0, 1, 0, 1), False, (2, 0.5, None, None)),
    ],
)
def test_confusion_matrix_metrics(spark, counts, starts_at_one, expected):
    counts_df = create_local_dataframe(
        spark, [counts], "tp bigint, fp bigint, fn bigint, tn bigint"
    )
    (row,) = counts_df.select(*rates.confusion_rates(starts_at_one).values()).collect()
    assert tuple(row) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        (0, 3, "0.0000%"),
        (2, 3, "66.6667%"),
        (1, 128, "0.7813%"),
        (10**15, 10**15, "100.0000%"),
    ],
)
def test_percentages_round_half_up(value_of, part, whole, expected):
    assert value_of(rates.format_ratio_as_percent(lit(part), lit(whole))) == expected


@pytest.mark.parametrize(
    ("value", "expected"), [("a", [1, 0, 0]), ("c", [0, 0, 1]), ("new", [0, 0, 0])]
)
def test_one_hot_keeps_every_level(value_of, value, expected):
    assert value_of(one_hot(level_index(lit(value), "abc", "string"), 3)) == expected


def test_join_based_one_hot_supports_cardinality_above_max_levels(spark):
    values_df = spark.range(MAX_LEVELS + 2).selectExpr("id", "nullif(-id, 0) AS value")
    encoded_df = with_one_hot(values_df, "value").filter("id < 2").orderBy("id")
    vector_size = array_size("one_hot")
    active_position = array_position("one_hot", 1.0)
    actual_df = encoded_df.select("category_index", vector_size, active_position)
    assert actual_df.collect() == [
        (None, None, None),
        (MAX_LEVELS, MAX_LEVELS + 1, MAX_LEVELS + 1),
    ]
