"""General helpers for building column expressions."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, from_json, inline, lit, struct


def array_literal(values: list, element_type: str) -> Column:
    """Build a typed array literal that uses one plan node at any length, including zero."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    With `withColumns`, Catalyst inlines an expression into every filter that references it.
    Predicates are not pushed down through a generator, so here they reuse the computed value.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", inline(array(values)))
