"""Distributed and in-memory connected components over an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from latentframe.llm.tables import (
    materialize_and_join_lookup,
    join_lookup,
    checkpoint_and_release_shuffles,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in the `(node, root)` edge list to the minimum node of its component.

    The minimum node itself has no row. Alternates large-star and small-star steps (Kiveris et al.,
    2014), so long chains converge in few iterations and no step collects a node's adjacency list.
    """
    edges = edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    while True:
        edges = checkpoint_and_release_shuffles(
            edges.filter(col("node") != col("root")).distinct()
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def with_component_id(df: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Add `root`, `component_id` and `kept` columns based on the component of each row's `node`.

    `component_id` is the minimum ID in the component, and `kept` flags the rows with that ID. A row
    with a null node forms a singleton component.
    """
    with_roots = join_lookup(df, connected_components(edges), ["node"], "left")
    with_roots = checkpoint_and_release_shuffles(
        with_roots.withColumn("root", coalesce("root", "node"))
    )
    groups = with_roots.dropna(subset="root").groupBy("root")
    components = groups.agg(
        F.min(id_column).alias("component_id"), count("*").alias("size")
    )
    result = materialize_and_join_lookup(
        with_roots, components.filter(col("size") > 1).drop("size"), ["root"], "left"
    )
    result = result.withColumn("component_id", coalesce("component_id", id_column))
    return result.withColumn("kept", col(id_column).eqNullSafe(col("component_id")))


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges with union-find and return the minimum index in each node's component."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = materialize_and_join_lookup(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = materialize_and_join_lookup(edges, _get_min_neighbours(edges), ["node"])
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(new_node.alias("node"), col("least").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    upper_endpoints = edges.select("node", lit(True).alias("is_upper"))
    endpoints = upper_endpoints.union(edges.select("root", lit(False)))
    nodes = endpoints.groupBy("node").agg(
        (F.max("is_upper") & (count("*") > 1)).alias("is_inner")
    )
    return nodes.filter("is_inner").count() == 0
