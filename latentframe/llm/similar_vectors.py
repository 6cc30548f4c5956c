"""Cluster near-duplicate embeddings with an exact metric range join.

For unit vectors, a minimum cosine similarity is equivalent to a maximum distance (the radius).
Pivots partition the sphere into Voronoi cells, and each vector is a resident of its home cell, the
cell of its nearest pivot. The segment between vectors in different cells crosses the hyperplane
separating those cells, so by the triangle inequality the distances from a matching pair to that
hyperplane sum to at most the radius. The radius is split into one margin per side, so at least one
vector of the pair lies within its side's margin. Such vectors are replicated to the other cell as
visitors, and each cell joins its residents with its visitors independently.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from latentframe.functions.arrow import to_matrix
from latentframe.functions.columns import array_literal, with_columns_evaluated_once
from latentframe.limits import Limit
from latentframe.llm.components import merge_roots, with_component_id
from latentframe.llm.directions import spherical_kmeans, normalize_rows
from latentframe.llm.tables import (
    materialize_and_join_lookup,
    digest,
    checkpoint_and_release_shuffles,
)

# Target average number of vectors per cell.
CELL_VECTORS = Limit("spark.latentframe.llm.cellVectors", 4096)

# Maximum vector components on each side of a task's join. Larger cells are split into tiles.
TILE_VALUES = Limit("spark.latentframe.llm.tileValues", 2_000_000)

# Maximum vector components in the sample used to fit the pivots.
SAMPLE_VALUES = 8_000_000
SAMPLES_PER_PIVOT = 16
VALUES_PER_BATCH = 1_000_000

# Candidate splits of the radius across a cell boundary, and the sample size used to evaluate them.
SHARES = (0.5, 0.75, 1.0)
TUNING_VECTORS = 256

# Vectors are quantized to this step for cell assignment. Their dot products are then exact in
# double precision, so assignment is deterministic across tasks and machines.
QUANTIZATION_STEP = 2.0**-20
ROUNDING_TOLERANCE = 1e-12


def find_similar_vectors(
    rows: DataFrame,
    min_cosine: float = 0.9,
    id_column: str = "vec_id",
    column: str = "embedding",
) -> DataFrame:
    """Link all vectors whose double-precision cosine similarity is at least `min_cosine`.

    Returns one row per input row: its id, `n_links` (the number of other rows linked directly),
    `component_id` (the minimum id in its connected component) and `kept` (whether it has that id).

    Null, empty and zero vectors, and those with null or non-finite values, have no links. Vectors
    of different dimensions are never linked. Rows with null or duplicate ids are included. Other
    columns are ignored, and empty input produces an empty result. Vectors with no cluster
    structure are replicated to half of all cells, so their cost is quadratic.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine lies between -1 and 1")
    vector = col("vector")
    is_finite = forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    rows = rows.select(col(id_column).alias("id"), col(column).alias("vector"))
    rows = with_columns_evaluated_once(
        rows, digest=when(is_valid, digest(vector.cast("string")))
    )

    by_digest = rows.dropna(subset="digest").groupBy("digest")
    nodes = by_digest.agg(first("vector").alias("vector"), count("*").alias("weight"))
    nodes = checkpoint_and_release_shuffles(
        nodes.withColumn("node", monotonically_increasing_id())
    )
    matches = checkpoint_and_release_shuffles(_range_join(nodes, min_cosine))

    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = coalesce("n_links", lit(0)) + col("weight") - 1
    link_counts = nodes.join(degrees, "node", "left").select(
        "digest", "node", n_links.alias("n_links")
    )
    joined = materialize_and_join_lookup(
        rows.drop("vector"), link_counts, ["digest"], "left"
    ).fillna({"n_links": 0})
    result = with_component_id(joined, matches, "id")
    return result.select(col("id").alias(id_column), "n_links", "component_id", "kept")


@dataclass(frozen=True)
class Cells:
    """Voronoi cells defined by pivots, with a radius for replication across cell boundaries.

    For each pair of cells, one has a replication margin of `share * radius` and the other has the
    remainder. An even split works best when vectors are far from the boundaries. Assigning the
    whole radius to one side avoids comparing any pair twice.
    """

    pivots: np.ndarray
    radius: float
    share: float = 0.5

    @classmethod
    def around(cls, sample: np.ndarray, n_cells: int, min_cosine: float) -> "Cells":
        """Build cells from the spherical k-means centroids of a sample of unit vectors."""
        radius = math.sqrt(
            2 - 2 * min_cosine + 2 * ROUNDING_TOLERANCE
        ) + QUANTIZATION_STEP * math.sqrt(sample.shape[1])
        return cls(
            _quantize_and_pad(spherical_kmeans(sample, n_cells), sample.shape[1]),
            radius,
        )

    def tuned_to(self, unit_vectors: np.ndarray) -> "Cells":
        """Return a copy with the `share` that minimizes replication of the given vectors."""
        candidates = (replace(self, share=share) for share in SHARES)
        return min(candidates, key=lambda cells: cells.locate(unit_vectors)[1].sum())

    def locate(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's home cell and a mask of the cells it is replicated to."""
        similarities = (
            _quantize_and_pad(unit_vectors, self.pivots.shape[1]) @ self.pivots.T
        )
        home = similarities.argmax(axis=1)
        squared_norms = np.square(self.pivots).sum(axis=1)
        pivot_distances = np.sqrt(
            squared_norms[home, None]
            + squared_norms
            - 2 * self.pivots[home] @ self.pivots.T
        )
        margins = self._reach(home[:, None], np.arange(len(self.pivots)))
        return (
            home,
            similarities.max(axis=1, keepdims=True) - similarities
            <= margins * pivot_distances,
        )

    def crosses(
        self, unit_vectors: np.ndarray, home: int, other_cells: np.ndarray
    ) -> np.ndarray:
        """Return whether each resident of `home` is replicated to each of `other_cells`."""
        normals = self.pivots[home] - self.pivots[other_cells]
        projections = _quantize_and_pad(unit_vectors, self.pivots.shape[1]) @ normals.T
        return projections <= self._reach(home, other_cells) * np.sqrt(
            np.square(normals).sum(axis=1)
        )

    def _reach(self, home: np.ndarray | int, other_cells: np.ndarray) -> np.ndarray:
        """Return replication margins, alternating the larger share to balance visitors per cell."""
        has_larger_share = (home < other_cells) ^ ((home + other_cells) % 2 == 1)
        return self.radius * np.where(has_larger_share, self.share, 1 - self.share)


def _range_join(nodes: DataFrame, min_cosine: float) -> DataFrame:
    """Return one row per tile and linked `node`, with its local `n_links` and component `root`."""
    n_nodes, max_dim = nodes.agg(count("*"), F.max(array_size("vector"))).first()
    max_dim = max_dim or 1
    max_cells = max(SAMPLE_VALUES // (SAMPLES_PER_PIVOT * max_dim), 1)
    n_cells = min(n_nodes // CELL_VECTORS.of(nodes) + 1, max_cells)
    cells = _fit_cells(nodes, n_cells, max_dim, min_cosine)
    broadcast_cells = nodes.sparkSession.sparkContext.broadcast(cells)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(
                0, len(batch), chunk_size := max(VALUES_PER_BATCH // n_cells, 1)
            ):
                for group, vectors in _group_by_dimension(
                    batch.slice(start, chunk_size)
                ):
                    home, cell_mask = broadcast_cells.value.locate(
                        normalize_rows(vectors)
                    )
                    offsets = np.append(0, np.cumsum(cell_mask.sum(axis=1)))
                    target_cells = pa.ListArray.from_arrays(
                        offsets, np.nonzero(cell_mask)[1]
                    )
                    yield group.append_column("home", pa.array(home)).append_column(
                        "cells", target_cells
                    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _Tile(tile, broadcast_cells.value).join(min_cosine)

    nodes = nodes.drop("digest")
    schema = f"{nodes.schema.toNullable().toDDL()}, home long, cells array<long>"
    tiles = _assign_tiles(nodes.mapInArrow(assign_cells, schema), n_cells, max_dim)
    return tiles.groupBy("cell", "row", "column", "length").applyInArrow(
        join_tile, "node long, n_links long, root long"
    )


def _fit_cells(
    nodes: DataFrame, n_cells: int, max_dim: int, min_cosine: float
) -> Cells:
    """Fit pivots to a bounded sample, then tune on held-out vectors to avoid overfitting.

    Both steps affect only the partitioning, never which vectors are linked.
    """

    def to_unit_vectors(rows: pa.Table) -> np.ndarray:
        matrices = [
            _quantize_and_pad(normalize_rows(vectors), max_dim)
            for _, vectors in _group_by_dimension(rows)
        ]
        return np.concatenate(matrices or [np.eye(1, max_dim)])

    n_train = n_cells * SAMPLES_PER_PIVOT
    sample = (
        nodes.orderBy("digest")
        .limit(n_train + TUNING_VECTORS)
        .select("vector")
        .toArrow()
    )
    cells = Cells.around(to_unit_vectors(sample[:n_train]), n_cells, min_cosine)
    return cells.tuned_to(to_unit_vectors(sample[n_train:]))


def _assign_tiles(assignments: DataFrame, n_cells: int, max_dim: int) -> DataFrame:
    """Split each cell into a grid of tiles, hashing residents to rows and visitors to columns.

    Every vector is also a visitor of its home cell, so it is compared with the other residents.
    In the tile where it is both resident and visitor, a single record carries both flags.
    """
    replicas = assignments.withColumn("cell", explode("cells")).drop("cells")
    n_residents = count_if(col("cell") == col("home"))
    counts = np.ones((n_cells, 2))
    for cell, *sizes in replicas.groupBy("cell").agg(n_residents, count("*")).collect():
        counts[cell] = sizes
    grid_shapes = (
        np.ceil(counts * max_dim / TILE_VALUES.of(assignments)).clip(1).astype(int)
    )
    n_rows, n_columns = (
        array_literal(axis_sizes.tolist(), "long")[col("cell")]
        for axis_sizes in grid_shapes.T
    )

    def hash_bucket(n):
        return pmod(xxhash64("node"), n)

    def explode_buckets(n):
        return explode(sequence(lit(0), n - 1))

    residents = assignments.drop("cells").withColumn("cell", col("home"))
    residents = residents.withColumns(
        {"row": hash_bucket(n_rows), "column": explode_buckets(n_columns)}
    )
    visitors = replicas.withColumns(
        {"row": explode_buckets(n_rows), "column": hash_bucket(n_columns)}
    )
    visitors = visitors.filter(
        (col("cell") != col("home")) | (col("row") != hash_bucket(n_rows))
    )
    is_also_visitor = col("column") == hash_bucket(n_columns)
    residents = residents.withColumns(
        {"is_resident": lit(True), "is_visitor": is_also_visitor}
    )
    visitors = visitors.withColumns(
        {"is_resident": lit(False), "is_visitor": lit(True)}
    )
    return residents.unionByName(visitors).withColumn("length", array_size("vector"))


class _Tile:
    """One block of a cell's join: a subset of its residents and a subset of its visitors."""

    def __init__(self, rows: pa.Table, cells: Cells):
        self._cells = cells
        self._cell = rows["cell"][0].as_py()
        self._values = _rescale_rows(to_matrix(rows["vector"]))
        self._units = normalize_rows(self._values)
        self._node, self._weight, self._home, self._is_resident, self._is_visitor = (
            rows[name].to_numpy()
            for name in ("node", "weight", "home", "is_resident", "is_visitor")
        )

    def join(self, min_cosine: float) -> pa.Table:
        n_links = np.zeros(len(self._node), np.int64)
        roots = np.arange(len(self._node))
        residents = np.flatnonzero(self._is_resident)
        visitors = np.flatnonzero(self._is_visitor)
        resident_matrix = self._units[residents].T
        batch_size = VALUES_PER_BATCH // (len(residents) + 1) + 1
        for batch in np.split(visitors, range(batch_size, len(visitors), batch_size)):
            cosines = (self._units[batch] @ resident_matrix).ravel()
            candidates = np.flatnonzero(cosines >= min_cosine - ROUNDING_TOLERANCE)
            visitor = batch[candidates // len(residents)]
            resident = residents[candidates % len(residents)]
            is_link = self._is_counted_here(visitor, resident)
            for pair in np.flatnonzero(
                is_link & (cosines[candidates] < min_cosine + ROUNDING_TOLERANCE)
            ):
                is_link[pair] = (
                    self._cosine(visitor[pair], resident[pair]) >= min_cosine
                )
            visitor = visitor[is_link]
            resident = resident[is_link]
            np.add.at(n_links, visitor, self._weight[resident])
            np.add.at(n_links, resident, self._weight[visitor])
            roots = merge_roots(roots, visitor, resident)
        result = pa.table(
            {"node": self._node, "n_links": n_links, "root": self._node[roots]}
        )
        return result.filter(n_links > 0)

    def _is_counted_here(self, visitor: np.ndarray, resident: np.ndarray) -> np.ndarray:
        """Return a mask that deduplicates pairs.

        A pair compared in two cells counts in the one with the lower id. A pair with the same
        home cell counts in only one order.
        """
        home = self._home[visitor]
        unique_residents = np.unique_inverse(resident)
        unique_homes = np.unique_inverse(home)
        is_replicated = self._cells.crosses(
            self._units[unique_residents.values], self._cell, unique_homes.values
        )
        is_compared_twice = is_replicated[
            unique_residents.inverse_indices, unique_homes.inverse_indices
        ]
        in_order = self._node[visitor] < self._node[resident]
        return np.where(
            home == self._cell, in_order, (self._cell < home) | ~is_compared_twice
        )

    def _cosine(self, left: int, right: int) -> float:
        """Compute the cosine with one square root so a value at the threshold is not rounded down."""
        a, b = self._values[left], self._values[right]
        return math.fsum(a * b) / math.sqrt(math.fsum(a * a) * math.fsum(b * b))


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows for each vector dimension, along with a matrix of their rescaled vectors."""
    dims = pc.list_value_length(rows["vector"])
    for dim in dims.unique():
        group = rows.filter(pc.equal(dims, dim))
        yield group, _rescale_rows(to_matrix(group["vector"]))


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale rows by powers of two so squaring does not overflow or underflow."""
    matrix = matrix.astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _quantize_and_pad(unit_vectors: np.ndarray, dim: int) -> np.ndarray:
    """Round vectors to multiples of `QUANTIZATION_STEP` and zero-pad them to `dim` dimensions."""
    return np.pad(
        np.round(unit_vectors / QUANTIZATION_STEP) * QUANTIZATION_STEP,
        [(0, 0), (0, dim - unit_vectors.shape[1])],
    )
