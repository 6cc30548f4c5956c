"""Distributed PCA and singular value decomposition (SVD) of tall vector DataFrames.

Results sent to the driver scale only with the vector width. Up to `MAX_SCATTER_WIDTH` columns, the
scatter matrix is built in a single pass. Wider inputs use a matrix-free block Krylov solver, which
makes one pass per iteration.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from latentframe.operators.blocks import Block, Blocks, map_blocks
from latentframe.operators.scaling import Scaler, column_mean

MAX_SCATTER_WIDTH = 4096
# Singular values at or below this fraction of the largest are treated as numerical noise.
NEGLIGIBLE_RATIO = 1e-4
# The solver tracks more directions than requested so that it converges in fewer passes.
KRYLOV_OVERSAMPLING = 22
TYPICAL_KRYLOV_STEPS = 16
KRYLOV_STEPS_PER_RESTART = 24
MAX_KRYLOV_STEPS = 500


@dataclass(frozen=True)
class Basis:
    """Principal components, one per row, fitted on `n_rows` vectors transformed by `scaler`."""

    scaler: Scaler
    components: np.ndarray
    singular_values: np.ndarray
    n_rows: int

    def leading(self, k: int) -> "Basis":
        """Truncate the basis to its first `k` components."""
        return Basis(
            self.scaler, self.components[:k], self.singular_values[:k], self.n_rows
        )

    def significant(self) -> "Basis":
        """Drop components whose singular values are numerically negligible."""
        threshold = NEGLIGIBLE_RATIO * self.singular_values.max(initial=0)
        return self.leading(int((self.singular_values > threshold).sum()))

    def project(self, df: DataFrame) -> DataFrame:
        """Replace `features` with `coordinates` and `residual` (squared reconstruction error)."""

        def project_block(block: Block) -> dict[str, np.ndarray]:
            centred = self.scaler.encode(block)
            coordinates = _project_rows(centred, self.components)
            residual = np.square(centred).sum(1) - np.square(coordinates).sum(1)
            return {"coordinates": coordinates, "residual": np.maximum(residual, 0)}

        return map_blocks(
            df, project_block, "coordinates array<double>, residual double"
        )

    def left_vectors(self, df: DataFrame) -> DataFrame:
        """Replace `features` with `coordinates`, the corresponding row of U in the SVD U s V'."""
        return project(df, self.scaler, self.components / self.singular_values[:, None])


def project(df: DataFrame, scaler: Scaler, directions: np.ndarray) -> DataFrame:
    """Replace `features` with `coordinates`, the scaled vector dotted with each direction (row)."""
    return map_blocks(
        df,
        lambda block: {"coordinates": _project_rows(scaler.encode(block), directions)},
        "coordinates array<double>",
    )


class ScatterMatrix:
    """The scatter matrix X'X, where X is mean-centred or transformed by the given scaler."""

    def __init__(self, blocks: Blocks, scaler: Scaler | None = None):
        self.n_rows = blocks.n_rows
        self.scaler = scaler or Scaler.centring(column_mean(blocks).vector)
        self._blocks = blocks
        self._matrix = self._form() if blocks.width <= MAX_SCATTER_WIDTH else None

    def components(self, k: int, tolerance: float = 1e-11) -> Basis:
        """Compute the top `k` components, each with its largest-magnitude entry positive.

        The Krylov solver stops once each residual is within `tolerance` relative to its eigenvalue.
        """
        width = self._blocks.width
        prefer_dense_solver = width <= TYPICAL_KRYLOV_STEPS * (k + KRYLOV_OVERSAMPLING)
        if self._matrix is not None and prefer_dense_solver:
            values, vectors = _descending_eigenpairs(self._matrix)
        else:
            values, vectors = _leading_eigenpairs(self._times, width, k, tolerance)
        singular_values = np.sqrt(np.maximum(values[:k], 0))
        return Basis(
            self.scaler, normalize_signs(vectors.T[:k]), singular_values, self.n_rows
        )

    def spectrum(self, k: int) -> np.ndarray:
        """Return up to `k` of the largest singular values, excluding negligible ones."""
        if self._matrix is None:
            return self.components(k).significant().singular_values
        values = np.sqrt(np.maximum(np.linalg.eigvalsh(self._matrix)[::-1][:k], 0))
        return values[values > NEGLIGIBLE_RATIO * values[0]]

    def _form(self) -> np.ndarray:
        scaler, width = self.scaler, self._blocks.width

        def compute_lower_triangle(block: Block) -> np.ndarray:
            centred = scaler.encode(block)
            return (centred.T @ centred)[np.tri(width, dtype=bool)]

        max_tasks = max(math.ceil(self.n_rows / width), 1)
        triangle = self._blocks.sum(
            compute_lower_triangle, (width * (width + 1) // 2,), max_tasks
        )
        matrix = np.zeros((width, width))
        is_lower = np.tri(width, dtype=bool)
        matrix[is_lower] = matrix.T[is_lower] = triangle
        return matrix

    def _times(self, directions: np.ndarray) -> np.ndarray:
        if self._matrix is not None:
            return self._matrix @ directions
        return multiply_scatter_matrix(self._blocks, self.scaler, directions)


def multiply_scatter_matrix(
    blocks: Blocks, scaler: Scaler, directions: np.ndarray
) -> np.ndarray:
    """Compute `X'X @ directions` in a single pass without materializing X'X."""

    def multiply_block(block: Block) -> np.ndarray:
        centred = scaler.encode(block)
        return centred.T @ (centred @ directions)

    return blocks.sum(multiply_block, directions.shape)


def fit_pca(blocks: Blocks, k: int) -> Basis:
    """Fit up to `k` leading principal components on the centred, unscaled rows."""
    return ScatterMatrix(blocks).components(k).significant()


def compute_right_singular_vectors(blocks: Blocks, basis: Basis) -> np.ndarray:
    """Recompute V from the data as the right singular vectors of U'X, one per row.

    The result matches the basis up to sign only if its components are true singular vectors.
    """
    u_projection = basis.components.T / basis.singular_values
    xt_u = multiply_scatter_matrix(blocks, basis.scaler, u_projection)
    return np.linalg.svd(xt_u.T, full_matrices=False).Vh


def tall_skinny_svd(blocks: Blocks, scaler: Scaler) -> tuple[np.ndarray, np.ndarray]:
    """Compute all singular values and right singular vectors (as rows) of a narrow, scaled matrix.

    Uses TSQR (Demmel et al., 2012): tasks reduce their rows to R factors, which are merged
    pairwise. X'X is never formed, so small singular values keep their precision.
    """
    r_factor = blocks.reduce(
        lambda block: np.linalg.qr(scaler.encode(block), mode="r"),
        lambda r1, r2: np.linalg.qr(np.vstack([r1, r2]), mode="r"),
        n_bytes=8 * blocks.width**2,
    )
    if r_factor is None:
        r_factor = np.zeros((1, blocks.width))
    _, values, vectors = np.linalg.svd(r_factor, full_matrices=False)
    return values, vectors


def normalize_signs(components: np.ndarray) -> np.ndarray:
    """Flip each row so its largest-magnitude entry is positive, using the first on near-ties."""
    magnitudes = np.abs(components)
    pivot_idx = (magnitudes >= magnitudes.max(1, keepdims=True) * (1 - 1e-10)).argmax(1)
    return (
        components * np.sign(components[np.arange(len(components)), pivot_idx])[:, None]
    )


def _project_rows(rows: np.ndarray, directions: np.ndarray) -> np.ndarray:
    # Unlike a blocked matrix product, einsum gives exactly equal results for identical rows.
    return np.einsum("ij,kj->ik", rows, np.ascontiguousarray(directions))


def _descending_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, vectors = np.linalg.eigh(matrix)
    return values[::-1], vectors[:, ::-1]


def _leading_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray], width: int, k: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Expand a Krylov subspace with Ritz residuals until the top `k` eigenpairs converge."""
    block_size = min(k + KRYLOV_OVERSAMPLING, width)
    basis = np.linalg.qr(
        np.random.default_rng(0).standard_normal((width, block_size))
    ).Q
    a_basis = matmul(basis)
    for step in range(1, MAX_KRYLOV_STEPS):
        values, rotation = _descending_eigenpairs(basis.T @ a_basis)
        values = values[:block_size]
        rotation = np.ascontiguousarray(rotation[:, :block_size])
        vectors = basis @ rotation
        a_vectors = a_basis @ rotation
        residuals = a_vectors - vectors * values
        errors = np.linalg.norm(residuals, axis=0)
        unconverged = errors > np.maximum(tolerance * values, 1e-14 * values[0])
        if not unconverged[:k].any() or basis.shape[1] == width:
            return values, vectors
        if step % KRYLOV_STEPS_PER_RESTART == 0:
            basis, a_basis = vectors, a_vectors
        new_vectors = (residuals[:, unconverged] / errors[unconverged])[
            :, : width - basis.shape[1]
        ]
        for _ in range(2):
            new_vectors = np.linalg.qr(new_vectors - basis @ (basis.T @ new_vectors)).Q
        basis = np.hstack([basis, new_vectors])
        a_basis = np.hstack([a_basis, matmul(new_vectors)])
    raise RuntimeError(f"the components did not converge in {MAX_KRYLOV_STEPS} steps")
