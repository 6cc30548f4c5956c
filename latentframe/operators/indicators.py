"""Standardized one-hot encoding of a categorical feature for linear models.

Centring makes one-hot vectors dense, so they are never materialized. The per-row cost of a pass
is therefore independent of the number of categories.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latentframe.operators.blocks import Block
from latentframe.operators.scaling import Scaler


@dataclass(frozen=True)
class WithCategory:
    """Encoder that appends a standardized one-hot encoding of `category` to the scaled features."""

    numeric: Scaler
    levels: pa.Array
    indicators: Scaler

    @classmethod
    def from_counts(
        cls, numeric_scaler: Scaler, counts: dict[str, int]
    ) -> "WithCategory":
        """Build an encoder from per-category row counts."""
        n_rows = sum(counts.values())
        frequencies = np.array(list(counts.values())) / max(n_rows, 1)
        std = np.sqrt(frequencies * (1 - frequencies) * n_rows / max(n_rows - 1, 1))
        return cls(
            numeric_scaler, pa.array(counts, pa.string()), Scaler(frequencies, std)
        )

    @property
    def width(self) -> int:
        return self.numeric.width + self.indicators.width

    def encode(self, block: Block) -> "_CategoryInputs":
        """Encode a block as an implicit design matrix."""
        level_indices = pc.index_in(block.columns["category"], self.levels).fill_null(
            len(self.levels)
        )
        return _CategoryInputs(
            self.numeric.encode(block), level_indices.to_numpy(), self.indicators
        )


@dataclass(frozen=True)
class _CategoryInputs:
    """Implicit design matrix of `dense` plus standardized one-hot columns for `level`.

    Supports matrix multiplication. Unknown categories share the index after the last known level.
    """

    dense: np.ndarray
    level: np.ndarray
    scaler: Scaler

    # Make NumPy defer `array @ inputs` to `__rmatmul__`.
    __array_ufunc__ = None

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        dense_weights, category_weights = np.split(weights, [self.dense.shape[1]])
        effects = category_weights * self.scaler.factor
        return (
            self.dense @ dense_weights
            + np.append(effects, 0)[self.level]
            - self.scaler.mean @ effects
        )

    def __rmatmul__(self, row_grads: np.ndarray) -> np.ndarray:
        level_sums = np.bincount(self.level, row_grads, self.scaler.width + 1)[:-1]
        category_grads = (
            level_sums - self.scaler.mean * row_grads.sum()
        ) * self.scaler.factor
        return np.concatenate([row_grads @ self.dense, category_grads])
