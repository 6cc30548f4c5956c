"""Ridge regression without an intercept, and general regression error metrics."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, sqrt

from latentframe.operators.blocks import Block, Blocks, map_blocks

# The preconditioner inverts the normal equations for the dense features plus this many of the
# most frequent one-hot features.
MAX_DIRECT_SOLVE_FEATURES = 1024
TOLERANCE = 1e-11


@dataclass(frozen=True)
class MixedInputs:
    """Encoder for dense `features` followed by one-hot encoded categorical columns.

    One-hot vectors are never materialized, so the per-row cost is independent of cardinality.
    """

    n_dense: int
    levels: Mapping[str, pa.Array]
    level_counts: np.ndarray

    @classmethod
    def from_counts(cls, n_dense: int, counts: Mapping[str, Mapping]) -> "MixedInputs":
        """Build an encoder from the result of `collect_category_levels`."""
        levels = {column: pa.array(list(values)) for column, values in counts.items()}
        return cls(
            n_dense,
            levels,
            np.array(
                [n for col_counts in counts.values() for n in col_counts.values()]
            ),
        )

    @property
    def width(self) -> int:
        return self.n_dense + len(self.level_counts)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's sparse feature indices and values. Unknown levels have value 0."""
        indices = [np.broadcast_to(np.arange(self.n_dense), block.values.shape)]
        values, offset = [block.features], self.n_dense
        for column, levels in self.levels.items():
            level_indices = pc.index_in(block.columns[column], levels)
            indices.append(offset + level_indices.fill_null(0).to_numpy())
            values.append(level_indices.is_valid().to_numpy(zero_copy_only=False))
            offset += len(levels)
        return np.column_stack(indices), np.column_stack(values)


def fit_ridge(examples: Blocks, encoder: MixedInputs, l2: float) -> np.ndarray:
    """Fit weights `w` minimizing `mean((w.x - label)^2) + l2 |w|^2`. Requires at least one example.

    Uses preconditioned conjugate gradient, with one pass over the data per iteration. One iteration
    is enough if the preconditioner covers all features.
    """
    n_features = encoder.width
    penalty = l2 * examples.n_rows
    counts = np.concatenate([np.full(encoder.n_dense, np.inf), encoder.level_counts])
    direct_indices = np.argsort(-counts, kind="stable")[
        : encoder.n_dense + MAX_DIRECT_SOLVE_FEATURES
    ]
    inverse = np.linalg.inv(
        _compute_gram_matrix(examples, encoder, direct_indices)
        + penalty * np.eye(len(direct_indices))
    )

    def precondition(residual: np.ndarray) -> np.ndarray:
        preconditioned = residual / (counts + penalty)
        preconditioned[direct_indices] = inverse @ residual[direct_indices]
        return preconditioned

    def multiply_transpose(weights: np.ndarray | None) -> np.ndarray:
        """Compute X'Xw, or X'y if `weights` is None."""

        def compute_block_product(block: Block) -> np.ndarray:
            indices, values = encoder.encode(block)
            target = (
                block["label"]
                if weights is None
                else (values * weights[indices]).sum(1)
            )
            return np.bincount(
                indices.ravel(), (values * target[:, None]).ravel(), n_features
            )

        return examples.sum(compute_block_product, (n_features,))

    weights, residual = np.zeros(n_features), multiply_transpose(None)
    direction = precondition(residual)
    error = initial_error = residual @ direction
    while error > TOLERANCE**2 * initial_error:
        hessian_product = multiply_transpose(direction) + penalty * direction
        step = error / (direction @ hessian_product)
        weights, residual = (
            weights + step * direction,
            residual - step * hessian_product,
        )
        preconditioned, previous_error = precondition(residual), error
        error = residual @ preconditioned
        direction = preconditioned + error / previous_error * direction
    return weights


def with_prediction(
    df: DataFrame, encoder: MixedInputs, weights: np.ndarray
) -> DataFrame:
    """Replace `features` and the categorical columns with `prediction`."""

    def predict(block: Block) -> dict[str, np.ndarray]:
        indices, values = encoder.encode(block)
        return {"prediction": (values * weights[indices]).sum(1)}

    return map_blocks(df, predict, "prediction double").drop(*encoder.levels)


def mse(prediction: Column, actual: Column) -> Column:
    """Return the mean squared error aggregate, ignoring rows where either value is null."""
    return avg((prediction - actual) * (prediction - actual))


def rmse(prediction: Column, actual: Column) -> Column:
    """Return the root mean squared error aggregate."""
    return sqrt(mse(prediction, actual))


def error_metrics(prediction: Column, actual: Column) -> list[Column]:
    """Return the `n_scored`, `mse` and `rmse` aggregates over rows with a non-null prediction."""
    return [
        count(prediction).alias("n_scored"),
        mse(prediction, actual).alias("mse"),
        rmse(prediction, actual).alias("rmse"),
    ]


def _compute_gram_matrix(
    examples: Blocks, encoder: MixedInputs, selected_indices: np.ndarray
) -> np.ndarray:
    """Compute X'X for the selected features. The rest share one extra index, which is dropped."""
    size = len(selected_indices) + 1
    index_map = np.full(encoder.width, size - 1)
    index_map[selected_indices] = np.arange(len(selected_indices))

    def compute_block_gram(block: Block) -> np.ndarray:
        indices, values = encoder.encode(block)
        gram_indices = index_map[indices].T
        return sum(
            np.bincount(
                (size * row + gram_indices).ravel(),
                (factor * values.T).ravel(),
                size * size,
            )
            for row, factor in zip(gram_indices, values.T)
        )

    return examples.sum(compute_block_gram, (size, size))[:-1, :-1]
