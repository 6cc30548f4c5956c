"""Summary statistics, mean centring and standardization for feature vectors."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    var_samp,
    when,
)

from latentframe.frames import create_local_dataframe
from latentframe.functions.vectors import is_finite, is_zero
from latentframe.operators.blocks import Block, Blocks, Parts, map_blocks


@dataclass(frozen=True)
class Scaler:
    """Standardizes features by mean and standard deviation. Zero-variance features map to 0."""

    mean: np.ndarray
    deviation: np.ndarray

    SCHEMA = "feature_idx int, mean double, deviation double"

    @classmethod
    def centring(cls, mean: np.ndarray) -> "Scaler":
        """Create a scaler that only subtracts `mean`."""
        return cls(mean, np.ones_like(mean))

    @classmethod
    def identity(cls, n_features: int) -> "Scaler":
        """Create a scaler that leaves features unchanged."""
        return cls.centring(np.zeros(n_features))

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Scaler":
        """Load a scaler from a DataFrame produced by `to_frame`."""
        rows = sorted(df.select("feature_idx", "mean", "deviation").collect())
        return cls(
            np.array([row.mean for row in rows]),
            np.array([row.deviation for row in rows]),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the scaler to a DataFrame with one row per feature."""
        return create_local_dataframe(
            spark, zip(range(self.width), self.mean, self.deviation), self.SCHEMA
        )

    @property
    def width(self) -> int:
        return len(self.mean)

    @property
    def factor(self) -> np.ndarray:
        """The per-feature scale factor: `1 / deviation`, or 0 for zero-variance features."""
        return np.divide(
            1.0, self.deviation, out=np.zeros(self.width), where=self.deviation > 0
        )

    def encode(self, block: Block) -> np.ndarray:
        """Return the scaled feature vectors of a block."""
        scaled = block.values - self.mean
        if (self.deviation != 1).any():
            scaled *= self.factor
        return scaled

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale the `features` column."""
        return map_blocks(
            df, lambda block: {"features": self.encode(block)}, "features array<double>"
        )


class Mean(NamedTuple):
    """A mean vector and its row count. The vector is zero for empty input."""

    n_rows: int
    vector: np.ndarray


def column_mean(blocks: Blocks) -> Mean:
    """Compute the mean vector over all rows."""
    return column_means(blocks, [None])[None]


def column_means(blocks: Blocks, subsets: Iterable[Parts]) -> dict[Parts, Mean]:
    """Compute the mean vector of each subset in a single pass."""
    subsets = list(subsets)

    def count_and_sum(block: Block) -> np.ndarray:
        subset_values = (block.only(parts).values for parts in subsets)
        return np.array(
            [
                np.append(len(rows), rows.sum(0, dtype=np.float64))
                for rows in subset_values
            ]
        )

    sums = blocks.sum(count_and_sum, (len(subsets), 1 + blocks.width))
    return {
        parts: Mean(int(row[0]), row[1:] / max(row[0], 1))
        for parts, row in zip(subsets, sums)
    }


def fit_scaler(blocks: Blocks, parts: Parts = None) -> Scaler:
    """Fit a scaler that standardizes the given parts to zero mean and unit sample variance."""
    return fit_scalers(blocks, [parts])[parts]


def fit_scalers(blocks: Blocks, subsets: Iterable[Parts]) -> dict[Parts, Scaler]:
    """Fit one scaler per subset, using two passes in total.

    The second pass also corrects for rounding error in the first pass's mean, so that constant
    features get a standard deviation of exactly 0.
    """
    means = column_means(blocks, subsets)

    def sum_residuals(block: Block) -> np.ndarray:
        residuals = (
            block.only(parts).values - mean.vector for parts, mean in means.items()
        )
        return np.array([[rows.sum(0), np.square(rows).sum(0)] for rows in residuals])

    scalers = {}
    sums = blocks.sum(sum_residuals, (len(means), 2, blocks.width))
    for (parts, mean), (residual_sum, sum_squares) in zip(means.items(), sums):
        correction = residual_sum / max(mean.n_rows, 1)
        variance = np.maximum(sum_squares - residual_sum * correction, 0) / max(
            mean.n_rows - 1, 1
        )
        scalers[parts] = Scaler(mean.vector + correction, np.sqrt(variance))
    return scalers


def column_summary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_examples`, `mean` and sample `variance` per `feature_idx` (batch or streaming)."""
    exploded_df = df.select(*by, posexplode("features").alias("feature_idx", "value"))
    is_constant = F.min("value") == F.max("value")
    return exploded_df.groupBy(*by, "feature_idx").agg(
        count("*").alias("n_examples"),
        avg("value").alias("mean"),
        when(is_constant, 0.0).otherwise(var_samp("value")).alias("variance"),
    )


def table_shape(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count total, non-finite and all-zero vectors per vector `width` (-1 for null vectors)."""
    features = col("features")
    return df.groupBy(*by, coalesce(array_size(features), lit(-1)).alias("width")).agg(
        count("*").alias("n_rows"),
        count_if(~is_finite(features)).alias("n_broken"),
        count_if(is_zero(features)).alias("n_zero"),
    )
