"""Deterministic, size-bounded sampling of training data, independent of partitioning and row order.

Each row gets a hash between 0 and 1 (the `draw` column), and the sample keeps the lowest hashes per
label. The hash threshold is derived from per-label counts, so no task has to sort all the rows of
a frequent label.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from latentframe.llm.tables import materialize_and_join_lookup

RANDOM_BITS = 53
# Oversample so that random variation rarely leaves a sample below its target size.
OVERSAMPLING_FACTOR = 1.25


def downsample_by_label(
    df: DataFrame,
    label_col: str,
    key_col: str,
    max_keys: int,
    size: Column | None = None,
    max_size: float = math.inf,
) -> DataFrame:
    """Sample the keys with the lowest `draw` for each label, returning one row per label and key.

    Slightly oversamples relative to `max_keys` and `max_size`. Rows without a label are dropped,
    and every label keeps at least one key.
    """
    normalized_hash = (
        shiftrightunsigned(xxhash64(key_col), 64 - RANDOM_BITS) / 2**RANDOM_BITS
    )
    df = df.withColumn("draw", normalized_hash).dropna(subset=label_col)
    key_sizes = df.select(
        label_col, "draw", (lit(1) if size is None else size).alias("size")
    )
    fraction = least(
        (max_keys + 3 * math.sqrt(max_keys)) / count("*"), max_size / F.sum("size")
    )
    threshold = greatest(OVERSAMPLING_FACTOR * fraction, F.min("draw")).alias("highest")
    sampled = materialize_and_join_lookup(
        df, key_sizes.distinct().groupBy(label_col).agg(threshold), [label_col]
    )
    return (
        sampled.filter("draw <= highest")
        .drop("highest")
        .dropDuplicates([label_col, "draw"])
    )


def sample_training_texts(
    examples: DataFrame, label_col: str, max_texts: int, max_bytes: int
) -> DataFrame:
    """Sample distinct, untruncated texts, up to `max_texts` and `max_bytes` per label.

    Returns `label` and `text` columns. Rows without a label or text are dropped.
    """

    def apply_limits(group: pa.Table) -> pa.Table:
        candidates = group.sort_by("draw")[:max_texts].select(["label", "text"])
        return candidates.filter(
            np.cumsum(pc.binary_length(candidates["text"]).to_numpy()) <= max_bytes
        )

    size = octet_length("text")
    df = examples.select(col(label_col).alias("label"), "text").filter(
        size.between(1, max_bytes)
    )
    sampled = downsample_by_label(df, "label", "text", max_texts, size, max_bytes)
    return sampled.groupBy("label").applyInArrow(apply_limits, df.schema.toNullable())
