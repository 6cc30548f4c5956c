"""Size thresholds for choosing physical execution strategies. Exact results are unaffected.

Each limit is a Spark configuration property, so it can be tuned per cluster.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """An integer session config property with a default value."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the DataFrame's session, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum size of a broadcast table.
BROADCAST_BYTES = Limit("spark.latentframe.broadcastBytes", 128 * 1024 * 1024)

# Maximum size of partial results collected at once; above this they are merged on executors first.
COLLECT_BYTES = Limit("spark.latentframe.collectBytes", 64 * 1024 * 1024)

# Maximum rows per task for a single join key.
HOT_KEY_ROWS = Limit("spark.latentframe.hotKeyRows", 1_000_000)

# Maximum rated pairs per matrix factorization block, and maximum count and total bytes of the
# vectors sent to one block.
BLOCK_PAIRS = Limit("spark.latentframe.blockPairs", 4_000_000)
BLOCK_VECTORS = Limit("spark.latentframe.blockVectors", 1_000_000)
BLOCK_BYTES = Limit("spark.latentframe.blockBytes", 256 * 1024 * 1024)

# Maximum vectors per similarity search task, applied separately to candidates and queries.
SHARD_VECTORS = Limit("spark.latentframe.shardVectors", 100_000)

# Approximate maximum rows sorted per task when assigning row numbers or writing sorted sets.
SORT_ROWS = Limit("spark.latentframe.sortRows", 2_000_000)

# Approximate maximum bytes of pixel data decoded from image files per task.
PIXEL_BYTES = Limit("spark.latentframe.pixelBytes", 64 * 1024 * 1024)

# Approximate maximum bytes per batch of vectors or images sent from an executor to a Python worker.
BATCH_BYTES = Limit("spark.latentframe.batchBytes", 4_000_000)
