"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import sha2, substring, unhex

from latentframe.frames import get_parallelism
from latentframe.limits import BROADCAST_BYTES
from latentframe.operators.joins import LookupStrategy, measure_size_bytes
from latentframe.sources.inputs import Inputs, locate
from latentframe.storage import materialize, stored_bytes

SMALL_FILE_BYTES = 32 * 1024 * 1024
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# These operators run many consecutive lookup joins, and Spark does not free broadcasts immediately.
MAX_CONCURRENT_BROADCASTS = 8


def read_documents(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read all document columns, repartitioning across cores if the input is a few small files."""
    docs = spark.read.parquet(locate(inputs, "documents"))
    files = docs.inputFiles()
    n_cores = get_parallelism(docs)
    if len(files) < n_cores and all(
        stored_bytes(spark, file) < SMALL_FILE_BYTES for file in files
    ):
        return docs.repartition(n_cores, "doc_id")
    return docs


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    original_value = conf.get(SHUFFLE_CLEANUP_KEY)
    conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df.select("*"))
    finally:
        conf.set(SHUFFLE_CLEANUP_KEY, original_value)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed facts to a materialized lookup, broadcasting it if small and salting otherwise."""
    can_broadcast = (
        measure_size_bytes(lookup)
        <= BROADCAST_BYTES.of(facts) // MAX_CONCURRENT_BROADCASTS
    )
    return LookupStrategy.choose(facts, keys, can_broadcast).join(facts, lookup, how)


def materialize_and_join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Checkpoint a lookup table that is expensive to compute, then join it with `join_lookup`."""
    return join_lookup(facts, checkpoint_and_release_shuffles(lookup), keys, how)


def digest(content: Column) -> Column:
    """Return a 128-bit digest of `content` for use as a join or grouping key."""
    return substring(unhex(sha2(content, 256)), 1, 16)
