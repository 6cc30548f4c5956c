"""Mixing sources to target weights by systematic sampling, with built-in functions only.

Within a source, documents stand in a line and each covers as much of it as it has expected
copies. The line is shifted by one random offset, and a document is taken once for every whole
number that it covers. Each thus gets its expected copies rounded down or up. As the line is
ordered by size, the words taken from a source miss its target by about one document at most.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from latentframe.functions.columns import array_literal
from latentframe.llm.expressions import text_or_empty, split_words
from latentframe.llm.tables import (
    materialize_and_join_lookup,
    digest,
    checkpoint_and_release_shuffles,
)
from latentframe.operators.ordering import with_row_number, with_running_totals

COPY_FIXED_POINT_SCALE = 2**24


@dataclass(frozen=True)
class Mixture:
    """What a mix should hold.

    `weights` gives each source its weight by name, and 0 to the others. A plain sequence is dealt
    to the sources in turn, in order of their code points with null last. The sources share
    `budget` times the words of the corpus by weight, but none gets more than `max_epochs` times
    its own words; the excess is shared among the rest, again by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1.0,)
    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """One row per input row: `doc_id`, `source`, `size`, `source_size`, `target` and `copies`.

    Sizes count words, and a null text has none. The null source is a source of its own, and one
    without words has the target 0 and gives no copies. Repeated rows each count. Other columns
    are ignored, the layout of the table changes nothing, and an empty table gives an empty plan.
    """
    return _with_copy_counts(
        _compute_doc_sizes(docs, col("doc_id")), mixture
    ).withColumnRenamed("key", "doc_id")


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """The rows of `docs` with all their columns, each as often as `plan_mix` takes it."""
    key = struct("doc_id", digest(to_json(struct("*"))).alias("digest"))
    planned = _with_copy_counts(_compute_doc_sizes(docs, key), mixture).filter(
        col("copies") > 0
    )
    distinct = docs.select(key.alias("key"), struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    taken = distinct.join(
        planned.groupBy("key").agg(F.sum("copies").alias("copies")), "key"
    )
    return taken.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _compute_doc_sizes(docs: DataFrame, key: Column) -> DataFrame:
    """Rows without their text. `stratum` names the source, is never null and sorts null last."""
    source = col("source").cast("string")
    return checkpoint_and_release_shuffles(
        docs.select(
            key.alias("key"),
            source.alias("source"),
            coalesce(concat(lit("+"), source), lit("null")).alias("stratum"),
            array_size(split_words(text_or_empty())).cast("long").alias("size"),
            xxhash64("doc_id").alias("draw"),
        )
    )


def _with_copy_counts(sized: DataFrame, mixture: Mixture) -> DataFrame:
    """Expected copies are summed in whole steps, so no order of addition changes the result."""
    sources = sized.groupBy("stratum", "source").agg(F.sum("size").alias("source_size"))
    targets = _with_target_sizes(
        _with_weights(checkpoint_and_release_shuffles(sources), mixture.weights),
        mixture,
    )
    aimed = materialize_and_join_lookup(
        sized, targets.select("stratum", "source_size", "target"), ["stratum"]
    )
    expected = coalesce(try_divide("target", "source_size"), lit(0.0))
    steps = F.round(expected * COPY_FIXED_POINT_SCALE).cast("long")
    seed = lit(mixture.seed)
    line = ["size", xxhash64("draw", seed), "key"]
    lined = with_running_totals(aimed, {"covered": steps}, line, ["stratum"])

    offset = pmod(xxhash64("stratum", seed), lit(COPY_FIXED_POINT_SCALE))
    past_boundary = (offset + col("covered") - steps) % COPY_FIXED_POINT_SCALE
    copies = floor((past_boundary + steps) / COPY_FIXED_POINT_SCALE).alias("copies")
    return lined.select("key", "source", "size", "source_size", "target", copies)


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        named = {name: weight for name, weight in weights.items() if name is not None}
        by_name = map_from_arrays(
            array_literal(list(named), "string"),
            array_literal(list(named.values()), "double"),
        )
        unnamed = when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
            0.0
        )
        weight = coalesce(try_element_at(by_name, col("source")), unnamed)
        return sources.withColumn("weight", weight)
    numbered = with_row_number(sources, "place", ["stratum"])
    turn = (col("place") - 1) % len(weights)
    return checkpoint_and_release_shuffles(
        numbered.withColumn("weight", array_literal(list(weights), "double")[turn])
    )


def _with_target_sizes(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Raise the words per unit of weight until no further source reaches its ceiling."""
    weight = col("weight")
    ceiling = col("source_size") * float(mixture.max_epochs)
    level = 0.0
    while True:
        is_full = weight * level >= ceiling
        spare = F.sum("source_size") * float(mixture.budget)
        spare -= F.sum(when(is_full, ceiling).otherwise(0))
        raised = sources.agg(try_divide(spare, F.sum(when(~is_full, weight)))).first()[
            0
        ]
        if raised is None or raised <= level:
            return sources.withColumn("target", least(weight * level, ceiling))
        level = raised
