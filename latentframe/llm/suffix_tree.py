"""Deduplicate word sequences using prefix-partitioned suffix trees.

A corpus's suffix tree is too large for one machine, so it is partitioned by variable-length
prefixes: a prefix is extended one word at a time while too many suffixes start with it (Mansour
et al., 2011). The subtrees under these prefixes are built independently, with each task handling a
group that fits in memory. A deep internal node represents a right-maximal repeat; a second tree
over the words preceding the same suffixes determines how far the repeat extends to the left.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from latentframe.limits import Limit
from latentframe.llm.arrays import isin_sorted, mix64, expand_ranges
from latentframe.llm.repeats import MatchLengthFn, WindowConfig, remove_repeats
from latentframe.llm.texts import WordTokens, chunks

# Maximum number of suffixes per prefix before the prefix is extended by another word.
PREFIX_SUFFIXES = Limit("spark.latentframe.llm.prefixSuffixes", 200_000)

MAX_CROWDED_PREFIXES = 2_000_000
SAMPLES_PER_PREFIX = 64


def remove_repeated_passages(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove every window of `min_words` words that also occurs under a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `n_words`, `spans` (the maximal removed word ranges,
    end exclusive) and the remaining `text`. Words are compared exactly, ignoring the whitespace
    between them. Whitespace around a removed span is preserved.

    Null text is treated as empty. Matches never cross document boundaries, and rows with the same
    id are not deduplicated against each other. Null ids sort last. Other columns are ignored, and
    empty input produces an empty result. A task needs about 20 bytes of memory per byte of its
    longest text.
    """
    deduplicated = remove_repeats(
        docs, WindowConfig(WordTokens, min_words), PrefixPartition.plan(docs, min_words)
    )
    text = col("kept").cast("string").alias("text")
    return deduplicated.select(
        "doc_id", col("n_tokens").alias("n_words"), "spans", text
    )


@dataclass(frozen=True)
class SuffixTree:
    """A compact tree storing each internal node's parent and string depth, and each leaf's parent."""

    parent: np.ndarray
    depth: np.ndarray
    leaf_parent: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "SuffixTree":
        """Build the tree of the suffixes `symbols[start:end]` top down, one symbol at a time.

        Node 0 is the root. An edge is extended while all suffixes below it share the next symbol.
        """
        parent, depth, n_leaves = np.zeros((3, len(starts) + 1), np.int64)
        n_leaves[0], n_nodes = len(starts) + 1, 1
        leaf_parent = np.zeros(len(starts), np.int64)
        active = np.arange(len(starts))
        for level in range((ends - starts).max(initial=0)):
            active = active[starts[active] + level < ends[active]]
            edges = np.unique_all(
                leaf_parent[active] << 32 | symbols[starts[active] + level]
            )
            nodes = edges.values >> 32
            is_shared = edges.counts > 1
            is_branch = is_shared & (edges.counts < n_leaves[nodes])
            new_nodes = n_nodes + np.arange(is_branch.sum())
            parent[new_nodes], n_leaves[new_nodes] = (
                nodes[is_branch],
                edges.counts[is_branch],
            )
            nodes[is_branch], n_nodes = new_nodes, n_nodes + len(new_nodes)
            depth[nodes[is_shared]] = level + 1
            leaf_parent[active] = nodes[edges.inverse_indices]
            active = active[is_shared[edges.inverse_indices]]
        return cls(parent[:n_nodes], depth[:n_nodes], leaf_parent)

    def deep_nodes(self, length: int) -> np.ndarray:
        """Return each suffix's highest ancestor with string depth >= `length`, or -1 if none."""
        is_deep = self.depth >= length
        ancestors = np.where(
            is_deep[self.parent], self.parent, np.arange(len(self.parent))
        )
        while ((next_ancestors := ancestors[ancestors]) != ancestors).any():
            ancestors = next_ancestors
        return np.where(is_deep, ancestors, -1)[self.leaf_parent]


@dataclass(frozen=True)
class PrefixPartition:
    """Partitions suffixes by variable-length prefixes to limit skew.

    A suffix's partition key is its shortest prefix that has at least `shortest` words and is not
    in `crowded`, the broadcast hashes of hot prefixes.
    """

    crowded: Broadcast
    shortest: int

    @classmethod
    def plan(cls, docs: DataFrame, max_length: int) -> "PrefixPartition":
        """Estimate hot prefixes from a sample. They affect partition sizes but not the result.

        If there are too many to broadcast, all short prefixes are extended unconditionally.
        """
        downsample_factor = math.ceil(
            math.sqrt(PREFIX_SUFFIXES.of(docs) / SAMPLES_PER_PREFIX)
        )

        def sample_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in chunks(batch["text"]):
                    yield from _sample_prefix_hashes(
                        WordTokens(batch["text"][chunk]), max_length, downsample_factor
                    )

        is_sampled = pmod(xxhash64("doc_id", "text"), lit(downsample_factor)) == 0
        prefixes = (
            docs.filter(is_sampled)
            .select("text")
            .mapInArrow(sample_prefixes, "words long, hash long")
        )
        counts = prefixes.groupBy("words", "hash").count()
        hot_prefixes = counts.filter(
            col("count") * downsample_factor**2 > PREFIX_SUFFIXES.of(docs)
        )
        collected = (
            hot_prefixes.orderBy(desc("words")).limit(MAX_CROWDED_PREFIXES).toArrow()
        )
        is_truncated = len(collected) == MAX_CROWDED_PREFIXES
        min_length = collected["words"][-1].as_py() + 1 if is_truncated else 1
        hashes = np.sort(collected["hash"].to_numpy().astype(np.uint64))
        return cls(docs.sparkSession.sparkContext.broadcast(hashes), min_length)

    def route(self, tokens: WordTokens, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the hash of each suffix's partition prefix, capped at `length` words."""
        prefix_hashes = np.zeros(len(starts), np.uint64)
        active = np.arange(len(starts))
        for level in range(length):
            prefix_hashes[active] = mix64(
                prefix_hashes[active] ^ tokens.hashes[starts[active] + level]
            )
            if level + 1 >= self.shortest:
                active = active[isin_sorted(prefix_hashes[active], self.crowded.value)]
        return prefix_hashes

    def compare(
        self, tokens: WordTokens, anchors: np.ndarray
    ) -> tuple[MatchLengthFn, MatchLengthFn]:
        """Build one group's forward subtrees and the backward tree of the preceding words."""
        word_ids, offsets = tokens.ids, tokens.offsets
        forward = SuffixTree.build(word_ids, anchors, offsets[1:])
        backward = SuffixTree.build(
            word_ids[::-1], len(word_ids) - anchors, len(word_ids) - offsets[:-1]
        )
        return forward.deep_nodes, backward.deep_nodes


def _sample_prefix_hashes(
    words: WordTokens, max_length: int, downsample_factor: int
) -> Iterator[pa.RecordBatch]:
    """Yield hashes of prefixes shorter than `max_length` for one in `downsample_factor` suffixes."""
    starts = expand_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - max_length + 1, 0)
    )
    starts = starts[mix64(starts) % np.uint64(downsample_factor) == 0]
    prefix_hashes = np.zeros(len(starts), np.uint64)
    for level in range(max_length - 1):
        prefix_hashes = mix64(prefix_hashes ^ words.hashes[starts + level])
        lengths = np.full(len(starts), level + 1)
        yield pa.record_batch({"words": lengths, "hash": prefix_hashes.view(np.int64)})
