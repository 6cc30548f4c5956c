"""Near-duplicate detection using a multi-index Hamming join of MinHash signatures.

Candidate pairs are never materialized as rows. Texts that share an index key are packed into
size-bounded blocks that co-locate likely matches, and a task self-joins each block and returns
only connectivity edges. A second pass joins pairs of blocks, but only for buckets that still span
multiple blocks and multiple components. The cost of a large near-duplicate cluster is therefore
linear in its size, and every pair within the signature distance is compared or already connected.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    sum_distinct,
    when,
    xxhash64,
)

from latentframe.frames import get_parallelism
from latentframe.functions.arrow import to_matrix, pack_matrix
from latentframe.limits import Limit
from latentframe.llm.arrays import mix64, find_run_offsets
from latentframe.llm.cells import pack_by_key, unpack_cells
from latentframe.llm.components import with_component_id
from latentframe.llm.minhash import MinHash
from latentframe.llm.tables import (
    materialize_and_join_lookup,
    digest,
    join_lookup,
    checkpoint_and_release_shuffles,
)
from latentframe.operators.ordering import with_running_totals

# Bytes of text per block. A task holds two blocks in memory.
BLOCK_BYTES = Limit("spark.latentframe.llm.blockBytes", 2 * 1024 * 1024)

INDEX_BYTES_PER_TEXT = 512
KEYS_PER_PARTITION = 500_000
NO_LARGE_COMPONENT = -1


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` and `kept`.

    ASCII letters are lowercased. A text shorter than one shingle counts as a single shingle, and
    a null or blank text has no shingles and matches nothing. Matches are verified against the full
    shingle sets; `MinHash.miss_probability` bounds the probability of a false negative.

    `component_id` is the minimum `doc_id` in the component, and `kept` marks rows with that id.
    Every row is a document, even if its id is null or duplicated. Other columns are ignored, texts
    are never truncated, and empty input produces an empty result.
    """
    return _assign_components(docs, minhash).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate `docs` to one row per near-duplicate group, preserving all columns.

    The row with the minimum id is kept once, even if it is duplicated. All blank texts are kept.
    """
    components = _assign_components(docs, minhash).dropna(subset="root")
    canonical = F.min(struct(col("doc_id").isNull(), "doc_id", "digest")).alias("first")
    groups = (
        components.groupBy("root")
        .agg(canonical, count("*").alias("size"))
        .filter(col("size") > 1)
    )
    canonical_by_digest = (
        materialize_and_join_lookup(components, groups, ["root"])
        .select("digest", "first")
        .distinct()
    )

    rows = docs.select(struct("*").alias("row"), digest(col("text")).alias("digest"))
    rows = materialize_and_join_lookup(rows, canonical_by_digest, ["digest"], "left")
    has_canonical_id = col("row.doc_id").eqNullSafe(col("first.doc_id"))
    canonical_rows = rows.filter(
        has_canonical_id & (col("digest") == col("first.digest"))
    )
    unmatched_rows = rows.filter(col("first").isNull())
    return unmatched_rows.unionByName(canonical_rows.dropDuplicates(["digest"])).select(
        "row.*"
    )


def _assign_components(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign each row its connected component. Each `node` is a distinct non-blank text."""
    rows = docs.select("doc_id", "text", digest(col("text")).alias("digest"))
    hashed_docs = checkpoint_and_release_shuffles(
        _with_signatures(rows, minhash).withColumn("row", monotonically_increasing_id())
    )
    nodes = hashed_docs.filter(col("n_shingles") > 0).groupBy(
        "digest", "size", "signature"
    )
    nodes = checkpoint_and_release_shuffles(
        nodes.agg(F.min("row").alias("node"), count("*").alias("n_rows"))
    )

    exact_duplicates = nodes.filter(col("n_rows") > 1).select("digest", "node")
    hashed_docs = join_lookup(
        hashed_docs.drop("size", "signature"), exact_duplicates, ["digest"], "left"
    )
    hashed_docs = hashed_docs.withColumn(
        "node", when(col("n_shingles") > 0, coalesce("node", "row"))
    )
    return with_component_id(
        hashed_docs, _find_duplicate_edges(rows, nodes, minhash), "doc_id"
    )


def _with_signatures(rows: DataFrame, minhash: MinHash) -> DataFrame:
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_counts, signatures = minhash.sign(batch["text"])
            batch = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(shingle_counts)
            )
            yield batch.append_column("signature", pack_matrix(signatures))

    with_size = rows.withColumn("size", octet_length("text") + INDEX_BYTES_PER_TEXT)
    schema = with_size.drop("text").schema.toNullable()
    return with_size.mapInArrow(
        compute_signatures, schema.add("n_shingles", "long").add("signature", "binary")
    )


def _find_duplicate_edges(
    rows: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return `(node, root)` edges that connect all near duplicates."""
    members = checkpoint_and_release_shuffles(_find_shared_keys(nodes, minhash))
    bucket_anchors = members.groupBy("key").agg(F.min("node").alias("home"))
    node_anchors = (
        materialize_and_join_lookup(members, bucket_anchors, ["key"])
        .groupBy("node")
        .agg(F.min("home").alias("home"))
    )
    candidates = nodes.select("node", "digest", "size").join(node_anchors, "node")
    node_blocks = _assign_blocks(
        candidates.withColumn("clump", lit(NO_LARGE_COMPONENT))
    )
    texts = join_lookup(rows, node_blocks.select("digest", "node"), ["digest"])
    texts = checkpoint_and_release_shuffles(
        texts.select("node", "text").dropDuplicates(["node"])
    )

    # Replicate each text's anchor (`home`, the minimum node in its buckets) into its block, so
    # that the blocks of a large cluster are connected.
    tile_assignments = node_blocks.select(
        col("block").alias("tile"), explode(array("node", "home"))
    )
    tile_assignments = tile_assignments.toDF("tile", "node").distinct()
    tile_assignments = tile_assignments.withColumns(
        {"label": col("node"), "origin": col("node")}
    )
    intra_block_edges = _join_tiles(texts, tile_assignments, minhash)

    roots = intra_block_edges.groupBy("node").agg(F.min("root").alias("root"))
    labelled = node_blocks.join(roots, "node", "left").withColumn(
        "label", coalesce("root", "node")
    )
    labelled = labelled.select(
        "node", "size", "home", "label", col("block").alias("origin")
    )
    regrouped = _assign_blocks(_label_large_components(labelled)).drop("size", "home")
    unresolved = checkpoint_and_release_shuffles(
        _find_unresolved_members(join_lookup(members, regrouped, ["node"]))
    )
    if unresolved.count() == 0:
        return intra_block_edges
    return intra_block_edges.union(
        _join_tiles(texts, _assign_cross_block_tiles(unresolved), minhash)
    )


def _find_shared_keys(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return `(key, node)` rows for all index keys shared by multiple texts."""
    n_keys = minhash.index_keys(np.zeros((1, minhash.n_symbols), np.uint16)).size
    n_partitions = max(
        math.ceil(nodes.count() * n_keys / KEYS_PER_PARTITION), get_parallelism(nodes)
    )

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route one node per key to that key's partition to detect matches across batches.

        Nodes that already share a key within the batch go to a salted partition to avoid skew.
        """
        for batch in batches:
            keys = minhash.index_keys(to_matrix(batch["signature"], np.uint16)).ravel()
            keys, node_ids, run_offsets = _group_by_key(
                keys, np.repeat(batch["node"].to_numpy(), n_keys)
            )
            run_starts = run_offsets[:-1]
            duplicate_positions = _find_duplicate_positions(run_offsets)
            routing_keys = np.concatenate(
                [
                    keys[run_starts],
                    mix64(keys[duplicate_positions] + mix64(node_ids[:1])),
                ]
            )
            positions = np.concatenate([run_starts, duplicate_positions])
            yield pack_by_key(
                "part",
                routing_keys % np.uint64(n_partitions),
                keys=keys[positions],
                nodes=node_ids[positions],
            )

    def filter_shared_keys(partition: pa.Table) -> pa.Table:
        keys, node_ids = (
            unpack_cells(partition[name], np.int64)[0] for name in ("keys", "nodes")
        )
        keys, node_ids, run_offsets = _group_by_key(keys, node_ids)
        return pa.table({"key": keys, "node": node_ids}).take(
            _find_duplicate_positions(run_offsets)
        )

    signatures = nodes.select("node", "signature")
    partitioned = signatures.mapInArrow(
        partition_keys, "part long, keys binary, nodes binary"
    )
    return partitioned.groupBy("part").applyInArrow(
        filter_shared_keys, "key long, node long"
    )


def _group_by_key(
    keys: np.ndarray, node_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return keys[order], node_ids[order], find_run_offsets(keys[order])


def _find_duplicate_positions(run_offsets: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.repeat(np.diff(run_offsets) > 1, np.diff(run_offsets)))


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Add `block` by splitting each `clump`, ordered by `home`, into blocks of bounded size."""
    totals = {"filled": col("size")}
    with_totals = with_running_totals(
        checkpoint_and_release_shuffles(nodes), totals, ["home", "node"], ["clump"]
    )
    block = xxhash64("clump", floor(col("filled") / BLOCK_BYTES.of(nodes)))
    return checkpoint_and_release_shuffles(
        with_totals.withColumn("block", block).drop("filled")
    )


def _label_large_components(nodes: DataFrame) -> DataFrame:
    """Add `clump`: the component label, for components large enough to get dedicated blocks."""
    sizes = nodes.groupBy("label").agg(F.sum("size").alias("size"))
    large_components = sizes.filter(col("size") > BLOCK_BYTES.of(nodes) / 2)
    large_components = large_components.select("label", col("label").alias("clump"))
    return materialize_and_join_lookup(
        nodes, large_components, ["label"], "left"
    ).fillna({"clump": NO_LARGE_COMPONENT})


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that may contain a pair not yet compared or connected.

    Buckets that span the same blocks need the same tile assignments, so they share one `span`.
    """

    def has_multiple_values(column: str) -> Column:
        return F.min(column) < F.max(column)

    span = xxhash64(sum_distinct(col("block").cast("decimal(28, 0)")))
    buckets = members.groupBy("key").agg(
        (has_multiple_values("label") & has_multiple_values("origin")).alias("is_open"),
        span.alias("span"),
    )
    spans = buckets.filter("is_open").select("key", "span")
    return materialize_and_join_lookup(members, spans, ["key"]).drop("key").distinct()


def _assign_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Assign each text to one tile (block pair) for every block in its spans.

    Blocks of the text's own large component are skipped.
    """
    span_blocks = members.select("span", "clump", "block").toDF(
        "span", "other_clump", "other_block"
    )
    span_blocks = checkpoint_and_release_shuffles(span_blocks.distinct())
    candidates = materialize_and_join_lookup(
        members, span_blocks.drop("other_block").distinct(), ["span"]
    )
    candidates = candidates.filter(
        (col("clump") != col("other_clump")) | (col("clump") == NO_LARGE_COMPONENT)
    )
    tile_assignments = join_lookup(candidates, span_blocks, ["span", "other_clump"])
    tile = xxhash64(least("block", "other_block"), greatest("block", "other_block"))
    return tile_assignments.select(
        tile.alias("tile"), "node", "label", "origin"
    ).distinct()


def _join_tiles(texts: DataFrame, visits: DataFrame, minhash: MinHash) -> DataFrame:
    """Self-join the texts that `visits` assigns to each tile.

    Returns edges from each label to the minimum label it is connected to within the tile.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        roots = minhash.link(tile["text"], labels, tile["origin"].to_numpy())
        return pa.table({"node": labels, "root": roots}).filter(labels != roots)

    tiles = materialize_and_join_lookup(texts, visits, ["node"]).groupBy("tile")
    return checkpoint_and_release_shuffles(
        tiles.applyInArrow(find_tile_edges, "node long, root long")
    )
