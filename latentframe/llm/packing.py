"""Pack tokenized documents into bounded-length sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence capacity. The resulting segments are randomly
partitioned into groups of a few million tokens, and each group is packed independently.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from latentframe.frames import total
from latentframe.limits import Limit
from latentframe.llm.arrays import mix64, lengths_to_offsets, owners
from latentframe.llm.expressions import sanitize_utf8
from latentframe.llm.texts import to_binary_array, chunks
from latentframe.llm.tokenizing import Encoder

# Bytes of input text per packing group.
GROUP_BYTES = Limit("spark.latentframe.llm.packingGroupBytes", 8 * 1024 * 1024)

TOKENIZE_BATCH_BYTES = 2 * 1024 * 1024
ROW_OVERHEAD_BYTES = 32
ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    separator_id: int,
    capacity: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `separator_id` and pack the resulting segments into sequences.

    Returns one row per segment: `doc_id`, `doc_tokens` (including the separator), `start` in the
    document, `ids` (little-endian uint32), `length`, `sequence_id` and `offset` in that sequence.
    Segments within a sequence are contiguous from offset 0. Sequence ids are not consecutive, but
    are deterministic for a given input partitioning.

    `tokenizer_path` points to a local `tokenizers` definition. A null or empty text yields only
    the separator. Every row is packed, even if its id is null or duplicated. Other columns are
    ignored, and empty input produces an empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    # Workers reuse broadcast values across tasks, which preserves the encoder's cache.
    encoder = Encoder(Path(tokenizer_path).read_text("utf-8"))
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    n_bytes = total(docs, coalesce(octet_length("text"), lit(0)) + ROW_OVERHEAD_BYTES)
    n_groups = max(math.ceil(n_bytes / GROUP_BYTES.of(docs)), 1)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hash_counts = Counter()
        for batch in batches:
            random_keys = _generate_random_keys(batch["hash"], hash_counts)
            for text_slice in chunks(batch["text"], TOKENIZE_BATCH_BYTES):
                token_ids, offsets = broadcast_encoder.value.encode(
                    batch["text"][text_slice]
                )
                token_ids = np.insert(token_ids, offsets[1:], separator_id).astype(
                    "<u4", copy=False
                )
                doc_indices, segments = _pieces(
                    token_ids, np.diff(offsets) + 1, capacity
                )
                segments["draw"] = mix64(
                    random_keys[text_slice][doc_indices] + segments["start"]
                ).view(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][text_slice].take(doc_indices),
                        **segments,
                    }
                )

    def pack_group(group: pa.Table) -> pa.Table:
        lengths = pc.binary_length(group["ids"]).to_numpy().astype(np.int64) // ID_BYTES
        order = np.lexsort((group["draw"].to_numpy(), -lengths))
        placements = np.empty((len(order), 2), np.int64)
        placements[order] = first_fit(lengths[order].tolist(), capacity)
        sequence_ids = group["group"].to_numpy() << 32 | placements[:, 0]
        placement_columns = {
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": placements[:, 1],
        }
        return pa.table(
            {name: group[name] for name in segment_columns} | placement_columns
        )

    row_hash = xxhash64("doc_id", "text", lit(seed)).alias("hash")
    rows = docs.select("doc_id", sanitize_utf8(), row_hash)
    id_type = docs.select("doc_id").dtypes[0][1]
    segment_columns = ["doc_id", "doc_tokens", "start", "ids"]
    segment_schema = f"doc_id {id_type}, doc_tokens long, start long, ids binary"
    segments = rows.mapInArrow(tokenize_and_split, f"{segment_schema}, draw long")
    group_id = pmod(xxhash64("draw", spark_partition_id()), lit(n_groups))
    groups = segments.withColumn("group", group_id).groupBy("group")
    return groups.applyInArrow(
        pack_group, f"{segment_schema}, length long, sequence_id long, offset long"
    )


def assemble_sequences(
    segments: DataFrame, padding_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate packed segments into padded sequences.

    Returns one row per sequence: `sequence_id`, `ids` padded to `capacity`, and `pieces`, which
    lists the offset, length and document id of each segment.
    """
    segment = struct("offset", "length", "doc_id", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        sort_array(collect_list(segment)).alias("all")
    )
    concatenated = aggregate(
        col("all.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(
        concatenated, ID_BYTES * capacity, lit(padding_id.to_bytes(ID_BYTES, "little"))
    )
    placements = transform("all", lambda x: x.dropFields("ids"))
    return sequences.select(
        "sequence_id", padded.alias("ids"), placements.alias("pieces")
    )


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each item, in input order, to the first bin it fits; return `(bin, offset)` pairs.

    Bins are the leaves of a tournament tree in which each node stores the maximum free space in
    its subtree, so finding and updating a bin take logarithmic time.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    placements = []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        placements.append((node - n_leaves, capacity - free_space[node]))
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return placements


def _generate_random_keys(hashes: pa.Array, hash_counts: Counter) -> np.ndarray:
    """Return a pseudorandom key per row, giving duplicate rows within a task distinct keys.

    Hashes are salted with their occurrence number, so a retried task generates the same keys
    regardless of row order.
    """
    occurrences = []
    for row_hash in hashes.to_pylist():
        hash_counts[row_hash] += 1
        occurrences.append(hash_counts[row_hash])
    return hashes.to_numpy() ^ mix64(np.array(occurrences, np.int64)).view(np.int64)


def _pieces(
    token_ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> tuple[np.ndarray, dict]:
    """Split each document into segments of `capacity` tokens, plus any remainder.

    Returns the document index of each segment and a dict of segment columns.
    """
    segment_offsets = lengths_to_offsets(-(-doc_tokens // capacity))
    doc_indices = owners(segment_offsets)
    starts = capacity * (np.arange(len(doc_indices)) - segment_offsets[doc_indices])
    packed_ids = to_binary_array(
        token_ids,
        lengths_to_offsets(np.minimum(doc_tokens[doc_indices] - starts, capacity)),
    )
    return doc_indices, {
        "doc_tokens": doc_tokens[doc_indices],
        "start": starts,
        "ids": packed_ids.cast(pa.binary()),
    }
