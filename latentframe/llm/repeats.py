"""Scalable exact substring deduplication: remove token windows that occur in an earlier document.

Indexing all suffixes of a corpus would shuffle many times its size, so the index is sparse. Each
window has an *anchor* (a minimizer): its token n-gram with the smallest hash. Identical windows
have the same anchor at the same offset, so only suffixes that start at anchors are indexed:

1. Documents are hash-partitioned into shards. Later duplicates of a full text are flagged and not
   indexed.
2. Shards exchange four bytes per anchor to find the anchors that occur in multiple texts.
3. The *segment* of text around each shared anchor is shuffled to the index for its suffix group.
   Each shard sends only the earliest of identical segments, so a passage that occurs in every
   document does not become a hot key.
4. The index determines how far suffixes match after and before their anchors. Where the two lengths
   add up to a full window, the span is marked for removal from the later document.

Hashes only determine which suffixes are compared; every removal is verified against the text.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    unhex,
    xxhash64,
)

from latentframe.frames import get_parallelism, total
from latentframe.limits import Limit
from latentframe.llm import arrays
from latentframe.llm.cells import pack_by_key, unpack_cells
from latentframe.llm.expressions import text_or_empty
from latentframe.llm.tables import digest
from latentframe.llm.texts import Tokens, to_binary_array, chunks, extract_binary_slices

# Target bytes of input text per document shard and per suffix group.
SHARD_BYTES = Limit("spark.latentframe.llm.shardBytes", 4 * 1024 * 1024)

# Maximum number of texts that can share an anchor before its windows are spread across groups.
ANCHOR_TEXTS = Limit("spark.latentframe.llm.anchorTexts", 8192)

BATCHES_PER_CHUNK = 16
MAX_DOC_ID = np.iinfo(np.int64).max
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)

ANCHORS_SCHEMA = "bucket long, anchors binary, n_texts binary, shard long"
SHARED_ANCHORS_SCHEMA = "shard long, anchors binary, is_frequent binary, bucket long"
SEGMENTS_SCHEMA = (
    "group long, doc_id long, home long, start long, end long, lead long, text binary"
)
SPANS_SCHEMA = "home long, start long, end long"
RESULT_SCHEMA = (
    "doc_id long, n_rows long, n_tokens long, spans array<struct<start: long, end: long>>, "
    "kept binary"
)

# Maps a length to an equivalence class ID per suffix. Suffixes that match up to that length share
# an ID; -1 marks a suffix that matches no other.
MatchLengthFn = Callable[[int], np.ndarray]


class SuffixIndex(Protocol):
    """Interface for partitioning suffixes into groups and comparing them within a group."""

    def route(self, tokens: Tokens, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a partitioning hash per suffix, based on at most its first `length` tokens."""

    def compare(
        self, tokens: Tokens, anchors: np.ndarray
    ) -> tuple[MatchLengthFn, MatchLengthFn]:
        """Return functions that match segments forward from, and backward before, their anchors."""


@dataclass(frozen=True)
class WindowConfig:
    """Settings for matching windows of `length` tokens using anchors of `anchor` tokens."""

    tokenize: type[Tokens]
    length: int

    def __post_init__(self):
        if self.length < 1:
            raise ValueError("a repeat is at least one token long")

    @property
    def anchor(self) -> int:
        """Anchor length: long enough to rarely match by chance, short enough for many windows to share."""
        return math.ceil(0.4 * self.length)

    def segments(self, tokens: Tokens) -> "_Segments":
        """Split texts into overlapping segments, each the union of windows sharing an anchor."""
        hashes = arrays.rolling_hashes(tokens.hashes, self.anchor)
        indexed_hashes = hashes & ~LOW_32_BITS_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = arrays.rolling_min(indexed_hashes, self.length - self.anchor + 1)
        run_offsets = arrays.find_run_offsets(minimizers)
        anchor = (minimizers[run_offsets[:-1]] & LOW_32_BITS_MASK).astype(np.int64)
        row = np.searchsorted(tokens.offsets, anchor, "right") - 1
        start = np.maximum(run_offsets[:-1], tokens.offsets[row])
        end = np.minimum(run_offsets[1:] - 1 + self.length, tokens.offsets[row + 1])
        segments = _Segments(row, start, anchor, end, arrays.mix64(hashes[anchor]))
        return segments.take(end - start >= self.length)


def remove_repeats(
    docs: DataFrame, window_config: WindowConfig, index: SuffixIndex
) -> DataFrame:
    """Remove token windows that also occur in an earlier document.

    Returns one row per input row: `doc_id`, `n_tokens`, the removed `spans` and the `kept` bytes.
    """
    n_bytes = total(docs, octet_length("text"))
    n_shards = max(math.ceil(n_bytes / SHARD_BYTES.of(docs)), 2 * get_parallelism(docs))
    tasks = _RepeatRemovalTasks(window_config, index, n_shards, ANCHOR_TEXTS.of(docs))

    def match_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return tasks.match(batches)

    shards = _deduplicate_and_shard(docs, n_shards).groupBy("shard")
    anchors = shards.applyInArrow(
        lambda shard: tasks.list_anchors(shard), ANCHORS_SCHEMA
    )
    shared_anchors = anchors.groupBy("bucket").applyInArrow(
        lambda bucket: tasks.find_shared(bucket), SHARED_ANCHORS_SCHEMA
    )
    segments = shards.cogroup(shared_anchors.groupBy("shard")).applyInArrow(
        lambda shard, shard_anchors: tasks.cut_segments(shard, shard_anchors),
        SEGMENTS_SCHEMA,
    )
    spans = segments.groupBy("group").applyInArrow(match_segments, SPANS_SCHEMA)
    spans = spans.withColumn("shard", shiftright("home", 32))
    deduplicated = shards.cogroup(spans.groupBy("shard")).applyInArrow(
        lambda shard, shard_spans: tasks.remove(shard, shard_spans), RESULT_SCHEMA
    )
    exploded = deduplicated.withColumn("row", explode(sequence(lit(1), "n_rows")))
    return exploded.drop("row", "n_rows")


def _deduplicate_and_shard(docs: DataFrame, n_shards: int) -> DataFrame:
    """Return distinct (`doc_id`, `text`) pairs partitioned by `shard`, with `n_rows` and `is_copy`.

    Counts and duplicate flags are computed from digests alone, so the text is shuffled only once.
    """
    df = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    df = df.withColumn("digest", digest(col("text")))
    row_counts = df.groupBy("doc_id", "digest").agg(count("*").alias("n_rows"))
    sort_key = coalesce("doc_id", lit(MAX_DOC_ID))
    # Grouping by a different key shuffles both sides of the join, so Spark can split a skewed digest.
    min_doc_ids = row_counts.groupBy(F.hex("digest").alias("hex")).agg(
        F.min(sort_key).alias("first")
    )
    duplicate_flags = row_counts.join(min_doc_ids, col("digest") == unhex("hex"))
    duplicate_flags = duplicate_flags.select(
        *row_counts.columns, (sort_key > col("first")).alias("is_copy")
    )
    return (
        df.mapInArrow(_without_repeated_rows, df.schema)
        .unionByName(duplicate_flags, allowMissingColumns=True)
        .withColumn("shard", pmod(xxhash64("doc_id", "digest"), lit(n_shards)))
        .repartition("shard")
        .groupBy("shard", "doc_id", "digest")
        .agg(*[F.max(name).alias(name) for name in ("text", "n_rows", "is_copy")])
    )


def _without_repeated_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch before the shuffle, since identical rows all hash to one partition."""
    for batch in batches:
        keys = zip(batch["doc_id"].to_pylist(), batch["digest"].to_pylist())
        indices = list({key: i for i, key in enumerate(keys)}.values())
        yield batch if len(indices) == len(batch) else batch.take(indices)


@dataclass(frozen=True)
class _Segments:
    """Token ranges from `start` to `end` around an `anchor`. `row` indexes the batch's texts."""

    row: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    end: np.ndarray
    anchor_hash: np.ndarray

    def take(self, selection: np.ndarray) -> "_Segments":
        return _Segments(*(column[selection] for column in vars(self).values()))

    def single_windows(self, length: int) -> "_Segments":
        """Return one segment per window, anchored at the window's start."""
        counts = self.end - self.start - length + 1
        start = arrays.expand_ranges(self.start, counts)
        row = np.repeat(self.row, counts)
        anchor_hash = np.repeat(self.anchor_hash, counts)
        return _Segments(row, start, start, start + length, anchor_hash)


@dataclass(frozen=True)
class _RepeatRemovalTasks:
    """Executor-side steps. The `home` column packs a text's shard ID and index within the shard."""

    windows: WindowConfig
    index: SuffixIndex
    n_groups: int
    anchor_texts: int

    def list_anchors(self, shard: pa.Table) -> pa.Table:
        """Return a shard's distinct anchors and the number of its texts that contain each."""
        keys = [np.zeros(0, np.uint64)]
        for _, _, segments in self._segments(shard):
            order = np.lexsort((segments.anchor_hash, segments.row))
            distinct = order[
                arrays.find_run_offsets(segments.anchor_hash[order], segments.row)[:-1]
            ]
            keys.append(self._anchor_keys(segments)[distinct])
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        anchors = keys.astype(np.uint32)
        n_texts = counts.astype(np.uint32)
        cells = pack_by_key(
            "bucket", keys >> np.uint64(32), anchors=anchors, n_texts=n_texts
        )
        return pa.table(
            cells.append_column("shard", pa.repeat(shard["shard"][0], len(cells)))
        )

    def find_shared(self, bucket: pa.Table) -> pa.Table:
        """Return each shard's anchors in this bucket that occur in multiple texts."""
        anchors, source_rows = unpack_cells(bucket["anchors"], np.uint32)
        anchor_ids = np.unique(anchors, return_inverse=True)[1]
        n_texts = np.bincount(
            anchor_ids, unpack_cells(bucket["n_texts"], np.uint32)[0]
        )[anchor_ids]
        is_shared = n_texts > 1
        cells = pack_by_key(
            "shard",
            bucket["shard"].to_numpy()[source_rows[is_shared]],
            anchors=anchors[is_shared],
            is_frequent=n_texts[is_shared] > self.anchor_texts,
        )
        return pa.table(
            cells.append_column("bucket", pa.repeat(bucket["bucket"][0], len(cells)))
        )

    def cut_segments(self, shard: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Extract the segments around shared anchors, emitting one per window for frequent anchors.

        A segment that also occurs in an earlier text of the shard is emitted directly as a span to
        remove, identified by a non-null `end`.
        """
        anchors, source_rows = unpack_cells(shared_anchors["anchors"], np.uint32)
        keys = (
            shared_anchors["bucket"].to_numpy().astype(np.uint64)[source_rows]
            << np.uint64(32)
            | anchors
        )
        is_frequent = unpack_cells(shared_anchors["is_frequent"], bool)[0]
        rare_keys = np.sort(keys[~is_frequent])
        frequent_keys = np.sort(keys[is_frequent])
        length = self.windows.length
        earliest = []
        spans = []
        for texts, tokens, segments in self._segments(shard):
            keys = self._anchor_keys(segments)
            rare = segments.take(arrays.isin_sorted(keys, rare_keys))
            frequent = segments.take(
                arrays.isin_sorted(keys, frequent_keys)
            ).single_windows(length)
            for subset, prefix_length in (
                (rare, self.windows.anchor),
                (frequent, length),
            ):
                rows = self._segment_rows(texts, tokens, subset, prefix_length)
                earliest.append(self._earliest([rows], spans))
        if not earliest:
            return pa.table({})
        segments = self._earliest(earliest, spans)
        local_spans = pa.table(pa.concat_batches(spans))
        local_spans = local_spans.append_column(
            "group", pc.shift_right(local_spans["home"], 32)
        )
        return pa.concat_tables(
            [pa.table(segments), local_spans], promote_options="default"
        )

    def match(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a group's repeated spans. Only the earliest of identical segments stays in memory."""
        earliest = []
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            rows = pa.concat_batches(chunk)
            spans = [rows.select(["home", "start", "end"]).drop_null()]
            earliest = [
                self._earliest([*earliest, rows.filter(rows["end"].is_null())], spans)
            ]
            yield from spans
        yield from map(self._match_distinct, earliest)

    def remove(self, shard: pa.Table, spans: pa.Table) -> pa.Table:
        """Remove spans from a shard's texts. A later duplicate of a full text is a single span."""
        shard, spans = _with_text_locations(shard), spans.sort_by("home")
        locations, starts, ends = (
            spans[name].to_numpy() for name in ("home", "start", "end")
        )
        results = []
        for chunk in chunks(shard["text"]):
            texts = shard[chunk]
            tokens = self.windows.tokenize(texts["text"])
            first_location = texts["home"][0].as_py()
            n_tokens = np.diff(tokens.offsets)
            span_slice = slice(
                *np.searchsorted(
                    locations, [first_location, first_location + len(texts)]
                )
            )
            duplicate_rows = np.flatnonzero(
                texts["is_copy"].to_numpy() & (n_tokens >= self.windows.length)
            )
            row = np.concatenate(
                [locations[span_slice] - first_location, duplicate_rows]
            )
            start = np.concatenate([starts[span_slice], np.zeros_like(duplicate_rows)])
            end = np.concatenate([ends[span_slice], n_tokens[duplicate_rows]])
            counts = {
                "doc_id": texts["doc_id"],
                "n_rows": texts["n_rows"],
                "n_tokens": n_tokens,
            }
            results.append(
                pa.table(counts | _remove_spans(tokens, *_merge_spans(row, start, end)))
            )
        return pa.concat_tables(results).combine_chunks()

    def _segments(
        self, shard: pa.Table
    ) -> Iterator[tuple[pa.Table, Tokens, _Segments]]:
        originals = _with_text_locations(shard).filter(~pc.field("is_copy"))
        for chunk in chunks(originals["text"]):
            tokens = self.windows.tokenize(originals["text"][chunk])
            yield originals[chunk], tokens, self.windows.segments(tokens)

    def _anchor_keys(self, segments: _Segments) -> np.ndarray:
        """Pack each anchor's bucket (high 32 bits) and truncated hash (low 32 bits) into a key."""
        bucket = (segments.anchor_hash >> np.uint64(32)) % np.uint64(self.n_groups)
        return bucket << np.uint64(32) | segments.anchor_hash & LOW_32_BITS_MASK

    def _segment_rows(
        self, texts: pa.Table, tokens: Tokens, segments: _Segments, prefix_length: int
    ) -> pa.RecordBatch:
        partition_hashes = self.index.route(tokens, segments.anchor, prefix_length)
        text = extract_binary_slices(
            tokens.data, *tokens.extent(segments.start, segments.end)
        )
        columns = {
            "group": (partition_hashes % np.uint64(self.n_groups)).astype(np.int64),
            "doc_id": texts["doc_id"].fill_null(MAX_DOC_ID).to_numpy()[segments.row],
            "home": texts["home"].to_numpy()[segments.row],
            "start": segments.start - tokens.offsets[segments.row],
            "lead": segments.anchor - segments.start,
            "text": text.cast(pa.binary()),
        }
        return pa.record_batch(columns)

    def _earliest(self, batches: list[pa.RecordBatch], spans: list) -> pa.RecordBatch:
        """Keep each segment only in its earliest document; append later duplicates to `spans`."""
        segments = pa.concat_batches(batches)
        text_ids = segments["text"].dictionary_encode().indices.to_numpy()
        is_duplicate = _occurs_in_earlier_doc(segments["doc_id"].to_numpy(), text_ids)
        duplicates = segments.filter(is_duplicate)
        spans.append(
            _build_span_batch(
                duplicates,
                0,
                np.diff(self.windows.tokenize(duplicates["text"]).offsets),
            )
        )
        return segments.filter(~is_duplicate)

    def _match_distinct(self, segments: pa.RecordBatch) -> pa.RecordBatch:
        """Find the repeated span, if any, in each segment.

        Every window of a segment contains its anchor, so the repeated windows form a single span.
        """
        unique = np.unique_all(segments["text"].dictionary_encode().indices.to_numpy())
        distinct = segments.take(unique.indices)
        tokens = self.windows.tokenize(distinct["text"])
        doc_ids = distinct["doc_id"].to_numpy()
        anchor_offsets = distinct["lead"].to_numpy()
        match_forward, match_backward = self.index.compare(
            tokens, tokens.offsets[:-1] + anchor_offsets
        )
        start = anchor_offsets.copy()
        end = anchor_offsets.copy()
        for n_before in range(self.windows.length - self.windows.anchor + 1):
            n_after = self.windows.length - n_before
            right_ids = match_forward(n_after)
            left_ids = match_backward(n_before)
            candidates = np.flatnonzero((right_ids >= 0) & (left_ids >= 0))
            window_ids = arrays.dense_rank_pairs(
                right_ids[candidates], left_ids[candidates]
            )
            repeated = candidates[
                _occurs_in_earlier_doc(doc_ids[candidates], window_ids)
            ]
            start[repeated] = anchor_offsets[repeated] - n_before
            end[repeated] = np.maximum(
                end[repeated], anchor_offsets[repeated] + n_after
            )
        start = start[unique.inverse_indices]
        end = end[unique.inverse_indices]
        return _build_span_batch(segments, start, end).filter(end > start)


def _with_text_locations(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
    locations = shard["shard"].to_numpy() << 32 | np.arange(len(shard))
    return shard.append_column("home", pa.array(locations))


def _occurs_in_earlier_doc(doc_ids: np.ndarray, class_ids: np.ndarray) -> np.ndarray:
    """Return whether each item's equivalence class contains an item with a smaller document ID."""
    min_doc_ids = np.full(len(class_ids), MAX_DOC_ID)
    np.minimum.at(min_doc_ids, class_ids, doc_ids)
    return doc_ids > min_doc_ids[class_ids]


def _build_span_batch(
    segments: pa.RecordBatch, start: np.ndarray | int, end: np.ndarray
) -> pa.RecordBatch:
    offset = segments["start"].to_numpy()
    return pa.record_batch(
        {"home": segments["home"], "start": offset + start, "end": offset + end}
    )


def _merge_spans(
    row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping spans within each row and return them sorted."""
    starts = np.sort(row << 32 | start)
    ends = np.sort(row << 32 | end)
    is_gap = np.ones(len(row) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _remove_spans(
    tokens: Tokens, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> dict:
    """Remove sorted, disjoint spans and return the `spans` and `kept` columns."""
    byte_start, byte_end = tokens.extent(
        tokens.offsets[row] + start, tokens.offsets[row] + end
    )
    span_offsets = np.searchsorted(row, np.arange(len(tokens.offsets)))
    kept_offsets = (
        tokens.byte_offsets
        - arrays.lengths_to_offsets(byte_end - byte_start)[span_offsets]
    )
    kept_text = to_binary_array(
        np.delete(tokens.data, arrays.expand_ranges(byte_start, byte_end - byte_start)),
        kept_offsets,
    )
    spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
    return {
        "spans": pa.ListArray.from_arrays(span_offsets, spans),
        "kept": kept_text.cast(pa.binary()),
    }
