"""Shingle sets, b-bit MinHash signatures and multi-index hash keys, for use on executors."""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow.compute as pc

from latentframe.llm import arrays
from latentframe.llm.texts import Texts, WordTokens, chunks


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and operations for near-duplicate detection.

    Texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `min_percent`. A signature has `chunks` chunks of `chunk_symbols`
    symbols, each a minimum hash truncated to `bits` bits. If two signatures differ in at most
    `max_distance` symbols, then by the pigeonhole principle some chunk differs in at most
    `chunk_errors`, and they share an index key.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bits: int = 16
    chunks: int = 24
    chunk_symbols: int = 6
    chunk_errors: int = 1

    def __post_init__(self):
        if not (1 <= self.bits <= 16 and 0 <= self.chunk_errors < self.chunk_symbols):
            raise ValueError(
                "a symbol has 1 to 16 bits, and a chunk more symbols than errors"
            )

    @property
    def n_symbols(self) -> int:
        """The length of a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance at which the index is guaranteed to find a pair."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_probability(self) -> float:
        """Return the probability that a pair at exactly `min_percent` exceeds `max_distance`."""
        n = self.n_symbols
        p_mismatch = (1 - self.min_percent / 100) * (1 - 2.0**-self.bits)
        distances = range(self.max_distance + 1, n + 1)
        return sum(
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in distances
        )

    def sign(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle counts and a signature matrix with one row per text."""
        shingle_counts = np.zeros(len(texts), np.int64)
        min_hashes = np.zeros((self.n_symbols, len(texts)), np.uint32)
        multipliers = arrays.generate_odd_multipliers(self.n_symbols, seed=1).astype(
            np.uint32
        )
        for text_slice in chunks(texts):
            words = WordTokens(pc.ascii_lower(texts[text_slice]))
            tokens, starts, offsets = self._shingles(words, words.hashes)
            hashes = arrays.mix64(
                arrays.rolling_hashes(tokens, self.shingle_words)[starts]
            )
            shingle_counts[text_slice] = _count_distinct(hashes, offsets)
            non_empty = np.flatnonzero(shingle_counts[text_slice])
            values, segment_starts = hashes.astype(np.uint32), offsets[non_empty]
            min_hashes[:, text_slice.start + non_empty] = [
                np.minimum.reduceat(values * multiplier, segment_starts)
                for multiplier in multipliers
            ]
        return shingle_counts, (
            arrays.mix64(min_hashes.T) >> np.uint64(64 - self.bits)
        ).astype(np.uint16, "C")

    def index_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one key per signature, chunk and choice of `chunk_errors` masked positions."""
        positions = range(self.chunk_symbols)
        masks = list(combinations(positions, self.chunk_errors))
        is_included = np.array(
            [[position not in mask for mask in masks] for position in positions]
        )
        weights = (
            is_included
            * arrays.generate_odd_multipliers(self.chunk_symbols, seed=2)[:, None]
        )
        n_keys = self.chunks * len(masks)
        keys = (signatures.reshape(-1, self.chunk_symbols) @ weights).reshape(
            -1, n_keys
        )
        return arrays.mix64(keys + arrays.generate_odd_multipliers(n_keys, seed=3))

    def link(self, texts: Texts, labels: np.ndarray, origins: np.ndarray) -> np.ndarray:
        """Connect near duplicates and return the minimum label in each text's component.

        Pairs with equal `labels` are already connected and pairs with equal `origins` have
        already been compared, so both are skipped.
        """
        signatures = self.sign(texts)[1]
        index = _MultiIndex(self.index_keys(signatures))
        shingle_sets = self._exact_sets(texts)
        labels = labels.copy()
        for i in index.with_partners():
            candidates = index.earlier_partners(i)
            candidates = candidates[
                (labels[candidates] != labels[i]) & (origins[candidates] != origins[i])
            ]
            distances = (signatures[candidates] != signatures[i]).sum(axis=1)
            candidates = candidates[
                np.argsort(distances)[: np.sum(distances <= self.max_distance)]
            ]
            batch_size = 1
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = 8 * batch_size
                if len(matches := shingle_sets.similar(i, batch, self.min_percent)):
                    merged_labels = np.append(labels[matches], labels[i])
                    labels[np.isin(labels, merged_labels)] = merged_labels.min()
                    candidates = candidates[labels[candidates] != labels[i]]
        return labels

    def _shingles(
        self, words: WordTokens, tokens: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return tokens zero-padded after each text, shingle starts and per-text shingle offsets."""
        lengths = np.diff(words.offsets)
        padding = self.shingle_words - 1
        padded_offsets = arrays.lengths_to_offsets(lengths + padding)
        padded = np.zeros(padded_offsets[-1], tokens.dtype)
        padded[arrays.expand_ranges(padded_offsets[:-1], lengths)] = tokens
        counts = np.maximum(lengths - padding, lengths > 0)
        return (
            padded,
            arrays.expand_ranges(padded_offsets[:-1], counts),
            arrays.lengths_to_offsets(counts),
        )

    def _exact_sets(self, texts: Texts) -> "_ShingleSets":
        """Build exact shingle sets, deriving shingle ids from word ids instead of hashes."""
        words = WordTokens(pc.ascii_lower(texts))
        tokens, starts, offsets = self._shingles(words, words.ids + 1)
        shingle_ids = tokens[starts]
        for position in range(1, self.shingle_words):
            shingle_ids = arrays.dense_rank_pairs(
                shingle_ids, tokens[starts + position]
            )
        members = np.sort(arrays.owners(offsets) << 32 | shingle_ids)
        members = members[arrays.find_run_offsets(members)[:-1]]
        return _ShingleSets(
            members & 0xFFFFFFFF, np.bincount(members >> 32, minlength=len(texts))
        )


class _MultiIndex:
    """An inverted index that buckets texts by index key to find candidate pairs."""

    def __init__(self, keys: np.ndarray):
        text_indices = np.repeat(np.arange(len(keys)), keys.shape[1])
        n_texts = len(keys)
        bucket_ids = np.unique(keys, return_inverse=True)[1].ravel()
        order = np.argsort(bucket_ids * n_texts + text_indices)
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        self._members = text_indices[order]
        self._starts = arrays.find_run_offsets(bucket_ids[order])[bucket_ids].reshape(
            keys.shape
        )
        self._n_earlier = ranks.reshape(keys.shape) - self._starts

    def with_partners(self) -> np.ndarray:
        return np.flatnonzero(self._n_earlier.any(axis=1))

    def earlier_partners(self, text_index: int) -> np.ndarray:
        is_candidate = np.zeros(text_index, bool)
        is_candidate[
            self._members[
                arrays.expand_ranges(
                    self._starts[text_index], self._n_earlier[text_index]
                )
            ]
        ] = True
        return np.flatnonzero(is_candidate)


class _ShingleSets:
    """Per-text sets of shingle ids, stored contiguously in a flat array."""

    def __init__(self, members: np.ndarray, sizes: np.ndarray):
        self._members = members
        self._sizes = sizes
        self._offsets = arrays.lengths_to_offsets(sizes)
        self._marked = np.zeros(members.max(initial=0) + 1, np.int32)

    def similar(
        self, text_index: int, candidates: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Return the `candidates` whose Jaccard similarity to the text is at least `min_percent`."""
        query_shingles = self._members[
            self._offsets[text_index] : self._offsets[text_index + 1]
        ]
        sizes = self._sizes[candidates]
        self._marked[query_shingles] = 1
        hits = self._marked[
            self._members[arrays.expand_ranges(self._offsets[candidates], sizes)]
        ]
        self._marked[query_shingles] = 0
        n_shared = arrays.reduce_segments(
            np.add, hits, arrays.lengths_to_offsets(sizes)
        ).astype(np.int64)
        return candidates[
            100 * n_shared >= min_percent * (len(query_shingles) + sizes - n_shared)
        ]


def _count_distinct(hashes: np.ndarray, offsets: np.ndarray) -> list[int]:
    sorted_segments = (
        np.sort(hashes[start:end]) for start, end in zip(offsets, offsets[1:])
    )
    return [
        np.count_nonzero(segment[1:] != segment[:-1]) + (len(segment) > 0)
        for segment in sorted_segments
    ]
