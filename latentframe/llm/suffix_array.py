"""Deduplicate byte substrings using suffix arrays sorted by hash comparison.

Polynomial prefix hashes give the hash of any substring in constant time, so binary search finds
the longest common prefix (LCP) of two suffixes in logarithmic time. Mergesort uses this comparison
to order the suffixes. The result is then verified against the raw bytes and rebuilt with another
base if there was a hash collision.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from latentframe.llm.arrays import mix64, generate_odd_multipliers, expand_ranges
from latentframe.llm.repeats import MatchLengthFn, WindowConfig, remove_repeats
from latentframe.llm.texts import ByteTokens

# Thue-Morse strings of 1,024 bytes or more collide modulo 2**64 for every base.
MAX_MIN_BYTES = 1000
HASH_BASES = tuple(generate_odd_multipliers(8, seed=9).tolist())
STRIDE_FACTOR = 4


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every window of `min_bytes` bytes that also occurs under a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `n_bytes`, `spans` (the maximal removed ranges, end
    exclusive) and `kept` (the remaining bytes). Text is read as UTF-8 bytes, so a span boundary
    may split a multi-byte character.

    Null text is treated as empty. Matches never cross document boundaries, and rows with the same
    id are not deduplicated against each other. Null ids sort last. Other columns are ignored, and
    empty input produces an empty result. A task needs about 40 bytes of memory per byte of its
    longest text.
    """
    if min_bytes > MAX_MIN_BYTES:
        raise ValueError(f"min_bytes may be at most {MAX_MIN_BYTES}")
    deduplicated = remove_repeats(
        docs, WindowConfig(ByteTokens, min_bytes), _SuffixArrays()
    )
    return deduplicated.withColumnRenamed("n_tokens", "n_bytes")


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffix indices (`order`) and the LCP lengths of adjacent suffixes (`common`)."""

    order: np.ndarray
    common: np.ndarray

    @classmethod
    def build(
        cls,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        bases: Iterable[int] = HASH_BASES,
    ) -> "SuffixArray":
        """Sort the suffixes `data[start:end]`, trying the odd `bases` until verification passes."""
        for base in bases:
            suffixes = _HashedSuffixes(data, starts, ends - starts, base)
            order = _mergesort(len(starts), suffixes.precedes)
            lcp = suffixes.common_extension(order[:-1], order[1:])
            if suffixes.verify(order[:-1], order[1:], lcp):
                return cls(order, lcp)
        raise ArithmeticError("suffix hashes collided under every base")

    def intervals(self, length: int) -> np.ndarray:
        """Group suffixes by their first `length` bytes and return interval ids, or -1 if unique."""
        interval_ids = np.zeros(len(self.order), np.int64)
        interval_ids[self.order[1:]] = np.cumsum(self.common < length)
        return np.where(np.bincount(interval_ids)[interval_ids] > 1, interval_ids, -1)


class _SuffixArrays:
    """Partitions suffixes by prefix hash and builds forward and backward suffix arrays per group."""

    def route(self, tokens: ByteTokens, starts: np.ndarray, length: int) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset, multiplier in enumerate(generate_odd_multipliers(length)):
            hashes += tokens.data[starts + offset] * multiplier
        return mix64(hashes)

    def compare(
        self, tokens: ByteTokens, anchors: np.ndarray
    ) -> tuple[MatchLengthFn, MatchLengthFn]:
        data, offsets = tokens.data, tokens.offsets
        forward = SuffixArray.build(data, anchors, offsets[1:])
        backward = SuffixArray.build(
            data[::-1], len(data) - anchors, len(data) - offsets[:-1]
        )
        return forward.intervals, backward.intervals


class _HashedSuffixes:
    """Vectorized suffix comparison using polynomial hashes modulo 2**64."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        self._data = np.append(data, np.uint8(0))
        self._starts, self._lengths = starts, lengths
        max_length = int(lengths.max(initial=0))
        self._steps = [1 << bit for bit in reversed(range(max_length.bit_length()))]
        self._powers = _powers(base, max_length + 1)
        # Vectorized Horner's rule: prefix-sum the bytes weighted by inverse powers, then rescale.
        self._prefixes = _powers(pow(base, -1, 2**64), len(data) + 1)
        self._prefixes[0] = 0
        self._prefixes[1:] *= data
        np.cumsum(self._prefixes, out=self._prefixes)
        self._prefixes *= _powers(base, len(data) + 1)

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair, using binary search on prefix hashes."""
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        left = self._starts[left]
        right = self._starts[right]
        hashes = self._prefixes
        hash_diff = hashes[left] - hashes[right]
        lcp = np.zeros_like(max_lcp)
        for step in self._steps:
            candidate = np.minimum(lcp + step, max_lcp)
            is_match = (
                hashes[left + candidate] - hashes[right + candidate]
                == hash_diff * self._powers[candidate]
            )
            np.maximum(lcp, candidate * is_match, out=lcp)
        return lcp

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix sorts strictly before the corresponding right suffix."""
        lcp = self.common_extension(left, right)
        return self._symbol(left, lcp) < self._symbol(right, lcp)

    def verify(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw data that adjacent suffixes share `lcp` bytes and are in order."""
        prefixes = [
            self._data[expand_ranges(self._starts[side], lcp)] for side in (left, right)
        ]
        in_order = self._symbol(left, lcp) <= self._symbol(right, lcp)
        return np.array_equal(*prefixes) and bool(in_order.all())

    def _symbol(self, suffixes: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Return one plus the byte value at `offset`, or 0 at the end of the suffix."""
        return (self._data[self._starts[suffixes] + offset] + np.int16(1)) * (
            offset < self._lengths[suffixes]
        )


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)


def _mergesort(
    count: int, less_than: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Argsort with a stable bottom-up mergesort, vectorized over all run pairs of the same width.

    Binary search finds the insertion point of each left-run item in the right run. Evenly spaced
    items are searched first to narrow the bounds for the rest, so each merge takes a linear number
    of comparisons.
    """
    positions = np.arange(count)
    order = np.arange(count)
    width = 1
    while width < count:
        is_left = positions & width == 0
        left = positions[is_left]
        right_starts = np.minimum(left - left % width + width, count)
        low = right_starts.copy()
        high = np.minimum(right_starts + width, count)
        stride = 2 * width
        while stride > 1:
            stride = max(stride // STRIDE_FACTOR, 1)
            active = np.arange(0, len(left), stride)
            while len(active := active[low[active] < high[active]]):
                middle = (low[active] + high[active]) // 2
                is_after = less_than(order[middle], order[left[active]])
                low[active[is_after]] = middle[is_after] + 1
                high[active[~is_after]] = middle[~is_after]
            low = np.maximum.accumulate(low)
            high = np.minimum.accumulate(high[::-1])[::-1]
        from_left = np.zeros(count, bool)
        merged = np.empty_like(order)
        from_left[left + low - right_starts] = True
        merged[from_left], merged[~from_left] = order[is_left], order[~is_left]
        order, width = merged, 2 * width
    return order
