"""Executor-side NumPy helpers for ragged arrays and hashing."""

from collections.abc import Iterator

import numpy as np

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64) + GOLDEN_RATIO
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def generate_odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate deterministic pseudo-random odd 64-bit multipliers."""
    return mix64(np.arange(count) + (seed << 32)) | np.uint64(1)


def rolling_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of symbols. The high bits are best mixed."""
    hashes = symbols.astype(np.uint64)
    for shift, multiplier in zip(
        _doubling_shifts(window_size), generate_odd_multipliers(64)
    ):
        hashes = hashes[:-shift] * multiplier + hashes[shift:]
    return hashes * GOLDEN_RATIO


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the minimum of each sliding window of `window_size` values."""
    for shift in _doubling_shifts(window_size):
        values = np.minimum(values[:-shift], values[shift:])
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand `(start, length)` ranges into one concatenated index array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each segment of a ragged array to one value. Empty segments yield `fill_value`."""
    non_empty = np.diff(offsets) > 0
    result = np.full((len(non_empty), *values.shape[1:]), fill_value, values.dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return result


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices whose total size is at most `limit`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def dense_rank_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each pair. Values must be small non-negative integers."""
    return np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)[1]


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Check whether each value is present in an array sorted in ascending order."""
    if len(sorted_values) == 0:
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _doubling_shifts(window_size: int) -> Iterator[int]:
    """Yield shifts that grow a window from 1 to `window_size`, at most doubling it each step."""
    current_size = 1
    while current_size < window_size:
        shift = min(current_size, window_size - current_size)
        yield shift
        current_size += shift
