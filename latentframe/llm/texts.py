"""Executor-side utilities that convert text batches to flat arrays of bytes, code points or words."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latentframe.llm.arrays import (
    iter_bounded_slices,
    mix64,
    lengths_to_offsets,
    expand_ranges,
    reduce_segments,
)

CHUNK_BYTES = 256 * 1024
TEXT_OVERHEAD_BYTES = 32

Texts = pa.Array | pa.ChunkedArray


def chunks(texts: Texts, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, about `chunk_bytes` per slice, to limit task memory usage."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return iter_bounded_slices(sizes + TEXT_OVERHEAD_BYTES, chunk_bytes)


def flatten(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of all texts, treating nulls as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ragged data in an Arrow binary array without copying it."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_binary_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Copy possibly overlapping ranges of `data` into an Arrow binary array."""
    lengths = ends - starts
    chunk_slices = iter_bounded_slices(lengths, CHUNK_BYTES)
    gathered = [
        data[expand_ranges(starts[chunk], lengths[chunk])] for chunk in chunk_slices
    ]
    return to_binary_array(
        np.concatenate([data[:0], *gathered]), lengths_to_offsets(lengths)
    )


def to_code_points(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of all texts, treating nulls as empty."""
    utf32_bytes = flatten(texts)[0].tobytes().decode().encode("utf-32-le")
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return np.frombuffer(utf32_bytes, np.uint32), lengths_to_offsets(lengths)


def dictionary_encode_incremental(
    unique_values: pa.Array, dictionary: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return each value's index in the extended dictionary, and the new values to append to it."""
    matches = pc.index_in(dictionary, unique_values)
    indices = np.full(len(unique_values), -1)
    indices[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
    new_values = unique_values.filter(indices < 0)
    indices[indices < 0] = len(dictionary) + np.arange(len(new_values))
    return indices, new_values


class ByteTokens:
    """Texts tokenized into bytes. Text `i` spans tokens `offsets[i]:offsets[i + 1]`."""

    def __init__(self, texts: Texts):
        self.data, self.byte_offsets = flatten(texts)
        self.offsets = self.byte_offsets
        self.hashes = self.data

    def extent(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert token ranges to byte ranges."""
        return starts, ends


class WordTokens:
    """Texts tokenized into words by splitting on ASCII whitespace.

    Text `i` spans words `offsets[i]:offsets[i + 1]`.
    """

    def __init__(self, texts: Texts):
        self.data, self.byte_offsets = flatten(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[self.byte_offsets] = False
        self._starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self._ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self._starts, self.byte_offsets)

    def extent(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty word ranges to byte ranges."""
        return self._starts[starts], self._ends[ends - 1]

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words in this batch."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        data, offsets = flatten(self.vocabulary)
        positions = expand_ranges(
            np.zeros(len(offsets) - 1, np.int64), np.diff(offsets)
        )
        return mix64(reduce_segments(np.add, mix64(positions << 8 | data), offsets))[
            self.ids
        ]

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        words = to_binary_array(
            self.data[self._in_word], lengths_to_offsets(self._ends - self._starts)
        )
        return words.dictionary_encode()


Tokens = ByteTokens | WordTokens
