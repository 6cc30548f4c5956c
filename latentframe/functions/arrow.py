"""Executor-side conversions between Arrow columns and NumPy arrays."""

import math
import pickle
from collections.abc import Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa


def to_matrix(
    column: pa.Array | pa.ChunkedArray, packed_dtype: type = np.uint8
) -> np.ndarray:
    """Stack equal-length vectors as matrix rows. Binary cells are decoded as `packed_dtype`."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros((0, 0))
    if pa.types.is_list(column.type):
        values = column.flatten().to_numpy(zero_copy_only=False)
    else:
        size = column[0].as_buffer().size
        cells = column.cast(pa.binary(size))
        data = cells.buffers()[1].slice(cells.offset * size, len(cells) * size)
        values = np.frombuffer(data, packed_dtype)
    return values.reshape(len(column), len(values) // len(column))


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a binary cell to avoid Spark's per-element overhead."""
    cell_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(cell_type, len(matrix), [None, data]).cast(pa.binary())


def pack_slices(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Pack the rows between consecutive offsets into one binary cell per slice."""
    values = np.ascontiguousarray(values)
    byte_offsets = (
        row_offsets.astype(np.int64) * values.itemsize * math.prod(values.shape[1:])
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(row_offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_slices(cells: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack cells produced by `pack_slices` into a single flat array."""
    arrays = []
    for chunk in cells.cast(pa.large_binary()).chunks:
        _, offsets, data = chunk.buffers()
        start, end = np.frombuffer(offsets, np.int64)[
            [chunk.offset, chunk.offset + len(chunk)]
        ]
        arrays.append(np.frombuffer(data[start:end], dtype))
    return (
        arrays[0] if len(arrays) == 1 else np.concatenate([np.zeros(0, dtype), *arrays])
    )


class ColumnBuffer:
    """Growable columnar buffer. Chunks are copied on append, so they need not be retained.

    The initial capacity is somewhat above `n_expected` rows. Unused capacity takes no memory.
    """

    def __init__(self, n_expected: int = 0):
        self._room = n_expected * 5 // 4 + 1
        self._length = 0
        self._arrays = {}

    @property
    def columns(self) -> list[np.ndarray]:
        """The buffered columns, each promoted to a dtype that fits all of its chunks."""
        return [array[: self._length] for array in self._arrays.values()]

    def add(self, *chunks: np.ndarray) -> None:
        """Append one chunk per column. All chunks must have the same number of rows."""
        start, self._length = self._length, self._length + len(chunks[0])
        if self._length > self._room:
            self._room = 2 * self._length
        for index, chunk in enumerate(chunks):
            existing = self._arrays.get(index, chunk[:0])
            dtype = np.result_type(existing, chunk)
            if len(existing) < self._room or existing.dtype != dtype:
                self._arrays[index] = np.empty((self._room, *chunk.shape[1:]), dtype)
                self._arrays[index][:start] = existing[:start]
            self._arrays[index][start : self._length] = chunk


def downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    """Cast an array to float32 if the cast is lossless, otherwise return it unchanged."""
    with np.errstate(over="ignore"):
        downcast = values.astype(np.float32, copy=False)
    return downcast if np.array_equal(downcast, values) else values


def to_batch(columns: Mapping[str, Any], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch that conforms to `schema`. Matrices become vector columns."""
    arrays = [_to_array(columns[field.name], field.type) for field in schema]
    return pa.record_batch(arrays, schema=schema)


def serialize_cell(value: Any) -> bytes:
    """Pickle arrays, or plain containers of arrays, into a binary cell for a downstream stage."""
    return pickle.dumps(value, protocol=pickle.HIGHEST_PROTOCOL)


def deserialize_cells(cells: pa.Array | pa.ChunkedArray) -> Iterator[Any]:
    """Lazily unpickle a column of cells produced by `serialize_cell`."""
    return (pickle.loads(cell.as_buffer()) for cell in cells)


def _to_array(values: Any, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, np.ndarray) and values.ndim == 2:
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        values = pa.ListArray.from_arrays(offsets, values.ravel())
    if isinstance(values, pa.Array):
        return values.cast(arrow_type)
    return pa.array(values, arrow_type)
