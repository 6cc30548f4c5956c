"""Helpers for packing many small values into fewer rows before a shuffle."""

import numpy as np
import pyarrow as pa

from latentframe.llm.arrays import owners, find_run_offsets
from latentframe.llm.texts import Texts, to_binary_array, flatten


def pack_by_key(
    key_column: str, keys: np.ndarray, /, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per distinct key, packing each column's values into a binary cell.

    This reduces Spark's per-row overhead during a shuffle.
    """
    order = np.argsort(keys, kind="stable")
    offsets = find_run_offsets(keys[order])
    cells = {
        name: to_binary_array(values[order], offsets)
        for name, values in columns.items()
    }
    cells = {name: column.cast(pa.binary()) for name, column in cells.items()}
    return pa.record_batch(
        {key_column: keys[order[offsets[:-1]]].astype(np.int64), **cells}
    )


def unpack_cells(cells: Texts, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary cells into a flat array of values and the source row index of each value."""
    data, offsets = flatten(cells)
    return data.view(dtype), owners(offsets // np.dtype(dtype).itemsize)
