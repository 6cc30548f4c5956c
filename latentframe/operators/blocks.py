"""Map and reduce operations over a vector DataFrame, processed in dense row blocks.

Spark partitions the rows and each task reads them as NumPy matrices. Vectors are stored in the
`features` column, either as `array<double>` or, for images, as one unsigned byte per value.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from latentframe.frames import get_parallelism
from latentframe.functions.arrow import (
    serialize_cell,
    downcast_if_lossless,
    deserialize_cells,
    to_batch,
    to_matrix,
)
from latentframe.limits import COLLECT_BYTES
from latentframe.session import limit_arrow_batch_size
from latentframe.storage import persisted
from latentframe.workers import freeze_gc_once

BLOCK_VALUES = 4_000_000
# Aggregations benefit from large blocks. Row-wise transforms do not, so they use smaller ones.
MAPPED_VALUES = 250_000
MIN_TASK_VALUES = 250_000
PIECE_BYTES = 2 * 1024 * 1024
TASK_RESULT_BYTES = 4096
FAN_IN = 32
CELLS_SCHEMA = "n_rows bigint, cell binary"

# Values of the `part` column to filter on, such as training folds. None selects all rows.
Parts = tuple[int, ...] | None
Batches = Iterable[pa.RecordBatch]
T = TypeVar("T")


@dataclass(frozen=True)
class Block:
    """A batch of rows, held as a feature matrix plus the remaining columns."""

    values: np.ndarray
    columns: Mapping[str, pa.Array]

    def __len__(self) -> int:
        return len(self.values)

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name].to_numpy(zero_copy_only=False)

    @property
    def features(self) -> np.ndarray:
        """The feature matrix as float64, with one vector per row."""
        return self.values.astype(np.float64, copy=False)

    def only(self, parts: Parts) -> "Block":
        """Filter the block to rows in the given parts."""
        if parts is None:
            return self
        mask = np.isin(self["part"], list(parts))
        if mask.all():
            return self
        columns = {name: column.filter(mask) for name, column in self.columns.items()}
        return Block(self.values[mask], columns)


def map_blocks(
    rows: DataFrame,
    map_fn: Callable[[Block], Mapping[str, Any]],
    added_schema: str,
    keep_features: bool = False,
) -> DataFrame:
    """Apply `map_fn` to each block and append the columns declared in `added_schema` (DDL).

    `features` is dropped unless `keep_features` is set or the column is recomputed.
    """
    passthrough_df = rows if keep_features else rows.drop("features")
    schema = StructType([*passthrough_df.schema, *StructType.fromDDL(added_schema)])
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks_from_rows(batches, MAPPED_VALUES):
            columns = {"features": block.values, **block.columns, **map_fn(block)}
            yield to_batch(columns, arrow_schema)

    return rows.mapInArrow(map_partition, schema)


class Blocks:
    """A DataFrame of fixed-width vectors that can be aggregated into model-sized results."""

    def __init__(self, rows: DataFrame, width: int):
        self.width = width
        self._rows = rows
        self._read = _iter_blocks_from_rows

    @cached_property
    def n_rows(self) -> int:
        """The number of vectors."""
        return self._rows.count()

    @contextmanager
    def cached(self) -> Iterator["Blocks"]:
        """Cache the data as serialized blocks for the duration of an iterative fit.

        Repartitions if there are too few partitions to use the available cores, and coalesces
        small partitions. Vectors are downcast to float32 when that is lossless.
        """
        read_blocks = self._read

        def serialize_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
            for block in read_blocks(batches):
                value_type = block.values.dtype
                values = (
                    downcast_if_lossless(block.values)
                    if value_type == np.float64
                    else block.values
                )
                cell = serialize_cell((values, value_type, block.columns))
                yield pa.record_batch({"n_rows": [len(block)], "cell": [cell]})

        with ExitStack() as stack:
            cells = stack.enter_context(
                persisted(self._rows.mapInArrow(serialize_blocks, CELLS_SCHEMA))
            )
            n_cells, n_rows = (
                cells.agg(count("*"), F.sum("n_rows")).fillna(0).collect()[0]
            )
            n_partitions = cells.rdd.getNumPartitions()
            max_partitions = (
                min(math.ceil(n_rows * self.width / MIN_TASK_VALUES), n_cells) or 1
            )
            n_tasks = min(max_partitions, get_parallelism(cells))
            if n_tasks > 2 * n_partitions:
                cells = stack.enter_context(persisted(cells.repartition(n_tasks)))
            elif max_partitions < n_partitions:
                cells = cells.coalesce(max_partitions)
            yield _PackedBlocks(cells, self.width, n_rows)

    def sum(
        self,
        map_fn: Callable[[Block], np.ndarray],
        shape: tuple[int, ...],
        max_tasks: int | None = None,
    ) -> np.ndarray:
        """Map each block to an array of the given shape and sum the arrays in a single pass.

        Set `max_tasks` when a task's result would otherwise be larger than its input.
        """
        n_bytes = 8 * math.prod(shape)
        n_pieces = max(math.ceil(n_bytes / PIECE_BYTES), 1)

        def map_and_split(block: Block) -> list[np.ndarray]:
            return np.array_split(np.ravel(map_fn(block)), n_pieces)

        pieces = self._combine(map_and_split, np.add, n_bytes, max_tasks)
        return np.concatenate(pieces).reshape(shape) if pieces else np.zeros(shape)

    def reduce(
        self, map_fn: Callable[[Block], T], merge_fn: Callable[[T, T], T], n_bytes: int
    ) -> T | None:
        """Reduce per-block values of at most `n_bytes` each. Return None if there are no rows."""
        pieces = self._combine(lambda block: [map_fn(block)], merge_fn, n_bytes, None)
        return pieces[0] if pieces else None

    @cached_property
    def _n_partitions(self) -> int:
        return self._rows.rdd.getNumPartitions()

    def _combine(
        self,
        map_fn: Callable[[Block], list],
        merge_fn: Callable,
        n_bytes: int,
        max_tasks: int | None,
    ) -> list:
        """Merge lists element-wise per partition, then tree-reduce until they can be collected."""
        read_blocks = self._read
        schema = "task int, piece int, cell binary"

        def reduce_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            freeze_gc_once()
            acc = []
            for block in read_blocks(batches):
                acc = list(map(merge_fn, acc, map_fn(block))) if acc else map_fn(block)
            for piece, value in enumerate(acc):
                yield _build_piece_batch(TaskContext.get().partitionId(), piece, value)

        def merge_partials(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            task, piece = (value.as_py() for value in key)
            return pa.table(
                _build_piece_batch(
                    task, piece, reduce(merge_fn, deserialize_cells(group["cell"]))
                )
            )

        rows, n_tasks = self._rows, self._n_partitions
        if max_tasks is not None and max_tasks < n_tasks:
            rows = rows.coalesce(max_tasks)
            n_tasks = max_tasks
        partials = rows.mapInArrow(reduce_partition, schema)
        while n_tasks > 1 and n_tasks * (
            n_bytes + TASK_RESULT_BYTES
        ) > COLLECT_BYTES.of(rows):
            n_tasks = math.ceil(n_tasks / FAN_IN)
            partials = partials.withColumn("task", F.col("task") % n_tasks)
            partials = partials.groupBy("task", "piece").applyInArrow(
                merge_partials, schema
            )

        with limit_arrow_batch_size(partials):
            collected = partials.collect()
        totals = {}
        for _, piece, cell in collected:
            value = pickle.loads(cell)
            totals[piece] = merge_fn(totals[piece], value) if piece in totals else value
        return [totals[piece] for piece in sorted(totals)]


class _PackedBlocks(Blocks):
    """Blocks serialized as one binary cell each, avoiding per-value conversion on every pass."""

    def __init__(self, cells: DataFrame, width: int, n_rows: int):
        super().__init__(cells, width)
        self.n_rows = n_rows
        self._read = _iter_blocks_from_cells


def _build_piece_batch(task: int, piece: int, value: Any) -> pa.RecordBatch:
    keys = {
        "task": pa.array([task], pa.int32()),
        "piece": pa.array([piece], pa.int32()),
    }
    return pa.record_batch({**keys, "cell": [serialize_cell(value)]})


def _iter_blocks_from_rows(
    batches: Batches, n_values: int = BLOCK_VALUES
) -> Iterator[Block]:
    for batch in batches:
        values, extra_cols = to_matrix(batch["features"]), batch.drop_columns(
            "features"
        )
        size = max(n_values // max(values.shape[1], 1), 1)
        for start in range(0, len(values), size):
            columns = {
                col: extra_cols[col].slice(start, size)
                for col in extra_cols.schema.names
            }
            yield Block(values[start : start + size], columns)


def _iter_blocks_from_cells(batches: Batches) -> Iterator[Block]:
    for batch in batches:
        for values, value_type, columns in deserialize_cells(batch["cell"]):
            yield Block(values.astype(value_type, copy=False), columns)
