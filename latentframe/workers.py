"""Memory management for Python workers that run many short tasks during iterative training."""

import ctypes
import gc
import platform

import pyarrow as pa


def freeze_gc_once() -> None:
    """Exclude a worker's existing objects, mostly modules, from garbage collection on first call.

    Spark runs a full collection after every task. Scanning the NumPy, pandas and PyArrow objects
    takes longer than a short task itself.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def release_freed_memory() -> None:
    """Release memory freed by a large task back to the operating system.

    Allocators otherwise retain it for reuse, even while this worker is idle and others are busy.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
