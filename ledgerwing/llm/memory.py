"""Release a Python worker's unused memory to the operating system.

Spark reuses workers across tasks, and their allocators retain memory freed by NumPy and Arrow.
Without an explicit release, every idle worker on an executor stays at its peak memory usage.
"""

import ctypes
import sys

import pyarrow as pa


def release_memory() -> None:
    """Return unused allocator pages to the operating system."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def released(result: pa.Table) -> pa.Table:
    """Release the memory used to compute a group's result, then return the result unchanged."""
    release_memory()
    return result
