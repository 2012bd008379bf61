"""Memory of the Python workers that run a task's functions.

Workers live on between tasks, and there can be more of them than tasks at a time.
What their allocators keep for later use adds up over all of them.
"""

from __future__ import annotations

import ctypes

import pyarrow as pa


def release_memory() -> None:
    """Return freed memory to the system. Call it after work on large arrays."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)
