"""Helpers that reduce the memory footprint of long-lived Python processes."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa


def release_memory() -> None:
    """Release freed memory to the OS. Spark reuses workers, which would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    _trim_heap()


def then_released(elements: Iterable) -> Iterator:
    """Yield all elements, then release freed heap memory to the OS. Intended for tasks that do not use Arrow."""
    yield from elements
    _trim_heap()


def _trim_heap() -> None:
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
