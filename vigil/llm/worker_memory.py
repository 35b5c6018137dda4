"""Memory of Python workers, which live on from stage to stage beside the executor's JVM."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_kept: dict[Hashable, Any] = {}


def keep(key: Hashable, make: Callable[[], Any]) -> Any:
    """``make()``, kept for later tasks of the worker until another key is asked for."""
    if key not in _kept:
        release()
        _kept[key] = make()
        _return_free_memory()
    return _kept[key]


def release() -> None:
    """Drop what the worker keeps, and give its free memory back to the system."""
    if _kept:
        _kept.clear()
        gc.collect()
    _return_free_memory()


def _return_free_memory() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
