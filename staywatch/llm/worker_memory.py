"""Release Python worker memory, since Spark reuses workers across stages and jobs."""

from __future__ import annotations

import ctypes
import functools
import gc
import sys
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Generic, TypeVar

import pyarrow as pa

IDLE_SECONDS = 2.0

Kept = TypeVar("Kept")


def release_unused() -> None:
    """Release unused memory held by the Arrow and libc allocators back to the OS."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


class IdleTimeoutCache(Generic[Kept]):
    """Caches one expensive object across tasks, evicting it after ``IDLE_SECONDS`` unused."""

    def __init__(self, factory: Callable[[str], Kept]):
        self._made = functools.lru_cache(maxsize=1)(factory)
        self._expiry: threading.Timer | None = None

    @contextmanager
    def borrowed(self, key: str) -> Iterator[Kept]:
        """Yield the cached object for ``key``, creating it on a cache miss."""
        if self._expiry:
            self._expiry.cancel()
        try:
            yield self._made(key)
        finally:
            release_unused()
            self._expiry = threading.Timer(IDLE_SECONDS, self._drop)
            self._expiry.daemon = True
            self._expiry.start()

    def _drop(self) -> None:
        self._made.cache_clear()
        gc.collect()
        release_unused()
