"""Memory management for Python workers, which are reused across tasks and operators."""

import ctypes
import sys
from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

from tablegate.sources.workspace import distribute_package

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**23

_Value = TypeVar("_Value")
_worker_cache: dict[Hashable, object] = {}
_used_keys: set[Hashable] = set()


def prepare(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless it is already set.

    Each batch of texts is copied several times off-heap in transit, and the default batch size is
    tuned for rows that are a hundred times shorter.
    """
    distribute_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def kept(factory: Callable[[Hashable], _Value], argument: Hashable) -> _Value:
    """Return ``factory(argument)``, cached in this worker until a batch ends without using it."""
    key = factory, argument
    if key not in _worker_cache:
        _worker_cache[key] = factory(argument)
    _used_keys.add(key)
    return _worker_cache[key]


def end_batch() -> None:
    """Evict cache entries that this batch did not use and release freed memory to the OS."""
    for key in _worker_cache.keys() - _used_keys:
        del _worker_cache[key]
    _used_keys.clear()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
