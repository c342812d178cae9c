"""Process pages in small batches, so that a Python worker's memory usage does not grow with partition size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession

# The maximum size of an Arrow batch sent to Python, and the cumulative page length at which results are flushed.
_BATCH_BYTES = 2 * 2**20
_SLICE_LENGTH = 2**19

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_in_slices(
    batches: Iterator[tuple[pa.Array, pa.Array]],
    func: Callable[[Any, Any], object],
    result_type: pa.DataType,
) -> Iterator[pa.Array]:
    """Yield ``func(page, arg)`` for each row in slices, since results as Python objects are far larger than the pages."""
    for pages, args in batches:
        results, total_length = [], 0
        for page, arg in zip((page.as_py() for page in pages), args.to_pylist()):
            results.append(func(page, arg))
            total_length += len(page or "")
            if total_length >= _SLICE_LENGTH:
                yield pa.array(results, result_type)
                results, total_length = [], 0
        if results:
            yield pa.array(results, result_type)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batch size for jobs run in this context, unless the session already configures one.

    Each Python operator in a task has its own worker, which would otherwise hold thousands of pages in memory.
    """
    if is_unset := spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_BATCH_BYTES_CONFIG_KEY)
