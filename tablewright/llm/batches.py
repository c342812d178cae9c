"""Applies vectorised Python functions to a column in size-bounded slices, regardless of Spark's Arrow batch size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 2**19

_BATCH_BYTES = 2**22
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to the size of a few slices, unless the session already configures a batch size.

    With Spark's default size, several copies of each batch are held off-heap, in the JVM and in every Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def slice_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows whose ``sizes`` sum to at most ``limit``, excluding each slice's first row."""
    cumulative_sizes = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(cumulative_sizes // limit, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one slice of rows at a time. Texts are never split.

    Nulls are passed as empty strings, and invalid UTF-8 bytes as U+FFFD.
    """

    @arrow_udf(from_arrow_type(return_type))
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(pc.binary_length(texts)):
                yield func(texts[row_slice].fill_null(""))

    # Mark the UDF as nondeterministic so Spark doesn't evaluate it a second time for a filter on its result.
    return map_batches.asNondeterministic()(make_valid_utf8(text))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    temp_col = f"record_{uuid.uuid4().hex}"
    temp_df = df.withColumn(temp_col, struct_col)
    field_names = temp_df.schema[temp_col].dataType.names
    return temp_df.withColumns(
        {name: temp_df[temp_col][name] for name in field_names}
    ).drop(temp_col)
