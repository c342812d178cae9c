"""Validate and quantize embedding vectors in Spark, and stack them into matrices within a task."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    floor,
    format_string,
    greatest,
    lit,
    raise_error,
    transform,
    when,
)


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite elements. Never returns null."""
    # Unlike a lambda, array_contains supports codegen. It returns null if there is no match and any element is null.
    elements = (col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    has_nan, has_pos_inf, has_neg_inf = (
        array_contains(elements, value) for value in (math.nan, math.inf, -math.inf)
    )
    return coalesce(~(has_nan | has_pos_inf | has_neg_inf), lit(False))


def quantize(vector: Column | str, scale: int, zero_point: int = 0) -> Column:
    """Quantize each finite ``x`` to the long ``floor(scale * x) + zero_point``. Values over 62 bits fail the job."""
    max_abs = greatest(
        array_max(vector).cast("double"), -array_min(vector).cast("double")
    )
    quantized = transform(
        vector, lambda x: floor(x.cast("double") * scale) + zero_point
    )
    overflow_error = raise_error(
        format_string("an entry of size %s is too large to quantize", max_abs)
    )
    return when(max_abs * abs(scale) >= 2.0**62, overflow_error).otherwise(quantized)


def stack_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors as the rows of a matrix. Null elements become zero, and short or null vectors are zero-padded."""
    elements = vectors.flatten().fill_null(0).to_numpy()
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    if (lengths == width).all():
        return elements.reshape(len(vectors), width)
    if lengths.max() > width:
        raise ValueError(
            f"a vector has {lengths.max()} entries, and at most {width} were expected"
        )
    matrix = np.zeros((len(vectors), width), elements.dtype)
    matrix[np.arange(width) < lengths[:, None]] = elements
    return matrix
