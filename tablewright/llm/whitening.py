"""PCA whitening of embeddings: center them, project onto the leading principal axes, and scale to unit variance.

Moments are aggregated in Spark. Only the covariance matrix, whose size depends solely on the vector dimension,
is collected to the driver, where ``spectrum`` computes its leading eigenpairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, get, lit, try_sum, when
from pyspark.sql.types import ArrayType, DoubleType, LongType

from tablewright.llm.spectrum import leading_eigenpairs
from tablewright.llm.vectors import is_finite, quantize, stack_vectors
from tablewright.workspace import materialize_as_table


class WhiteningModel(NamedTuple):
    """Parameters fitted on ``n`` vectors: the ``mean``, the principal ``axes`` (one per row) and their ``variances``.

    For integer vectors, the per-dimension ``sums`` are exact, or ``None`` on 64-bit overflow.
    """

    n: int
    sums: list
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(
    df: DataFrame, vector_col: Column | str = "embedding", n_components: int = 16
) -> WhiteningModel:
    """Fit a whitening model on all rows in two passes, using the population covariance (divisor ``n``).

    Null vectors and vectors with a null or non-finite element are skipped. Duplicate rows are not removed.
    Shorter vectors are zero-padded to the length of the longest. Zero-variance directions cannot be whitened,
    so the model may have fewer than ``n_components`` components, and has none for an empty input or a single vector.
    Components with equal variance get orthogonal axes. Other columns are ignored.
    """
    vectors = _select_finite_vectors(df, vector_col)
    by_dim = vectors.selectExpr("posexplode_outer(vector) AS (at, entry)").groupBy("at")
    stats_df = by_dim.agg(
        count("*").alias("n"),
        try_sum("entry").alias("exact"),
        avg("entry").alias("mean"),
    )
    stats_by_dim = {row.at: row for row in stats_df.collect()}
    n = sum(stats_by_dim[dim].n for dim in (None, 0) if dim in stats_by_dim)
    sorted_stats = [stats_by_dim[dim] for dim in sorted(stats_by_dim.keys() - {None})]
    mean = np.array([row.mean * (row.n / n) for row in sorted_stats])
    covariance = _compute_covariance(vectors, mean)
    variances, axes = leading_eigenpairs(covariance, n_components)
    return WhiteningModel(
        n,
        [row.exact for row in sorted_stats],
        mean,
        axes,
        variances,
        float(np.trace(covariance)),
    )


def whiten(vector_col: Column | str, model: WhiteningModel) -> Column:
    """Return the whitened vector, with one element per component, or null if the input is null or non-finite.

    The job fails if a vector is longer than the longest one the model was fitted on.
    """
    mean = model.mean
    projection = model.axes.T / np.sqrt(model.variances)

    @arrow_udf(ArrayType(DoubleType()))
    def project(vectors: pa.Array) -> pa.Array:
        whitened = (stack_vectors(vectors, len(mean)) - mean) @ projection
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * whitened.shape[1]
        return pa.ListArray.from_arrays(
            offsets, whitened.ravel(), mask=vectors.is_null()
        )

    return project(
        when(
            is_finite(vector_col),
            col(vector_col) if isinstance(vector_col, str) else vector_col,
        )
    )


def identity_error(
    df: DataFrame, vector_col: Column | str, model: WhiteningModel
) -> float:
    """Whiten the finite vectors and return the maximum absolute deviation of their covariance from the identity."""
    whitened = _select_finite_vectors(df, vector_col).select(
        whiten("vector", model).alias("vector")
    )
    size = len(model.variances)
    return float(
        np.abs(_compute_covariance(whitened, np.zeros(size)) - np.eye(size)).max(
            initial=0
        )
    )


def whitening_report(
    embeddings: DataFrame, scale: int, zero_point: int = 0, n_components: int = 16
) -> DataFrame:
    """Quantize ``vec_id, embedding`` rows, fit a whitening model on the distinct vectors, and apply it to every row.

    Returns one row per finite vector and 1-based ``component``, with ``vec_id`` and:

    - ``n``: the number of distinct vectors;
    - ``deviation``: the exact squared norm of ``n * vector - sum(distinct vectors)``, or null on 64-bit overflow;
    - ``whitened`` and ``explained``: the whitened coordinate and the component's explained variance ratio;
    - ``identity_error``: the whitening error, measured on the distinct vectors.

    Duplicate rows and rows with a null ID are included. See ``fit_whitening`` for other edge cases.
    """
    valid_df = embeddings.filter(is_finite("embedding"))
    quantized_df = valid_df.select(
        "vec_id", quantize("embedding", scale, zero_point).alias("vector")
    )
    distinct_df = materialize_as_table(quantized_df.select("vector").distinct())
    model = fit_whitening(distinct_df, "vector", n_components)
    explained = lit(model.explained.tolist()).cast("array<double>")
    whitened_df = quantized_df.select(
        "vec_id",
        _center_vector(model).alias("deviation"),
        whiten("vector", model).alias("vector"),
    )
    # With plain ``posexplode``, Spark would evaluate the whitening UDF a second time to check for empty arrays.
    exploded_df = whitened_df.selectExpr(
        "vec_id", "deviation", "posexplode_outer(vector) AS (at, whitened)"
    )
    return exploded_df.filter("at IS NOT NULL").select(
        "vec_id",
        (col("at") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(explained, "at").alias("explained"),
        lit(identity_error(distinct_df, "vector", model)).alias("identity_error"),
    )


def _select_finite_vectors(df: DataFrame, vector_col: Column | str) -> DataFrame:
    return df.select(vector_col).toDF("vector").filter(is_finite("vector"))


def _compute_covariance(vectors: DataFrame, center: np.ndarray) -> np.ndarray:
    """Compute the covariance by summing per-partition Gram matrices of the centered vectors element-wise.

    A leading column of ones provides the row count and the residual mean left by rounding, which is then subtracted.
    """
    size = len(center) + 1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            centered = np.insert(
                stack_vectors(batch["vector"], len(center)) - center, 0, 1, axis=1
            )
            gram += centered.T @ centered
        if gram[0, 0]:
            upper_triangle = gram[np.triu_indices(size)]
            yield pa.record_batch(
                {"cell": np.arange(len(upper_triangle)), "product": upper_triangle}
            )

    partial_df = vectors.mapInArrow(compute_partial_gram, "cell BIGINT, product DOUBLE")
    sums = (
        partial_df.groupBy("cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("cell")["product"]
    )
    moments = np.zeros((size, size))
    if len(sums):
        moments[np.triu_indices(size)] = moments.T[np.triu_indices(size)] = (
            sums.to_numpy() / sums[0].as_py()
        )
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])


def _center_vector(model: WhiteningModel) -> Column:
    """Return the exact squared norm of ``n * vector - sums``, or null on 64-bit overflow.

    int64 arithmetic is exact whenever the result fits, even if an intermediate value wraps around. Rows near the
    limit are checked for overflow with Python's arbitrary-precision integers.
    """
    if None in model.sums:
        return lit(None).cast("long")
    n, sums = model.n, np.array(model.sums, np.int64)

    @arrow_udf(LongType())
    def compute_deviation(vectors: pa.Array) -> pa.Array:
        matrix = stack_vectors(vectors, len(sums))
        squared_norms = ((n * matrix - sums) ** 2).sum(axis=1)
        fits_int64 = np.ones(len(matrix), bool)
        upper_bounds = ((n * (np.abs(matrix - sums // n) + 1.0)) ** 2).sum(axis=1)
        for row in np.flatnonzero(upper_bounds >= 2**62):
            fits_int64[row] = (
                (n * matrix[row].astype(object) - sums.astype(object)) ** 2
            ).sum() < 2**63
        return pa.array(squared_norms, mask=~fits_int64)

    return compute_deviation("vector")
