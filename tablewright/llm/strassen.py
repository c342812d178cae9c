"""Exact integer matrix multiplication with Strassen's algorithm: seven half-size products instead of eight."""

from __future__ import annotations

import numpy as np

# Below this dimension, the extra additions cost more than the multiplication they save.
LEAF_SIDE = 16


def multiply(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIDE
) -> np.ndarray:
    """Compute ``left @ right`` in int64 for matrices of any compatible shapes.

    Both inputs are zero-padded so that every dimension is even at each recursion level. The algorithm only adds,
    subtracts and multiplies, so any entry that fits in 64 bits is exact even if an intermediate sum overflows.
    """
    (n_rows, n_inner), n_columns = left.shape, right.shape[1]
    depth = max((min(n_rows, n_inner, n_columns) // leaf_size).bit_length() - 1, 0)
    return _multiply_recursive(
        _pad_to_multiple(left, 2**depth), _pad_to_multiple(right, 2**depth), depth
    )[:n_rows, :n_columns]


def _pad_to_multiple(matrix: np.ndarray, multiple: int) -> np.ndarray:
    padded = np.zeros([dim + -dim % multiple for dim in matrix.shape], np.int64)
    padded[: matrix.shape[0], : matrix.shape[1]] = matrix
    return padded


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    row, column = (dim // 2 for dim in matrix.shape)
    return (
        matrix[:row, :column],
        matrix[:row, column:],
        matrix[row:, :column],
        matrix[row:, column:],
    )


def _multiply_recursive(left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
    if not depth:
        return np.einsum("ik,kj->ij", left, right)
    (a11, a12, a21, a22), (b11, b12, b21, b22) = _split_quadrants(
        left
    ), _split_quadrants(right)
    m1 = _multiply_recursive(a11 + a22, b11 + b22, depth - 1)
    m2 = _multiply_recursive(a21 + a22, b11, depth - 1)
    m3 = _multiply_recursive(a11, b12 - b22, depth - 1)
    m4 = _multiply_recursive(a22, b21 - b11, depth - 1)
    m5 = _multiply_recursive(a11 + a12, b22, depth - 1)
    m6 = _multiply_recursive(a21 - a11, b11 + b12, depth - 1)
    m7 = _multiply_recursive(a12 - a22, b21 + b22, depth - 1)
    product = np.empty((len(left), right.shape[1]), np.int64)
    c11, c12, c21, c22 = _split_quadrants(product)
    np.add(m1 + m4, m7 - m5, out=c11)
    np.add(m3, m5, out=c12)
    np.add(m2, m4, out=c21)
    np.add(m1 - m2, m3 + m6, out=c22)
    return product
