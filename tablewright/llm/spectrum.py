"""Compute the leading eigenpairs of a covariance matrix using spectrum slicing and Rayleigh quotient iteration.

By Sylvester's law of inertia, the number of positive pivots in the LDL^T factorization of ``V - shift * I`` equals
the number of eigenvalues of ``V`` above the shift. These counts are used first to isolate each eigenvalue in its own
interval, and then to verify that the computed eigenpair has the expected index.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Components that explain less than this fraction of the total variance are indistinguishable from rounding error.
NEGLIGIBLE_SHARE = 1e-11

_EPSILON = float(np.finfo(np.float64).eps)
# Each iteration at least halves the interval, so this is enough to reach the limit of double precision.
_MAX_ITERATIONS = 80
# Multipliers of the base tolerance, tried in order until an eigenvalue's index can be verified.
_COARSENING_FACTORS = (1, 4, 16, 64, 256)


class Spectrum(NamedTuple):
    """Eigenvalues in descending order, with unit eigenvectors as rows. Each vector's largest entry is positive."""

    values: np.ndarray
    vectors: np.ndarray


class _Tridiagonal:
    """A symmetric matrix reduced to tridiagonal form by Householder reflections, which preserve its eigenvalues.

    Row ``i`` has subdiagonal ``couplings[i]`` and superdiagonal ``couplings[i + 1]``. The first and last are 0.
    """

    def __init__(self, matrix: np.ndarray):
        submatrix, self._mirrors = matrix, []
        self.diagonal = np.zeros(len(matrix))
        self.couplings = np.zeros(len(matrix) + 1)
        for row in range(len(matrix)):
            self.diagonal[row], reflector, submatrix = (
                submatrix[0, 0],
                submatrix[1:, 0].copy(),
                submatrix[1:, 1:],
            )
            if (norm := np.linalg.norm(reflector)) > _EPSILON**2:
                self.couplings[row + 1] = -math.copysign(norm, reflector[0])
                reflector[0] -= self.couplings[row + 1]
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = 2 * (product - (reflector @ product) * reflector)
                submatrix = submatrix - np.column_stack(
                    [reflector, update]
                ) @ np.vstack([update, reflector])
                self._mirrors.append(reflector)

    def times(self, vector: np.ndarray) -> np.ndarray:
        left = self.couplings[:-1] * np.roll(vector, 1)
        right = self.couplings[1:] * np.roll(vector, -1)
        return left + self.diagonal * vector + right

    def reflect_back(self, vectors: np.ndarray) -> np.ndarray:
        """Back-transform eigenvectors (one per row) of the tridiagonal matrix to those of the original matrix."""
        transformed = vectors.copy()
        for reflector in reversed(self._mirrors):
            trailing = transformed[:, -len(reflector) :]
            trailing -= np.outer(trailing @ reflector, 2 * reflector)
        return transformed


class Inertia:
    """Counts the eigenvalues of a symmetric matrix above a given shift.

    The matrix is tridiagonalized once and stored as ``reduced``. Each shifted LDL^T factorization then takes linear
    time, and the pivot signs are reliable without pivoting.
    """

    def __init__(self, matrix: np.ndarray):
        self.reduced = _Tridiagonal(matrix)
        self._rows = list(
            zip(self.reduced.diagonal.tolist(), (self.reduced.couplings**2).tolist())
        )

    def above(self, shift: float) -> int:
        """Count the positive pivots of the shifted matrix. A zero pivot is treated as slightly negative."""
        n_positive, pivot = 0, 1.0
        for diagonal, off_diagonal_squared in self._rows:
            pivot = diagonal - shift - off_diagonal_squared / pivot or -(_EPSILON**2)
            n_positive += pivot > 0
        return n_positive


class _EigenvalueInterval:
    """An interval that brackets the ``k``-th largest eigenvalue of a matrix with trace 1."""

    def __init__(self, inertia: Inertia, k: int, resolution: float):
        self._inertia = inertia
        self._number = k
        self.resolution = resolution
        self._low, self._high = 0.0, 1 + resolution

    @property
    def middle(self) -> float:
        return (self._low + self._high) / 2

    def holds(self, value: float) -> bool:
        return self._low - self.resolution <= value <= self._high + self.resolution

    def halve(self) -> None:
        if self._inertia.above(self.middle) >= self._number:
            self._low = self.middle
        else:
            self._high = self.middle

    def isolate(self) -> None:
        """Bisect until the interval contains a single eigenvalue or is no wider than ``resolution``."""
        count_above = self._inertia.above
        while (
            count_above(self._low) - count_above(self._high) > 1
            and self._high - self._low > self.resolution
        ):
            self.halve()

    def certifies(self, value: float) -> bool:
        """Check by inertia counts that ``value`` is within ``resolution`` of the ``k``-th largest eigenvalue."""
        count_above = self._inertia.above
        return (
            count_above(value + self.resolution)
            < self._number
            <= count_above(value - self.resolution)
        )


def leading_eigenpairs(covariance: np.ndarray, max_components: int) -> Spectrum:
    """Return up to ``max_components`` leading eigenpairs whose eigenvalues exceed ``NEGLIGIBLE_SHARE`` of the trace.

    Repeated eigenvalues are listed with their multiplicity and get orthogonal vectors. The result is deterministic.
    """
    size = len(covariance)
    trace = float(np.trace(covariance))
    matrix = covariance / trace if trace > 0 else np.zeros((size, size))
    inertia = Inertia(matrix)
    rng = np.random.default_rng(0)
    values, vectors = [], np.empty((0, size))
    for k in range(1, min(max_components, inertia.above(NEGLIGIBLE_SHARE)) + 1):
        value, vector = _compute_eigenpair(
            inertia, k, rng.standard_normal(size), vectors
        )
        values.append(value * trace)
        vectors = np.vstack([vectors, vector])
    components = inertia.reduced.reflect_back(vectors)
    for component in components:
        component /= math.copysign(
            np.linalg.norm(component), component[np.abs(component).argmax()]
        )
    return Spectrum(np.minimum.accumulate(values), components)


def _compute_eigenpair(
    inertia: Inertia, k: int, guess: np.ndarray, basis: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the ``k``-th eigenpair, given the previously computed eigenvectors in ``basis``.

    In a tight cluster of eigenvalues, an earlier index may already have converged to this eigenvector. The remaining
    eigenpair is then a few multiples of the tolerance away, so the tolerance is relaxed to accept it instead.
    """
    for factor in _COARSENING_FACTORS:
        interval = _EigenvalueInterval(
            inertia, k, resolution=factor * (32 + len(guess)) * _EPSILON
        )
        interval.isolate()
        if eigenpair := _run_rayleigh_iteration(
            inertia.reduced, interval, guess, basis
        ):
            return eigenpair
    raise ArithmeticError("the inertia counts do not confirm an eigenvalue")


def _run_rayleigh_iteration(
    matrix: _Tridiagonal,
    interval: _EigenvalueInterval,
    vector: np.ndarray,
    basis: np.ndarray,
) -> tuple[float, np.ndarray] | None:
    """Run Rayleigh quotient iteration within ``interval``, keeping the vector orthogonal to ``basis``.

    Local convergence is cubic, so one more iteration after the first small residual reaches full precision. If the
    quotient falls outside the interval, the midpoint is used as the next shift.
    """
    shift, was_converged = interval.middle, False
    for _ in range(_MAX_ITERATIONS):
        vector = _orthogonalize(
            _solve_shifted(matrix, shift, _orthogonalize(vector, basis)), basis
        )
        product = matrix.times(vector)
        quotient = float(vector @ product)
        is_converged = np.linalg.norm(
            product - quotient * vector
        ) <= interval.resolution and interval.certifies(quotient)
        if is_converged and was_converged:
            return quotient, vector
        interval.halve()
        shift = quotient if interval.holds(quotient) else interval.middle
        was_converged = is_converged
    return None


def _solve_shifted(matrix: _Tridiagonal, shift: float, rhs: np.ndarray) -> np.ndarray:
    """Solve ``(matrix - shift * I) x = rhs`` in linear time by Gaussian elimination with partial pivoting.

    Near-zero pivots, which occur when the shift is an eigenvalue, are clamped to a small minimum magnitude. Each row
    is stored as three entries starting at the pivot column, followed by its right-hand side.
    """
    rows = np.column_stack(
        [matrix.couplings[:-1], matrix.diagonal - shift, matrix.couplings[1:], rhs]
    ).tolist()
    upper_rows = []
    current = [*rows[0][1:3], 0.0, rows[0][3]]
    for next_row in [*rows[1:], [0.0] * 4]:
        upper, lower = (
            (next_row, current)
            if abs(next_row[0]) > abs(current[0])
            else (current, next_row)
        )
        upper[0] = math.copysign(max(abs(upper[0]), _EPSILON / len(rows)), upper[0])
        factor = lower[0] / upper[0]
        upper_rows.append(upper)
        current = [
            lower[1] - factor * upper[1],
            lower[2] - factor * upper[2],
            0.0,
            lower[3] - factor * upper[3],
        ]
    reversed_solution = [0.0, 0.0]
    for pivot, second, third, value in reversed(upper_rows):
        reversed_solution.append(
            (value - second * reversed_solution[-1] - third * reversed_solution[-2])
            / pivot
        )
    return np.array(reversed_solution[:1:-1])


def _orthogonalize(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthogonalize ``vector`` against ``basis`` and normalize it. A second Gram-Schmidt pass fixes rounding error."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector / np.linalg.norm(vector)
