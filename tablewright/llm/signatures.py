"""Compute MinHash signatures with universal hashing, and derive LSH band widths and match thresholds.

The probability that two sets have the same MinHash value at a given position equals their Jaccard similarity.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# Signatures store 16 bits per MinHash value. Truncation can cause false matches, but never false mismatches.
MINHASH_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHash:
    """A family of ``n_hashes`` hash functions generated from ``seed``.

    The band width and match threshold are each chosen to have a false negative rate of at most ``miss`` for pairs
    exactly at the target similarity. The rate is much lower for more similar pairs.
    """

    n_hashes: int = 384
    miss: float = 1e-8
    seed: int = 0

    def band_width(self, percent: int) -> int:
        """Return the maximum number of hashes per LSH band. Wider bands produce fewer false positives."""
        for width in range(self.n_hashes, 0, -1):
            if (1 - (percent / 100) ** width) ** (self.n_hashes // width) <= self.miss:
                return width
        raise ValueError(
            f"{self} has too few hashes to find sets that are {percent}% similar"
        )

    def least_agreement(self, percent: int) -> int:
        """Return the minimum number of matching hashes for a candidate pair, based on the binomial CDF."""
        n = self.n_hashes
        scaled_pmf = (
            math.comb(n, k) * percent**k * (100 - percent) ** (n - k)
            for k in range(n + 1)
        )
        return next(
            k
            for k, scaled_cdf in enumerate(accumulate(scaled_pmf))
            if scaled_cdf / 100**n > self.miss
        )

    def sign(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one signature row per set of hashed shingles. Empty sets get all zeros.

        Uses multiply-shift hashing, ``(a * x + b) mod 2 ** 32`` with a random odd ``a``. The high bits are
        universal and determine which shingle has the minimum hash.
        """
        multipliers, increments = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.n_hashes), dtype=np.uint32
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        signatures = np.zeros((len(shingle_sets), self.n_hashes), MINHASH_DTYPE)
        if sizes.any():
            keys = np.concatenate(shingle_sets).astype(np.uint32)
            offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
            hashed = np.empty_like(keys)
            min_hashes = np.empty((self.n_hashes, len(offsets)), np.uint32)
            for multiplier, increment, min_hash_row in zip(
                multipliers | 1, increments, min_hashes
            ):
                np.add(np.multiply(keys, multiplier, out=hashed), increment, out=hashed)
                np.minimum.reduceat(hashed, offsets, out=min_hash_row)
            signatures[sizes > 0] = min_hashes.T.astype(MINHASH_DTYPE)
        return signatures
