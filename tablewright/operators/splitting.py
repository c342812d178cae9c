"""Random train/test split with exact sizes, without sorting or shuffling the table."""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftright, when, xxhash64

_BITS_PER_PASS = 12


class Split(NamedTuple):
    """A train/test split. ``side`` evaluates to ``train`` or ``test`` for each row the split was computed on."""

    side: Column
    n_train: int
    n_test: int


def compute_split(
    df: DataFrame, key_col: str, test_size: float = 0.2, seed: int = 42
) -> Split:
    """Select exactly ``ceil(test_size * n)`` test rows: those with the lowest seeded hash of the unique ``key_col``.

    The hash threshold is found with successive histograms, each refining one bucket of the previous one. Four
    passes are enough for a trillion rows. The assignment depends only on the seed and the keys.
    """
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie between 0 and 1")
    key_hash = xxhash64(lit(seed), key_col)
    candidates_df = df.select(key_hash.alias("draw"))
    shift = 64 - _BITS_PER_PASS
    histogram = _compute_hash_histogram(candidates_df, shift)
    n_rows = sum(count for _, count in histogram)
    n_remaining = n_test = math.ceil(Fraction(str(test_size)) * n_rows)
    bucket = count = 0
    while True:
        for bucket, count in histogram:
            if count >= n_remaining:
                break
            n_remaining -= count
        if count == n_remaining:
            threshold = ((bucket + 1) << shift) - 1
            return Split(
                when(key_hash <= threshold, "test").otherwise("train"),
                n_rows - n_test,
                n_test,
            )
        if shift == 0:
            raise ValueError(
                f"{key_col} is not unique, so it cannot give a split of exact sizes"
            )
        candidates_df = candidates_df.filter(f"shiftright(draw, {shift}) = {bucket}")
        shift = max(shift - _BITS_PER_PASS, 0)
        histogram = _compute_hash_histogram(candidates_df, shift)


def _compute_hash_histogram(hashes_df: DataFrame, shift: int) -> list[tuple[int, int]]:
    return sorted(hashes_df.groupBy(shiftright("draw", shift)).count().collect())
