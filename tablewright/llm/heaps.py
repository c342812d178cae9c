"""Vectorized bounded heaps, each holding the top-k ``score, id`` entries pushed to it."""

from __future__ import annotations

import numpy as np

# Sentinel score for an empty slot. Real scores lie strictly between this and ``_MAX_SCORE``.
EMPTY_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max


class TopKHeaps:
    """Binary heaps of ``size`` entries with the worst at the root. Higher scores rank first, then smaller ids.

    Heaps built from different candidates can be merged in any order with the same result.
    """

    def __init__(self, n_heaps: int, size: int):
        # Pad the leaves with max-score sentinel children so that sift-down needs no bounds check.
        self._scores = np.full((n_heaps, 2 * size + 1), _MAX_SCORE)
        self._scores[:, :size] = EMPTY_SCORE
        self._ids = np.zeros_like(self._scores)
        self._size = size

    @classmethod
    def of_rows(cls, scores: np.ndarray, ids: np.ndarray, size: int) -> TopKHeaps:
        """Build one heap per row of ``scores``, whose columns map to ascending ``ids``. Overwrites ``scores``."""
        heaps = cls(len(scores), size)
        rows = np.arange(len(scores))
        for slot in reversed(range(size)):
            best_cols = scores.argmax(axis=1)
            heaps._scores[:, slot], heaps._ids[:, slot] = (
                scores[rows, best_cols],
                ids[best_cols],
            )
            scores[rows, best_cols] = EMPTY_SCORE
        return heaps

    def merge(self, other: TopKHeaps, target_heaps: np.ndarray) -> None:
        """Merge in the entries of ``other``. ``target_heaps`` gives a distinct target index for each of its heaps."""
        for slot in reversed(range(other._size)):
            self._offer(target_heaps, other._scores[:, slot], other._ids[:, slot])

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the heap index, id and score of every entry."""
        heaps, slots = np.nonzero(self._scores[:, : self._size] != EMPTY_SCORE)
        return heaps, self._ids[heaps, slots], self._scores[heaps, slots]

    def _offer(self, heaps: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Replace each root with the new entry if it ranks higher, then sift it down to restore heap order."""
        slots = np.zeros_like(heaps)
        active = self._beats(scores, ids, heaps, slots)
        while active.any():
            heaps = heaps[active]
            slots = slots[active]
            scores = scores[active]
            ids = ids[active]
            left = 2 * slots + 1
            min_child = left + self._beats(
                self._scores[heaps, left], self._ids[heaps, left], heaps, left + 1
            )
            active = self._beats(scores, ids, heaps, min_child)
            self._scores[heaps, slots] = np.where(
                active, self._scores[heaps, min_child], scores
            )
            self._ids[heaps, slots] = np.where(active, self._ids[heaps, min_child], ids)
            slots = min_child

    def _beats(
        self, scores: np.ndarray, ids: np.ndarray, heaps: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        current_scores = self._scores[heaps, slots]
        return (scores > current_scores) | (
            (scores == current_scores) & (ids < self._ids[heaps, slots])
        )
