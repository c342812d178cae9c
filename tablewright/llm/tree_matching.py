"""Exact simple tree matching for trees whose nodes have a ``label``, ``names`` and ``children``.

Subtrees with the same shape are compared only once, so repetitive markup, such as the rows of a large table, is cheap.
When a sibling alignment is ambiguous, the dynamic programming (DP) tables for all sibling lists at the same depth are
filled together, bottom-up. The implementation is iterative, so tree depth is not bounded by the recursion limit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import isqrt
from typing import Protocol

import numpy as np

from tablewright.llm.page_tree import walk

# Number of DP cells computed per vectorized step, and minimum number of DP rows kept in memory while backtracking.
_CELLS_PER_STEP = 2**18
_BAND_ROWS = 64


class Tree(Protocol):
    """The attributes used for matching, common to page nodes and wrapper slots."""

    label: str
    names: str
    children: Sequence[Tree]


@dataclass(eq=False, slots=True)
class _Shape:
    """Canonical form of subtrees that are equivalent for matching. Label and name IDs start at 1; 0 never matches."""

    label: int
    names: int
    children: tuple[_Shape, ...]


_SiblingShapes = tuple[_Shape, ...]


def match_trees(left: Tree, right: Tree) -> list:
    """Return the maximum mapping between two trees that preserves labels, parent-child relationships and order.

    A pair with identical names scores double, and ties are broken in favor of earlier siblings. The mapping is a list
    of ``(left child index, right child index, mapping of their children)``.
    """
    mapping: list = []
    stack = [(*(root.children for root in _shapes(left, right)), None, mapping)]
    while stack:
        rows, columns, level, matches = stack.pop()
        # Match the common prefix directly: identical leading siblings cannot score higher with any other node.
        mismatches = (
            i for i, (row, column) in enumerate(zip(rows, columns)) if row is not column
        )
        n_prefix = next(mismatches, min(len(rows), len(columns)))
        if (pairs := _match_unambiguous(rows[n_prefix:], columns[n_prefix:])) is None:
            level = level or _fill_levels(rows[n_prefix:], columns[n_prefix:])
            pairs = list(_backtrack_pairs(rows[n_prefix:], columns[n_prefix:], level))[
                ::-1
            ]
        for row, column in [(i, i) for i in range(n_prefix)] + [
            (n_prefix + row, n_prefix + column) for row, column in pairs
        ]:
            matches.append((row, column, child_matches := []))
            if rows[row].children and columns[column].children:
                stack.append(
                    (
                        rows[row].children,
                        columns[column].children,
                        level and level.below,
                        child_matches,
                    )
                )
    return mapping


def _shapes(left: Tree, right: Tree) -> list[_Shape]:
    """Return both root shapes. Names unique to one tree, such as comment IDs, can never match and are ignored."""
    trees = [list(walk(left)), list(walk(right))]
    shared_names = set.intersection(
        *({node.names for node in nodes} for nodes in trees)
    )
    name_ids = {name: i for i, name in enumerate(shared_names, 1)}
    label_ids = {}
    shape_cache = {}
    shape_by_node = {}
    for node in reversed(trees[0] + trees[1]):
        label_id = label_ids.setdefault(node.label, len(label_ids) + 1)
        key = (
            label_id,
            name_ids.get(node.names, 0),
            tuple(map(shape_by_node.get, node.children)),
        )
        shape_by_node[node] = shape_cache.get(key) or shape_cache.setdefault(
            key, _Shape(*key)
        )
    return [shape_by_node[left], shape_by_node[right]]


def _match_unambiguous(
    rows: _SiblingShapes, columns: _SiblingShapes
) -> list[tuple[int, int]] | None:
    """Return the matched index pairs if the shared labels occur once per side and in the same order, else None."""
    shared = {row.label for row in rows} & {column.label for column in columns}
    row_indices, column_indices = (
        [i for i, shape in enumerate(side) if shape.label in shared]
        for side in (rows, columns)
    )
    pairs = list(zip(row_indices, column_indices))
    are_unique = len(row_indices) == len(column_indices) == len(shared)
    return (
        pairs
        if are_unique
        and all(rows[row].label == columns[column].label for row, column in pairs)
        else None
    )


class _Level:
    """The best mapping score for every pair of child lists at a given depth, one list from each tree."""

    def __init__(
        self,
        row_lists: list[_SiblingShapes],
        column_lists: list[_SiblingShapes],
        child_level: _Level | None,
    ):
        row_lists, self.below = sorted(row_lists, key=len, reverse=True), child_level
        self._numbers = [
            {siblings: i for i, siblings in enumerate(side, 1)}
            for side in (row_lists, column_lists)
        ]
        self._sizes = np.zeros((len(row_lists) + 1, len(column_lists) + 1), np.int32)
        if child_level:
            self._fill(row_lists, column_lists)

    def encode(self, shapes: Sequence[_Shape], side: int) -> np.ndarray:
        """Encode shapes as three arrays: label IDs, name IDs and child list IDs."""
        list_ids = self._numbers[side]
        return np.array(
            [
                (shape.label, shape.names, list_ids.get(shape.children, 0))
                for shape in shapes
            ],
            np.int32,
        ).T

    def gains(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the best mapping score for every pair of encoded shapes."""
        labels, names, children = rows[:, :, None]
        names_match = (names == columns[1]) & (names > 0)
        return (labels == columns[0]) * (
            self._sizes[children[:, 0]][:, columns[2]] + names_match + 1
        )

    def _fill(
        self, row_lists: list[_SiblingShapes], column_lists: list[_SiblingShapes]
    ) -> None:
        """Score all column lists in one array. Sentinels and increasing offsets keep each list's scores independent."""
        widths = np.array([len(siblings) + 1 for siblings in column_lists])
        offsets = np.repeat(np.arange(len(widths)) << 32, widths)
        flattened = [
            shape
            for siblings in column_lists
            for shape in (_Shape(0, 0, ()), *siblings)
        ]
        columns = self.below.encode(flattened[1:], 1)
        batch_size = _CELLS_PER_STEP // len(offsets) + 1
        for start in range(0, len(row_lists), batch_size):
            active = row_lists[start : start + batch_size]
            dp_rows = np.tile(offsets, (len(active), 1))
            for i in range(len(active[0])):
                active = [siblings for siblings in active if len(siblings) > i]
                rows = self.below.encode([siblings[i] for siblings in active], 0)
                dp_rows[: len(active)] = _next_dp_row(
                    dp_rows[: len(active)], self.below.gains(rows, columns)
                )
            self._sizes[1 + start : 1 + start + batch_size, 1:] = (dp_rows - offsets)[
                :, np.cumsum(widths) - 1
            ]


def _fill_levels(rows: Sequence[_Shape], columns: Sequence[_Shape]) -> _Level:
    """Build all levels bottom-up and return the one for the children of these shapes."""
    lists_by_depth, sides = [], [rows, columns]
    while labels := set.intersection(
        *({shape.label for shape in side if shape.children} for side in sides)
    ):
        lists_by_depth.append(
            [
                list({shape.children for shape in side if shape.label in labels} - {()})
                for side in sides
            ]
        )
        sides = [
            {child for siblings in lists for child in siblings}
            for lists in lists_by_depth[-1]
        ]
    level = _Level([], [], None)
    for lists in reversed(lists_by_depth):
        level = _Level(*lists, level)
    return level


def _next_dp_row(prev_row: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Compute the next DP row, which holds the best mapping score for each prefix of the columns."""
    best = prev_row.copy()
    np.maximum(prev_row[..., 1:], prev_row[..., :-1] + gains, out=best[..., 1:])
    return np.maximum.accumulate(best, axis=-1, out=best)


def _backtrack_pairs(
    rows: _SiblingShapes, columns: _SiblingShapes, level: _Level
) -> Iterator[tuple[int, int]]:
    """Backtrack the best mapping. The DP table may not fit in memory, so it is recomputed in bands from checkpoints."""
    shape_ids: dict[_Shape, int] = {}
    column_shape_ids = np.array(
        [shape_ids.setdefault(column, len(shape_ids)) for column in columns]
    )
    encoded, band_height, column = (
        level.encode(list(shape_ids), 1),
        max(isqrt(len(rows)), _BAND_ROWS),
        len(columns),
    )

    def compute_band(checkpoint: np.ndarray, start: int) -> list[np.ndarray]:
        dp_rows = [checkpoint]
        for gains in level.gains(
            level.encode(rows[start : start + band_height], 0), encoded
        ):
            dp_rows.append(
                _next_dp_row(
                    dp_rows[-1], gains[column_shape_ids[: len(checkpoint) - 1]]
                )
            )
        return dp_rows

    starts = range(0, len(rows), band_height)
    checkpoints = [np.zeros(column + 1, np.int32)]
    for start in starts[:-1]:
        checkpoints.append(compute_band(checkpoints[-1], start)[-1])
    for start in reversed(starts):
        band = compute_band(checkpoints.pop()[: column + 1], start)
        row = len(band) - 1
        while row:
            if not (score := band[row][column]):
                return
            if score == band[row - 1][column]:
                row -= 1
            elif score == band[row][column - 1]:
                column -= 1
            else:
                row, column = row - 1, column - 1
                yield start + row, column
