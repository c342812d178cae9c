"""Load a byte-level BPE vocabulary and apply its merges to individual pre-tokens."""

from __future__ import annotations

import base64
import sys
from array import array
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import NamedTuple

# Pre-tokenization regex for the common 50k vocabularies: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PIECES = 400_000
_SHORT_PIECE_BYTES = 64
_NO_MERGE = sys.maxsize


class Vocabulary(NamedTuple):
    """Token ranks, which also serve as token IDs, and the regex that splits text into pre-tokens.

    The pattern's matches must cover any input. It must not use lookbehind or look more than two characters past a match.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN


def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a ``.tiktoken`` file, where each line contains a base64-encoded token and its rank."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: some bytes have no token"
        )
    return Vocabulary(ranks, pattern)


class PieceEncoder(dict):
    """Maps a pre-token to its token IDs, packed as 32-bit integers, with a bounded cache for short pre-tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        piece_bytes = piece.encode()
        if len(piece_bytes) > _SHORT_PIECE_BYTES and piece_bytes not in self._ranks:
            return self._pack(merge_long(piece_bytes, self._ranks))
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        self[piece] = ids = self._pack(
            [piece_bytes]
            if piece_bytes in self._ranks
            else merge_short(piece_bytes, self._ranks)
        )
        return ids

    def _pack(self, tokens: list[bytes]) -> bytes:
        return array("i", map(self._ranks.__getitem__, tokens)).tobytes()


def merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token."""
    get_rank = ranks.get
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pair_ranks = [get_rank(piece[i : i + 2], _NO_MERGE) for i in range(len(piece) - 1)]
    while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE:
        i = pair_ranks.index(min_rank)
        parts[i] += parts.pop(i + 1)
        del pair_ranks[i]
        if i:
            pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_MERGE)
        if i < len(pair_ranks):
            pair_ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_MERGE)
    return parts


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Apply the same merges as ``merge_short``, using a heap to avoid quadratic time on very long pre-tokens."""
    size = len(piece)
    next_start = array("i", range(1, size + 2))
    prev_start = array("i", range(-1, size))
    heap = [
        (ranks[pair], i, i + 2)
        for i in range(size - 1)
        if (pair := piece[i : i + 2]) in ranks
    ]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = next_start[start]
        if middle < 0 or next_start[middle] != stop:
            continue
        next_start[start], next_start[middle], prev_start[stop] = stop, -1, start
        for left, right in ((prev_start[start], stop), (start, next_start[stop])):
            if left >= 0 and right <= size and (merged := piece[left:right]) in ranks:
                heappush(heap, (ranks[merged], left, right))
    return [
        piece[start:stop] for start, stop in enumerate(next_start[:size]) if stop > 0
    ]
