"""Tokenization and n-gram hashing for a batch of texts, using flat arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class Words(NamedTuple):
    """Dictionary-encoded words, in order: word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    text_indices = pc.list_parent_indices(token_lists).to_numpy()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], text_indices[is_word]
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def combine_hashes(state: np.ndarray, value: np.ndarray | np.uint64) -> np.ndarray:
    """Mix a value into each 64-bit hash, using the SplitMix64 constants."""
    mixed = state * np.uint64(0x9E3779B97F4A7C15) + value
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def bucket(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** n_bits`` buckets."""
    return (hashes >> np.uint64(64 - n_bits)).astype(np.int32)


class CharNgrams(NamedTuple):
    """Character n-grams of a single length, each with its word index, hash, and prefix and suffix flags."""

    words: np.ndarray
    hashes: np.ndarray
    is_prefix: np.ndarray
    is_suffix: np.ndarray


def character_ngrams(words: Sequence[str], max_n: int) -> Iterator[CharNgrams]:
    """Yield the code point n-grams within each word, for n from 1 to ``max_n``."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    word_indices = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    starts = np.arange(len(code_points))
    hashes = np.zeros(len(code_points), np.uint64)
    remaining = np.cumsum(lengths)[word_indices] - starts
    is_prefix = remaining == lengths[word_indices]
    for n in range(1, max_n + 1):
        in_bounds = remaining[starts] >= n
        starts = starts[in_bounds]
        hashes = combine_hashes(hashes[in_bounds], code_points[starts + n - 1])
        yield CharNgrams(
            word_indices[starts], hashes, is_prefix[starts], remaining[starts] == n
        )
