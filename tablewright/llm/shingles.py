"""Build word shingle sets, represented as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tablewright.llm.batches import map_texts
from tablewright.llm.words import combine_hashes, hash_words, split_words

_SHINGLE_SET_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "set_id": pa.binary(), "shingles": pa.list_(pa.int64())}
)


def build_shingle_sets(docs: DataFrame, n_words: int, share: float = 1.0) -> DataFrame:
    """Return ``doc_id, n_shingles, set_id, shingles`` for each ``doc_id, text`` row.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``n_words`` words produces one
    shingle, and a text with no words produces none. ``set_id`` is a 128-bit digest of the full set, while
    ``shingles`` is sampled to the hashes in the lowest ``share`` of the hash range.
    """
    max_hash = np.int64(max(int(min(share, 1) * 2**64), 1) - 2**63 - 1)

    def shingle_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = sorted_shingle_sets(texts, n_words)
        columns = (
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            [
                shingles[: shingles.searchsorted(max_hash, "right")]
                for shingles in shingle_sets
            ],
        )
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, _SHINGLE_SET_TYPE)
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(_SHINGLE_SET_TYPE))

    return docs.select(
        "doc_id", map_texts("text", shingle_batch, _SHINGLE_SET_TYPE).alias("set")
    ).select("doc_id", "set.*")


def sorted_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the full, unsampled shingle set of each text. See ``build_shingle_sets`` for the tokenization rules."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(words.vocabulary)[words.codes]
    offsets = np.searchsorted(words.owners, np.arange(len(texts) + 1))
    words_left = offsets[1:][words.owners] - np.arange(len(word_hashes))
    shingles = word_hashes.copy()
    for step in range(1, n_words):
        np.copyto(
            shingles[:-step],
            combine_hashes(shingles[:-step], word_hashes[step:]),
            where=words_left[:-step] > step,
        )
    signed = shingles.view(np.int64)
    return [
        _unique_values(signed[start:stop][: max(stop - start - n_words + 1, 1)])
        for start, stop in pairwise(offsets)
    ]


def _unique_values(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
