"""Byte-level BPE encoding and decoding of whole documents.

Texts longer than one chunk are split into overlapping chunks, which are pre-tokenised in parallel. A chunk may
start in the middle of a pre-token, but from the first boundary it shares with the previous chunk, its pre-tokens
match those of the full text. Chunks are stitched together at that boundary, and the pre-tokens are then encoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    first,
    flatten,
    isnull,
    lag,
    lead,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import BinaryType

from tablewright.llm.batches import (
    SLICE_BYTES,
    map_texts,
    slice_by_size,
    with_struct_fields,
)
from tablewright.llm.ids import deduplicate_by_id
from tablewright.llm.vocabulary import PieceEncoder, Vocabulary
from tablewright.sources.files import flat_map_column

# A pre-token boundary this close to the end of a chunk may be an artefact of truncation.
_LOOKAHEAD_SIZE = 2

_ENCODED_TYPE = pa.struct({"token_ids": pa.list_(pa.int32()), "decoded": pa.binary()})


class ChunkingConfig(NamedTuple):
    """Chunks start every ``stride`` code points and overlap by ``overlap``. Neither setting affects the output."""

    stride: int = 65_536
    overlap: int = 256


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunking: ChunkingConfig = ChunkingConfig(),
    *,
    verify: bool = False,
) -> DataFrame:
    """Encode ``doc_id, text`` rows as ``doc_id, token_ids``. Special tokens are neither added nor recognised.

    With ``verify``, the same worker decodes the ids, and a ``round_trip`` column reports whether the result matches
    the original bytes. It matches unless the text contains invalid UTF-8, which is encoded as U+FFFD.

    Null and empty texts produce no tokens. Single-chunk texts are encoded without repartitioning. If two chunks share
    no boundary, e.g. inside a pre-token longer than the overlap, the rest of that text is pre-tokenised in one pass.
    Documents are deduplicated with ``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """
    if not _LOOKAHEAD_SIZE < chunking.overlap <= chunking.stride:
        raise ValueError(
            f"the overlap lies above {_LOOKAHEAD_SIZE} and within the stride, unlike in {chunking}"
        )
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text").fillna(
        "", ["text"]
    )
    docs = docs.selectExpr(
        "doc_id",
        "make_valid_utf8(text) AS text",
        "xxhash64(binary(text)) AS checksum",
        "octet_length(text) AS n_bytes",
    )
    encoded = _encode_pretokens(
        docs.sparkSession.sparkContext.broadcast(vocabulary.ranks),
        vocabulary.pattern,
        verify,
    )
    is_long = col("n_bytes") > chunking.stride
    short_df = docs.where(~is_long).withColumn("ends", lit(None).cast("array<int>"))

    chunks_df = _split_into_chunks(docs.where(is_long), chunking).repartition(
        "doc_id", "start"
    )
    segments_df = _trim_chunk_overlaps(
        chunks_df.withColumn("ends", _pretoken_end_offsets(vocabulary.pattern)),
        chunking,
    )
    segments_by_doc = with_struct_fields(segments_df, encoded).groupBy(
        "doc_id", "checksum"
    )
    decoded = array_join(_collect_ordered("decoded").cast("array<string>"), "").cast(
        "binary"
    )
    long_df = segments_by_doc.agg(flatten(_collect_ordered("token_ids")), decoded)
    all_df = (
        with_struct_fields(short_df, encoded)
        .select("doc_id", "checksum", "token_ids", "decoded")
        .union(long_df)
    )
    return all_df.selectExpr(
        "doc_id",
        "token_ids",
        *(["xxhash64(decoded) = checksum AS round_trip"] if verify else []),
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to raw bytes, which may not be valid UTF-8. Return null if any id is null or unknown."""
    token_lookup = _build_token_lookup(vocabulary.ranks)

    @arrow_udf(BinaryType())
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        row_slices = slice_by_size(id_lists.value_lengths(), SLICE_BYTES // 4)
        return pa.concat_arrays(
            [
                _join_tokens(id_lists[row_slice], token_lookup)
                for row_slice in row_slices
            ]
        )

    return decode_batch(token_ids)


def _build_token_lookup(ranks: dict[bytes, int]) -> pa.Array:
    """Build an array of token bytes indexed by id, with a trailing null for unknown ids."""
    tokens_by_id = dict(zip(ranks.values(), ranks))
    return pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)], pa.binary()
    )


def _join_tokens(id_lists: pa.Array, token_lookup: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = token_lookup.take(
        np.where((ids >= 0) & (ids < len(token_lookup)), ids, len(token_lookup) - 1)
    )
    offsets = np.cumsum(
        [0, *id_lists.value_lengths().fill_null(0).to_numpy()], dtype=np.int32
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
    )


def _split_into_chunks(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    stride, overlap = chunking

    def split_text(text: str) -> Iterator[tuple[int, str]]:
        return (
            (start, text[start : start + stride + overlap])
            for start in range(0, len(text), stride)
        )

    chunk_schema = pa.struct({"start": pa.int32(), "text": pa.string()})
    return flat_map_column(
        docs, "text", chunk_schema, split_text, batch_rows=max(1, SLICE_BYTES // stride)
    )


def _pretoken_end_offsets(pattern: str) -> Column:
    """Return the end offset of each pre-token in a chunk."""
    splitter = regex.compile(pattern)
    return_type = pa.list_(pa.int32())

    def find_end_offsets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(accumulate(map(len, splitter.findall(text))))
                for text in texts.to_pylist()
            ],
            return_type,
        )

    return map_texts("text", find_end_offsets, return_type)


def _trim_chunk_overlaps(chunks_df: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Trim chunks to non-overlapping ``start, text, ends`` segments. Null ``ends`` means not yet pre-tokenised."""
    stride, overlap = chunking
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    head = array_prepend(F.slice("ends", 1, overlap), 0)
    tail = F.slice("ends", -least(size("ends"), lit(overlap + 1)), overlap + 1)
    stable_ends = F.filter(tail, lambda end: end < length("text") - _LOOKAHEAD_SIZE)
    paired_df = chunks_df.withColumn("next_head", lead(head).over(doc_window))
    shared_ends = array_intersect(
        stable_ends, transform("next_head", lambda end: end + stride)
    )
    bounds_df = paired_df.withColumn(
        "stop",
        when(isnull("next_head"), length("text")).otherwise(array_min(shared_ends)),
    )
    bounds_df = bounds_df.withColumns(
        {
            "lost_at": F.min(when(isnull("stop"), col("start"))).over(doc_window),
            "skip": lag("stop", 1, stride).over(doc_window) - stride,
        }
    )

    is_stitched = isnull("lost_at")
    skip = when(col("start") > col("lost_at"), 0).otherwise(col("skip"))
    stop = when(is_stitched, col("stop")).otherwise(stride)
    segment_ends = F.filter(
        "ends", lambda end: (end > col("skip")) & (end <= col("stop"))
    )
    trimmed_df = bounds_df.select(
        "doc_id",
        "checksum",
        "start",
        coalesce("lost_at", "start").alias("run"),
        substr("text", skip + 1, stop - skip).alias("text"),
        when(is_stitched, transform(segment_ends, lambda end: end - col("skip"))).alias(
            "ends"
        ),
    )
    segments_df = trimmed_df.groupBy("doc_id", "checksum", "run").agg(
        array_join(_collect_ordered("text"), "").alias("text"),
        first("ends").alias("ends"),
    )
    return segments_df.withColumnRenamed("run", "start")


def _collect_ordered(column: str) -> Column:
    return sort_array(collect_list(struct("start", column)))[column]


def _encode_pretokens(
    ranks: Broadcast[dict[bytes, int]], pattern: str, verify: bool
) -> Column:
    """Encode ``text`` as token ids, splitting it at the ``ends`` offsets, or by ``pattern`` if ``ends`` is null."""

    @arrow_udf(from_arrow_type(_ENCODED_TYPE))
    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        splitter = regex.compile(pattern)
        encode_piece = PieceEncoder(ranks.value).__getitem__
        token_lookup = _build_token_lookup(ranks.value) if verify else None

        def encode_text(text: str, ends: list[int] | None) -> np.ndarray:
            pieces = (
                splitter.findall(text)
                if ends is None
                else [text[a:b] for a, b in pairwise([0, *ends])]
            )
            return np.frombuffer(b"".join(map(encode_piece, pieces)), np.int32)

        for texts, ends in batches:
            for row_slice in slice_by_size(pc.binary_length(texts)):
                encoded = map(
                    encode_text,
                    texts[row_slice].to_pylist(),
                    ends[row_slice].to_pylist(),
                )
                ids = pa.array(list(encoded), pa.list_(pa.int32()))
                decoded = (
                    _join_tokens(ids, token_lookup)
                    if verify
                    else pa.nulls(len(ids), pa.binary())
                )
                yield pa.StructArray.from_arrays(
                    [ids, decoded], fields=list(_ENCODED_TYPE)
                )

    return encode_batches.asNondeterministic()("text", "ends")
