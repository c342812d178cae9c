"""Bounded, deterministic sampling of labelled documents, for fitting a classifier in a single process."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tablewright.operators.joins import join_summary


class SampleLimit(NamedTuple):
    """Maximum number of documents and UTF-8 bytes of text in a training sample."""

    n_docs: int = 2000
    n_bytes: int = 6_000_000


def sample_examples(
    docs: DataFrame, label_col: str, limit: SampleLimit, *, balanced: bool = False
) -> pa.Table:
    """Sample full texts and their labels as ``text, label``, ordered by a hash of the id, text and label.

    Rows with a null label or a null or empty text are excluded, and duplicate rows count once. A text that exceeds
    the remaining byte budget is skipped. With ``balanced``, the labels are sampled in approximately equal numbers.
    """
    labelled = docs.select(
        xxhash64("doc_id", "text", label_col).alias("draw"),
        "text",
        col(label_col).alias("label"),
    )
    labelled = labelled.filter("label IS NOT NULL AND text != ''")
    text_sizes = labelled.select(
        "draw", "label", octet_length("text").alias("n_bytes")
    ).distinct()
    sort_key = col("draw")
    if balanced:
        # Estimate each row's rank within its label from its hash, which avoids having to rank the rows.
        text_sizes = join_summary(
            text_sizes,
            docs.groupBy(col(label_col).alias("label")).count(),
            ["label"],
            "inner",
        )
        sort_key = (sort_key / 2.0**64 + 0.5) * col("count")
    sampled_hashes = []
    remaining_bytes = limit.n_bytes
    for row in text_sizes.orderBy(sort_key, "draw").limit(limit.n_docs).collect():
        if row.n_bytes <= remaining_bytes:
            sampled_hashes.append(row.draw)
            remaining_bytes -= row.n_bytes
    sampled_hashes_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(sampled_hashes, pa.int64())})
    )
    examples = labelled.join(
        broadcast(sampled_hashes_df), "draw", "left_semi"
    ).distinct()
    return examples.toArrow().sort_by("draw").drop_columns("draw")
