"""Incremental SHA-256 digests of texts that are too long for one row and are stored in chunks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema


def digest_pieces(
    chunks: DataFrame, key_col: str, order_by: str, text_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key, with the hex digest of each text column's concatenated chunks as ``<column>_sha256``.

    Hashing is sequential, so each key's chunks are sorted within one partition and streamed one batch at a time.
    Null chunks are treated as empty, and empty input returns an empty result.
    """
    schema = chunks.select(
        key_col, *(lit("").alias(f"{name}_sha256") for name in text_cols)
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for key, group_rows in groupby(rows, itemgetter(0)):
            hashers = [hashlib.sha256() for _ in text_cols]
            for row in group_rows:
                for hasher, chunk in zip(hashers, row[1:]):
                    hasher.update(chunk or b"")
            yield pa.record_batch(
                [[key], *([hasher.hexdigest()] for hasher in hashers)], arrow_schema
            )

    sorted_chunks = chunks.repartition(key_col).sortWithinPartitions(key_col, order_by)
    return sorted_chunks.select(
        key_col, *(col(name).cast("binary") for name in text_cols)
    ).mapInArrow(digest_partition, schema)
