"""Exact deduplication against a persistent index of text digests. Uses only built-in functions."""

from __future__ import annotations

import hashlib
import math
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, translate, unhex

from tablewright.llm.buckets import enable_sorted_bucket_scan
from tablewright.llm.ids import deduplicate_by_id
from tablewright.operators.joins import join_summary
from tablewright.workspace import qualify_path, glob_paths, materialize_as_table

DIGESTS_PER_BUCKET = 10_000_000


class DigestIndex:
    """Index of all texts seen so far: a Parquet table of ``text_sha256, keep_id``, bucketed and sorted by digest.

    All state is stored in the files under ``index_dir``, so any later session can open the index. Joins read its
    buckets directly and shuffle only the new digests. A new index gets enough buckets for ``expected_texts``, and at
    least one per core. An existing index keeps its bucket count. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, index_dir: str, expected_texts: int = 0):
        target_buckets = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(expected_texts / DIGESTS_PER_BUCKET),
        )
        (location,) = glob_paths(spark, f"{index_dir}/buckets_*") or [
            qualify_path(spark, f"{index_dir}/buckets_{target_buckets}")
        ]
        n_buckets = int(location.rpartition("_")[2])
        self._spark, self._n_buckets = spark, n_buckets
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (text_sha256 BINARY, keep_id BIGINT) USING parquet"
            f" CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {n_buckets} BUCKETS LOCATION '{escaped_location}'"
        )
        spark.catalog.refreshTable(self._table)
        enable_sorted_bucket_scan(spark)

    def close(self) -> None:
        """Drop the table from the session catalog. Its files and any results derived from it are unaffected."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self._table}")

    def entries(self) -> DataFrame:
        """Return the current contents of the index."""
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return an entry for each digest in ``doc_id, text_sha256`` that is not yet indexed, with its largest ``doc_id``.

        The distinct digests are materialized first. Otherwise Spark would push the anti-join below the aggregation and
        shuffle all duplicates of a text to a single task.
        """
        distinct_digests = materialize_as_table(
            digests.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"))
        )
        bucketed = distinct_digests.repartition(self._n_buckets, "text_sha256")
        return bucketed.join(self.entries().hint("merge"), "text_sha256", "left_anti")

    def add(self, digests: DataFrame) -> None:
        """Append the unseen digests as one new sorted file per bucket. This operation is idempotent."""
        self.unseen(digests).write.insertInto(self._table)

    def compact_into(self, target_dir: str, expected_texts: int = 0) -> DigestIndex:
        """Copy the index to a new ``target_dir`` with one sorted file per bucket. Useful after many appends.

        The copy has enough buckets for its entries or for ``expected_texts``, so this also rebuckets an index that has
        outgrown its bucket count. Joins do not need to sort the copy. The original index is unchanged.
        """
        entries = self.entries()
        compacted = DigestIndex(
            self._spark, target_dir, max(expected_texts, entries.count())
        )
        compacted.add(entries.withColumnRenamed("keep_id", "doc_id"))
        return compacted


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 of the UTF-8 text after lowercasing ASCII letters only. Null is treated as empty."""
    return unhex(
        sha2(translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase), 256)
    )


def deduplicate(docs: DataFrame, index: DigestIndex, n_loads: int = 1) -> DataFrame:
    """Add documents (``doc_id, text``) to the index and map each one to the canonical document for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` (hex). A text that is already indexed keeps its canonical
    document; among new duplicates, the largest ``doc_id`` is kept. ``group_size`` counts the identical texts in
    ``docs``. A large batch can be committed in ``n_loads`` id ranges, highest first, with the same result. Rerunning
    or resuming a run also gives the same result.

    Null and empty texts are considered equal, and long texts are hashed in full. Documents are first deduplicated with
    ``deduplicate_by_id``. Other columns are ignored, and empty input returns an empty result.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    digests = materialize_as_table(
        docs.select("doc_id", text_digest(col("text")).alias("text_sha256"))
    )
    for min_id, max_id in _split_id_ranges(digests, n_loads):
        index.add(digests.filter(col("doc_id").between(min_id, max_id)))
    group_sizes = digests.groupBy("text_sha256").agg(count("*").alias("group_size"))
    groups = group_sizes.join(index.entries().hint("merge"), "text_sha256")
    return join_summary(digests, groups, ["text_sha256"], "inner").selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "lower(hex(text_sha256)) AS text_sha256",
    )


def _split_id_ranges(digests: DataFrame, n_ranges: int) -> list[tuple[int, int]]:
    min_id, max_id = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
    if min_id is None:
        return []
    boundaries = sorted(
        {min_id + (max_id + 1 - min_id) * i // n_ranges for i in range(n_ranges + 1)},
        reverse=True,
    )
    return [(start, stop - 1) for stop, start in pairwise(boundaries)]
