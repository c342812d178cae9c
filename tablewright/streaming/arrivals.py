"""Exactly-once deduplication and aggregation that tolerate late rows, duplicates and batch replays."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tablewright.operators.joins import prefilter
from tablewright.sinks.tables import StoredTable


class NewRecords(NamedTuple):
    """The rows first seen in a batch, and the dedup log partitions that the batch affected."""

    rows: DataFrame
    partitions: list


def get_dedup_log(
    spark: SparkSession, out: str, name: str, schema: str, partition_col: str
) -> StoredTable:
    """Return a table that stores each row once, under its first batch. Duplicates must match on ``partition_col``."""
    return StoredTable(
        spark, out, name, f"{schema}, batch_id BIGINT", [partition_col, "batch_id"]
    )


def deduplicate_batch(
    dedup_log: StoredTable, batch: DataFrame, key: str, batch_id: int
) -> NewRecords:
    """Write the rows of ``batch`` whose ``key`` is in no earlier batch to a ``get_dedup_log`` table, and return them.

    The scan is pruned to the batch's partitions, and within them to the files that overlap its key range. A replay
    overwrites any partial output from an interrupted attempt.
    """
    partition_stats = (
        batch.groupBy(dedup_log.partition_by[0])
        .agg(F.min(key), F.max(key), count(key))
        .collect()
    )
    if not partition_stats:
        return NewRecords(batch.limit(0), [])
    partitions, min_keys, max_keys, key_counts = zip(*partition_stats)
    previous_rows = dedup_log.read(partitions).filter(f"batch_id < {batch_id:d}")
    seen_rows = prefilter(
        previous_rows.filter(col(key).between(min(min_keys), max(max_keys))),
        batch,
        key,
        sum(key_counts),
    )
    dedup_log.overwrite(
        batch.dropDuplicates([key])
        .join(seen_rows, key, "left_anti")
        .withColumn("batch_id", _batch_id_literal(batch_id))
    )
    return NewRecords(
        dedup_log.read(partitions).filter(f"batch_id = {batch_id:d}").drop("batch_id"),
        list(partitions),
    )


def upsert_totals(
    totals: StoredTable,
    increments: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    sum_cols: Sequence[str],
    idempotent_aggs: Sequence[Column] = (),
    partitions: Sequence | None = None,
) -> None:
    """Add a batch's ``increments`` to the stored ``totals`` by key, exactly once.

    Rewritten totals are tagged with the ``batch_id``, so a replay can detect which already include the increments.
    ``idempotent_aggs`` are additional aggregates, such as a maximum, that are safe to apply twice.
    """
    sum_exprs = [
        expr(
            f"coalesce(max({name}) FILTER (WHERE batch_id = {batch_id:d}), sum({name})) AS {name}"
        )
        for name in sum_cols
    ]

    def merge_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        combined = existing.unionByName(incoming, allowMissingColumns=True)
        return (
            combined.groupBy(*keys)
            .agg(*sum_exprs, *idempotent_aggs)
            .withColumn("batch_id", _batch_id_literal(batch_id))
        )

    totals.merge(increments, merge_totals, partitions)


def _batch_id_literal(batch_id: int) -> Column:
    return expr(f"{batch_id:d}L")
