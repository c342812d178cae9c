"""Join helpers for skewed keys and for rows that are expensive to shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MOST_IDS_TO_BROADCAST = 2_000_000


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to an aggregate with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides read directly from a shuffle, which an
    aggregate on the join key does not. The rebalance hint adds that shuffle. Spark still broadcasts a summary
    that turns out to be small. Do not group the result by the join keys: Spark would then skip the skew
    optimization to avoid an extra shuffle.
    """
    return rows.join(summary.hint("rebalance"), list(on), how)


def join_by_shuffle(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``join_summary``, but force a sort-merge join with no broadcast, for when both sides scale with the input.

    Spark estimates a table's size from its compressed files, and the size of file contents from the manifest that lists
    them. Either estimate can be hundreds of times too low, and a broadcast sends every row through the driver.
    """
    return join_summary(rows.hint("merge"), other, on, how)


def filter_by_ids(rows: DataFrame, selected_df: DataFrame, key: str) -> DataFrame:
    """Keep the ``rows`` whose numeric ``key`` appears in ``selected_df``, which should be stored or materialized.

    A small enough set of IDs is broadcast, so pages or files are filtered in the scan stage. Without the hint,
    Spark would shuffle all of them before discovering how few are needed.
    """
    ids = selected_df.select(key)
    can_broadcast = ids.count() <= MOST_IDS_TO_BROADCAST
    return rows.join(broadcast(ids) if can_broadcast else ids, key, "left_semi")


def prefilter(rows: DataFrame, probes: DataFrame, key: str, n_probes: int) -> DataFrame:
    """Drop the ``rows`` with no match in ``probes`` ahead of a join, to avoid shuffling a large table.

    This uses a broadcast semi-join on the numeric keys, so ``rows`` is returned unchanged if there are too many probes.
    """
    if n_probes > MOST_IDS_TO_BROADCAST:
        return rows
    return rows.join(broadcast(probes.select(key)), key, "left_semi")
