"""Skew-resistant, order-dependent operators that avoid shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
)

from tablewright.operators.joins import join_summary, filter_by_ids
from tablewright.workspace import materialize


def newest(rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key. Uses map-side partial aggregation and tolerates duplicate rows."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest_row = max_by(struct(*value_columns), struct(*order_by))
    return rows.groupBy(*keys).agg(latest_row.alias("_last")).select(*keys, "_last.*")


def get_latest_by_id(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like ``newest``, but for stored rows that are too large to sort. Duplicates of a selected row are kept.

    Only the key and ordering columns are aggregated. The last ``order_by`` column is the ID used to filter ``rows``.
    """
    latest_ids = newest(rows.select(*keys, *order_by), keys, order_by).select(
        order_by[-1]
    )
    return filter_by_ids(rows, materialize(latest_ids), order_by[-1])


def top_n(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered in ``pos``. Spark also applies the limit before the shuffle."""
    pos = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("pos", pos).filter(f"pos <= {n:d}")


def head_rows(rows: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of a table, numbered in ``pos``, without a global sort."""
    sortable_row = struct(struct(*order_by).alias("sort_key"), struct("*").alias("row"))
    head = (
        rows.orderBy(*order_by)
        .limit(n)
        .agg(sort_array(collect_list(sortable_row)).alias("head"))
    )
    return head.selectExpr("posexplode(head)").selectExpr("pos + 1 AS pos", "col.row.*")


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    time_bucket: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the previous row with the same key, or null for the first row.

    ``time_bucket`` must be non-decreasing in ``order_by`` order. Rows are sorted within each bucket, and only each
    bucket's first and last rows are shuffled together per key, so a hot key is spread over many tasks.
    """
    lag_struct = struct(*columns)
    window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    bucketed = rows.withColumn("_slice", time_bucket).withColumns(
        {
            "previous": lag(lag_struct).over(window),
            "_followed": lead(lit(True), 1, False).over(window),
        }
    )
    boundaries_grouped = bucketed.withColumn(
        "_slice", expr("IF(previous IS NOT NULL AND _followed, _slice, NULL)")
    )
    with_previous = boundaries_grouped.withColumn(
        "previous", coalesce("previous", lag(lag_struct).over(window))
    )
    return with_previous.drop("_slice", "_followed")


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``pos``, the row number per key ordered by ``bucket``, then ``order_by``. Keys and buckets must be non-null.

    Each bucket is sorted independently and offset by the total row count of the preceding buckets.
    """
    bucketed = rows.withColumn("_band", bucket)
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_band"))
    offsets = (
        bucketed.groupBy(*keys, "_band")
        .count()
        .select(*keys, "_band", (running_count - col("count")).alias("_offset"))
    )
    pos_in_bucket = row_number().over(
        Window.partitionBy(*keys, "_band").orderBy(*order_by)
    )
    numbered = join_summary(
        bucketed.withColumn("pos", pos_in_bucket), offsets, [*keys, "_band"]
    )
    return numbered.withColumn("pos", expr("pos + _offset")).drop("_band", "_offset")
