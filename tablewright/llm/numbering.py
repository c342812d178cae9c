"""Consecutive row numbering within groups, including groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count


def number_rows(
    df: DataFrame, group_col: str, section: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    ``section`` must split each group into contiguous ranges of ``order_by``; neither it nor ``group_col`` may be null.
    Rows are numbered within their section, then offset by the total size of the preceding sections.
    """
    sectioned = df.withColumn("section", section)
    group_window = Window.partitionBy(group_col)
    counts = sectioned.groupBy(group_col, "section").count()
    offsets = counts.select(
        group_col,
        "section",
        (F.sum("count").over(group_window.orderBy("section")) - col("count")).alias(
            "position"
        ),
        F.sum("count").over(group_window).alias("group_size"),
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_col, "section").orderBy(*order_by)
    )
    numbered = sectioned.join(offsets, [group_col, "section"]).withColumn(
        "position", col("position") + row_number - 1
    )
    return numbered.drop("section")


def number_small_groups(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position`` and ``group_size`` for groups of bounded size. The result stays partitioned by ``group_col``."""
    ordered_window = Window.partitionBy(group_col).orderBy(*order_by)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "position": F.row_number().over(ordered_window) - 1,
            "group_size": count("*").over(full_window),
        }
    )
