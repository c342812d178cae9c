"""Exact quantiles for groups that are too large for a single task.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module first uses a sketch to
bracket each requested quantile. Values outside the brackets are then snapped to a bracket bound, which preserves
ranks within the brackets and lets partial aggregation collapse those values before the shuffle. Only a few
ten-thousandths of the group remain to be sorted, regardless of the value distribution.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    percentile_approx,
    struct,
)

from tablewright.workspace import materialize_as_table

_SKETCH_ACCURACY = 10_000
_RANK_ERROR_MARGIN = 3 / _SKETCH_ACCURACY

# For groups of at least this size, the margin covers both the sketch error and the two interpolated ranks.
_MIN_BRACKETED_GROUP_SIZE = 2 * _SKETCH_ACCURACY


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Sequence[Column],
    value_column: str,
    levels: Mapping[str, float],
) -> DataFrame:
    """Compute ``aggregations`` per key, plus a column for each named quantile of ``value_column``.

    Level p is linearly interpolated at position p * (n - 1) of the sorted non-null values. Keys may be null.
    ``df`` is scanned twice. The brackets are materialized between scans so that Spark knows their actual size and
    broadcasts them instead of shuffling the values, unless key cardinality is very high.
    """
    bound_levels = [
        min(max(level + margin, 0.0), 1.0)
        for level in sorted(levels.values())
        for margin in (-_RANK_ERROR_MARGIN, _RANK_ERROR_MARGIN)
    ]
    bounds = percentile_approx(value_column, bound_levels, _SKETCH_ACCURACY).alias(
        "_edges"
    )
    grouped = df.groupBy(*keys).agg(
        *aggregations, count(value_column).alias("_n"), bounds
    )
    summary = materialize_as_table(
        grouped.withColumn("_group", monotonically_increasing_id())
    )

    join_key = struct(*keys).alias("_key")
    cumulative_counts = (
        df.select(join_key, col(value_column).alias("_value"))
        .filter("_value IS NOT NULL")
        .join(summary.select(join_key, "_group", "_n", "_edges"), "_key")
        .groupBy("_group", "_n", _snap_to_brackets(len(levels)))
        .count()
        .selectExpr(
            "*", "sum(count) OVER (PARTITION BY _group ORDER BY _value) AS _upto"
        )
    )
    quantiles = cumulative_counts.groupBy("_group").agg(
        *(_interpolate_quantile(level).alias(name) for name, level in levels.items())
    )
    return summary.join(quantiles, "_group", "left").drop("_group", "_n", "_edges")


def summarize_counts(
    counts: DataFrame, key: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute ``n, mean, std, min_value, max_value`` and quantiles per key from each distinct ``value``'s ``count``.

    Values are range-partitioned evenly and materialized. Each partition is ranked by one task and offset by the
    counts of the preceding partitions. A key whose only value is null has an ``n`` of 0. Keys must be non-null.
    """
    partitioned = counts.repartitionByRange(key, "value").selectExpr(
        key,
        "value AS _value",
        "IF(value IS NULL, 0, count) AS count",
        "spark_partition_id() AS _range",
    )
    materialized = materialize_as_table(partitioned)
    partition_clause = f"PARTITION BY {key}"
    partition_totals = materialized.groupBy(key, "_range").agg(
        expr("sum(count) AS n"), expr("sum(count * _value) AS total")
    )
    offsets = partition_totals.selectExpr(
        key,
        "_range",
        f"sum(n) OVER ({partition_clause} ORDER BY _range) - n AS _before",
        f"sum(n) OVER ({partition_clause}) AS _n",
        f"try_divide(sum(total) OVER ({partition_clause}), sum(n) OVER ({partition_clause})) AS mean",
    )
    cumulative_count_expr = f"_before + sum(count) OVER ({partition_clause}, _range ORDER BY _value) AS _upto"
    return (
        materialized.join(offsets, [key, "_range"])
        .selectExpr("*", cumulative_count_expr)
        .groupBy(key)
        .agg(
            expr("sum(count) AS n"),
            expr("max(mean) AS mean"),
            expr(
                "sqrt(try_divide(sum(count * pow(_value - mean, 2)), sum(count) - 1)) AS std"
            ),
            expr("min(_value) AS min_value"),
            expr("max(_value) AS max_value"),
            *(
                _interpolate_quantile(level).alias(name)
                for name, level in levels.items()
            ),
        )
    )


def _snap_to_brackets(n_brackets: int) -> Column:
    """Snap values outside the brackets down to the nearest bound, or up to the lowest. Others are unchanged."""
    capped_exprs = [
        f"IF(_value >= _edges[{2 * i}], least(_value, _edges[{2 * i + 1}]), NULL)"
        for i in range(n_brackets)
    ]
    return expr(
        f"IF(_n < {_MIN_BRACKETED_GROUP_SIZE}, _value, greatest(_edges[0], {', '.join(capped_exprs)})) AS _value"
    )


def _interpolate_quantile(level: float) -> Column:
    position = f"{level!r}D * (_n - 1)"
    lower, upper = (
        f"min(_value) FILTER (WHERE _upto > {round_fn}({position}))"
        for round_fn in ("floor", "ceil")
    )
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")
