"""Connected components for graphs of any size and shape, using alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from tablewright.operators.joins import join_summary
from tablewright.workspace import materialize_as_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``doc_id, component_id`` for every id in a two-column edge list, except each component's smallest id.

    The number of iterations is logarithmic in the size of the largest component, and each one is materialized. A
    node's neighbours are only ever aggregated to their minimum, so high-degree nodes do not cause skew.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    ).filter("high > low")
    edges = materialize_as_table(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize_as_table(_large_star(_small_star(edges)).distinct())
    return edges.toDF("doc_id", "component_id")


def _parents(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_parents = join_summary(edges, _parents(edges, "high"), ["high"], "inner")
    return with_parents.selectExpr(
        "if(low = parent, high, low) AS high", "parent AS low"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    return join_summary(edges, _parents(edges, "low"), ["low"]).selectExpr(
        "high", "coalesce(parent, low) AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1").alias("is_tangled")
    )
    return node_flags.filter("is_tangled").count() == 0
