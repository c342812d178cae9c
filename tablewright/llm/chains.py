"""Traverse a chain of forward pointers in a group that is too large for one task. Uses only built-in functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from tablewright.workspace import materialize_as_table

BLOCKS_PER_LEVEL = 64


def find_block_crossings(
    links: DataFrame, group_col: str, block_size: int, max_length: int
) -> DataFrame:
    """Return where the chain from position 0 enters each block of ``block_size`` positions, and where it enters the next.

    ``links`` has the columns ``<group_col>, position, next``, with positions below ``max_length``. ``next`` is greater
    than ``position``, or null at the end of the chain. The result has the same columns. Each block first resolves the
    exit for every entry point. These exits form a much shorter chain, which is traversed recursively in larger blocks.
    """
    crossing_targets = links.filter(
        f"next div {block_size} > position div {block_size}"
    ).selectExpr(group_col, "next AS position")
    entries = crossing_targets.union(
        links.filter("position = 0").select(group_col, "position")
    ).distinct()
    exit_expr = "aggregate(links, position, (at, link) -> if(link.position = at, link.next, at)) AS next"
    exits = materialize_as_table(
        _with_block_links(entries, links, group_col, block_size).selectExpr(
            group_col, "position", exit_expr
        )
    )

    parent_block_size = block_size * BLOCKS_PER_LEVEL
    starts = (
        exits.filter("position = 0")
        if parent_block_size >= max_length
        else find_block_crossings(exits, group_col, parent_block_size, max_length)
    )
    step_expr = "(path, link) -> if(link.position = element_at(path, -1).next, array_append(path, link), path)"
    path_expr = f"aggregate(links, filter(links, link -> link.position = position), {step_expr})"
    return _with_block_links(
        starts.select(group_col, "position"), exits, group_col, parent_block_size
    ).selectExpr(group_col, f"inline({path_expr})")


def _with_block_links(
    positions: DataFrame, links: DataFrame, group_col: str, block_size: int
) -> DataFrame:
    """Add a ``links`` column with the sorted links of each position's block."""
    block = expr(f"position div {block_size}").alias("block")
    blocks = links.groupBy(group_col, block).agg(
        sort_array(collect_list(struct("position", "next"))).alias("links")
    )
    return positions.select("*", block).join(blocks, [group_col, "block"])
