"""Extract rows and cells from a DataFrame of HTML pages. Each page is parsed once, in the task that read it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, inline, lit
from pyspark.sql.pandas.types import from_arrow_type

from tablewright.sources.markup import ElementIndex, SelectorSteps, parse_selector
from tablewright.sources.page_batches import map_in_slices

ALL_ROWS, NO_ROWS = range(2**31), range(0)

_STRING_LIST_TYPE = pa.list_(pa.string())
_EXTRACT_RESULT_TYPE = pa.struct(
    {
        "n_tables": pa.int32(),
        "headers": _STRING_LIST_TYPE,
        "rows": pa.list_(
            pa.struct(
                {
                    "row_idx": pa.int32(),
                    "table_idx": pa.int32(),
                    "cells": _STRING_LIST_TYPE,
                }
            )
        ),
    }
)


@dataclass(frozen=True)
class RowRule:
    """A rule for extracting rows from the container given by the ``nth`` (zero-based) match of ``selector``.

    ``' Alpha <b>One</b> '`` is extracted as ``Alpha One``, or as ``AlphaOne`` with ``strip_pieces``.
    """

    selector: str
    nth: int = 0
    row_tag: str = "tr"
    cell_tag: str = "td"
    header_tag: str = "th"
    strip_pieces: bool = False


def extract_rows(
    pages: DataFrame,
    rules: Sequence[RowRule],
    rule_index: Column | None = None,
    text_rows: range = ALL_ROWS,
) -> DataFrame:
    """Replace the ``html`` column with ``n_tables``, ``headers`` and ``rows``.

    ``rows`` is an array of ``row_idx, table_idx, cells``. Both ``rows`` and ``headers`` are null if the page has no
    matching container. With multiple rules, ``rule_index`` selects the rule to apply to each page.

    The whole page is always parsed, but decoding text accounts for half of the cost. Callers that need only some
    rows can specify them in ``text_rows``; the cells of all other rows are then present but null.
    """
    rule_args = [(rule, parse_selector(rule.selector), text_rows) for rule in rules]

    @arrow_udf(from_arrow_type(_EXTRACT_RESULT_TYPE))
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return map_in_slices(
            batches,
            lambda page, idx: _extract_page(page or "", *rule_args[idx]),
            _EXTRACT_RESULT_TYPE,
        )

    # Mark the UDF as non-deterministic so that a downstream filter on its result does not parse the page again.
    extracted = extract.asNondeterministic()(
        "html", lit(0) if rule_index is None else rule_index
    )
    return pages.withColumn("html", extracted).select("*", "html.*").drop("html")


def extract_container_rows(pages: DataFrame, rule: RowRule) -> DataFrame:
    """Explode each page's container into ``row_idx, table_idx, cells`` rows, keeping the page's other columns."""
    passthrough_columns = [name for name in pages.columns if name != "html"]
    return extract_rows(pages, [rule]).select(*passthrough_columns, inline("rows"))


def _extract_page(
    html: str, rule: RowRule, steps: SelectorSteps, text_rows: range
) -> tuple:
    page = ElementIndex(html)
    n_tables = len(page.elements["table"])
    containers = page.select(steps)
    if len(containers) <= rule.nth:
        return n_tables, None, None
    container = containers[rule.nth]
    row_tag = rule.row_tag.lower()
    cell_tag = rule.cell_tag.lower()

    def get_cell_texts(element: int, tag: str, decode: bool = True) -> list[str | None]:
        return [
            page.text(cell, rule.strip_pieces) if decode else None
            for cell in page.inside(element, tag)
        ]

    tables = enumerate(page.inside(container, "table"))
    table_idx_by_row = {
        row: table_idx
        for table_idx, table in tables
        for row in page.inside(table, row_tag)
    }
    rows = enumerate(page.inside(container, row_tag))
    return (
        n_tables,
        get_cell_texts(container, rule.header_tag.lower()),
        [
            (
                row_idx,
                table_idx_by_row.get(row),
                get_cell_texts(row, cell_tag, row_idx in text_rows),
            )
            for row_idx, row in rows
        ],
    )
