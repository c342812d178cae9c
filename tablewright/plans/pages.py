"""Fetch, parse and audit scraped pages, and maintain each site's ranking and front-page snapshots."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tablewright.functions.dates import resolve_run_timestamp
from tablewright.operators import ragged, site_pages
from tablewright.operators.joins import filter_by_ids
from tablewright.operators.ordering import newest
from tablewright.operators.site_pages import (
    FETCH_ORDER,
    FRONT_ROW_RULE,
    RANKING_COLUMNS,
    RANKING_ROW_RULE,
    parse_pages,
)
from tablewright.session import run_concurrently
from tablewright.sinks.tables import StoredTable, replace_groups, replace_snapshot
from tablewright.sources import http
from tablewright.sources.charsets import page_text
from tablewright.sources.html import (
    NO_ROWS,
    RowRule,
    extract_container_rows,
    extract_rows,
)
from tablewright.sources.tables import read_for_parsing, read_table
from tablewright.workspace import materialize, resolve_output_folder

NAVIGATION_LINK_RULE = RowRule("body > nav", row_tag="li", cell_tag="a")

_TOP20_SCHEMA = (
    "site STRING, row_idx INT, page_id BIGINT, rank_text STRING, model STRING, sales_text STRING,"
    " snapshot_ts TIMESTAMP_NTZ"
)
_TODAY_SCHEMA = (
    "site STRING, row_idx INT, col_no INT, page_id BIGINT, header STRING, cell_text STRING,"
    " snapshot_ts TIMESTAMP_NTZ"
)


def fetch_urls(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    client: http.Client = http.RECORDED,
    fail_fast: bool = False,
) -> DataFrame:
    """Fetch each known URL once, write the ``bodies`` and ``fetch_log`` tables, and return the log.

    The default client replays the latest recorded response for each URL. A failed fetch is logged, or aborts the
    job if ``fail_fast`` is set.
    """
    out = resolve_output_folder(spark, out)
    latest_fetches = site_pages.get_latest_fetches(
        read_table(spark, data_dir, "page_fetches"), ["url"]
    )
    requests = latest_fetches.select("url", http.recording("status", "html"))
    responses = http.fetch(requests, client, fail_fast).selectExpr(
        "url",
        "status",
        "CASE WHEN status IS NULL THEN 'no_reply' WHEN status >= 400 THEN 'http_error' ELSE 'ok' END AS outcome",
        "error",
        "IF(outcome = 'ok', coalesce(content, X''), NULL) AS body",
    )
    bodies = replace_snapshot(responses, out, "bodies")
    fetch_log = bodies.selectExpr(
        "*", "bigint(length(body)) AS n_bytes", "sha2(body, 256) AS digest"
    ).drop("body")
    return replace_snapshot(fetch_log, out, "fetch_log").drop("error")


def scrape_sites(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    client: http.Client = http.RECORDED,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Fetch each site's pages from their last known URLs and write them to ``new_fetches``.

    The output has the same columns as ``page_fetches``, so its files can be appended to that table. Pages are
    timestamped with ``run_ts``, which must be later than the stored fetches. The default client replays the latest
    stored fetch of each page.
    """
    fetches = read_table(spark, data_dir, "page_fetches")
    snapshot_ts = resolve_run_timestamp(
        run_ts, fetches, "snapshot_ts", client.plays_back
    )
    latest_fetches = site_pages.get_latest_fetches(fetches, ["site", "page_kind"])
    recorded = http.recording(
        "status", "html", content_type="'text/html; charset=utf-8'"
    )
    responses = http.fetch_each_url_once(
        latest_fetches.select("site", "page_kind", "url", recorded), client
    )
    pages = responses.withColumns(
        {"snapshot_ts": snapshot_ts, "html": page_text("content", "content_type")}
    )
    new_fetches = pages.withColumn(
        "page_id", xxhash64("site", "page_kind", "snapshot_ts")
    ).select(*fetches.columns)
    return replace_snapshot(
        new_fetches, resolve_output_folder(spark, out), "new_fetches"
    )


def audit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched page's table count and outcome (``usable`` or the rejection reason)."""
    pages = parse_pages(_read_fetches(spark, data_dir), text_rows=NO_ROWS)
    return pages.select(
        "page_id", "site", "page_kind", "n_tables", "outcome"
    ).distinct()


def html_container_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cell text of every row in each ranking page's container, numbering rows across its tables."""
    pages = _read_fetches(spark, data_dir).filter("page_kind = 'ranking'")
    deduplicated = (
        extract_rows(pages, [RANKING_ROW_RULE])
        .select("page_id", "rows")
        .dropDuplicates(["page_id"])
    )
    return deduplicated.selectExpr("page_id", "inline(rows)")


def html_nth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the headers and padded body rows of each front page's third table."""
    pages = _read_fetches(spark, data_dir).filter(
        "page_kind = 'front' AND status = 200"
    )
    deduplicated = (
        extract_rows(pages, [FRONT_ROW_RULE])
        .select("page_id", "headers", "rows")
        .dropDuplicates(["page_id"])
    )
    return ragged.pad_to_headers(_explode_body_rows(deduplicated)).select(
        "page_id", "row_idx", "headers", "cells"
    )


def html_selector_rows(
    spark: SparkSession, data_dir: str, *, rule: RowRule = NAVIGATION_LINK_RULE
) -> DataFrame:
    """Extract rows from arbitrary web pages using ``rule``, which defaults to the navigation bar links."""
    rows = extract_container_rows(read_for_parsing(spark, data_dir, "pages"), rule)
    return rows.select("page_id", "row_idx", "url", "cells")


def ranking_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rank, model and sales from ranking page body rows, flagging rows with extra cells as ``too_wide``."""
    rows = ragged.skip_header_rows(html_container_rows(spark, data_dir))
    flagged = rows.selectExpr("*", f"size(cells) > {len(RANKING_COLUMNS)} AS too_wide")
    return ragged.bind_fixed_columns(flagged, RANKING_COLUMNS)


def front_page_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of daily figures: one row per cell of each usable front page, with its column header."""
    usable_pages = (
        parse_pages(_read_fetches(spark, data_dir), "front")
        .filter("outcome = 'usable'")
        .dropDuplicates(["page_id"])
    )
    cells = ragged.bind_header_columns(_explode_body_rows(usable_pages))
    return cells.select(
        "page_id", "row_idx", "col_no", "site", "snapshot_ts", "header", "cell_text"
    )


def front_layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: when a site's front-page headers, and therefore its published fields, changed."""
    return site_pages.detect_header_changes(
        parse_pages(_read_fetches(spark, data_dir), "front", NO_ROWS)
    )


def site_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of each site's snapshots and the number of failed fetches since they were taken."""
    pages = parse_pages(_read_fetches(spark, data_dir), text_rows=NO_ROWS)
    return site_pages.compute_freshness(
        materialize(
            pages.select("site", "page_kind", *FETCH_ORDER, "outcome").distinct()
        )
    )


def ranking_snapshot_replace(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Replace each site's rows in the ``Top20`` table with those from its latest usable ranking page."""
    table = StoredTable(
        spark, resolve_output_folder(spark, out), "Top20", _TOP20_SCHEMA
    )
    fetches = _read_fetches(spark, data_dir).filter("page_kind = 'ranking'")
    return _replace_site_snapshots(
        table, fetches, lambda rows: ragged.bind_fixed_columns(rows, RANKING_COLUMNS)
    )


def today_snapshot_replace(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Replace each site's cells in the ``Today`` table with those from its latest usable front page."""
    table = StoredTable(
        spark, resolve_output_folder(spark, out), "Today", _TODAY_SCHEMA
    )
    fetches = _read_fetches(spark, data_dir).filter("page_kind = 'front'")
    return _replace_site_snapshots(table, fetches, ragged.bind_header_columns)


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "page_fetches")


def _replace_site_snapshots(
    table: StoredTable,
    fetches: DataFrame,
    bind_columns: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write each site's latest usable page, and log unusable pages in ``<table>_rejected``.

    All pages are validated without extracting cell text; only the selected pages are fully parsed. Each snapshot
    has a placeholder row 0 with no cells in place of its header, so an empty snapshot still replaces the stored one.
    """
    page_outcomes = materialize(
        parse_pages(fetches, text_rows=NO_ROWS).select(
            "site", *FETCH_ORDER, "status", "outcome"
        )
    )
    latest_usable = materialize(
        newest(page_outcomes.filter("outcome = 'usable'"), ["site"], FETCH_ORDER)
    )
    parsed = parse_pages(
        filter_by_ids(fetches, latest_usable, "page_id").dropDuplicates(["page_id"])
    )
    current_pages = materialize(
        parsed.select("site", *FETCH_ORDER, "headers", "width", "rows")
    )
    placeholder_rows = current_pages.selectExpr("site", *FETCH_ORDER, "0 AS row_idx")
    rows = (
        bind_columns(_explode_body_rows(current_pages))
        .drop("headers", "width")
        .unionByName(placeholder_rows, allowMissingColumns=True)
    )
    run_concurrently(
        table.spark,
        lambda: replace_groups(table, rows, ["site"], FETCH_ORDER),
        lambda: replace_snapshot(
            site_pages.get_rejected_pages(page_outcomes),
            table.root,
            f"{table.name}_rejected",
        ),
    )
    return ragged.skip_header_rows(table.read()).drop("snapshot_ts")


def _explode_body_rows(pages: DataFrame) -> DataFrame:
    return ragged.skip_header_rows(pages.selectExpr("*", "inline(rows)")).drop(
        "rows", "table_idx"
    )
