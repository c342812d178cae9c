"""Maintain each site's last known good Top20 and Today tables, which stay readable if a fetch or refresh fails."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tablewright.functions.dates import timestamp_ntz_literal
from tablewright.operators import ragged
from tablewright.operators.site_pages import parse_pages
from tablewright.plans.live_run import RUN_TIMES, site_requests, with_reply_at
from tablewright.sinks.swaps import recover_pending_swap
from tablewright.sinks.tables import StoredTable, min_row_ratio_audit, replace_snapshots
from tablewright.sources import http
from tablewright.sources.charsets import page_text
from tablewright.sources.pacing import Pace, plan_lanes
from tablewright.sources.page_batches import small_batches
from tablewright.sources.tables import read_table
from tablewright.workspace import materialize_as_table, resolve_output_folder

# Maps each output table to the kind of page it is scraped from.
PAGE_KIND_BY_TABLE = {"Top20": "ranking", "Today": "front"}

_ROW_SCHEMA = "site STRING, row_idx INT, cells ARRAY<STRING>, snapshot_ts TIMESTAMP_NTZ"


def refresh_site_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_ts: datetime | None = None,
    client: http.Client = http.RECORDED,
    clean: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
    min_row_ratio: float = 0.0,
) -> DataFrame:
    """Scrape the sites in ``site_list``, overwrite their rows in ``Top20`` and ``Today``, and return both tables.

    A usable page overwrites all of its site's rows, even if the page has no rows. An unusable ranking page leaves the
    site unchanged in both tables, and an unusable front page leaves it unchanged in Today; ``kept_tables`` logs these
    with the reason. ``clean`` optionally maps a table name to a transform for its new rows. The refresh is rejected if
    a table would shrink below ``min_row_ratio`` of its row count, e.g. when a layout change empties many sites at once.

    The tables and the log are committed atomically: a failed refresh raises and is safe to retry. Pages are stamped
    with ``run_ts``, which must not be earlier than the stored rows. The default client replays ``web_replies`` as of
    ``run_ts``, which defaults to the last of ``RUN_TIMES``.
    """
    if run_ts is None and not client.plays_back:
        raise ValueError("a live run needs run_ts")
    out = resolve_output_folder(spark, out)
    run_ts = run_ts or RUN_TIMES[-1]
    for name in PAGE_KIND_BY_TABLE:
        recover_pending_swap(spark, out, name)
    if (
        not read_site_tables(spark, out)
        .filter(col("snapshot_ts") > timestamp_ntz_literal(run_ts))
        .isEmpty()
    ):
        raise ValueError("run_ts must not be earlier than the stored rows")

    with small_batches(spark):
        pages = materialize_as_table(
            parse_pages(_fetch_site_pages(spark, data_dir, run_ts, client))
        )
    validation_results = _validate_pages(pages)
    tables = {"kept_tables": validation_results.filter("reason IS NOT NULL")}
    for name, kind in PAGE_KIND_BY_TABLE.items():
        valid_sites = validation_results.filter(
            f"table_name = '{name}' AND reason IS NULL"
        )
        new_rows = _extract_body_rows(
            pages.filter(f"page_kind = '{kind}'").join(
                valid_sites, "site", "left_semi"
            ),
            kind,
        )
        retained_rows = (
            StoredTable(spark, out, name, _ROW_SCHEMA)
            .read()
            .join(valid_sites, "site", "left_anti")
        )
        tables[name] = retained_rows.unionByName(
            clean[name](new_rows) if name in (clean or {}) else new_rows
        )
    replace_snapshots(
        tables,
        out,
        (
            dict.fromkeys(PAGE_KIND_BY_TABLE, min_row_ratio_audit(min_row_ratio))
            if min_row_ratio
            else None
        ),
    )
    return read_site_tables(spark, out)


def read_site_tables(spark: SparkSession, out: str) -> DataFrame:
    """Read ``table_name, site, row_idx, cells, snapshot_ts`` from the last refresh committed under ``out``."""
    top20, today = (
        StoredTable(spark, out, name, _ROW_SCHEMA)
        .read()
        .select(lit(name).alias("table_name"), "*")
        for name in PAGE_KIND_BY_TABLE
    )
    return top20.union(today)


def host_fetch_plan(
    spark: SparkSession, data_dir: str, *, per_second: float = 4.0, tasks: int = 64
) -> DataFrame:
    """Dry-run the daily fetch, returning the URL count, task count and minimum duration in seconds for each host."""
    urls = (
        site_requests(read_table(spark, data_dir, "site_list")).select("url").distinct()
    )
    lanes = plan_lanes(urls, Pace(per_second), tasks)
    return lanes.selectExpr(
        "host",
        "n_requests",
        "n_lanes",
        "(n_requests - n_lanes) / per_second AS least_seconds",
    )


def _fetch_site_pages(
    spark: SparkSession, data_dir: str, run_ts: datetime, client: http.Client
) -> DataFrame:
    requests = site_requests(read_table(spark, data_dir, "site_list")).filter(
        "kind <> 'workbook'"
    )
    if client.plays_back:
        with_responses = with_reply_at(
            requests, read_table(spark, data_dir, "web_replies"), run_ts
        )
        requests = with_responses.select(
            *requests.columns,
            http.recording("status", "body_bytes", "NULL", "content_type"),
        )
    return http.fetch_each_url_once(requests, client).select(
        "site",
        col("kind").alias("page_kind"),
        timestamp_ntz_literal(run_ts).alias("snapshot_ts"),
        "status",
        page_text("content", "content_type").alias("html"),
    )


def _validate_pages(pages: DataFrame) -> DataFrame:
    """Return ``site, snapshot_ts, table_name`` and the ``reason`` to skip that table's refresh, or null if valid."""
    error_exprs = (
        expr(
            f"max('{kind}_' || outcome) FILTER (WHERE page_kind = '{kind}' AND outcome <> 'usable') AS {kind}"
        )
        for kind in PAGE_KIND_BY_TABLE.values()
    )
    reasons_expr = "stack(2, 'Top20', ranking, 'Today', coalesce(ranking, front)) AS (table_name, reason)"
    return (
        pages.groupBy("site", "snapshot_ts")
        .agg(*error_exprs)
        .selectExpr("site", "snapshot_ts", reasons_expr)
    )


def _extract_body_rows(pages: DataFrame, kind: str) -> DataFrame:
    rows = ragged.skip_header_rows(
        pages.selectExpr("site", "snapshot_ts", "headers", "inline(rows)")
    )
    return (ragged.pad_to_headers(rows) if kind == "front" else rows).select(
        "site", "row_idx", "cells", "snapshot_ts"
    )
