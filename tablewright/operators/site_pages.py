"""Parse and validate the two kinds of page that a statistics site publishes.

A ranking page has four top-20 tables in one container; the fourth is month to date. A front page has the daily
figures in its third table. Fetches may contain duplicates. To avoid shuffling HTML, they are deduplicated after
parsing or when the latest page is selected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, to_date

from tablewright.operators.joins import join_summary, filter_by_ids
from tablewright.operators.ordering import newest, get_latest_by_id, with_previous_row
from tablewright.sources.html import ALL_ROWS, RowRule, extract_rows
from tablewright.workspace import materialize

RANKING_ROW_RULE = RowRule("body > div.row.justify-content-center")
FRONT_ROW_RULE = RowRule("table", nth=2, strip_pieces=True)
RANKING_COLUMNS = ("rank_text", "model", "sales_text")
FETCH_ORDER = ("snapshot_ts", "page_id")

_OUTCOME_EXPR = f"""
    CASE WHEN page_kind = 'ranking' THEN
        CASE WHEN status IS NULL OR status >= 400 THEN 'fetch_failed'
             WHEN rows IS NULL THEN 'no_container'
             WHEN size(rows) > 1 AND width <> {len(RANKING_COLUMNS)} THEN 'bad_width'
             ELSE 'usable' END
    ELSE
        CASE WHEN status IS DISTINCT FROM 200 THEN 'fetch_failed'
             WHEN rows IS NULL THEN 'few_tables'
             WHEN size(headers) > 0 AND width > size(headers) THEN 'bad_width'
             ELSE 'usable' END
    END"""


def get_latest_fetches(fetches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest fetch per key, deduplicated by ``page_id``."""
    return get_latest_by_id(fetches, keys, FETCH_ORDER).dropDuplicates(["page_id"])


def get_latest_usable_pages(
    fetches: DataFrame, keys: Sequence[str], parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the latest page per key whose ``outcome`` is ``usable`` after applying ``parse``.

    The latest page is almost always usable, so older pages are parsed only as a fallback for keys where it is not.
    """
    successful_fetches = fetches.filter("status < 400")
    latest = materialize(
        parse(get_latest_by_id(successful_fetches, keys, FETCH_ORDER)).dropDuplicates(
            ["page_id"]
        )
    )
    failed_keys = latest.filter("outcome <> 'usable'").select(*keys)
    fallback_ids = materialize(
        successful_fetches.join(failed_keys, list(keys), "left_semi")
        .select("page_id")
        .distinct()
    )
    candidates = latest.unionByName(
        parse(filter_by_ids(successful_fetches, fallback_ids, "page_id"))
    )
    return newest(candidates.filter("outcome = 'usable'"), keys, FETCH_ORDER)


def parse_pages(
    fetches: DataFrame, page_kind: str | None = None, text_rows: range = ALL_ROWS
) -> DataFrame:
    """Parse and validate fetches, optionally filtered by ``page_kind``. Cell text is extracted only for ``text_rows``.

    Replaces ``html`` with ``n_tables``, ``headers``, ``rows``, ``width`` (the maximum cell count after the first row)
    and ``outcome``, which is either ``usable`` or the rejection reason.
    """
    if page_kind is not None:
        fetches = fetches.filter(col("page_kind") == page_kind)
    pages = extract_rows(
        fetches,
        [RANKING_ROW_RULE, FRONT_ROW_RULE],
        expr("IF(page_kind = 'ranking', 0, 1)"),
        text_rows,
    )
    width_expr = "aggregate(rows, 0, (most, r) -> IF(r.row_idx = 0, 0, greatest(most, size(r.cells))))"
    return pages.selectExpr(
        "*", f"{width_expr} AS width", f"{_OUTCOME_EXPR} AS outcome"
    )


def get_rejected_pages(pages: DataFrame) -> DataFrame:
    """Return one row per parsed page that failed validation, with the rejection reason."""
    rejected = pages.filter("outcome <> 'usable'")
    return rejected.selectExpr(
        "page_id", "site", "snapshot_ts", "status", "outcome AS reason"
    ).distinct()


def detect_header_changes(front_pages: DataFrame) -> DataFrame:
    """Return the parsed front pages whose headers differ from those of the site's previous page."""
    page_headers = front_pages.filter("status = 200 AND headers IS NOT NULL").select(
        "site", *FETCH_ORDER, "headers"
    )
    with_previous = with_previous_row(
        page_headers.distinct(),
        ["site"],
        FETCH_ORDER,
        to_date("snapshot_ts"),
        ["page_id", "headers"],
    )
    return with_previous.filter("headers <> previous.headers").selectExpr(
        "page_id",
        "site",
        "snapshot_ts",
        "previous.page_id AS previous_page_id",
        "previous.headers AS old_headers",
        "headers AS new_headers",
    )


def compute_freshness(fetch_outcomes: DataFrame) -> DataFrame:
    """Compute the age of the last usable fetch and the number of failures since, per site and page kind.

    ``fetch_outcomes`` has one row per fetch with its ``outcome``, and is scanned three times.
    """
    fetches = fetch_outcomes.selectExpr(
        "*",
        "struct(site, page_kind) AS source",
        "struct(snapshot_ts, page_id) AS fetched",
        "outcome = 'usable' AS usable",
    )
    last_usable = (
        fetches.filter("usable")
        .groupBy("source")
        .agg(expr("max(fetched) AS last_usable"))
    )
    counts = (
        join_summary(fetches, last_usable, ["source"])
        .groupBy("site", "page_kind")
        .agg(
            expr("count(*) AS n_fetches"),
            expr("count_if(usable) AS n_usable"),
            expr("max(last_usable.snapshot_ts) AS last_usable_ts"),
            expr(
                "count_if(last_usable IS NULL OR fetched > last_usable) AS failures_since"
            ),
        )
    )
    as_of_date = fetch_outcomes.selectExpr("date(max(snapshot_ts))").scalar()
    return counts.withColumn(
        "stale_days", datediff(as_of_date, to_date("last_usable_ts"))
    )
