"""Extract month-to-date lists from ranking pages and build histories from them.

A list is an array of at most ``LEADERBOARD_SIZE`` entries stored on its page's row. Selecting a page therefore
selects a whole list, and entries from different pages are never mixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, expr, to_date, transform

from tablewright.functions.dates import month_name, month_start
from tablewright.functions.text import whole_number
from tablewright.operators.leaderboards import LEADERBOARD_SIZE, leaderboard_sort_order
from tablewright.operators.ordering import newest, top_n
from tablewright.operators.site_pages import (
    FETCH_ORDER,
    get_latest_usable_pages,
    parse_pages,
)

# Skip the first three tables (a header and 20 rows each) and the header of the month-to-date table.
LIST_ROWS = range(64, 64 + LEADERBOARD_SIZE)

_SLOTS_EXPR = f"""
    transform(
        transform(sequence({LIST_ROWS[0]}, {LIST_ROWS[-1]}), at -> get(rows, at).cells),
        (cells, at) -> struct(
            at + 1 AS pos, get(cells, 0) AS rank_text, get(cells, 1) AS model, get(cells, 2) AS sales_text))"""


def read_lists(fetches: DataFrame) -> DataFrame:
    """Parse ranking pages into ``period`` and ``entries``, the month-to-date rows with a non-empty model.

    Each entry is a struct of ``pos, rank_text, model, sales_text, sales``. An otherwise usable page with no
    entries has its ``outcome`` set to ``empty_list``.
    """
    non_empty_slots = expr(f"filter({_SLOTS_EXPR}, slot -> slot.model <> '')")
    entries = transform(
        non_empty_slots,
        lambda slot: slot.withField("sales", whole_number(slot["sales_text"])),
    )
    pages = parse_pages(fetches, "ranking", LIST_ROWS)
    month_lists = pages.withColumns(
        {"period": month_start("snapshot_ts"), "entries": entries}
    )
    outcome_expr = (
        "IF(outcome = 'usable' AND size(entries) = 0, 'empty_list', outcome) AS outcome"
    )
    return month_lists.selectExpr(
        "site", *FETCH_ORDER, "status", outcome_expr, "period", "entries"
    )


def build_history_rows(month_lists: DataFrame) -> DataFrame:
    """Explode the latest usable list for each site and month into one row per entry."""
    return (
        _get_latest_lists(month_lists, "period")
        .selectExpr("*", "inline(entries)")
        .drop("entries", "rank_text")
    )


def compute_list_quality_checks(month_lists: DataFrame) -> DataFrame:
    """Check that each usable page's list is complete and correctly ordered, and count the violations by type."""
    usable = month_lists.filter("outcome IN ('usable', 'empty_list')")
    counts = usable.withColumn("figures", array_compact("entries.sales")).selectExpr(
        "page_id",
        "site",
        "size(entries) AS n_rows",
        "size(filter(entries, entry -> entry.rank_text <> string(entry.pos))) AS n_misplaced",
        "size(entries) - size(figures) AS n_bad_sales",
        "size(entries) - size(array_distinct(entries.model)) AS n_repeated",
        "size(filter(figures, (sales, at) -> sales > get(figures, at - 1))) AS n_rises",
    )
    is_valid_expr = f"n_rows = {LEADERBOARD_SIZE} AND n_misplaced + n_bad_sales + n_repeated + n_rises = 0 AS sound"
    return counts.distinct().selectExpr("*", is_valid_expr)


def compute_final_month_slots(fetches: DataFrame) -> DataFrame:
    """Return the final state of each site's twelve month slots.

    The latest usable page for each calendar month overwrites earlier ones, regardless of year.
    """

    def parse_slots(pages: DataFrame) -> DataFrame:
        parsed = parse_pages(pages, text_rows=LIST_ROWS)
        return parsed.selectExpr(
            "site", "month_name", *FETCH_ORDER, "outcome", f"{_SLOTS_EXPR} AS slots"
        )

    rankings = fetches.filter("page_kind = 'ranking'").withColumn(
        "month_name", month_name("snapshot_ts")
    )
    latest = get_latest_usable_pages(
        rankings, ["site", "month_name"], parse_slots
    ).selectExpr("*", "inline(slots)")
    return latest.selectExpr(
        "site",
        "month_name",
        "pos",
        "model",
        "sales_text",
        "page_id",
        "year(snapshot_ts) AS snapshot_year",
    )


def combine_site_lists(fetches: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Sum sales across each site's latest list per month, then rank the models and add their monthly share.

    Sales are summed as decimals so that a page with extreme values cannot cause an overflow.
    """
    rankings = fetches.filter("page_kind = 'ranking'").withColumn(
        "period", month_start("snapshot_ts")
    )
    month_lists = get_latest_usable_pages(rankings, ["site", "period"], read_lists)
    entries = _deduplicate_models(month_lists).selectExpr("period", "inline(entries)")
    model_sales = entries.groupBy("period", "model").agg(
        expr("sum(CAST(sales AS DECIMAL(28))) AS sales"), expr("count(*) AS n_sites")
    )
    totals = model_sales.groupBy("period").agg(expr("sum(sales) AS total"))
    ranked = top_n(model_sales, ["period"], leaderboard_sort_order(), n).join(
        totals, "period"
    )
    return ranked.selectExpr(
        "period",
        "pos",
        "model",
        "try_cast(sales AS BIGINT) AS sales",
        "n_sites",
        "try_divide(double(sales), double(total)) AS share",
    )


def compute_daily_increments(month_lists: DataFrame) -> DataFrame:
    """Compute the change in each model's month-to-date sales since the site's previous list in the same month."""
    daily_lists = _deduplicate_models(
        _get_latest_lists(month_lists.withColumn("day", to_date("snapshot_ts")), "day")
    )
    window = "OVER (PARTITION BY site, trunc(day, 'month') ORDER BY day)"
    with_previous = daily_lists.selectExpr(
        "*", f"lag(day) {window} AS previous_date", f"lag(entries) {window} AS before"
    )
    return with_previous.selectExpr("*", "inline(entries)").selectExpr(
        "site",
        "day AS snapshot_date",
        "model",
        "pos",
        "sales",
        "previous_date",
        "sales - get(before.sales, int(array_position(before.model, model)) - 1) AS increment",
    )


def _get_latest_lists(month_lists: DataFrame, period_column: str) -> DataFrame:
    usable = month_lists.filter("outcome = 'usable'").select(
        "site", period_column, *FETCH_ORDER, "entries"
    )
    return newest(usable, ["site", period_column], FETCH_ORDER)


def _deduplicate_models(month_lists: DataFrame) -> DataFrame:
    """Keep the first entry with non-null ``sales`` for each model in a list."""
    valid_lists = month_lists.withColumn(
        "entries", expr("filter(entries, entry -> entry.sales IS NOT NULL)")
    )
    dedup_expr = "filter(entries, (entry, at) -> array_position(entries.model, entry.model) = at + 1)"
    return valid_lists.withColumn("entries", expr(dedup_expr))
