"""Test the page jobs against a reference implementation using a tree-building parser and plain Python loops."""

import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tablewright.plans import pages, scraped_history
from tablewright.sources.html import RowRule, extract_container_rows
from tablewright.sources.markup import ElementIndex, parse_selector
from tablewright.streaming.leaderboards import incremental_refresh
from tests.brute_force import parsed_fetches, extract_table_rows
from tests.made_up_files import build_front_page, build_ranking_page
from tests.support import (
    assert_same_rows,
    read_input_rows,
    read_stored_rows,
    write_table,
)


def usable(data_dir, kind):
    return [
        page
        for page in parsed_fetches(data_dir)
        if (page["page_kind"], page["outcome"]) == (kind, "usable")
    ]


def read_front_page_tables(data_dir):
    front_pages = [
        page
        for page in parsed_fetches(data_dir)
        if (page["page_kind"], page["status"]) == ("front", 200)
    ]
    return [page for page in front_pages if page["rows"] is not None]


def get_cells_with_headers(page):
    """Yield ``(row_idx, col_no, header, cell_text)`` for each data cell of a front page."""
    headers, fill_value = (
        (page["headers"], "")
        if page["headers"]
        else (list(map(str, range(page["width"]))), None)
    )
    for row_idx, cells in enumerate(page["rows"][1:], 1):
        for col_no, cell in enumerate(
            zip(headers, cells + [fill_value] * len(headers)), 1
        ):
            yield row_idx, col_no, *cell


def get_ranking_slots(page):
    """Return ``(pos, rank_text, model, sales_text)`` for all 20 positions in the monthly ranking."""
    rows = (page["rows"] + [[]] * 84)[64:84]
    return [(pos, *(cells + [None] * 3)[:3]) for pos, cells in enumerate(rows, 1)]


def month_list(page):
    """Return ``(pos, model, sales_text, sales)`` for each ranking position with a non-empty model."""
    entries = [
        (pos, model, text) for pos, _, model, text in get_ranking_slots(page) if model
    ]
    return [
        (
            pos,
            model,
            text,
            int(text) if re.fullmatch("[0-9]{1,18}", text or "") else None,
        )
        for pos, model, text in entries
    ]


def figures(page):
    """Map each model to the ``(pos, sales)`` of its first entry with a parseable sales value."""
    return {
        model: (pos, sales)
        for pos, model, _, sales in reversed(month_list(page))
        if sales is not None
    }


def get_latest_page_per_month(data_dir):
    non_empty_pages = filter(month_list, usable(data_dir, "ranking"))
    return {
        (page["site"], page["snapshot_ts"].date().replace(day=1)): page
        for page in non_empty_pages
    }


def build_expected_history(data_dir):
    return [
        (*key, *entry, page["page_id"], page["snapshot_ts"])
        for key, page in get_latest_page_per_month(data_dir).items()
        for entry in month_list(page)
    ]


def test_audit_pages(spark, data_dir):
    columns = ("page_id", "site", "page_kind", "n_tables", "outcome")
    assert_same_rows(
        pages.audit_pages(spark, data_dir),
        [map(page.get, columns) for page in parsed_fetches(data_dir)],
    )


def test_container_rows(spark, data_dir):
    expected = [
        (page["page_id"], row_idx, *row)
        for page in parsed_fetches(data_dir)
        for row_idx, row in enumerate(page.get("located") or [])
    ]
    assert_same_rows(pages.html_container_rows(spark, data_dir), expected)


def test_nth_table(spark, data_dir):
    expected = [
        (
            page["page_id"],
            row_idx,
            page["headers"],
            cells + [""] * (len(page["headers"]) - len(cells)),
        )
        for page in read_front_page_tables(data_dir)
        for row_idx, cells in enumerate(page["rows"][1:], 1)
    ]
    assert_same_rows(pages.html_nth_table(spark, data_dir), expected)


def test_ranking_rows(spark, data_dir):
    expected = [
        (page["page_id"], row_idx, table_idx, len(cells) > 3, *(cells + [None] * 3)[:3])
        for page in parsed_fetches(data_dir)
        for row_idx, (table_idx, cells) in enumerate((page.get("located") or [])[1:], 1)
    ]
    assert_same_rows(pages.ranking_rows(spark, data_dir), expected)


def test_front_page_cells(spark, data_dir):
    expected = [
        (page["page_id"], row_idx, col_no, page["site"], page["snapshot_ts"], *cell)
        for page in usable(data_dir, "front")
        for row_idx, col_no, *cell in get_cells_with_headers(page)
    ]
    assert_same_rows(pages.front_page_cells(spark, data_dir), expected)


def test_selector_rows(spark, data_dir):
    expected = [
        (page["page_id"], row_idx, page["url"], cells)
        for page in read_input_rows(data_dir, "pages")
        for row_idx, (_, cells) in enumerate(
            extract_table_rows(page["html"], "nav", [], "li", "a") or []
        )
    ]
    assert_same_rows(pages.html_selector_rows(spark, data_dir), expected)


def test_ranking_snapshots(spark, data_dir, out):
    latest_by_site = {page["site"]: page for page in usable(data_dir, "ranking")}
    expected = [
        (site, row_idx, page["page_id"], *(cells + [None] * 3)[:3])
        for site, page in latest_by_site.items()
        for row_idx, cells in enumerate(page["rows"][1:], 1)
    ]
    for _ in range(2):
        assert_same_rows(
            pages.ranking_snapshot_replace(spark, data_dir, out=out), expected
        )
    ranking_pages = [
        page for page in parsed_fetches(data_dir) if page["page_kind"] == "ranking"
    ]
    rejected = [
        (page["page_id"], page["outcome"])
        for page in ranking_pages
        if page["outcome"] != "usable"
    ]
    assert_same_rows(
        read_stored_rows(out, "Top20_rejected", "page_id", "reason"), rejected
    )


def test_today_snapshots(spark, data_dir):
    expected = [
        (site, row_idx, col_no, page["page_id"], *cell)
        for site, page in {
            page["site"]: page for page in usable(data_dir, "front")
        }.items()
        for row_idx, col_no, *cell in get_cells_with_headers(page)
    ]
    assert_same_rows(pages.today_snapshot_replace(spark, data_dir), expected)


def test_snapshots_are_replaced_per_site(spark, tmp_path, out):
    def load_snapshots(day, html_by_site):
        snapshot_ts = datetime(2025, 1, day)
        rows = [
            (10 * day + idx, site, "front", "u", snapshot_ts, 200, html)
            for idx, (site, html) in enumerate(html_by_site.items())
        ]
        rows.append((0, "a", "ranking", "u", snapshot_ts, 200, build_ranking_page([])))
        stored_df = pages.today_snapshot_replace(
            spark, write_table(tmp_path, "page_fetches", rows), out=out
        )
        return sorted((row.site, row.cell_text) for row in stored_df.collect())

    two_row_html = build_front_page(["n"], [["1"], ["2"]])
    load_snapshots(
        2, dict.fromkeys(["shorter", "emptied", "broken", "absent"], two_row_html)
    )
    ranking_df = pages.ranking_snapshot_replace(spark, str(tmp_path), out=out)
    expected = [
        ("absent", "1"),
        ("absent", "2"),
        ("broken", "1"),
        ("broken", "2"),
        ("shorter", "3"),
    ]
    assert (
        load_snapshots(
            3,
            {
                "shorter": build_front_page(["n"], [["3"]]),
                "emptied": build_front_page(["n"], []),
                "broken": "<p>",
            },
        )
        == expected
    )
    assert (
        load_snapshots(1, {"shorter": two_row_html, "emptied": two_row_html})
        == expected
    )
    assert ranking_df.count() == 63


def test_layout_changes(spark, data_dir):
    expected, latest_by_site = [], {}
    for page in read_front_page_tables(data_dir):
        prev_page, latest_by_site[page["site"]] = (
            latest_by_site.get(page["site"], page),
            page,
        )
        if prev_page["headers"] != page["headers"]:
            change = prev_page["page_id"], prev_page["headers"], page["headers"]
            expected.append(
                (page["page_id"], page["site"], page["snapshot_ts"], *change)
            )
    assert_same_rows(pages.front_layout_changes(spark, data_dir), expected)


def test_site_freshness(spark, data_dir):
    state = defaultdict(lambda: (0, 0, None, 0, None))
    for page in parsed_fetches(data_dir):
        n_fetches, n_usable, last_usable_ts, failures, age_days = state[
            key := (page["site"], page["page_kind"])
        ]
        if page["outcome"] == "usable":
            age_days = (
                parsed_fetches(data_dir)[-1]["snapshot_ts"].date()
                - page["snapshot_ts"].date()
            ).days
            state[key] = n_fetches + 1, n_usable + 1, page["snapshot_ts"], 0, age_days
        else:
            state[key] = n_fetches + 1, n_usable, last_usable_ts, failures + 1, age_days
    assert_same_rows(
        pages.site_freshness(spark, data_dir),
        [key + value for key, value in state.items()],
    )


def test_history_load(spark, data_dir, out):
    for _ in range(2):
        assert_same_rows(
            scraped_history.leaderboard_history_load(spark, data_dir, out=out),
            build_expected_history(data_dir),
        )
    rejected = [
        (page["page_id"], page["outcome"].replace("usable", "empty_list"))
        for page in parsed_fetches(data_dir)
        if page["page_kind"] == "ranking"
        and not (page["outcome"] == "usable" and month_list(page))
    ]
    assert_same_rows(read_stored_rows(out, "quarantine", "page_id", "reason"), rejected)


def test_streaming_history_matches_batch_load(spark, data_dir):
    assert_same_rows(
        incremental_refresh(spark, data_dir),
        [row[:4] + row[5:] for row in build_expected_history(data_dir)],
    )


def test_streaming_history_handles_out_of_order_pages(
    spark, awkward_dir, tmp_path, out
):
    shuffled_rows = [
        tuple(row.values()) for row in read_input_rows(awkward_dir, "page_fetches")
    ]
    for part, rows in enumerate(
        [
            shuffled_rows[:200],
            shuffled_rows[150:300],
            shuffled_rows[300:] + shuffled_rows[:20],
        ]
    ):
        stored_df = incremental_refresh(
            spark, write_table(tmp_path, "page_fetches", rows, part), out=out
        )
    assert_same_rows(
        stored_df, [row[:4] + row[5:] for row in build_expected_history(awkward_dir)]
    )


def test_month_list_checks(spark, data_dir):
    expected = []
    for page in usable(data_dir, "ranking"):
        entries = month_list(page)
        valid_sales = [sales for *_, sales in entries if sales is not None]
        error_counts = (
            sum(
                rank != str(pos)
                for pos, rank, model, _ in get_ranking_slots(page)
                if model
            ),
            len(entries) - len(valid_sales),
            len(entries) - len({entry[1] for entry in entries}),
            sum(curr > prev for prev, curr in zip(valid_sales, valid_sales[1:])),
        )
        expected.append(
            (
                page["page_id"],
                page["site"],
                len(entries),
                *error_counts,
                len(entries) == 20 and not any(error_counts),
            )
        )
    assert_same_rows(scraped_history.month_list_checks(spark, data_dir), expected)


def test_month_slots(spark, data_dir):
    latest_pages = {
        (page["site"], f"{page['snapshot_ts']:%B}"): page
        for page in usable(data_dir, "ranking")
    }
    expected = [
        (*key, pos, model, text, page["page_id"], page["snapshot_ts"].year)
        for key, page in latest_pages.items()
        for pos, _, model, text in get_ranking_slots(page)
    ]
    assert_same_rows(scraped_history.month_slot_replay(spark, data_dir), expected)


def test_combined_leaderboard(spark, data_dir):
    sales_by_period = defaultdict(Counter)
    site_counts = Counter()
    for (_, period), page in get_latest_page_per_month(data_dir).items():
        for model, (_, sales) in figures(page).items():
            sales_by_period[period][model] += sales
            site_counts[period, model] += 1
    expected = [
        (
            period,
            pos,
            model,
            sales_by_model[model],
            site_counts[period, model],
            (
                sales_by_model[model] / sales_by_model.total()
                if sales_by_model.total()
                else None
            ),
        )
        for period, sales_by_model in sales_by_period.items()
        for pos, model in enumerate(
            sorted(sorted(sales_by_model), key=sales_by_model.get, reverse=True)[:20], 1
        )
    ]
    assert_same_rows(
        scraped_history.combined_site_leaderboard(spark, data_dir), expected
    )


def test_daily_increments(spark, data_dir):
    daily_pages = {
        (page["site"], page["snapshot_ts"].date()): page
        for page in filter(month_list, usable(data_dir, "ranking"))
    }
    expected, latest_by_month = [], {}
    for (site, day), page in daily_pages.items():
        prev_day, prev_entries = latest_by_month.get(
            month_key := (site, day.year, day.month), (None, {})
        )
        latest_by_month[month_key] = day, figures(page)
        for model, (pos, sales) in figures(page).items():
            expected.append(
                (
                    site,
                    day,
                    model,
                    pos,
                    sales,
                    prev_day,
                    sales - prev_entries[model][1] if model in prev_entries else None,
                )
            )
    assert_same_rows(
        scraped_history.snapshot_sales_increments(spark, data_dir), expected
    )


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (RowRule("ul", row_tag="li", cell_tag="b"), [["A b"]]),
        (RowRule("UL", row_tag="LI", cell_tag="B", strip_pieces=True), [["Ab"]]),
        (RowRule("ul", nth=1, row_tag="li", cell_tag="b"), [["C", "D"], []]),
        (RowRule("div.x>.y.z", row_tag="li", cell_tag="b"), [["C", "D"], []]),
        (RowRule("div.X > ul", row_tag="li", cell_tag="b"), []),
    ],
)
def test_selector_and_tags_are_configurable(spark, rule, expected):
    html = "<ul class='y z'><li><b> A <i>b</i></ul><div class=x><ul class='z y'><li><b>C</b><b>D</li><li>"
    rows_df = extract_container_rows(
        spark.createDataFrame([(html,)], "html STRING"), rule
    )
    assert [row.cells for row in rows_df.collect()] == expected


@pytest.mark.parametrize("selector", ["", "div >", "div p", "#id", "a[href]"])
def test_rejects_unsupported_selectors(selector):
    with pytest.raises(ValueError, match="selector"):
        parse_selector(selector)


@pytest.mark.parametrize(
    "piece",
    ["<a ", '<a b="', "<!--", "<script>", "<b>", "</i>", "<b></i>", "<", "<a b=c "],
)
def test_parses_pathological_markup_in_linear_time(piece):
    # These synthetic pages would take hours to parse if any step were quadratic.
    page = ElementIndex("<td>kept</td>" + piece * 200_000)
    assert page.text(page.elements["td"][0], strip_pieces=False) == "kept"
