"""Test requests to remote services, checking response parsing against Python's strict JSON parser."""

import io
import json
import urllib.error
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from hypothesis import strategies as st
from tablewright.plans import invoices, pages
from tests.support import (
    assert_same_rows,
    read_input_rows,
    read_stored_rows,
    write_table,
)

INVALID = object()
BASE_TS = datetime(2025, 1, 1)


def parse_json_strict(body):
    try:
        return json.loads(body, parse_constant=int, parse_int=str)
    except (TypeError, ValueError):
        return INVALID


def get_string_field(element, name="invoiceNumber"):
    value = element.get(name) if isinstance(element, dict) else None
    return value if isinstance(value, str) else None


def get_first_element_field(body, name="invoiceNumber"):
    payload = parse_json_strict(body)
    return (
        (get_string_field(payload[0], name) or "")
        if isinstance(payload, list) and payload
        else ""
    )


def get_expected_lookup_result(lookup):
    """Return the expected ``(order_key, invoice_number, outcome)`` for a lookup."""
    key = (lookup["order_number"] or "").strip() or None
    status = lookup["status"]
    payload = parse_json_strict(lookup["body"])
    first = payload[0] if isinstance(payload, list) and payload else {}
    error_checks = {
        "rejected": key is None,
        "transport_error": lookup["error_text"] is not None or status is None,
        "http_error": status not in range(200, 300),
        "bad_json": payload is INVALID or not isinstance(first, dict),
        "not_found": not get_string_field(first),
    }
    return next(
        ((key, "", error) for error, applies in error_checks.items() if applies),
        (key, get_string_field(first), "found"),
    )


def test_remote_lookup(spark, data_dir):
    expected = [
        (lookup["lookup_id"], *get_expected_lookup_result(lookup))
        for lookup in read_input_rows(data_dir, "order_lookups")
    ]
    assert_same_rows(invoices.invoice_lookup_remote(spark, data_dir), expected)


def test_rest_query_replays_raw_responses(spark, data_dir):
    expected = []
    for lookup in read_input_rows(data_dir, "order_lookups"):
        key, _, outcome = get_expected_lookup_result(lookup)
        response = (
            (None, None)
            if outcome in ("rejected", "transport_error")
            else (lookup["status"], lookup["body"])
        )
        expected.append(
            (
                lookup["lookup_id"],
                key,
                key is None,
                *response,
                outcome == "transport_error",
            )
        )
    columns = [
        "lookup_id",
        "order_key",
        "url IS NULL",
        "status",
        "body",
        "error_text IS NOT NULL",
    ]
    assert_same_rows(
        invoices.rest_query(spark, data_dir).selectExpr(*columns), expected
    )


def test_first_invoice_fields(spark, data_dir):
    expected = [
        (lookup["lookup_id"], get_first_element_field(lookup["body"]))
        for lookup in read_input_rows(data_dir, "order_lookups")
    ]
    assert_same_rows(invoices.first_invoice_fields(spark, data_dir), expected)


def test_scraping_replays_latest_pages_per_site(spark, data_dir):
    fetches = sorted(
        read_input_rows(data_dir, "page_fetches"),
        key=lambda page: (page["snapshot_ts"], page["page_id"]),
    )
    scrape_ts = fetches[-1]["snapshot_ts"] + timedelta(seconds=1)
    latest_pages = {
        (page["site"], page["page_kind"]): page | {"snapshot_ts": scrape_ts}
        for page in fetches
    }
    for failed_fetch in (
        page for page in latest_pages.values() if page["status"] is None
    ):
        failed_fetch["html"] = None
    scraped = pages.scrape_sites(spark, data_dir).collect()
    assert_same_rows(
        [row[1:] for row in scraped],
        [list(page.values())[1:] for page in latest_pages.values()],
    )
    assert len({row.page_id for row in scraped}) == len(scraped)


def test_response_records(spark, data_dir, out):
    expected, quarantined = [], []
    for lookup in read_input_rows(data_dir, "order_lookups"):
        (key, _, outcome), payload = get_expected_lookup_result(
            lookup
        ), parse_json_strict(lookup["body"])
        if outcome in ("found", "not_found", "bad_json") and isinstance(payload, list):
            expected += [
                (lookup["lookup_id"], pos, key, get_string_field(element))
                for pos, element in enumerate(payload, 1)
            ]
        elif key:
            quarantined.append(
                (lookup["lookup_id"], lookup["status"], lookup["error_text"])
            )
    assert_same_rows(invoices.rest_reply_records(spark, data_dir, out=out), expected)
    assert_same_rows(
        read_stored_rows(out, "quarantine", "lookup_id", "status", "error_text"),
        quarantined,
    )


def test_daily_outcomes(spark, data_dir):
    results_by_day, expected = defaultdict(list), []
    for lookup in read_input_rows(data_dir, "order_lookups"):
        results_by_day[lookup["requested_ts"].date()].append(
            get_expected_lookup_result(lookup)
        )
    for day, results in results_by_day.items():
        counts = Counter(outcome for *_, outcome in results)
        order_keys = {key for key, *_ in results if key}
        non_error_counts = [counts["rejected"], counts["found"], counts["not_found"]]
        n_failed = len(results) - sum(non_error_counts)
        n_sent = len(results) - counts["rejected"]
        expected.append(
            (
                day,
                len(results),
                len(order_keys),
                *non_error_counts,
                n_failed,
                n_failed / n_sent if n_sent else None,
            )
        )
    assert_same_rows(invoices.lookup_outcomes_daily(spark, data_dir), expected)


TEXT_STRATEGY = st.text('as"\\/\n å{}[],1')
JSON_VALUE_STRATEGY = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | TEXT_STRATEGY,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["a", "sa", "A"]), children),
    max_leaves=5,
)
JSON_BODY_STRATEGY = (
    JSON_VALUE_STRATEGY
    | st.lists(st.fixed_dictionaries({"a": JSON_VALUE_STRATEGY}), max_size=2)
).map(json.dumps)
CORRUPTED_BODY_STRATEGY = st.builds(
    lambda body, pos, text, n_deleted: body[:pos] + text + body[pos + n_deleted :],
    JSON_BODY_STRATEGY,
    st.integers(0, 20),
    TEXT_STRATEGY,
    st.integers(0, 2),
)
