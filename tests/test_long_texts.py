"""Tests that very long values are processed without truncation, stack overflow or quadratic time. All data is synthetic."""

import json
from datetime import datetime

from tablewright.plans import archives, invoices, scrapes, web_requests
from tests.support import assert_same_rows, write_table

BASE_TS = datetime(2025, 1, 1)


def test_long_metric_lines(spark, tmp_path):
    labels = ",".join(f'z{i:05}="v"' for i in range(20_000))
    escaped_value = r"\"a\\" * 200_000
    bucket_line = f'app_request_seconds_bucket{{{labels.upper()},route="{escaped_value}",le="+Inf"}} 2'
    body = f'wide{{{labels}}} 1\n{bucket_line}\ncut{{a="{escaped_value}'
    write_table(tmp_path, "scrape_targets", [("a:1", "web")])
    data_dir = write_table(tmp_path, "scrape_payloads", [(1, "a:1", BASE_TS, body)])
    wide_sample, _ = (
        scrapes.ingest_scrapes(spark, data_dir).orderBy("line_no").collect()
    )
    assert wide_sample.labels == f'instance="a:1",job="web",{labels}'
    assert {
        row.route
        for row in scrapes.scraped_latency_quantiles(spark, data_dir).collect()
    } == {escaped_value}


def test_long_json_responses(spark, tmp_path):
    invoice_number = '"\\å' * 300_000
    bodies = [
        json.dumps([{"invoiceNumber": invoice_number}]),
        json.dumps([{"invoiceNumber": invoice_number}])[:-9],
        json.dumps([{"invoiceNumber": "A"}] * 100_000)[:-1],
        "[" * 100_000,
    ]
    rows = [
        (i, " " * 300_000 + "4 2" + "\xa0" * 300_000, BASE_TS, 200, body, None)
        for i, body in enumerate(bodies)
    ]
    result_df = invoices.invoice_lookup_remote(
        spark, write_table(tmp_path, "order_lookups", rows)
    )
    assert_same_rows(
        result_df,
        [
            (0, "4 2", invoice_number, "found"),
            *((i, "4 2", "", "bad_json") for i in (1, 2, 3)),
        ],
    )


def test_json_integers_are_preserved_verbatim(spark, tmp_path):
    expected_by_token = {
        "9" * 1200: "9" * 1200,
        "-0": "-0",
        "0." + "1" * 1200: "",
        "1E2": "",
    }
    expected_by_body = {
        f'[{{"a":[-1,"2"],"invoiceNumber":{token}}}]': number
        for token, number in expected_by_token.items()
    }
    expected_by_body |= dict.fromkeys(
        ['[{"invoiceNumber":01}]', '[{"a":1.}]', '[{1 :2,"invoiceNumber":1}]', "[{},-]"]
    )
    rows = [
        (i, "42", BASE_TS, 200, body, None) for i, body in enumerate(expected_by_body)
    ]
    expected = [
        (
            i,
            "42",
            number or "",
            "bad_json" if number is None else "found" if number else "not_found",
        )
        for i, number in enumerate(expected_by_body.values())
    ]
    assert_same_rows(
        invoices.invoice_lookup_remote(
            spark, write_table(tmp_path, "order_lookups", rows)
        ),
        expected,
    )


def test_long_request_paths(spark, tmp_path):
    item_ids = ["0" * 500_000 + "7", "9" * 500_000, "9" * 500_000 + "x"]
    rows = [
        (i, None, BASE_TS, "shop", None, "GET", f"/items/{item_id}", 1.0)
        for i, item_id in enumerate(item_ids)
    ]
    spans_df = web_requests.request_spans(
        spark, write_table(tmp_path, "http_requests", rows)
    )
    assert_same_rows(
        spans_df.select("request_id", "item_id", "status"),
        [(0, 7, 200), (1, None, 200), (2, None, 422)],
    )


def test_long_cell_values(spark, tmp_path):
    values = ["<\x01\r_x0041_" * 30_000, "0" * 300_000 + "x"]
    rows = [
        ("book", "Log", row_no, 16_384, value, "number")
        for row_no, value in enumerate(values, 2)
    ]
    data_dir = write_table(tmp_path, "sheet_cells", rows)
    assert_same_rows(
        archives.export_workbooks(spark, data_dir).select("col_no", "text_value"),
        [row[3:5] for row in rows],
    )
    assert archives.sheet_tables(spark, data_dir).count() == 16_384
