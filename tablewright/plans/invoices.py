"""Invoice number lookups for user-requested orders, and reports on the underlying ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, expr, to_date

from tablewright.functions.json_text import json_first_field
from tablewright.operators import invoices
from tablewright.operators.invoices import (
    DEFAULT_COMPANY,
    FAILURE_OUTCOMES,
    LedgerService,
)
from tablewright.operators.joins import join_summary
from tablewright.sinks.tables import replace_snapshot, replace_snapshots
from tablewright.sources import http
from tablewright.sources.tables import read_for_parsing, read_table
from tablewright.workspace import materialize, resolve_output_folder

_RESULT_COLUMNS = ("lookup_id", "order_key", "invoice_number", "outcome")


def clean_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized lookup key and a validity flag for each user-entered order number."""
    return _read_lookup_keys(spark, data_dir).selectExpr(
        "lookup_id", "order_key", "order_key IS NOT NULL AS is_valid"
    )


def invoice_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    company: str = DEFAULT_COMPANY,
) -> DataFrame:
    """Look up the first open invoice number in the ledger for each user-entered order number.

    Writes the results to ``answers`` and the lookups with a blank key to ``rejected_lookups``.
    """
    return _resolve_lookups(
        spark, data_dir, _read_open_entries(spark, data_dir, company), out
    )


def invoice_lookup_bulk(
    spark: SparkSession,
    data_dir: str,
    client: http.Client,
    *,
    out: str | None = None,
    service: LedgerService = LedgerService(),
    company: str = DEFAULT_COMPANY,
) -> DataFrame:
    """Run ``invoice_lookup`` against a remote ledger, for volumes where one request per lookup is impractical.

    Fetches only the company's open entries, split into ID ranges that tasks read in parallel.
    """
    if not client.headers:
        raise ValueError("the client has no credentials for the service")
    return _resolve_lookups(
        spark,
        data_dir,
        invoices.fetch_open_entries(spark, service, client, company),
        out,
    )


def rest_query(
    spark: SparkSession,
    data_dir: str,
    *,
    client: http.Client = http.RECORDED,
    service: LedgerService = LedgerService(),
    company: str = DEFAULT_COMPANY,
) -> DataFrame:
    """Return the request and the raw service response for each lookup. No request is sent for a blank key.

    The default client replays the response recorded with each lookup. Any other client must have credentials, and
    sends one request per distinct order.
    """
    if not (client.plays_back or client.headers):
        raise ValueError("the client has no credentials for the service")
    lookups = invoices.normalize_order_keys(
        read_for_parsing(spark, data_dir, "order_lookups")
    )
    recorded = lookups.select(
        "lookup_id", "order_key", http.recording("status", "body", "error_text")
    )
    responses = http.fetch_each_url_once(
        invoices.with_request_url(recorded, service, company), client
    )
    decoded = responses.withColumn("content", http.body_text("content")).drop(
        "content_type"
    )
    return decoded.withColumnsRenamed({"content": "body", "error": "error_text"})


def invoice_lookup_remote(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    client: http.Client = http.RECORDED,
    service: LedgerService = LedgerService(),
    company: str = DEFAULT_COMPANY,
) -> DataFrame:
    """Query a remote service for each order's first invoice number, distinguishing failures from not-found results.

    Writes the results to ``answers``, including the status and error of each request.
    """
    responses = rest_query(
        spark, data_dir, client=client, service=service, company=company
    )
    results = invoices.extract_first_invoice(responses).select(
        *_RESULT_COLUMNS, "status", "error_text"
    )
    return replace_snapshot(
        results, resolve_output_folder(spark, out), "answers"
    ).select(*_RESULT_COLUMNS)


def first_invoice_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the leading invoice number from each stored response body, or ``''``, regardless of request outcome."""
    first_invoice = json_first_field("body", invoices.INVOICE_FIELD).alias(
        "invoice_number"
    )
    return _read_lookup_responses(spark, data_dir).select("lookup_id", first_invoice)


def rest_reply_records(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Return all records in the stored responses, in order. Failed and malformed responses go to ``quarantine``."""
    parsed = materialize(
        invoices.parse_responses(
            _read_lookup_responses(spark, data_dir).filter("order_key IS NOT NULL")
        ).drop("body")
    )
    invalid_responses = parsed.filter(
        "fault IS NOT NULL OR elements IS NULL"
    ).selectExpr(
        "lookup_id",
        "order_key",
        "status",
        "error_text",
        "coalesce(fault, 'not_an_array') AS reason",
    )
    replace_snapshot(invalid_responses, resolve_output_folder(spark, out), "quarantine")
    return invoices.explode_response_records(parsed)


def lookup_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count remote lookups per day by outcome and compute the failure rate."""
    outcomes = invoices.extract_first_invoice(_read_lookup_responses(spark, data_dir))
    daily_counts = outcomes.groupBy(expr("date(requested_ts) AS request_date")).agg(
        expr("count(*) AS n_lookups"),
        expr("count(DISTINCT order_key) AS n_orders"),
        expr("count_if(outcome = 'rejected') AS n_rejected"),
        expr("count_if(outcome = 'found') AS n_found"),
        expr("count_if(outcome = 'not_found') AS n_not_found"),
        expr(f"count_if(outcome IN {FAILURE_OUTCOMES}) AS n_failed"),
    )
    return daily_counts.selectExpr(
        "*", "try_divide(n_failed, n_lookups - n_rejected) AS failure_rate"
    )


def filter_open_items(
    spark: SparkSession, data_dir: str, *, company: str = DEFAULT_COMPANY
) -> DataFrame:
    """Return the company's open ledger entries for all requested orders."""
    entries = (
        _read_open_entries(spark, data_dir, company)
        .select("entry_id", "order_number", "invoice_number")
        .distinct()
    )
    return join_summary(
        entries, _read_requested_orders(spark, data_dir), ["order_number"], "inner"
    ).select(*entries.columns)


def reconcile_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    company: str = DEFAULT_COMPANY,
) -> DataFrame:
    """Split the requested orders into ``found_orders`` and ``missing_orders``, with a reason for each order."""
    out = resolve_output_folder(spark, out)
    ledger = read_table(spark, data_dir, "ledger_entries")
    orders = materialize(
        invoices.reconcile(_read_lookup_keys(spark, data_dir), ledger, company)
    )
    tables = {
        "found_orders": orders.filter("found"),
        "missing_orders": orders.filter("NOT found"),
    }
    found, missing = replace_snapshots(tables, out)
    return found.unionByName(missing)


def ambiguous_orders(
    spark: SparkSession, data_dir: str, *, company: str = DEFAULT_COMPANY
) -> DataFrame:
    """Return orders with multiple open invoices, for which a lookup reports only the first."""
    entries = _read_open_entries(spark, data_dir, company).selectExpr(
        "entry_id", "order_number", "coalesce(invoice_number, '') AS invoice_number"
    )
    invoice_stats = (
        entries.distinct()
        .groupBy("order_number", "invoice_number")
        .agg(
            expr("count(*) AS n"),
            expr("min(entry_id) AS first_id"),
            expr("max(entry_id) AS last_id"),
        )
    )
    order_stats = invoice_stats.groupBy("order_number").agg(
        expr("sum(n) AS n_entries"),
        expr("count_if(invoice_number <> '') AS n_invoices"),
        expr("min_by(invoice_number, first_id) AS first_invoice"),
        expr("max_by(invoice_number, last_id) AS last_invoice"),
    )
    return order_stats.filter("n_invoices > 1")


def unrequested_open_orders(
    spark: SparkSession, data_dir: str, *, company: str = DEFAULT_COMPANY
) -> DataFrame:
    """Return open orders that were never looked up, with their age in days as of the ledger's latest posting."""
    ledger = read_table(spark, data_dir, "ledger_entries")
    entries = (
        invoices.open_entries(ledger, company)
        .select("entry_id", "order_number", "posted_ts")
        .distinct()
    )
    orders = entries.groupBy("order_number").agg(
        expr("count(*) AS n_entries"), expr("min(posted_ts) AS oldest_posted_ts")
    )
    last_posting_date = ledger.selectExpr("date(max(posted_ts))").scalar()
    unrequested = orders.join(
        _read_requested_orders(spark, data_dir), "order_number", "left_anti"
    )
    return unrequested.withColumn(
        "days_open", datediff(last_posting_date, to_date("oldest_posted_ts"))
    )


def _resolve_lookups(
    spark: SparkSession, data_dir: str, entries: DataFrame, out: str | None
) -> DataFrame:
    out = resolve_output_folder(spark, out)
    results = replace_snapshot(
        invoices.lookup_first_invoice(
            _read_lookup_keys(spark, data_dir), entries
        ).select(*_RESULT_COLUMNS),
        out,
        "answers",
    )
    rejected = results.filter("outcome = 'rejected'").selectExpr(
        "lookup_id", "'blank_order_number' AS reason"
    )
    replace_snapshot(rejected, out, "rejected_lookups")
    return results


def _read_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoices.normalize_order_keys(read_table(spark, data_dir, "order_lookups"))


def _read_lookup_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoices.normalize_order_keys(
        read_for_parsing(spark, data_dir, "order_lookups")
    )


def _read_requested_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_lookup_keys(spark, data_dir)
        .selectExpr("order_key AS order_number")
        .distinct()
    )


def _read_open_entries(spark: SparkSession, data_dir: str, company: str) -> DataFrame:
    return invoices.open_entries(read_table(spark, data_dir, "ledger_entries"), company)
