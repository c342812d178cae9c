"""Look up invoice numbers by order number, using a ledger or the responses of a remote service.

User-entered order numbers are trimmed. Ledger order numbers are matched as is: case and leading zeros matter. The
ledger is aggregated to one row per order before any join, so a catch-all order cannot cause join fan-out.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, get, isnull, when

from tablewright.functions.json_text import (
    checked_json,
    is_json_object,
    json_elements,
    json_field,
)
from tablewright.functions.text import stripped_or_null
from tablewright.operators.joins import join_summary
from tablewright.sources.http import Client, rest_url
from tablewright.sources.rest import RemoteTable

# The default company for invoice lookups, and the response field that holds the invoice number.
DEFAULT_COMPANY = "TF"
INVOICE_FIELD = "invoiceNumber"

FAILURE_OUTCOMES = ("transport_error", "http_error", "bad_json")


class LedgerService(NamedTuple):
    """A remote ledger's endpoint and its API names for the company, open-invoice flag, order and entry ID."""

    endpoint: str = "https://ledger.example/transactions"
    company_parameter: str = "company"
    unmatched_parameter: str = "unmatched"
    order_field: str = "order"
    entry_field: str = "entryId"

    @property
    def ledger_columns(self) -> dict[str, str]:
        """The mapping from the service's field names to ``ledger_entries`` column names."""
        return {
            self.entry_field: "entry_id",
            self.company_parameter: "company_id",
            self.order_field: "order_number",
            INVOICE_FIELD: "invoice_number",
            self.unmatched_parameter: "unmatched",
        }

    def table(self, client: Client) -> RemoteTable:
        """Return the remote ledger as a table that is read in entry ID ranges."""
        types = {self.entry_field: "BIGINT", self.unmatched_parameter: "BOOLEAN"}
        schema = ", ".join(
            f"`{name}` {types.get(name, 'STRING')}" for name in self.ledger_columns
        )
        parameters = {
            name: name for name in (self.company_parameter, self.unmatched_parameter)
        }
        return RemoteTable(
            self.endpoint,
            schema,
            self.entry_field,
            client,
            [self.order_field],
            parameters,
        )


def normalize_order_keys(lookups: DataFrame) -> DataFrame:
    """Replace the user-entered ``order_number`` with a trimmed ``order_key``, which is null for blank input."""
    return lookups.withColumn("order_key", stripped_or_null("order_number")).drop(
        "order_number"
    )


def is_open(company: str) -> Column:
    """Return a predicate for ledger entries that are unmatched invoices of the company."""
    return (col("company_id") == company) & expr("unmatched = true")


def open_entries(ledger: DataFrame, company: str) -> DataFrame:
    """Return the company's open entries that have an order number. Duplicates are kept."""
    return ledger.filter(is_open(company)).filter("order_number <> ''")


def fetch_open_entries(
    spark: SparkSession, service: LedgerService, client: Client, company: str
) -> DataFrame:
    """Fetch the ``open_entries`` of a remote ledger, pushing the company and unmatched filters down to the service."""
    predicate = (col(service.company_parameter) == company) & col(
        service.unmatched_parameter
    )
    return open_entries(
        service.table(client)
        .read(spark, predicate)
        .withColumnsRenamed(service.ledger_columns),
        company,
    )


def lookup_first_invoice(keys: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the ``invoice_number`` of each key's first entry (``''`` if missing) and the ``outcome``.

    If the first entry has no invoice number, there is no fallback to later entries.
    """
    first_invoices = entries.groupBy(expr("order_number AS order_key")).agg(
        expr("min_by(invoice_number, entry_id) AS invoice_number")
    )
    return _with_outcome(
        join_summary(keys, first_invoices, ["order_key"]),
        "IF(order_key IS NULL, 'rejected', NULL)",
    )


def reconcile(keys: DataFrame, ledger: DataFrame, company: str) -> DataFrame:
    """Return one row per requested order, showing whether it has an open invoice number and, if not, the reason."""
    requested_orders = (
        keys.filter("order_key IS NOT NULL")
        .groupBy("order_key")
        .agg(expr("count(*) AS n_lookups"))
    )
    ledger_orders = (
        ledger.withColumns(
            {"is_open": is_open(company), "is_ours": col("company_id") == company}
        )
        .groupBy(expr("order_number AS order_key"))
        .agg(
            expr(
                "min_by(coalesce(invoice_number, ''), entry_id) FILTER (WHERE is_open) AS first_open"
            ),
            expr("bool_or(is_ours) AS is_ours"),
        )
    )
    return requested_orders.join(ledger_orders, "order_key", "left").selectExpr(
        "order_key",
        "n_lookups",
        "coalesce(first_open, '') <> '' AS found",
        "coalesce(first_open, '') AS invoice_number",
        """CASE WHEN first_open <> '' THEN 'found' WHEN first_open = '' THEN 'blank_invoice'
                WHEN is_ours THEN 'not_open' WHEN NOT is_ours THEN 'other_company'
                ELSE 'unknown_order' END AS reason""",
    )


def with_request_url(
    keys: DataFrame, service: LedgerService, company: str
) -> DataFrame:
    """Add the request ``url`` for each order's unmatched invoice numbers; null for a rejected key."""
    parameters = {
        service.company_parameter: company,
        service.unmatched_parameter: "true",
        "select": INVOICE_FIELD,
    }
    return keys.withColumn(
        "url", rest_url(service.endpoint, parameters, service.order_field, "order_key")
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse a JSON array ``body`` into ``elements``, and add ``fault``, the error type of an unusable response."""
    parsed_df = responses.withColumn("checked", checked_json("body")).withColumn(
        "elements", json_elements("checked")
    )
    return parsed_df.selectExpr(
        "* EXCEPT (checked)",
        """CASE WHEN order_key IS NULL THEN 'rejected'
                WHEN error_text IS NOT NULL OR status IS NULL THEN 'transport_error'
                WHEN status NOT BETWEEN 200 AND 299 THEN 'http_error'
                WHEN checked IS NULL THEN 'bad_json' END AS fault""",
    )


def extract_first_invoice(responses: DataFrame) -> DataFrame:
    """Add the ``invoice_number`` of each response's first record, and an ``outcome`` that distinguishes failures."""
    first_record = get("elements", 0)
    record_error = when(
        expr("size(elements) > 0") & ~is_json_object(first_record), "bad_json"
    )
    validated_df = parse_responses(responses).withColumn(
        "fault", coalesce("fault", record_error)
    )
    result_df = validated_df.withColumn(
        "invoice_number", when(isnull("fault"), json_field(first_record, INVOICE_FIELD))
    )
    return _with_outcome(result_df, "fault").drop("elements", "fault")


def explode_response_records(parsed_df: DataFrame) -> DataFrame:
    """Explode each valid array response into one row per element, numbered in order."""
    exploded_df = parsed_df.filter("fault IS NULL").selectExpr(
        "lookup_id", "order_key", "posexplode(elements)"
    )
    invoice_number = json_field("col", INVOICE_FIELD).alias("invoice_number")
    return exploded_df.select(
        "lookup_id", expr("pos + 1 AS record_no"), "order_key", invoice_number
    )


def _with_outcome(df: DataFrame, error_expr: str) -> DataFrame:
    return df.selectExpr(
        "* EXCEPT (invoice_number)",
        "coalesce(invoice_number, '') AS invoice_number",
        f"coalesce({error_expr}, IF(invoice_number <> '', 'found', 'not_found')) AS outcome",
    )
