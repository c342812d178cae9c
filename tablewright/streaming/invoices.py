"""A lookup table from order number to first open invoice, updated incrementally from the ledger."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablewright.operators.invoices import DEFAULT_COMPANY, open_entries
from tablewright.streaming.arrivals import get_dedup_log, deduplicate_batch
from tablewright.streaming.feeds import (
    BATCH_BYTES,
    consume,
    read_table_stream_in_batches,
)
from tablewright.streaming.layers import LayeredTable
from tablewright.workspace import resolve_output_folder

_ENTRY_SCHEMA = (
    "entry_id BIGINT, order_number STRING, invoice_number STRING, month STRING"
)
_ORDER_SCHEMA = "order_number STRING, first_entry_id BIGINT, invoice_number STRING, n_entries BIGINT"


def invoice_index_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    company: str = DEFAULT_COMPANY,
    batches: int = 3,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain ``invoice_index``: each order's first open entry, regardless of arrival order, and open entry count.

    Each batch appends only the changed orders, as a new layer. Use ``invoice_index`` to open the table.
    """
    out = resolve_output_folder(spark, out)
    stream_df = read_table_stream_in_batches(
        spark, data_dir, "ledger_entries", out, "posted_ts", batches, batch_bytes
    )
    month_expr = "coalesce(string(trunc(date(posted_ts), 'month')), 'undated') AS month"
    entries = open_entries(stream_df, company).selectExpr(
        "entry_id", "order_number", "invoice_number", month_expr
    )
    consume(entries, out, partial(_process_entry_batch, out))
    return invoice_index(spark, out).read()


def invoice_index(spark: SparkSession, out: str) -> LayeredTable:
    """Return the index table that the stream maintains under ``out``."""
    return LayeredTable(spark, out, "invoice_index", _ORDER_SCHEMA, _aggregate_by_order)


def _process_entry_batch(out: str, entries: DataFrame, batch_id: int) -> None:
    spark = entries.sparkSession
    new_entries = deduplicate_batch(
        get_dedup_log(spark, out, "seen_entries", _ENTRY_SCHEMA, "month"),
        entries,
        "entry_id",
        batch_id,
    ).rows
    orders = new_entries.selectExpr(
        "order_number",
        "entry_id AS first_entry_id",
        "nvl(invoice_number, '') AS invoice_number",
        "1L AS n_entries",
    )
    invoice_index(spark, out).add(orders, batch_id)


def _aggregate_by_order(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_number").agg(
        expr("min(first_entry_id) AS first_entry_id"),
        expr("min_by(invoice_number, first_entry_id) AS invoice_number"),
        expr("sum(n_entries) AS n_entries"),
    )
