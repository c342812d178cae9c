"""Streaming span export and windowed metrics for HTTP requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablewright.functions.dates import floor_to_minutes, hour_label
from tablewright.operators.routes import RouteTable
from tablewright.operators.spans import SPAN_COLUMNS, to_spans
from tablewright.sinks.tables import StoredTable
from tablewright.streaming.arrivals import (
    upsert_totals,
    get_dedup_log,
    deduplicate_batch,
)
from tablewright.streaming.feeds import BATCH_BYTES, consume, read_table_stream
from tablewright.streaming.live import LiveStream
from tablewright.workspace import resolve_output_folder

WINDOW_MINUTES = 5

_SPAN_SCHEMA = (
    "request_id BIGINT, parent_request_id BIGINT, ts TIMESTAMP_NTZ, service_name STRING, route STRING,"
    " item_id BIGINT, status INT, duration_ms DOUBLE, instance_addr STRING, resource MAP<STRING, STRING>, hour STRING"
)
_WINDOW_KEY_COLUMNS = ("service_name", "route", "window_start")
_WINDOW_SCHEMA = (
    "service_name STRING, route STRING, window_start TIMESTAMP_NTZ, n_requests BIGINT, n_errors BIGINT,"
    " n_timed BIGINT, total_ms DOUBLE, max_ms DOUBLE, hour STRING"
)


def span_export_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    routes: RouteTable | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append exactly one span per request to ``spans`` in micro-batches, handling late and duplicate requests.

    If ``routes`` is omitted, every service uses the default routes.
    """
    out = resolve_output_folder(spark, out)
    consume(
        read_table_stream(spark, data_dir, "http_requests", batch_bytes),
        out,
        partial(_export_spans, out, routes),
    )
    return get_spans_table(spark, out).read().select(*SPAN_COLUMNS)


def start_span_export(
    spark: SparkSession,
    data_dir: str,
    out: str,
    *,
    interval: float = 5.0,
    routes: RouteTable | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> LiveStream:
    """Start a long-running version of ``span_export_stream`` that exports new spans every ``interval`` seconds."""
    out = resolve_output_folder(spark, out)

    def export_batch(requests: DataFrame, batch_id: int) -> int:
        return _export_spans(out, routes, requests, batch_id).count()

    return LiveStream(
        read_table_stream(spark, data_dir, "http_requests", batch_bytes),
        out,
        export_batch,
        interval,
    )


def get_spans_table(spark: SparkSession, out: str) -> StoredTable:
    """Return the table of spans exported under ``out``."""
    return get_dedup_log(spark, out, "spans", _SPAN_SCHEMA, "hour")


def request_windows_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert request counts, error counts and latency per service, route and five-minute window into ``windows``."""
    out = resolve_output_folder(spark, out)
    stream_df = read_table_stream(spark, data_dir, "http_requests", batch_bytes).drop(
        "instance_addr", "parent_request_id"
    )
    consume(stream_df, out, partial(_process_request_batch, out))
    metric_exprs = [
        "n_requests",
        "n_errors",
        "try_divide(total_ms, n_timed) AS mean_ms",
        "max_ms",
    ]
    return (
        _get_windows_table(spark, out)
        .read()
        .selectExpr(*_WINDOW_KEY_COLUMNS, *metric_exprs)
    )


def _export_spans(
    out: str, routes: RouteTable | None, requests: DataFrame, batch_id: int
) -> DataFrame:
    """Deduplicate spans against earlier batches, then write and return the new ones."""
    routed_df = routes.to_spans(requests) if routes else to_spans(requests)
    spans_df = routed_df.select(
        *SPAN_COLUMNS, "instance_addr", "resource", hour_label("ts").alias("hour")
    )
    return deduplicate_batch(
        get_spans_table(requests.sparkSession, out), spans_df, "request_id", batch_id
    ).rows


def _process_request_batch(out: str, requests: DataFrame, batch_id: int) -> None:
    spark = requests.sparkSession
    time_columns = {
        "window_start": floor_to_minutes("ts", WINDOW_MINUTES),
        "hour": hour_label("ts"),
    }
    windowed_df = to_spans(requests).withColumns(time_columns)
    metrics_df = windowed_df.selectExpr(
        "request_id",
        *_WINDOW_KEY_COLUMNS,
        "1L AS n_requests",
        "bigint(status >= 400) AS n_errors",
        "bigint(timed_ms IS NOT NULL) AS n_timed",
        "timed_ms AS total_ms",
        "timed_ms AS max_ms",
        "hour",
    )
    dedup_log = get_dedup_log(
        spark, out, "seen_requests", f"request_id BIGINT, {_WINDOW_SCHEMA}", "hour"
    )
    new_df, affected_hours = deduplicate_batch(
        dedup_log, metrics_df, "request_id", batch_id
    )
    if affected_hours:
        sum_columns = ["n_requests", "n_errors", "n_timed", "total_ms"]
        max_latency = expr("max(max_ms) AS max_ms")
        upsert_totals(
            _get_windows_table(spark, out),
            new_df,
            batch_id,
            ["hour", *_WINDOW_KEY_COLUMNS],
            sum_columns,
            [max_latency],
            affected_hours,
        )


def _get_windows_table(spark: SparkSession, out: str) -> StoredTable:
    return StoredTable(
        spark, out, "windows", f"{_WINDOW_SCHEMA}, batch_id BIGINT", ["hour"]
    )
