"""A long-running job that continuously exports a fleet's spans and metrics text."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when

from tablewright.functions import metrics_text
from tablewright.operators.routes import RouteTable
from tablewright.sinks.tables import replace_snapshot
from tablewright.sources.tables import read_table
from tablewright.streaming.feeds import BATCH_BYTES
from tablewright.streaming.live import LiveStream, read_batch_log
from tablewright.streaming.scrapes import read_metrics_text, start_metrics_export
from tablewright.streaming.web_requests import get_spans_table, start_span_export
from tablewright.workspace import resolve_output_folder

REQUEST_COUNTER = "app_requests_total"


@dataclass(frozen=True)
class TelemetryJob:
    """Handle to the running job, which writes to ``out/traces`` and ``out/metrics``. Exiting a ``with`` block stops it."""

    spark: SparkSession
    data_dir: str
    out: str
    traces: LiveStream
    metrics: LiveStream

    def catch_up(self) -> None:
        """Block until all available files are exported. Raises the exception of any stream that has failed."""
        self.traces.catch_up()
        self.metrics.catch_up()

    def run_for(self, seconds: float) -> None:
        """Block for ``seconds``, which may be infinite. Returns early if a stream is stopped, and raises if one fails."""
        deadline = time.monotonic() + seconds
        while time.monotonic() < deadline:
            if any(
                stream.query.awaitTermination(1)
                for stream in (self.traces, self.metrics)
            ):
                return

    def status(self) -> DataFrame:
        """Return the ``instance_status`` of the data exported so far."""
        spans = get_spans_table(self.spark, f"{self.out}/traces").read()
        metric_lines = read_metrics_text(self.spark, f"{self.out}/metrics")
        return instance_status(
            spans, metric_lines, read_table(self.spark, self.data_dir, "scrape_targets")
        )

    def batch_log(self) -> DataFrame:
        """Return the union of both batch logs, with a ``stream`` column identifying the source."""
        traces_log, metrics_log = (
            read_batch_log(self.spark, f"{self.out}/{name}").select(
                lit(name).alias("stream"), "*"
            )
            for name in ("traces", "metrics")
        )
        return traces_log.union(metrics_log)

    def stop(self) -> None:
        """Stop both streams. Restarting with the same ``out`` resumes without data loss or duplicates."""
        with self.metrics:
            self.traces.stop()

    def __enter__(self) -> TelemetryJob:
        return self

    def __exit__(self, *error: object) -> None:
        self.stop()


def start_telemetry(
    spark: SparkSession,
    data_dir: str,
    out: str,
    *,
    interval: float = 5.0,
    routes: RouteTable | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> TelemetryJob:
    """Start exporting spans and metrics text every ``interval`` seconds, and return the running job.

    The job streams from ``http_requests`` and ``scrape_payloads``. Files may be added to their directories at any time.
    """
    out = resolve_output_folder(spark, out)
    options = {"interval": interval, "batch_bytes": batch_bytes}
    traces = start_span_export(
        spark, data_dir, f"{out}/traces", routes=routes, **options
    )
    try:
        metrics = start_metrics_export(spark, data_dir, f"{out}/metrics", **options)
    except Exception:
        traces.stop()
        raise
    return TelemetryJob(spark, data_dir, out, traces, metrics)


def run_telemetry(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    interval: float = 5.0,
    seconds: float = 0.0,
) -> DataFrame:
    """Export spans and metrics text for ``seconds``, which may be ``inf``, and return each instance's status.

    The backlog is always exported in full. The status is also written to the ``instance_status`` table.
    """
    with start_telemetry(
        spark, data_dir, resolve_output_folder(spark, out), interval=interval
    ) as job:
        job.run_for(seconds)
        job.catch_up()
    return replace_snapshot(job.status(), job.out, "instance_status")


def instance_status(
    spans: DataFrame, metric_lines: DataFrame, targets: DataFrame
) -> DataFrame:
    """Summarize exported spans and metrics by instance and job. The job is null for an instance with only spans.

    ``n_errors`` counts spans with a status of 400 or above, ``n_series`` counts lines of metrics text, and
    ``requests_total`` sums the finite values of the request counter.
    """
    span_stats = spans.groupBy("instance_addr").agg(
        expr("count(*) AS n_spans"),
        expr("count_if(status >= 400) AS n_errors"),
        expr("max(ts) AS last_span_ts"),
    )
    value = metrics_text.sample_value("line")
    label_to_column = {"instance": "instance_addr", "job": "job_name"}
    is_finite_request_count = (metrics_text.metric_name("line") == REQUEST_COUNTER) & (
        F.abs(value) < float("inf")
    )
    metric_stats = (
        metric_lines.selectExpr("line", "substr(line, instr(line, '{') + 1) AS labels")
        .groupBy(
            *(
                metrics_text.label_value("labels", label).alias(label)
                for label in label_to_column
            )
        )
        .agg(
            expr("count(*) AS n_series"),
            F.sum(when(is_finite_request_count, value)).alias("requests_total"),
        )
    )
    labelled_targets = targets.distinct().withColumns(
        {
            label: metrics_text.escape_label_value(column)
            for label, column in label_to_column.items()
        }
    )
    joined = labelled_targets.join(metric_stats, list(label_to_column), "left").join(
        span_stats, "instance_addr", "full"
    )
    stat_cols = ["n_spans", "n_errors", "last_span_ts", "n_series", "requests_total"]
    return joined.select("instance_addr", "job_name", *stat_cols).fillna(
        0, ["n_spans", "n_errors", "n_series"]
    )
