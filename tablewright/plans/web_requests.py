"""Latency, error and call graph analysis for a fleet of web services. Duplicate requests are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, percentile_approx

from tablewright.functions.dates import floor_to_minutes
from tablewright.operators import spans
from tablewright.operators.quantiles import summarize
from tablewright.operators.routes import RouteTable
from tablewright.sinks.tables import replace_snapshot
from tablewright.sources.tables import read_table
from tablewright.workspace import materialize_as_table, resolve_output_folder

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
HISTOGRAM_BOUNDS_MS = (5, 25, 100, 500, 2500, 10_000)


def request_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the span of every stored request, with its route, item ID and status."""
    return _read_deduplicated_spans(spark, data_dir, *spans.SPAN_COLUMNS[1:])


def service_route_spans(
    spark: SparkSession, data_dir: str, routes: RouteTable, *, out: str | None = None
) -> DataFrame:
    """Match requests to their service's routes and write ``spans`` with parent, timestamp, duration and resource.

    Returns each span's route and status, with its path parameters and resource attributes as ``name=value``.
    """
    routed_spans = routes.to_spans(read_table(spark, data_dir, "http_requests"))
    columns = [
        *spans.SPAN_COLUMNS,
        "instance_addr",
        "http_method",
        "params",
        "resource",
    ]
    return replace_snapshot(
        routed_spans.select(*columns), resolve_output_folder(spark, out), "spans"
    ).selectExpr(
        *("request_id", "service_name", "route", "status"),
        "transform(params, param -> concat(param.name, '=', param.value)) AS params",
        "transform(map_entries(resource), entry -> concat(entry.key, '=', entry.value)) AS resource",
    )


def route_latency_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request counts, error counts and exact latency percentiles per service, route and hour."""
    hour = floor_to_minutes("ts", 60).alias("hour_start")
    deduplicated = _read_deduplicated_spans(
        spark, data_dir, "service_name", "route", hour, "status", "timed_ms"
    )
    requests = materialize_as_table(deduplicated.drop("request_id"))
    metrics = [
        expr("count(*) AS n_requests"),
        expr("count_if(status >= 400) AS n_errors"),
        expr("count(timed_ms) AS n_timed"),
        expr("avg(timed_ms) AS mean_ms"),
    ]
    return summarize(
        requests,
        ["service_name", "route", "hour_start"],
        metrics,
        "timed_ms",
        PERCENTILES,
    )


def route_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles and distinct path counts per service and route using fixed-size sketches."""
    path_hash = expr("xxhash64(url_path) AS path")
    timed_spans = _read_deduplicated_spans(
        spark, data_dir, "service_name", "route", path_hash, "timed_ms"
    ).filter("timed_ms IS NOT NULL")
    approx_stats = timed_spans.groupBy("service_name", "route").agg(
        expr("count(*) AS n"),
        percentile_approx("timed_ms", list(PERCENTILES.values()), 1000).alias(
            "estimates"
        ),
        expr("hll_sketch_estimate(hll_sketch_agg(path, 14)) AS n_paths"),
    )
    percentile_exprs = [
        f"estimates[{i}] AS {name}" for i, name in enumerate(PERCENTILES)
    ]
    return approx_stats.selectExpr(
        "service_name", "route", "n", *percentile_exprs, "n_paths"
    )


def request_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative latency histogram per instance and route, with Prometheus-style bucket bounds in seconds."""
    timed_spans = _read_deduplicated_spans(
        spark, data_dir, "instance_addr", "route", "timed_ms"
    ).filter("timed_ms IS NOT NULL")
    buckets = [
        f"'{bound / 1000}', count_if(timed_ms <= {bound})"
        for bound in HISTOGRAM_BOUNDS_MS
    ]
    histogram = expr(f"map({', '.join(buckets)}, '+Inf', count(*)) AS histogram")
    counts = timed_spans.groupBy("instance_addr", "route").agg(histogram)
    return counts.selectExpr(
        "instance_addr", "route", "explode(histogram) AS (le, n_requests)"
    )


def service_call_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service call graph, with call counts, errors and latency for each caller/callee pair."""
    return spans.build_call_graph(
        spans.to_spans(read_table(spark, data_dir, "http_requests"))
    )


def trace_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's trace and classify it as complete, orphaned (missing parent) or cyclic."""
    return spans.assemble_traces(read_table(spark, data_dir, "http_requests"))


def _read_deduplicated_spans(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Read spans, projecting to ``columns`` before deduplicating to avoid shuffling long URL paths."""
    return (
        spans.to_spans(read_table(spark, data_dir, "http_requests"))
        .select("request_id", *columns)
        .distinct()
    )
