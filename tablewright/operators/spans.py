"""Convert web requests to spans, and build call graphs and traces from them."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablewright.functions.text import sql_string_literal
from tablewright.operators.joins import join_summary, prefilter
from tablewright.workspace import materialize_as_table

# Routes shared by all services. They only accept GET, and path parameters must be integers.
ROUTES = ("/", "/items/{item_id}", "/health", "/metrics")

SPAN_COLUMNS = (
    "request_id",
    "parent_request_id",
    "ts",
    "service_name",
    "route",
    "item_id",
    "status",
    "duration_ms",
)

# SQL fragments: a regex for integer parameters, and the request duration (null unless finite and non-negative).
INTEGER_PATTERN = r"r'\A[+-]?[0-9]+\z'"
VALID_DURATION_EXPR = "IF(duration_ms >= 0 AND duration_ms < double('inf'), duration_ms, NULL) AS timed_ms"

_PATH_PARAM_PATTERN = re.compile(r"\{\w+\}")


def to_spans(requests_df: DataFrame, routes: Sequence[str] = ROUTES) -> DataFrame:
    """Add ``route``, ``status``, ``item_id``, ``resource`` and ``timed_ms`` to batch or streaming requests.

    This avoids a join and suits services that share a few routes with at most one parameter each. Otherwise, use
    ``routes.RouteTable``. ``timed_ms`` is the duration, or null unless it is finite and non-negative.
    """
    patterns = {
        route: r"\A"
        + "([^/]+)".join(map(re.escape, _PATH_PARAM_PATTERN.split(route)))
        + r"\z"
        for route in routes
    }
    route_cases = []
    segment_cases = ["WHEN false THEN string(NULL)"]
    for route, pattern in patterns.items():
        route_literal = sql_string_literal(route)
        pattern = sql_string_literal(pattern)
        if _PATH_PARAM_PATTERN.search(route):
            route_cases.append(f"WHEN url_path RLIKE {pattern} THEN {route_literal}")
            segment_cases.append(
                f"WHEN route = {route_literal} THEN regexp_extract(url_path, {pattern})"
            )
        else:
            route_cases.append(f"WHEN url_path = {route_literal} THEN {route_literal}")
    return requests_df.selectExpr(
        "*",
        f"CASE {' '.join(route_cases)} END AS route",
        f"CASE {' '.join(segment_cases)} END AS segment",
        f"""CASE WHEN route IS NULL THEN 404 WHEN http_method <> 'GET' THEN 405
                 WHEN NOT segment RLIKE {INTEGER_PATTERN} THEN 422 ELSE 200 END AS status""",
        "IF(status = 200, try_cast(segment AS BIGINT), NULL) AS item_id",
        "map('service.name', service_name) AS resource",
        VALID_DURATION_EXPR,
    ).drop("segment")


def build_call_graph(spans_df: DataFrame) -> DataFrame:
    """Return the call count, distinct callers, error count and mean duration for each pair of services.

    Calls are pre-aggregated by parent request and callee service, so a large fan-out enters the join as one row.
    """
    calls_df = spans_df.filter("parent_request_id <> request_id").selectExpr(
        "request_id",
        "parent_request_id",
        "service_name AS callee_service",
        "status",
        "timed_ms",
    )
    call_stats_df = (
        calls_df.distinct()
        .groupBy("parent_request_id", "callee_service")
        .agg(
            expr("count(*) AS n_calls"),
            expr("count_if(status >= 400) AS n_errors"),
            expr("count(timed_ms) AS n_timed"),
            expr("sum(timed_ms) AS total_ms"),
        )
    )
    services_df = spans_df.selectExpr(
        "request_id AS parent_request_id", "service_name AS caller_service"
    )
    callers_df = services_df.dropDuplicates(["parent_request_id"])
    return (
        call_stats_df.join(callers_df, "parent_request_id")
        .groupBy("caller_service", "callee_service")
        .agg(
            expr("sum(n_calls) AS n_calls"),
            expr("count(*) AS n_callers"),
            expr("sum(n_errors) AS n_errors"),
            expr("try_divide(sum(total_ms), sum(n_timed)) AS mean_ms"),
        )
    )


def assemble_traces(requests_df: DataFrame) -> DataFrame:
    """Resolve each request's ``root_id``, ``depth``, ``trace_size`` and ``link_state``, with no depth limit.

    Uses pointer jumping: each iteration doubles the distance traversed, and resolved requests drop out. If an
    iteration resolves nothing, the remaining requests are in a cycle or descend from one. While a request is
    pending, ``root_id`` is the highest ancestor reached so far and ``next_id`` is that ancestor's parent.
    """
    pending_df = materialize_as_table(
        requests_df.select("request_id", "parent_request_id")
        .distinct()
        .selectExpr(
            "request_id",
            "request_id AS root_id",
            "parent_request_id AS next_id",
            "0L AS depth",
            "IF(parent_request_id IS NULL, 'complete', NULL) AS link_state",
        )
    )
    resolved_dfs, prev_n_pending = [], None
    while True:
        resolved_dfs.append(pending_df.filter("link_state IS NOT NULL"))
        all_requests_df = reduce(DataFrame.union, [pending_df, *resolved_dfs[:-1]])
        pending_df = pending_df.filter("link_state IS NULL")
        n_pending = pending_df.count()
        if n_pending in (0, prev_n_pending):
            break
        pending_df = materialize_as_table(
            _advance_ancestor_pointers(pending_df, all_requests_df, n_pending)
        )
        prev_n_pending = n_pending
    resolved_df = reduce(DataFrame.union, resolved_dfs)
    traces_df = join_summary(
        resolved_df,
        resolved_df.groupBy("root_id").agg(expr("count(*) AS trace_size")),
        ["root_id"],
    )
    return traces_df.selectExpr(
        "request_id", "root_id", "int(depth) AS depth", "trace_size", "link_state"
    ).unionByName(
        pending_df.selectExpr("request_id", "'cyclic' AS link_state"),
        allowMissingColumns=True,
    )


def _advance_ancestor_pointers(
    pending_df: DataFrame, all_requests_df: DataFrame, n_pending: int
) -> DataFrame:
    """Run one pointer-jumping step. When few requests are pending, prefiltering avoids shuffling the rest."""
    ancestors_df = all_requests_df.selectExpr(
        "request_id AS next_id", "struct(root_id, next_id, depth, link_state) AS above"
    )
    return pending_df.join(
        prefilter(ancestors_df, pending_df, "next_id", n_pending), "next_id", "left"
    ).selectExpr(
        "request_id",
        "coalesce(above.root_id, root_id) AS root_id",
        "above.next_id",
        "depth + coalesce(above.depth + 1, 0) AS depth",
        "IF(above IS NULL, 'orphaned', above.link_state) AS link_state",
    )
