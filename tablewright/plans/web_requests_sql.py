"""DuckDB reference queries for the exact (non-approximate) results of ``web_requests``."""

WITH_SPANS = """
    WITH RECURSIVE spans AS (
        SELECT DISTINCT *,
               CASE WHEN url_path IN ('/', '/health', '/metrics') THEN url_path
                    WHEN url_path SIMILAR TO '/items/[^/]+' THEN '/items/{item_id}' END AS route,
               CASE WHEN route IS NULL THEN 404 WHEN http_method <> 'GET' THEN 405
                    WHEN route LIKE '/items/%' AND url_path NOT SIMILAR TO '/items/[+-]?[0-9]+' THEN 422
                    ELSE 200 END AS status,
               if(status = 200 AND route LIKE '/items/%', try_cast(url_path[8:] AS BIGINT), NULL) AS item_id,
               if(isfinite(duration_ms) AND duration_ms >= 0, duration_ms, NULL) AS ms
        FROM http_requests)"""

REQUEST_SPANS = f"""{WITH_SPANS}
    SELECT request_id, parent_request_id, ts, service_name, route, item_id, status, duration_ms FROM spans"""

ROUTE_LATENCY_HOURLY = f"""{WITH_SPANS}
    SELECT service_name, route, date_trunc('hour', ts) AS hour_start, count(*) AS n_requests,
           count(*) FILTER (status >= 400) AS n_errors, count(ms) AS n_timed, avg(ms) AS mean_ms,
           quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.95) AS p95_ms, quantile_cont(ms, 0.99) AS p99_ms
    FROM spans GROUP BY ALL"""

REQUEST_HISTOGRAMS = f"""{WITH_SPANS},
    bounded AS (
        SELECT *, unnest(['0.005', '0.025', '0.1', '0.5', '2.5', '10.0', '+Inf']) AS le,
               unnest([5, 25, 100, 500, 2500, 10000, 'inf'::DOUBLE]) AS bound
        FROM spans WHERE ms IS NOT NULL)
    SELECT instance_addr, route, le, count(*) FILTER (ms <= bound) AS n_requests FROM bounded GROUP BY ALL"""

SERVICE_CALL_GRAPH = f"""{WITH_SPANS}
    SELECT p.service_name AS caller_service, c.service_name AS callee_service, count(*) AS n_calls,
           count(DISTINCT p.request_id) AS n_callers, count(*) FILTER (c.status >= 400) AS n_errors,
           avg(c.ms) AS mean_ms
    FROM spans c JOIN spans p ON c.parent_request_id = p.request_id AND c.request_id <> p.request_id
    GROUP BY ALL"""

TRACE_ROOTS = f"""{WITH_SPANS},
    rooted AS (
        SELECT request_id, request_id AS root_id, 0 AS depth,
               if(parent_request_id IS NULL, 'complete', 'orphaned') AS link_state
        FROM spans c ANTI JOIN spans p ON c.parent_request_id = p.request_id
        UNION ALL
        SELECT c.request_id, root_id, depth + 1, link_state
        FROM spans c JOIN rooted p ON c.parent_request_id = p.request_id)
    SELECT request_id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS trace_size,
           coalesce(link_state, 'cyclic') AS link_state
    FROM spans LEFT JOIN rooted USING (request_id)"""
