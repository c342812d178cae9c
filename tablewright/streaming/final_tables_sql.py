"""DuckDB reference queries for the expected output of the streaming jobs once all files have been processed."""

from tablewright.plans import (
    invoices_sql,
    leaderboards_sql,
    scrapes_sql,
    student_scoring_sql,
    web_requests_sql,
)

LEADERBOARD_STREAM = leaderboards_sql.TOP_N_PER_PERIOD

INVOICE_INDEX_STREAM = f"""{invoices_sql.WITH_OPEN_ORDERS}
    SELECT order_number, first_entry_id, first_invoice AS invoice_number, n_entries FROM open_orders"""

STUDENT_SCORING_STREAM = f"""{student_scoring_sql.WITH_SCORES}
    SELECT student_id, recorded_ts, probability, if(prediction = 1, 'PASS', 'FAIL') AS verdict FROM accepted"""

SPAN_EXPORT_STREAM = web_requests_sql.REQUEST_SPANS

REQUEST_WINDOWS_STREAM = f"""{web_requests_sql.WITH_SPANS}
    SELECT service_name, route, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS n_requests,
           count(*) FILTER (status >= 400) AS n_errors, avg(ms) AS mean_ms, max(ms) AS max_ms
    FROM spans GROUP BY ALL"""

SCRAPE_INGEST_STREAM = scrapes_sql.INGEST_SCRAPES

INSTANCE_STATUS = f"""
    WITH traced AS (
        {web_requests_sql.WITH_SPANS}
        SELECT instance_addr, count(*) AS n_spans, count(*) FILTER (status >= 400) AS n_errors, max(ts) AS last_span_ts
        FROM spans GROUP BY ALL),
    exposed AS (
        {scrapes_sql.WITH_SAMPLES}
        SELECT instance_addr, job_name, count(*) AS n_series,
               sum(sample_value) FILTER (metric = 'app_requests_total' AND isfinite(sample_value)) AS requests_total
        FROM current_values JOIN scrapes USING (scrape_id) GROUP BY ALL)
    SELECT instance_addr, job_name, coalesce(n_spans, 0) AS n_spans, coalesce(n_errors, 0) AS n_errors, last_span_ts,
           coalesce(n_series, 0) AS n_series, requests_total
    FROM (SELECT DISTINCT * FROM scrape_targets) LEFT JOIN exposed USING (instance_addr, job_name)
    FULL JOIN traced USING (instance_addr)"""
