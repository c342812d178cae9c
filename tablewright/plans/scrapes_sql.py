"""DuckDB reference SQL for the ``scrapes`` plans that have exact results."""

_LABEL_PATTERN = r'[a-zA-Z_][a-zA-Z0-9_]*="(?:[^"\\]|\\[\\"n])*"'
_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_SAMPLE_PATTERN = rf"[a-zA-Z_:][a-zA-Z0-9_:]*(\{{({_LABEL_PATTERN}(,{_LABEL_PATTERN})*)?\}})? (NaN|[+-]Inf|{_NUMBER_PATTERN})"


def _quote_label_value(column: str) -> str:
    return rf"""'"' || replace(replace(replace({column}, '\', '\\'), '"', '\"'), chr(10), '\n') || '"'"""


WITH_SAMPLES = f"""
    WITH scrapes AS (SELECT DISTINCT *, string_split(body, chr(10)) AS lines FROM scrape_payloads),
    targets AS (SELECT DISTINCT * FROM scrape_targets),
    numbered AS (
        SELECT scrape_id, instance_addr, ts, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
        FROM scrapes),
    parsed AS (
        SELECT *, regexp_extract_all(line, '{_LABEL_PATTERN}') AS own, [split_part(l, '=', 1) FOR l IN own] AS names
        FROM numbered WHERE line SIMILAR TO '{_SAMPLE_PATTERN}'),
    labelled AS (
        SELECT *, list_sort(list_zip(
                   [if(n IN ('job', 'instance'),
                       [repeat('exported_', k) || n FOR k IN range(1, len(names) + 1)
                        IF NOT list_contains(names, repeat('exported_', k) || n)][1], n) FOR n IN names]
                   || ['job', 'instance'],
                   [l[strpos(l, '=') + 1:] FOR l IN own]
                   || [{_quote_label_value("job_name")}, {_quote_label_value("instance_addr")}])) AS pairs
        FROM parsed JOIN targets USING (instance_addr) WHERE list_unique(names) = len(names)),
    samples AS (
        SELECT scrape_id, job_name, line_no, ts, regexp_extract(line, '^[^ {{]+') AS metric, pairs,
               array_to_string([p[1] || '=' || p[2] FOR p IN pairs], ',') AS labels,
               string_split(line, ' ')[-1]::DOUBLE AS sample_value
        FROM labelled),
    current_values AS (
        SELECT * FROM samples
        QUALIFY row_number() OVER (PARTITION BY metric, labels ORDER BY ts DESC, scrape_id DESC, line_no DESC) = 1)"""

INGEST_SCRAPES = f"{WITH_SAMPLES} SELECT * EXCLUDE (pairs) FROM samples"

COUNTER_INCREASES = f"""{WITH_SAMPLES},
    steps AS (
        SELECT *, lag(sample_value) OVER (PARTITION BY metric, labels ORDER BY ts, scrape_id, line_no) AS earlier
        FROM samples WHERE suffix(metric, '_total') AND isfinite(sample_value))
    SELECT metric, labels, date_trunc('hour', ts) AS hour_start, count(*) AS n_samples,
           count(*) FILTER (sample_value < earlier) AS n_resets,
           coalesce(sum(if(sample_value < earlier, sample_value, sample_value - earlier)), 0) AS increase
    FROM steps GROUP BY ALL"""

SCRAPED_LATENCY_QUANTILES = rf"""{WITH_SAMPLES},
    series AS (
        SELECT job_name, sample_value, [p[2] FOR p IN pairs IF p[1] = 'route'][1][2:-2] AS route,
               [p[2] FOR p IN pairs IF p[1] = 'le'][1][2:-2] AS bound
        FROM current_values WHERE metric = 'app_request_seconds_bucket' AND isfinite(sample_value)),
    buckets AS (
        SELECT job_name, route, try_cast(bound AS DOUBLE) AS le, sum(sample_value) AS n
        FROM series WHERE bound SIMILAR TO '\+Inf|{_NUMBER_PATTERN}' GROUP BY ALL),
    stepped AS (
        SELECT *, lag(le, 1, 0) OVER by_bound AS lo, lag(n, 1, 0) OVER by_bound AS below,
               sum(n) FILTER (isinf(le)) OVER (PARTITION BY job_name, route) AS total
        FROM buckets WINDOW by_bound AS (PARTITION BY job_name, route ORDER BY le))
    SELECT job_name, route, level AS "percent", total,
           if(isinf(le), lo, lo + (le - lo) * (level * total / 100 - below) / (n - below)) AS seconds
    FROM (SELECT *, unnest([50, 90, 99]) AS level FROM stepped)
    WHERE total > 0 AND n >= level * total / 100
    QUALIFY row_number() OVER (PARTITION BY job_name, route, level ORDER BY le) = 1"""

TARGET_AVAILABILITY = f"""{WITH_SAMPLES}
    SELECT instance_addr, job_name, count(scrape_id) AS n_scrapes, count(body) AS n_up,
           n_up / nullif(n_scrapes, 0) AS up_ratio, max(ts) FILTER (body IS NOT NULL) AS last_up_ts,
           if(n_scrapes = 0, 'never_scraped', last(if(body IS NULL, 'down', 'up') ORDER BY ts, scrape_id)) AS state
    FROM targets FULL JOIN scrapes USING (instance_addr) GROUP BY instance_addr, job_name"""

SCRAPE_OUTAGES = f"""{WITH_SAMPLES},
    runs AS (
        SELECT *, count(body) OVER in_order AS run, lead(ts) OVER in_order AS next_ts
        FROM scrapes WINDOW in_order AS (PARTITION BY instance_addr ORDER BY ts, scrape_id))
    SELECT first(scrape_id ORDER BY ts, scrape_id) AS first_scrape_id, instance_addr, min(ts) AS start_ts,
           last(next_ts ORDER BY ts, scrape_id) AS recovered_ts, count(*) AS n_failed,
           (epoch_us(recovered_ts) - epoch_us(start_ts)) // 1000000 AS seconds_down
    FROM runs WHERE body IS NULL GROUP BY instance_addr, run"""
