"""DuckDB reference query for ``backlog``."""

FIRST_FINAL_REPLIES = """
    WITH addresses AS (SELECT DISTINCT unnest([ranking_url, front_url, workbook_url]) AS url FROM site_list),
    runs AS (
        SELECT url, unnest([1, 2, 3])::BIGINT AS n_runs,
               unnest(['2025-01-30 23:00:00', '2025-01-31 23:00:00', '2025-02-01 23:00:00'])::TIMESTAMP AS run_ts
        FROM addresses WHERE url IS NOT NULL),
    replies AS (
        SELECT runs.*, status,
               CASE WHEN status IS NULL OR status IN (408, 429, 500, 502, 503, 504) THEN 'open'
                    WHEN status >= 400 THEN 'refused' ELSE 'ok' END AS outcome,
               if(outcome = 'ok', coalesce(body_bytes, ''::BLOB), NULL) AS body
        FROM runs LEFT JOIN web_replies ON web_replies.url = runs.url AND since_ts <= run_ts
        QUALIFY row_number() OVER (PARTITION BY runs.url, run_ts ORDER BY since_ts DESC, reply_id DESC) = 1)
    SELECT url, n_runs, run_ts, status, outcome, octet_length(body) AS n_bytes, sha256(body) AS digest
    FROM replies WHERE outcome <> 'open' OR n_runs = 3
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY n_runs) = 1"""
