"""DuckDB reference SQL for the ``pages`` plans that do not require HTML parsing."""

FETCH_URLS = """
    SELECT url, status,
           CASE WHEN status IS NULL THEN 'no_reply' WHEN status >= 400 THEN 'http_error' ELSE 'ok' END AS outcome,
           if(status < 400, strlen(coalesce(html, '')), NULL) AS n_bytes,
           if(status < 400, sha256(coalesce(html, '')), NULL) AS digest
    FROM page_fetches
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY snapshot_ts DESC, page_id DESC) = 1"""
