"""DuckDB reference query for the dry run in ``site_tables``."""

HOST_FETCH_PLAN = r"""
    WITH addresses AS (SELECT DISTINCT unnest([ranking_url, front_url, workbook_url]) AS url FROM site_list)
    SELECT lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*@)?(\[[^\]/]*\]|[^/?#:]*)', 2)) AS host,
           count(*) AS n_requests, least((count(*) + 15) // 16, 4)::INT AS n_lanes,
           (n_requests - n_lanes) / 4 AS least_seconds
    FROM addresses WHERE url IS NOT NULL GROUP BY host"""
