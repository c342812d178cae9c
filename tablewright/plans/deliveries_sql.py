"""DuckDB reference queries for ``deliveries``."""

PUBLISH_FILES = """
    WITH files AS (
        SELECT *, string_split(file_path, '/')[-1] AS file_name, file_path LIKE '%.json' AS is_json,
               CASE WHEN file_bytes IS NULL THEN 0
                    WHEN NOT is_json OR coalesce(primary_replies[1], 200) = 200 THEN 1
                    WHEN coalesce(primary_replies[2], 200) = 200 THEN 2 ELSE 3 END AS tries,
               CASE WHEN NOT is_json OR primary_replies[tries] IS DISTINCT FROM 200 THEN 0
                    WHEN mirror_replies[1] THEN 1 WHEN mirror_replies[2] THEN 2 ELSE 3 END AS mirror_tries
        FROM deliveries)
    SELECT delivery_id, 'primary' AS target, file_name,
           site || if(is_json, '/static/assets/json/', '/templates/') || file_name AS destination, tries AS attempts,
           CASE WHEN tries = 0 THEN 'skipped' WHEN primary_replies[tries] = 200 THEN 'delivered'
                ELSE 'failed' END AS outcome
    FROM files
    UNION ALL
    SELECT delivery_id, 'mirror', file_name,
           if(is_json, site || '/www/static/assets/json/' || file_name, NULL), mirror_tries,
           CASE WHEN mirror_tries = 0 THEN 'skipped' WHEN mirror_replies[mirror_tries] THEN 'delivered'
                ELSE 'failed' END
    FROM files"""

QUEUED_DESTINATIONS = f"""
    SELECT delivery_id, site, file_name, any_value(destination) FILTER (target = 'primary') AS destination,
           any_value(destination) FILTER (target = 'mirror') AS mirror_destination
    FROM ({PUBLISH_FILES}) JOIN deliveries USING (delivery_id) GROUP BY ALL"""

LIVE_VERSIONS = f"""
    WITH versions AS (
        SELECT *, row_number() OVER (PARTITION BY site, file_name, target ORDER BY queued_ts, delivery_id) AS number
        FROM ({PUBLISH_FILES}) JOIN deliveries USING (delivery_id)
        WHERE file_bytes IS NOT NULL AND destination IS NOT NULL),
    files AS (
        SELECT site, file_name, target, max(number) AS n, arg_max(file_bytes, number) AS newest,
               max({{'number': number, 'id': delivery_id, 'bytes': file_bytes}}) FILTER (outcome = 'delivered') AS live
        FROM versions GROUP BY ALL)
    SELECT site, file_name, target, live.id AS live_delivery_id, octet_length(live.bytes) AS n_bytes,
           sha256(live.bytes) AS digest, n - coalesce(live.number, 0) AS n_behind,
           CASE WHEN live IS NULL THEN 'missing' WHEN live.bytes = newest THEN 'current' ELSE 'stale' END AS state
    FROM files"""
