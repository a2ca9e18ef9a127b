"""DuckDB reference query for requeueing stale analyses."""

from logscope.queries.snapshot_sql import INCIDENT_LOGS, NOW

REQUEUE_STALE_ANALYSES = f"""
WITH {INCIDENT_LOGS},
completed AS (SELECT id, updated_at FROM incidents WHERE ai_status = 'COMPLETED' AND updated_at < {NOW}),
counts AS (
    SELECT id, message, error_signature, status_code, request_path,
           count(*) FILTER (ingested_at < updated_at) AS earlier, count(*) AS later
    FROM incident_logs JOIN completed USING (id) WHERE severity = 'ERROR' AND ingested_at < {NOW} GROUP BY ALL
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY id ORDER BY earlier DESC, message, error_signature, status_code, request_path)
        AS rank_then,
        row_number() OVER (PARTITION BY id ORDER BY later DESC, message, error_signature, status_code, request_path)
        AS rank_now
    FROM counts
),
changes AS (
    SELECT id, updated_at, coalesce(sum(earlier), 0)::BIGINT AS errors_then,
           coalesce(sum(later), 0)::BIGINT AS errors_now,
           max(message) FILTER (rank_then = 1 AND earlier > 0) AS top_message_then,
           max(message) FILTER (rank_now = 1) AS top_message_now,
           count(*) FILTER (rank_now <= 5 AND (rank_then > 5 OR earlier = 0)) AS new_groups
    FROM completed LEFT JOIN ranked USING (id) GROUP BY ALL
)
SELECT * REPLACE (if(new_groups > 0, {NOW}, updated_at) AS updated_at),
       if(new_groups > 0, 'PENDING', 'COMPLETED') AS ai_status
FROM changes"""
