"""DuckDB reference queries for incident evidence, based on a direct join of incidents and logs."""

from logscope.queries.snapshot_sql import (
    ERROR_COUNT,
    INCIDENT_LOGS,
    INCIDENTS_WITH_DEFAULTS,
)

TOP_ERRORS = f"""
WITH {INCIDENT_LOGS}
SELECT id,
       row_number() OVER (
           PARTITION BY id ORDER BY count(*) DESC, message, error_signature, status_code, request_path)::INT AS rank,
       message, error_signature, status_code, request_path, count(*) AS occurrences
FROM incident_logs WHERE severity = 'ERROR'
GROUP BY id, message, error_signature, status_code, request_path QUALIFY rank <= 10"""

INCIDENT_SIGNATURE_LIFT = f"""
WITH {INCIDENT_LOGS},
earlier_logs AS (
    SELECT i.id, l.* FROM filled i JOIN service_logs l
    ON l.service = i.service AND l.ts >= i.start_ts - INTERVAL 55 MINUTE AND l.ts < i.start_ts
)
SELECT id, error_signature, window_count, coalesce(earlier_count, 0) AS baseline_count,
       window_count / window_rows AS window_share, baseline_count / earlier_rows AS baseline_share,
       window_share / nullif(baseline_share, 0) AS lift
FROM (SELECT id, error_signature, {ERROR_COUNT} AS window_count FROM incident_logs GROUP BY ALL)
JOIN (SELECT id, count(*) AS window_rows FROM incident_logs GROUP BY id) USING (id)
LEFT JOIN (SELECT id, count(*) AS earlier_rows FROM earlier_logs GROUP BY id) USING (id)
LEFT JOIN (SELECT id, error_signature, {ERROR_COUNT} AS earlier_count FROM earlier_logs GROUP BY ALL)
USING (id, error_signature)
WHERE error_signature IS NOT NULL AND window_count > 0"""

INCIDENT_DEPLOYS = f"""
WITH {INCIDENT_LOGS},
releases AS (SELECT service, deploy_id, min(ts) AS deployed_at FROM service_logs WHERE deploy_id NOT NULL GROUP BY ALL),
newest AS (
    SELECT id, deploy_id, deployed_at
    FROM filled i LEFT JOIN releases r ON r.service = i.service AND r.deployed_at <= i.end_ts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY deployed_at DESC, deploy_id DESC) = 1
)
SELECT id, n.deploy_id, deployed_at, {ERROR_COUNT} AS window_errors,
       count(*) FILTER (severity = 'ERROR' AND l.deploy_id = n.deploy_id) AS deploy_errors
FROM newest n LEFT JOIN incident_logs l USING (id) GROUP BY ALL"""

UNCOVERED_ERRORS = f"""
WITH {INCIDENTS_WITH_DEFAULTS}
SELECT service, date_trunc('hour', ts) AS hour, count(*) AS errors, count(*) FILTER (NOT covered) AS uncovered,
       min(ts) FILTER (NOT covered) AS first_uncovered
FROM (SELECT *, EXISTS (FROM filled i WHERE i.service = l.service AND ts BETWEEN start_ts AND end_ts) AS covered
      FROM service_logs l WHERE severity = 'ERROR')
GROUP BY ALL"""

SIMILAR_INCIDENTS = f"""
WITH {INCIDENT_LOGS},
described AS (
    SELECT * FROM filled JOIN (
        SELECT id, list(DISTINCT error_signature) AS signatures FROM incident_logs
        WHERE severity = 'ERROR' AND error_signature IS NOT NULL GROUP BY id) USING (id)
),
pairs AS (
    SELECT a.id, b.id AS similar_id, b.start_ts, b.ai_root_cause AS root_cause,
           len(list_intersect(a.signatures, b.signatures)) / list_unique(a.signatures || b.signatures) AS similarity
    FROM described a JOIN described b ON a.service = b.service AND b.start_ts < a.start_ts
    WHERE a.ai_status IS DISTINCT FROM 'COMPLETED' AND b.ai_status = 'COMPLETED'
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, start_ts DESC, similar_id)::INT AS rank,
       similar_id, similarity, root_cause
FROM pairs WHERE similarity > 0 QUALIFY rank <= 3"""

STREAM_INCIDENT_EVIDENCE = f"""
WITH {INCIDENT_LOGS}
SELECT id, count(*) AS log_count, {ERROR_COUNT} AS error_count,
       count(*) FILTER (severity = 'ERROR' AND ingested_at > created_at) AS late_errors, avg(latency_ms) AS avg_latency
FROM incident_logs JOIN (SELECT id, created_at FROM incidents) USING (id) GROUP BY id"""
