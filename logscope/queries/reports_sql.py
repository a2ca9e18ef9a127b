"""DuckDB reference queries for the reports."""

from logscope.queries.snapshot_sql import (
    ERROR_COUNT,
    LOG_COLUMNS,
    NOW,
    TEMPLATE,
    hash16,
    percentile,
)

LOG_COUNT = "SELECT count(*) AS log_count FROM service_logs"

OVERVIEW_METRICS = f"""
SELECT count(*) AS total_logs, {ERROR_COUNT} AS total_errors, total_errors / nullif(total_logs, 0) AS error_rate,
       avg(latency_ms) AS avg_latency
FROM service_logs WHERE ts > {NOW} - INTERVAL 1 HOUR AND ts < {NOW}"""

HEALTH_SUMMARY = f"""
SELECT total_logs, total_errors,
       coalesce(floor(1000 * total_errors / nullif(total_logs, 0) + 0.5), 0) / 10 AS error_pct,
       total_errors * 10 > total_logs AS alarm, coalesce(floor(avg_latency + 0.5), 0)::BIGINT AS avg_latency_ms
FROM ({OVERVIEW_METRICS})"""

LIST_INCIDENTS = """
SELECT row_number() OVER (ORDER BY start_ts DESC NULLS LAST, id)::INT AS position, *
FROM incidents QUALIFY position <= 50"""

DASHBOARD_SNAPSHOT = f"""
SELECT *, (SELECT coalesce(list(id ORDER BY position), []) FROM ({LIST_INCIDENTS})) AS incident_ids
FROM ({HEALTH_SUMMARY})"""

GET_INCIDENT = "SELECT * FROM incidents WHERE id = (SELECT max(id) FROM incidents)"

SERVICE_SEVERITY_BREAKDOWN = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, service, severity NULLS LAST)::INT AS position, service, severity,
       count(*) AS log_count, avg(latency_ms) AS avg_latency
FROM service_logs WHERE ts > {NOW} - INTERVAL 10 MINUTE AND ts < {NOW} GROUP BY service, severity"""

LATEST_LOGS = (
    f"SELECT {LOG_COLUMNS} FROM service_logs ORDER BY ts DESC, {LOG_COLUMNS} LIMIT 5"
)


def _percent(rate: str) -> str:
    return f"coalesce(round(TRY_CAST(({rate} * 100)::TEXT AS DECIMAL(38, 20)), 1)::DOUBLE, {rate} * 100)"


INCIDENT_FEED = f"""
SELECT id, service, severity, error_count, (epoch_us({NOW}) - epoch_us(start_ts)) // 1000000 AS age_seconds,
       regexp_replace(anomaly_type, '_', ' ') AS type_label,
       {_percent("current_rate")} AS current_pct, {_percent("baseline_rate")} AS baseline_pct,
       CASE ai_status WHEN 'COMPLETED' THEN ai_summary END AS summary,
       CASE ai_status WHEN 'COMPLETED' THEN ai_root_cause END AS root_cause,
       CASE ai_status WHEN 'COMPLETED' THEN ai_steps END AS steps,
       CASE ai_status WHEN 'COMPLETED' THEN debugging_queries[1] END AS first_query
FROM incidents"""

INCIDENT_DAILY_REPORT = """
SELECT start_ts::DATE AS day, coalesce(service, 'unknown') AS service,
       coalesce(anomaly_type, 'ERROR_SPIKE') AS anomaly_type, count(*) AS incidents,
       count(*) FILTER (severity = 'CRITICAL') AS critical, count(*) FILTER (status = 'OPEN') AS still_open,
       count(*) FILTER (ai_status = 'PENDING') AS pending, count(*) FILTER (ai_status = 'COMPLETED') AS completed,
       count(*) FILTER (ai_status = 'FAILED') AS failed,
       avg(confidence) FILTER (ai_status = 'COMPLETED') AS avg_confidence
FROM incidents GROUP BY ALL"""

ENDPOINT_HEALTH = f"""
SELECT service, regexp_replace(regexp_extract(request_path, '^[^?]*'), '[0-9]+', '<NUM>', 'g') AS route,
       count(*) AS requests, {ERROR_COUNT} AS errors, errors / requests AS error_rate,
       count(*) FILTER (status_code BETWEEN 400 AND 499) AS status_4xx,
       count(*) FILTER (status_code BETWEEN 500 AND 599) AS status_5xx, {percentile("latency_ms", 95)} AS p95
FROM service_logs GROUP BY service, route"""

SILENT_SERVICES = f"""
WITH gaps AS (
    SELECT service, ts AS last_seen, lead(ts) OVER (PARTITION BY service ORDER BY ts) AS resumed_at
    FROM (SELECT DISTINCT service, ts FROM service_logs WHERE ts < {NOW})
    QUALIFY coalesce(resumed_at, {NOW}) > last_seen + INTERVAL 5 MINUTE
)
SELECT service, last_seen, resumed_at, count(*) AS rows_before
FROM gaps JOIN service_logs USING (service) WHERE ts > last_seen - INTERVAL 55 MINUTE AND ts <= last_seen
GROUP BY ALL HAVING count(*) >= 10"""

INGEST_LAG = f"""
SELECT service, date_trunc('hour', ingested_at) AS hour, count(*) AS log_count,
       count(*) FILTER (lag < 0) AS future_dated, count(*) FILTER (lag > 300e6) AS over_5min,
       count(*) FILTER (lag > 3600e6) AS over_60min, {percentile("lag", 50)} AS p50_lag_us,
       {percentile("lag", 99)} AS p99_lag_us, max(lag) AS max_lag_us
FROM (SELECT *, epoch_us(ingested_at) - epoch_us(ts) AS lag FROM service_logs) GROUP BY service, hour"""

LOG_QUALITY_PROFILE = f"""
SELECT service, count(*) AS log_count, count(*) - count(DISTINCT ({LOG_COLUMNS})) AS repeated_rows,
       count(*) - count(severity) AS no_severity, count(*) - count(latency_ms) AS no_latency,
       count(*) - count(error_signature) AS no_signature, count(*) - count(nullif(trace_id, '')) AS no_trace,
       count(*) FILTER (latency_ms < 0) AS negative_latency,
       count(*) FILTER (severity != 'ERROR' AND upper(trim(severity, ' ')) = 'ERROR') AS hidden_errors
FROM service_logs GROUP BY service"""

DEPLOY_REGRESSIONS = f"""
WITH releases AS (
    SELECT service, env, deploy_id, min(ts) AS first_seen, count(*) AS requests, {ERROR_COUNT} / count(*) AS error_rate,
           {percentile("latency_ms", 95)} AS p95,
           coalesce(list_distinct(list(error_signature) FILTER (severity = 'ERROR')), []) AS signatures
    FROM service_logs WHERE deploy_id IS NOT NULL GROUP BY service, env, deploy_id
),
compared AS (
    SELECT *, lag(deploy_id) OVER in_order AS previous_deploy, lag(error_rate) OVER in_order AS previous_error_rate,
           lag(p95) OVER in_order AS previous_p95, lag(signatures) OVER in_order AS known
    FROM releases WINDOW in_order AS (PARTITION BY service, env ORDER BY first_seen, deploy_id)
)
SELECT * EXCLUDE (signatures, known),
       CASE WHEN known IS NOT NULL THEN len(signatures) - len(list_intersect(signatures, known)) END AS new_signatures
FROM compared"""

MESSAGE_TEMPLATES = f"""
SELECT template, upper({hash16("template")}) AS signature, count(*) AS log_count,
       count(DISTINCT message) AS messages, count(DISTINCT service) AS services
FROM (SELECT *, {TEMPLATE} AS template FROM service_logs) WHERE template != '' GROUP BY template"""

SIGNATURE_CATALOG = """
SELECT service, error_signature, count(*) AS occurrences, count(*) / sum(count(*)) OVER (PARTITION BY service) AS share,
       min(ts) AS first_seen, max(ts) AS last_seen, first(message ORDER BY ts, message) AS example,
       first(deploy_id ORDER BY ts, message, deploy_id NULLS LAST) AS first_deploy
FROM service_logs WHERE severity = 'ERROR' AND error_signature IS NOT NULL GROUP BY service, error_signature"""

TEMPLATE_FAMILIES = f"""
WITH RECURSIVE templates AS MATERIALIZED (
    SELECT template, upper({hash16("template")}) AS signature, string_split(template, ' ') AS words, count(*) AS errors
    FROM (SELECT {TEMPLATE} AS template FROM service_logs WHERE severity = 'ERROR')
    WHERE template != '' GROUP BY template
),
links AS MATERIALIZED (
    SELECT a.signature, b.signature AS other FROM templates a JOIN templates b ON len(a.words) = len(b.words)
    WHERE len(a.words) >= 4 AND len(list_filter(list_zip(a.words, b.words), lambda pair: pair[1] != pair[2])) = 1
),
reached AS (
    SELECT signature AS origin, signature FROM templates
    UNION SELECT origin, other FROM reached JOIN links USING (signature)
)
SELECT template, signature, family, count(*) OVER members AS family_templates,
       (sum(errors) OVER members)::BIGINT AS family_errors
FROM templates JOIN (SELECT signature, min(origin) AS family FROM reached GROUP BY signature) USING (signature)
WINDOW members AS (PARTITION BY family)"""

HEAVY_ERROR_MESSAGES = """
SELECT message, count(*) AS occurrences, (sum(count(*)) OVER ())::BIGINT AS total_errors
FROM service_logs WHERE severity = 'ERROR' GROUP BY message QUALIFY occurrences * 200 >= total_errors"""

ERROR_BUDGETS = """
WITH judged AS (
    SELECT service, 'availability' AS objective, ts, severity = 'ERROR' AS is_bad FROM service_logs
    UNION ALL SELECT service, 'latency', ts, latency_ms >= 5000 FROM service_logs WHERE latency_ms IS NOT NULL
),
hours AS (
    SELECT service, objective, date_trunc('hour', ts) AS hour, count(*) AS requests, count(*) FILTER (is_bad) AS bad
    FROM judged GROUP BY ALL
),
spans AS (
    SELECT h.*, 20 * h.bad / h.requests AS burn_rate, 20 * sum(e.bad) / sum(e.requests) AS budget_used
    FROM hours h JOIN hours e USING (service, objective)
    WHERE e.hour BETWEEN h.hour - INTERVAL 23 HOUR AND h.hour GROUP BY ALL
),
runs AS (SELECT *, count(*) FILTER (budget_used <= 1) OVER (PARTITION BY service, objective ORDER BY hour) AS run
         FROM spans)
SELECT * EXCLUDE run,
       if(budget_used > 1, min(hour) OVER (PARTITION BY service, objective, run, budget_used > 1), NULL)
       AS overdrawn_since
FROM runs"""
