"""DuckDB reference queries for incident ids, severities and detection job results."""

from logscope.queries.detection_sql import (
    ERROR_SPIKES,
    INCIDENT_RECOVERY,
    LIVE_ERROR_SPIKES,
    ROLLING_ERROR_SPIKES,
    TO_ANOMALIES,
)
from logscope.queries.snapshot_sql import (
    ERROR_COUNT,
    INCIDENTS_WITH_DEFAULTS,
    NOW,
    hash16,
)

_TIME_FORMAT = "'%Y-%m-%dT%H:%M:%S.%f0Z'"
_ID = hash16(
    f"service || '|' || strftime(window_start, {_TIME_FORMAT}) || '|' || anomaly_type"
)
_RATE_SEVERITY = """CASE WHEN isnan(current_error_rate) THEN 'INFO' WHEN current_error_rate >= 0.5 THEN 'CRITICAL'
    WHEN current_error_rate >= 0.2 THEN 'WARNING' ELSE 'INFO' END"""
_SEVERITY = f"""CASE anomaly_type WHEN 'ERROR_SPIKE' THEN {_RATE_SEVERITY} WHEN 'LATENCY_SPIKE' THEN
    CASE WHEN current_p95 >= 10000 THEN 'CRITICAL' WHEN current_p95 >= 5000 THEN 'WARNING' ELSE 'INFO' END
    ELSE 'WARNING' END"""
_SPIKE_COLUMNS = f"""{_ID} AS id, service, {_RATE_SEVERITY} AS severity, window_start AS start_ts, window_end AS end_ts,
    error_count, current_error_rate AS current_rate, baseline_error_rate AS baseline_rate"""
_IS_NEW = "id NOT IN (SELECT id FROM incidents)"


def _incidents_from_spikes(spikes_sql: str) -> str:
    return f"""
    SELECT *, count(*) OVER (PARTITION BY id) AS runs
    FROM (SELECT {_SPIKE_COLUMNS}, tick AS created_at FROM (SELECT *, 'ERROR_SPIKE' AS anomaly_type FROM ({spikes_sql})))
    WHERE {_IS_NEW} QUALIFY created_at = min(created_at) OVER (PARTITION BY id)"""


CURRENT_ALERTS = f"SELECT {_ID} AS id, {_SEVERITY} AS severity, * FROM ({TO_ANOMALIES})"

INCIDENT_IDS = f"SELECT report_id, {_ID} AS id FROM anomaly_reports"

INCIDENT_SEVERITIES = f"SELECT report_id, {_SEVERITY} AS severity FROM anomaly_reports"

INCIDENT_EVENTS = f"""
SELECT {_ID} AS incident_id, service, {_SEVERITY} AS severity, strftime(detected_at, {_TIME_FORMAT}) AS "timestamp"
FROM anomaly_reports"""

BUILD_INCIDENTS = f"""
SELECT {_ID} AS id, 'OPEN' AS status, {_SEVERITY} AS severity, service, window_start AS start_ts,
       coalesce(window_end, detected_at) AS end_ts, [service] AS impacted_services,
       coalesce(error_count, 0) AS error_count, coalesce(baseline_error_rate, 0) AS baseline_rate,
       coalesce(current_error_rate, 0) AS current_rate, anomaly_type, 'PENDING' AS ai_status,
       NULL::TEXT AS ai_summary, NULL::TEXT AS ai_root_cause, []::TEXT[] AS ai_steps, 0::DOUBLE AS confidence,
       detected_at AS created_at, detected_at AS updated_at, NULL::TEXT[] AS debugging_queries,
       NULL::TEXT AS ai_raw_response
FROM anomaly_reports
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY detected_at, occurrence_count DESC NULLS LAST, error_signature NULLS LAST, report_id
) = 1"""

INSERT_NEW_INCIDENTS = f"SELECT * FROM incidents UNION ALL BY NAME SELECT * FROM ({BUILD_INCIDENTS}) WHERE {_IS_NEW}"

DETECTION_RUN = f"SELECT *, {_IS_NEW} AS inserted FROM (SELECT {_SPIKE_COLUMNS} FROM ({ERROR_SPIKES}))"

DETECTION_RUN_ALL_TYPES = f"""
SELECT *, {_IS_NEW} AS inserted
FROM (SELECT id, anomaly_type, service, severity, window_start AS start_ts, coalesce(window_end, {NOW}) AS end_ts,
             error_count, count(*) AS events
      FROM ({CURRENT_ALERTS}) GROUP BY ALL)"""

BACKFILL_INCIDENTS = _incidents_from_spikes(ROLLING_ERROR_SPIKES)

STREAM_INCIDENTS = (
    f"SELECT * EXCLUDE (runs) FROM ({_incidents_from_spikes(LIVE_ERROR_SPIKES)})"
)

INCIDENT_EPISODES = f"""
WITH {INCIDENTS_WITH_DEFAULTS},
spans AS (SELECT * REPLACE (greatest(start_ts, end_ts) AS end_ts) FROM filled),
marked AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM spans e
        WHERE e.service = s.service AND e.anomaly_type = s.anomaly_type
          AND e.start_ts < s.start_ts AND e.end_ts >= s.start_ts) AS opens
    FROM spans s
)
SELECT first(id ORDER BY start_ts, id) AS first_id, service, anomaly_type, min(start_ts) AS start_ts,
       max(end_ts) AS end_ts, count(*) AS incidents, count(*) FILTER (severity = 'CRITICAL') AS critical
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY service, anomaly_type ORDER BY start_ts) AS episode FROM marked)
GROUP BY service, anomaly_type, episode"""

AUDIT_INCIDENTS = """
SELECT id, 'missing_field' AS problem FROM incidents
WHERE status IS NULL OR severity IS NULL OR service IS NULL OR start_ts IS NULL OR end_ts IS NULL OR ai_status IS NULL
UNION ALL SELECT id, 'bad_status' FROM incidents
WHERE status NOT IN ('OPEN', 'ACKNOWLEDGED', 'INVESTIGATING', 'RESOLVED')
UNION ALL SELECT id, 'bad_severity' FROM incidents WHERE severity NOT IN ('CRITICAL', 'WARNING', 'INFO')
UNION ALL SELECT id, 'bad_ai_status' FROM incidents WHERE ai_status NOT IN ('PENDING', 'COMPLETED', 'FAILED')
UNION ALL SELECT id, 'inverted_window' FROM incidents WHERE end_ts < start_ts
UNION ALL SELECT id, 'bad_confidence' FROM incidents WHERE confidence < 0 OR confidence > 1 OR isnan(confidence)
UNION ALL SELECT id, 'empty_analysis' FROM incidents WHERE ai_status = 'COMPLETED' AND coalesce(ai_summary, '') = ''"""

RESOLVE_RECOVERED_INCIDENTS = f"""
WITH {INCIDENTS_WITH_DEFAULTS},
spikes AS (FROM filled WHERE anomaly_type = 'ERROR_SPIKE'),
onsets AS (
    SELECT DISTINCT service, start_ts AS onset FROM spikes s WHERE NOT EXISTS (
        FROM spikes e WHERE e.service = s.service AND e.start_ts < s.start_ts
        AND greatest(e.start_ts, e.end_ts) >= s.start_ts - INTERVAL 60 MINUTE)
),
usual AS (
    SELECT o.service, onset, {ERROR_COUNT} / nullif(count(ts), 0) AS usual_rate FROM onsets o LEFT JOIN service_logs l
    ON l.service = o.service AND ts >= onset - INTERVAL 60 MINUTE AND ts < onset GROUP BY ALL
),
recent AS (
    SELECT service, {ERROR_COUNT} / count(*) AS rate FROM service_logs
    WHERE ts >= {NOW} - INTERVAL 5 MINUTE AND ts < {NOW} GROUP BY service HAVING count(*) >= 5
),
recovered AS (
    SELECT id, recovered_at FROM spikes s ASOF JOIN usual u ON u.service = s.service AND onset <= start_ts
    JOIN recent r ON r.service = s.service JOIN ({INCIDENT_RECOVERY}) USING (id)
    WHERE status = 'OPEN' AND recovered_at <= {NOW} AND (rate < 0.05 OR rate <= usual_rate * 1.5 AND rate < 0.5)
)
SELECT i.id, if(r.id IS NULL, status, 'RESOLVED') AS status, if(r.id IS NULL, updated_at, {NOW}) AS updated_at,
       recovered_at
FROM incidents i LEFT JOIN recovered r ON r.id = i.id"""
