"""DuckDB reference queries for the detectors. Each tick is recomputed from the raw rows."""

from logscope.queries.snapshot_sql import (
    ERROR_COUNT,
    INCIDENTS_WITH_DEFAULTS,
    NOW,
    percentile,
)

_LIVE_VISIBILITY_FILTER = (
    "ingested_at < tick AND tick <= (SELECT max(ingested_at) FROM service_logs)"
)
_HAS_LATENCY = "latency_ms IS NOT NULL"
_HAS_ERROR_SIGNATURE = "severity = 'ERROR' AND error_signature IS NOT NULL"


def _current_window_logs(
    recent_minutes: int = 5, lookback_minutes: int = 60, rows: str = "true"
) -> str:
    return f"""
    SELECT *, {NOW} AS tick, ts >= {NOW} - INTERVAL {recent_minutes} MINUTE AS recent
    FROM service_logs WHERE {rows} AND ts >= {NOW} - INTERVAL {lookback_minutes} MINUTE AND ts < {NOW}"""


def _rolling_window_logs(
    recent_minutes: int = 5,
    lookback_minutes: int = 60,
    rows: str = "true",
    keys: str = "service",
    visible: str = "true",
) -> str:
    return f"""
    SELECT *, ts >= tick - INTERVAL {recent_minutes} MINUTE AS recent
    FROM (SELECT DISTINCT {keys}, date_trunc('minute', ts) + to_minutes(unnest(range(1, {recent_minutes + 1}))) AS tick
          FROM service_logs WHERE {rows})
    JOIN service_logs USING ({keys})
    WHERE {rows} AND ts >= tick - INTERVAL {lookback_minutes} MINUTE AND ts < tick AND {visible}"""


def _error_stats(logs_sql: str, keys: str = "service") -> str:
    return f"""
    SELECT tick, {keys},
           count(*) FILTER (recent) AS recent_requests,
           count(*) FILTER (recent AND severity = 'ERROR') AS recent_errors,
           recent_errors / nullif(recent_requests, 0) AS recent_rate,
           date_trunc('minute', min(ts) FILTER (recent)) AS window_start,
           date_trunc('minute', max(ts) FILTER (recent)) AS window_end,
           count(*) FILTER (NOT recent) AS baseline_requests,
           count(*) FILTER (NOT recent AND severity = 'ERROR') AS baseline_errors,
           baseline_errors / nullif(baseline_requests, 0) AS baseline_rate
    FROM ({logs_sql}) GROUP BY tick, {keys}"""


def _fires(
    min_errors: str = "3",
    factor: str = "2",
    missing_rate: str = "0.01",
    floor_rate: str = "0.15",
) -> str:
    return f"""(recent_errors >= {min_errors} AND (recent_rate >= coalesce(baseline_rate, {missing_rate}) * {factor}
        OR (coalesce(baseline_rate, 0) < 0.05 AND recent_rate >= {floor_rate})))"""


def _error_spikes(logs_sql: str, alert_condition: str, keys: str = "service") -> str:
    return f"""
    SELECT tick, {keys}, window_start, window_end, recent_errors AS error_count, recent_requests AS total_requests,
           recent_rate AS current_error_rate, coalesce(baseline_rate, 0) AS baseline_error_rate
    FROM ({_error_stats(logs_sql, keys)}) WHERE {alert_condition}"""


def _latency_spikes(logs_sql: str) -> str:
    return f"""
    SELECT tick, service, window_start, current_p95, coalesce(earlier_p95, 0) AS baseline_p95, request_count
    FROM (SELECT tick, service, date_trunc('minute', min(ts) FILTER (recent)) AS window_start,
                 {percentile("latency_ms", 95, "recent")} AS current_p95,
                 {percentile("latency_ms", 95, "NOT recent")} AS earlier_p95,
                 count(*) FILTER (recent) AS request_count
          FROM ({logs_sql}) GROUP BY tick, service)
    WHERE request_count >= 10 AND current_p95 >= coalesce(earlier_p95, 100) * 2"""


def _signature_stats(logs_sql: str) -> str:
    return f"""
    SELECT tick, service, error_signature, count(*) FILTER (recent) AS occurrence_count,
           min(ts) FILTER (recent) AS first_seen, bool_or(NOT recent) AS known
    FROM ({logs_sql}) GROUP BY tick, service, error_signature"""


def _novel_signatures(logs_sql: str) -> str:
    return f"""
    SELECT tick, service, error_signature, occurrence_count, first_seen AS window_start
    FROM ({_signature_stats(logs_sql)}) WHERE occurrence_count >= 3 AND NOT known"""


def _anomalies(errors: str, latency: str, novelty: str) -> str:
    return f"""
    SELECT * EXCLUDE (request_count) REPLACE (
        coalesce(error_count, 0) AS error_count, coalesce(total_requests, 0) AS total_requests,
        coalesce(current_error_rate, 0) AS current_error_rate, coalesce(baseline_error_rate, 0) AS baseline_error_rate)
    FROM (SELECT *, 'ERROR_SPIKE' AS anomaly_type FROM ({errors})
          UNION ALL BY NAME SELECT *, 'LATENCY_SPIKE' AS anomaly_type FROM ({latency})
          UNION ALL BY NAME SELECT *, 'NOVEL_SIGNATURE' AS anomaly_type FROM ({novelty}))"""


_CURRENT_ERROR_SPIKES = _error_spikes(_current_window_logs(), _fires())
_CURRENT_LATENCY_SPIKES = _latency_spikes(_current_window_logs(rows=_HAS_LATENCY))
_CURRENT_NOVEL_SIGNATURES = _novel_signatures(
    _current_window_logs(10, 1440, _HAS_ERROR_SIGNATURE)
)

ERROR_WINDOW_STATS = (
    f"SELECT * EXCLUDE (tick) FROM ({_error_stats(_current_window_logs())})"
)

RECENT_ERROR_STATS = f"""
SELECT service, recent_requests, recent_errors, recent_rate, window_start, window_end
FROM ({ERROR_WINDOW_STATS}) WHERE recent_requests > 0"""

BASELINE_ERROR_STATS = f"""
SELECT service, baseline_requests, baseline_errors, baseline_rate
FROM ({ERROR_WINDOW_STATS}) WHERE baseline_requests > 0"""

ERROR_SPIKES = f"SELECT * EXCLUDE (tick), 'ERROR_SPIKE' AS anomaly_type FROM ({_CURRENT_ERROR_SPIKES})"

ERROR_SPIKES_STRICT = f"""
SELECT * EXCLUDE (tick), 'ERROR_SPIKE' AS anomaly_type
FROM ({_error_spikes(_current_window_logs(), _fires("5", "3", "0", "0.2"))})"""

ERROR_SPIKES_BY_ENV = f"""
SELECT * EXCLUDE (tick), 'ERROR_SPIKE' AS anomaly_type FROM ({_error_spikes(_current_window_logs(), _fires(), "service, env")})"""

LATENCY_SPIKES = f"SELECT * EXCLUDE (tick), 'LATENCY_SPIKE' AS anomaly_type FROM ({_CURRENT_LATENCY_SPIKES})"

SIGNATURE_WINDOW_STATS = f"SELECT * EXCLUDE (tick) FROM ({_signature_stats(_current_window_logs(10, 1440, _HAS_ERROR_SIGNATURE))})"

RECENT_SIGNATURES = f"SELECT * EXCLUDE (known) FROM ({SIGNATURE_WINDOW_STATS}) WHERE occurrence_count > 0"

KNOWN_SIGNATURES = (
    f"SELECT service, error_signature FROM ({SIGNATURE_WINDOW_STATS}) WHERE known"
)

NOVEL_SIGNATURES = f"SELECT * EXCLUDE (tick), 'NOVEL_SIGNATURE' AS anomaly_type FROM ({_CURRENT_NOVEL_SIGNATURES})"

TO_ANOMALIES = f"SELECT * EXCLUDE (tick) FROM ({_anomalies(_CURRENT_ERROR_SPIKES, _CURRENT_LATENCY_SPIKES, _CURRENT_NOVEL_SIGNATURES)})"

ROLLING_ERROR_SPIKES = _error_spikes(_rolling_window_logs(), _fires())
ROLLING_LATENCY_SPIKES = _latency_spikes(_rolling_window_logs(rows=_HAS_LATENCY))
ROLLING_NOVEL_SIGNATURES = _novel_signatures(
    _rolling_window_logs(10, 1440, _HAS_ERROR_SIGNATURE, "service, error_signature")
)
ROLLING_ANOMALIES = _anomalies(
    ROLLING_ERROR_SPIKES, ROLLING_LATENCY_SPIKES, ROLLING_NOVEL_SIGNATURES
)

LIVE_ERROR_SPIKES = _error_spikes(
    _rolling_window_logs(visible=_LIVE_VISIBILITY_FILTER), _fires()
)
STREAM_LATENCY_SPIKES = _latency_spikes(
    _rolling_window_logs(rows=_HAS_LATENCY, visible=_LIVE_VISIBILITY_FILTER)
)
STREAM_NOVEL_SIGNATURES = _novel_signatures(
    _rolling_window_logs(
        10,
        1440,
        _HAS_ERROR_SIGNATURE,
        "service, error_signature",
        _LIVE_VISIBILITY_FILTER,
    )
)

STREAM_OVERVIEW = f"""
SELECT tick, count(*) AS total_logs, {ERROR_COUNT} AS total_errors, total_errors / total_logs AS error_rate,
       avg(latency_ms) AS avg_latency, error_rate > 0.1 AS alarm
FROM (SELECT *, date_trunc('minute', ts) + to_minutes(unnest(range(1, 61))) AS tick FROM service_logs)
WHERE ts > tick - INTERVAL 1 HOUR AND {_LIVE_VISIBILITY_FILTER}
GROUP BY tick"""

STREAM_ERROR_BURSTS = """
WITH marked AS (
    SELECT service, ts,
           coalesce(ts - lag(ts) OVER (PARTITION BY service ORDER BY ts) > INTERVAL 5 MINUTE, true) AS opens
    FROM service_logs WHERE severity = 'ERROR'
)
SELECT service, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS error_count
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY service ORDER BY ts) AS burst FROM marked)
GROUP BY service, burst HAVING count(*) >= 3"""

THRESHOLD_BACKTEST = f"""
SELECT min_errors, factor, missing_rate, floor_rate, count(service) AS alerts, count(DISTINCT service) AS services,
       count(DISTINCT (service, window_start)) FILTER (service IS NOT NULL) AS incidents
FROM (SELECT * FROM unnest([3, 5, 10]) a(min_errors), unnest([2, 3, 5]) b(factor),
                    unnest([0, 0.01]::DOUBLE[]) c(missing_rate), unnest([0.15, 0.2]::DOUBLE[]) d(floor_rate))
LEFT JOIN ({_error_stats(_rolling_window_logs())}) ON {_fires("min_errors", "factor", "missing_rate", "floor_rate")}
GROUP BY ALL"""

LATE_DATA_ALERT_CHANGES = f"""
WITH live AS (SELECT *, {_fires()} AS fires FROM ({_error_stats(_rolling_window_logs(visible="ingested_at < tick"))})),
hindsight AS (SELECT *, {_fires()} AS fires FROM ({_error_stats(_rolling_window_logs())}))
SELECT tick, service, CASE WHEN h.fires THEN 'missed' ELSE 'false_alarm' END AS change,
       coalesce(l.recent_errors, 0) AS live_errors, coalesce(l.recent_requests, 0) AS live_requests,
       h.recent_errors AS final_errors, h.recent_requests AS final_requests
FROM hindsight h LEFT JOIN live l USING (tick, service)
WHERE h.fires != coalesce(l.fires, false)"""

INCIDENT_RECOVERY = f"""
WITH RECURSIVE {INCIDENTS_WITH_DEFAULTS},
firing AS MATERIALIZED ({ROLLING_ERROR_SPIKES}),
checked AS (
    SELECT id, service, start_ts, date_trunc('minute', end_ts) + INTERVAL 1 MINUTE AS tick
    FROM filled WHERE anomaly_type = 'ERROR_SPIKE'
    UNION ALL
    SELECT id, service, start_ts, tick + INTERVAL 1 MINUTE FROM checked JOIN firing USING (service, tick)
)
SELECT id, max(tick) AS recovered_at, count(*) - 1 AS firing_minutes,
       (epoch_us(max(tick)) - epoch_us(start_ts)) // 1000000 AS duration_seconds
FROM checked GROUP BY id, start_ts"""
