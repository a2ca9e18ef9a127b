"""Shared SQL fragments for the DuckDB reference queries. They require a view per snapshot table and the UTC time zone.

The reference queries define the expected results as simply as possible, regardless of performance, and share no code
with the Spark operators they validate.
"""

NOW = "TIMESTAMPTZ '2025-06-11 12:00:00Z'"
ERROR_COUNT = "count(*) FILTER (severity = 'ERROR')"
LOG_COLUMNS = "ts, service, severity, status_code, latency_ms, error_signature, message, trace_id, request_path, env, deploy_id"

INCIDENTS_WITH_DEFAULTS = f"""
filled AS (
    SELECT * REPLACE (
        coalesce(service, 'unknown') AS service, coalesce(severity, 'WARNING') AS severity,
        coalesce(anomaly_type, 'ERROR_SPIKE') AS anomaly_type,
        coalesce(start_ts, {NOW} - INTERVAL 5 MINUTE) AS start_ts, coalesce(end_ts, {NOW}) AS end_ts,
        coalesce(error_count, 0) AS error_count,
        coalesce(current_rate, 0) AS current_rate, coalesce(baseline_rate, 0) AS baseline_rate)
    FROM incidents
)"""

INCIDENT_LOGS = f"""{INCIDENTS_WITH_DEFAULTS},
incident_logs AS (
    SELECT i.id, l.* FROM filled i JOIN service_logs l ON l.service = i.service AND l.ts BETWEEN i.start_ts AND i.end_ts
)"""

# DuckDB regexes lack lookarounds, so the pattern consumes the boundary characters and adjacent UUIDs need two passes.
_MASK_UUIDS = (
    r"regexp_replace('(^|[^\pL\p{Nd}_])[[:xdigit:]]{8}(?:-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}($|[^\pL\p{Nd}_])',"
    r" '\1<UUID>\2', 'g')"
)
TEMPLATE = (
    rf"(message).{_MASK_UUIDS}.{_MASK_UUIDS}.regexp_replace('\p{{Nd}}+', '<NUM>', 'g')"
    r".regexp_replace('[\t-\r\x{85}\pZ]+', ' ', 'g').trim(' ')"
)


def percentile(column: str, percent: int, condition: str = "true") -> str:
    """Build a SQL aggregate for the nearest-rank percentile of the non-null values that satisfy ``condition``."""
    filter_clause = f"FILTER ({column} IS NOT NULL AND {condition})"
    return f"list_sort(list({column}) {filter_clause})[(count(*) {filter_clause} * {percent} + 99) // 100]"


def hash16(expr: str) -> str:
    """Build a SQL expression for the first 16 hex digits of the SHA-256 hash of ``expr``."""
    return f"left(sha256({expr}), 16)"
