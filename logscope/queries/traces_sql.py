"""DuckDB SQL definitions of the trace and service dependency graph results."""

from logscope.queries.snapshot_sql import ERROR_COUNT, INCIDENT_LOGS, NOW

_FAILED_TRACES = f"""{INCIDENT_LOGS},
failed AS MATERIALIZED (SELECT DISTINCT id, trace_id FROM incident_logs WHERE severity = 'ERROR' AND trace_id != '')"""

TRACE_SUMMARIES = f"""
SELECT trace_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS log_count, count(DISTINCT service) AS services,
       {ERROR_COUNT} AS errors, max(latency_ms) AS max_latency_ms,
       first(service ORDER BY ts, service) FILTER (severity = 'ERROR') AS origin_service,
       first(error_signature ORDER BY ts, service, error_signature) FILTER (severity = 'ERROR') AS origin_signature
FROM service_logs WHERE trace_id != '' GROUP BY trace_id"""

SERVICE_HANDOFFS = f"""
SELECT callee, caller, count(*) AS handoffs, count(*) FILTER (failed) AS callee_failed,
       count(*) FILTER (failed AND caller_failed) AS both_failed
FROM (SELECT service AS callee, failed, lead(service) OVER visits AS caller, lead(failed) OVER visits AS caller_failed
      FROM (SELECT trace_id, service, min(ts) AS first_ts, {ERROR_COUNT} > 0 AS failed
            FROM service_logs WHERE trace_id != '' GROUP BY trace_id, service)
      WINDOW visits AS (PARTITION BY trace_id ORDER BY first_ts, service))
WHERE caller IS NOT NULL GROUP BY callee, caller"""

IMPACTED_SERVICES = f"""
WITH {_FAILED_TRACES}
SELECT id, count(DISTINCT trace_id) AS failed_traces,
       list_sort(list_distinct(list_append(list(e.service), i.service))) AS impacted_services
FROM filled i LEFT JOIN failed USING (id)
LEFT JOIN (SELECT trace_id, service FROM service_logs WHERE severity = 'ERROR') e USING (trace_id)
GROUP BY id, i.service"""

OUTAGE_GROUPS = f"""
WITH RECURSIVE {_FAILED_TRACES},
links AS MATERIALIZED (SELECT DISTINCT a.id, b.id AS other FROM failed a JOIN failed b USING (trace_id)),
reached AS (SELECT id AS origin, id FROM filled UNION SELECT origin, other FROM reached JOIN links USING (id))
SELECT id, outage_id, count(*) OVER members AS outage_incidents, count(DISTINCT service) OVER members AS outage_services
FROM filled JOIN (SELECT id, min(origin) AS outage_id FROM reached GROUP BY id) USING (id)
WINDOW members AS (PARTITION BY outage_id)"""

FAILURE_REACH = f"""
WITH RECURSIVE edges AS MATERIALIZED (SELECT callee, caller FROM ({SERVICE_HANDOFFS}) WHERE both_failed >= 3),
walks AS (
    SELECT service, 0 AS hops, service AS source FROM incidents
    WHERE service IS NOT NULL AND status = 'OPEN' AND start_ts >= {NOW} - INTERVAL 10 MINUTE
    UNION
    SELECT caller, hops + 1, source FROM walks JOIN edges ON callee = service
    WHERE hops < (SELECT count(DISTINCT caller) FROM edges)
)
SELECT service, min(hops) AS hops, first(source ORDER BY hops, source) AS nearest_source FROM walks GROUP BY service"""
