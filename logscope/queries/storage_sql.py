"""DuckDB reference queries for the expected log table contents after each maintenance job."""

from logscope.queries.snapshot_sql import (
    ERROR_COUNT,
    LOG_COLUMNS,
    NOW,
    TEMPLATE,
    hash16,
)

WRITE_LOGS = f"""
SELECT ts::DATE AS log_date, count(*) AS log_count, {ERROR_COUNT} AS error_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM service_logs GROUP BY ALL"""

SCAN_LOGS = f"""
SELECT {LOG_COLUMNS} FROM service_logs
WHERE ts >= {NOW} - INTERVAL 18 HOUR AND ts < {NOW} AND service = 'edge-router'"""

ERROR_SIGNATURES = f"""
SELECT ts, service, message, error_signature AS old_signature,
       upper({hash16(f"nullif({TEMPLATE}, '')")}) AS error_signature
FROM service_logs"""

MERGE_MINUTE_ROLLUP = f"""
SELECT service, date_trunc('minute', ts) AS minute, count(*) AS requests, {ERROR_COUNT} AS errors,
       count(latency_ms) AS latency_count, coalesce(sum(latency_ms), 0)::BIGINT AS latency_sum,
       max(latency_ms) AS max_latency
FROM service_logs GROUP BY ALL"""

COMPACT_LOGS = f"""
SELECT {LOG_COLUMNS}, min(ingested_at) AS ingested_at, ts::DATE AS log_date, count(*) AS copies
FROM service_logs GROUP BY ALL"""

ARCHIVE_OLD_LOGS = f"""
SELECT ts::DATE AS log_date, service,
       if(date_trunc('day', ts) + INTERVAL 1 DAY <= {NOW} - INTERVAL 24 HOUR, 'archive', 'live') AS tier,
       count(*) AS log_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM service_logs GROUP BY ALL"""
