"""Analyses drafted from past incidents, for deployments that have no LLM or are not allowed to send logs to one."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    format_string,
    get,
    isnotnull,
    max_by,
    size,
    struct,
    to_json,
    when,
)

from logscope.functions.text import replace_literals
from logscope.functions.times import format_utc
from logscope.learning.root_causes import has_root_cause, suggest_root_causes
from logscope.operators.inference import Analyzer
from logscope.session import materialize

_INCIDENT_LOGS_SQL = (
    "FROM logs WHERE service = '%s' AND ts BETWEEN TIMESTAMP '%s' AND TIMESTAMP '%s'"
)
_DEBUGGING_QUERIES = (
    "SELECT env, deploy_id, count(*) AS requests, count_if(severity = 'ERROR') AS errors %s GROUP BY ALL",
    "SELECT request_path, count(*) AS requests, percentile_approx(latency_ms, 0.95) AS p95 %s GROUP BY ALL",
)


def build_precedent_analyst(
    logs: DataFrame, incidents: DataFrame, as_of: datetime
) -> Analyzer:
    """Build an analyzer that infers an incident's root cause from similar, previously analyzed incidents.

    Mitigation steps are the latest ones recommended for that cause, and confidence is the cause's vote share. The
    summary and queries are templated from the evidence. If there is no training data, or the incident already has a
    root cause, the analyzer sets ``call_error``, which leaves the incident unchanged.
    """
    recency = when(size("ai_steps") > 0, struct("updated_at", "id"))
    latest_steps = (
        incidents.filter(has_root_cause())
        .groupBy(col("ai_root_cause").alias("suggested_cause"))
        .agg(max_by("ai_steps", recency).alias("steps"))
    )
    drafts = materialize(
        suggest_root_causes(logs, incidents, as_of).join(
            latest_steps, "suggested_cause"
        )
    )
    analysis = struct(
        _build_summary().alias("summary"),
        col("suggested_cause").alias("root_cause"),
        col("steps").alias("mitigation_steps"),
        col("vote_share").alias("confidence"),
        _build_debugging_queries().alias("debugging_queries"),
    )

    def analyze(prompts: DataFrame) -> DataFrame:
        has_draft = isnotnull("suggested_cause")
        return prompts.join(drafts, "id", "left").select(
            *prompts.columns,
            when(has_draft, to_json(analysis)).alias("answer"),
            when(~has_draft, "No earlier analysis adds anything").alias("call_error"),
        )

    return analyze


def _build_summary() -> Column:
    summary = format_string(
        "Drafted from earlier incidents: %s in %s from %s, with a p95 latency of %d ms.",
        *("anomaly_type", "service", "window_text", "p95"),
    )
    return concat_ws(" The commonest error was: ", summary, get("error_lines", 0))


def _build_debugging_queries() -> Column:
    escaped_service = replace_literals(col("service"), {"\\": "\\\\", "'": "\\'"})
    from_clause = format_string(
        _INCIDENT_LOGS_SQL,
        escaped_service,
        format_utc("start_ts"),
        format_utc("end_ts"),
    )
    return array(*(format_string(query, from_clause) for query in _DEBUGGING_QUERIES))
