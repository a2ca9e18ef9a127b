"""Metrics and listings for the dashboard."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_last,
    floor,
    get,
    row_number,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from logscope.functions.logs import filter_by_period, is_error
from logscope.functions.times import (
    Period,
    timestamp_literal,
    seconds_between,
    truncating_div,
    utc_date,
)
from logscope.operators.incidents import INCIDENT_DEFAULTS
from logscope.schemas import ANALYSIS_STATES, COMPLETED, CRITICAL, LOG_COLUMNS, OPEN

OVERVIEW_MINUTES = 60
ALARM_ERROR_RATE = 0.1


def log_count(logs: DataFrame) -> DataFrame:
    """Return a single row with the total log count."""
    return logs.agg(count("*").alias("log_count"))


def overview_metrics(
    logs: DataFrame, as_of: datetime, *, include_future: bool = False
) -> DataFrame:
    """Aggregate all logs of the last hour into ``total_logs``, ``total_errors``, ``error_rate`` and ``avg_latency``.

    ``include_future`` also counts rows timestamped after ``as_of`` because of clock skew.
    """
    total = count("*")
    errors = count_if(is_error())
    return _filter_recent_logs(logs, as_of, OVERVIEW_MINUTES, include_future).agg(
        total.alias("total_logs"),
        errors.alias("total_errors"),
        try_divide(errors, total).alias("error_rate"),
        avg("latency_ms").alias("avg_latency"),
    )


def health_summary(overview: DataFrame) -> DataFrame:
    """Format overview metrics for the health cards: round half up, default to 0 and add the ``alarm`` flag."""
    total = col("total_logs")
    errors = col("total_errors")
    # Round with integer arithmetic, because a rate such as 0.2875 is slightly smaller when stored as a double.
    per_mille = when(
        total > 0, truncating_div(errors * 2000 + total, total * 2)
    ).otherwise(0)
    return overview.select(
        "total_logs",
        "total_errors",
        (per_mille / 10).alias("error_pct"),
        (zeroifnull("error_rate") > ALARM_ERROR_RATE).alias("alarm"),
        floor(zeroifnull("avg_latency") + 0.5).alias("avg_latency_ms"),
    )


def list_incidents(incidents: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest incidents of any status, ranked by ``position``. Only ``limit`` rows per task are shuffled."""
    sort_cols = [desc_nulls_last("start_ts"), "id"]
    latest_incidents = incidents.orderBy(*sort_cols).limit(limit)
    return latest_incidents.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("position"), "*"
    )


def get_incident(incidents: DataFrame, incident_id: str | Column) -> DataFrame:
    """Return the incident with exactly this id, or an empty DataFrame if there is none."""
    return incidents.filter(col("id") == incident_id)


def dashboard_snapshot(
    logs: DataFrame, incidents: DataFrame, as_of: datetime, limit: int = 50
) -> DataFrame:
    """Return a single-row dashboard snapshot with the health card metrics and the latest incident ids."""
    ids = list_incidents(incidents, limit).agg(
        sort_array(collect_list(struct("position", "id")))["id"]
    )
    return health_summary(overview_metrics(logs, as_of)).withColumn(
        "incident_ids", ids.scalar()
    )


def service_severity_breakdown(
    logs: DataFrame, as_of: datetime, minutes: int = 10, *, include_future: bool = False
) -> DataFrame:
    """Return log count and mean latency per service and severity for the last ``minutes``, ranked by descending count.

    A group's position is the number of larger groups plus its row number among groups of the same size. Only the
    distinct sizes are therefore sorted in a single task, and n rows yield fewer than sqrt(2n) distinct sizes.
    """
    groups = (
        _filter_recent_logs(logs, as_of, minutes, include_future)
        .groupBy("service", "severity")
        .agg(count("*").alias("log_count"), avg("latency_ms").alias("avg_latency"))
    )
    larger_group_count = F.sum("count").over(Window.orderBy(desc("log_count"))) - col(
        "count"
    )
    rank_offsets = (
        groups.groupBy("log_count")
        .count()
        .select("log_count", larger_group_count.alias("larger"))
    )
    tie_window = Window.partitionBy("log_count").orderBy(
        asc_nulls_last("service"), asc_nulls_last("severity")
    )
    position = (
        (col("larger") + row_number().over(tie_window)).cast("int").alias("position")
    )
    return groups.join(rank_offsets, "log_count").select(
        position, "service", "severity", "log_count", "avg_latency"
    )


def latest_logs(logs: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest log rows by timestamp, including future-dated ones. The other columns break ties."""
    tie_breakers = [asc_nulls_last(name) for name in LOG_COLUMNS if name != "ts"]
    return logs.select(*LOG_COLUMNS).orderBy(desc("ts"), *tie_breakers).limit(limit)


def incident_feed(incidents: DataFrame, as_of: datetime) -> DataFrame:
    """Format incidents for display with age, type label, rates as percentages and the analysis if completed."""
    is_completed = col("ai_status") == COMPLETED
    return incidents.select(
        "id",
        "service",
        "severity",
        "error_count",
        seconds_between("start_ts", timestamp_literal(as_of)).alias("age_seconds"),
        array_join(split("anomaly_type", "_", 2), " ").alias("type_label"),
        F.round(col("current_rate") * 100, 1).alias("current_pct"),
        F.round(col("baseline_rate") * 100, 1).alias("baseline_pct"),
        when(is_completed, col("ai_summary")).alias("summary"),
        when(is_completed, col("ai_root_cause")).alias("root_cause"),
        when(is_completed, col("ai_steps")).alias("steps"),
        when(is_completed, get("debugging_queries", 0)).alias("first_query"),
    )


def incident_daily_report(incidents: DataFrame) -> DataFrame:
    """Summarize incident counts and analysis progress per UTC day, service and anomaly type."""
    ai_status = col("ai_status")
    return (
        incidents.fillna(
            {name: INCIDENT_DEFAULTS[name] for name in ("service", "anomaly_type")}
        )
        .groupBy(utc_date("start_ts").alias("day"), "service", "anomaly_type")
        .agg(
            count("*").alias("incidents"),
            count_if(col("severity") == CRITICAL).alias("critical"),
            count_if(col("status") == OPEN).alias("still_open"),
            *(
                count_if(ai_status == state).alias(state.lower())
                for state in ANALYSIS_STATES
            ),
            avg(when(ai_status == COMPLETED, col("confidence"))).alias(
                "avg_confidence"
            ),
        )
    )


def _filter_recent_logs(
    logs: DataFrame, as_of: datetime, minutes: int, include_future: bool
) -> DataFrame:
    """Filter logs to the ``minutes`` before ``as_of``. Unlike the detectors, reports also exclude the lower bound."""
    return filter_by_period(
        logs,
        Period(
            as_of - timedelta(minutes=minutes, microseconds=-1),
            None if include_future else as_of,
        ),
    )
