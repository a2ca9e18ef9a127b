"""Build incidents and incident events from anomalies, and validate the incident table."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    desc_nulls_last,
    explode,
    greatest,
    isnan,
    isnotnull,
    isnull,
    lit,
    nanvl,
    row_number,
    struct,
    when,
    zeroifnull,
)

from logscope import schemas
from logscope.functions.measures import count_measure, min_measure
from logscope.functions.text import short_hash
from logscope.functions.times import format_utc, timestamp_literal
from logscope.operators.intervals import merge_windows
from logscope.schemas import (
    COMPLETED,
    CRITICAL,
    ERROR_SPIKE,
    INFO,
    LATENCY_SPIKE,
    OPEN,
    PENDING,
    WARNING,
)

# Anomaly type -> (metric column, critical threshold, warning threshold). Thresholds are inclusive.
SEVERITY_THRESHOLDS = {
    ERROR_SPIKE: ("current_error_rate", 0.5, 0.2),
    LATENCY_SPIKE: ("current_p95", 10_000, 5_000),
}

# Defaults for null fields in stored incidents. A missing window defaults to the last five minutes.
INCIDENT_DEFAULTS = {
    "service": "unknown",
    "severity": WARNING,
    "anomaly_type": ERROR_SPIKE,
    "error_count": 0,
    "current_rate": 0.0,
    "baseline_rate": 0.0,
}
DEFAULT_WINDOW = timedelta(minutes=5)

CONTEXT_COLUMNS = (
    "service",
    "severity",
    "anomaly_type",
    "start_ts",
    "end_ts",
    "error_count",
    "current_rate",
    "baseline_rate",
)


def incident_ids(anomalies: DataFrame) -> DataFrame:
    """Add ``id``, a hash of service, window start and anomaly type that is stable across runs."""
    return anomalies.withColumn(
        "id",
        short_hash(
            concat_ws("|", "service", format_utc("window_start"), "anomaly_type")
        ),
    )


def add_severity(anomalies: DataFrame) -> DataFrame:
    """Add ``severity``. A null or NaN metric maps to INFO, and an anomaly type without thresholds to WARNING."""
    severity = lit(WARNING)
    for anomaly_type, (column, critical, warning) in SEVERITY_THRESHOLDS.items():
        metric = nanvl(column, lit(0.0))
        level = (
            when(metric >= critical, CRITICAL)
            .when(metric >= warning, WARNING)
            .otherwise(INFO)
        )
        severity = when(col("anomaly_type") == anomaly_type, level).otherwise(severity)
    return anomalies.withColumn("severity", severity)


def build_incidents(anomalies: DataFrame) -> DataFrame:
    """Build one open incident per id, pending analysis, from anomalies that have a ``detected_at``.

    Deduplication keeps the earliest detected anomaly, breaking ties between novel signatures by highest occurrence
    count. Spark keeps only each task's top row per id before the shuffle, regardless of the number of duplicates.
    """
    order = [
        "detected_at",
        desc_nulls_last("occurrence_count"),
        asc_nulls_last("error_signature"),
    ]
    if "report_id" in anomalies.columns:
        order.append("report_id")
    ranked = incident_ids(anomalies).withColumn(
        "rank", row_number().over(Window.partitionBy("id").orderBy(*order))
    )
    return (
        add_severity(ranked.filter("rank = 1"))
        .select(
            "id",
            lit(OPEN).alias("status"),
            "severity",
            "service",
            col("window_start").alias("start_ts"),
            coalesce("window_end", "detected_at").alias("end_ts"),
            array("service").alias("impacted_services"),
            zeroifnull("error_count").alias("error_count"),
            zeroifnull("baseline_error_rate").alias("baseline_rate"),
            zeroifnull("current_error_rate").alias("current_rate"),
            "anomaly_type",
            lit(PENDING).alias("ai_status"),
            array().cast(schemas.TEXTS).alias("ai_steps"),
            lit(0.0).alias("confidence"),
            col("detected_at").alias("created_at"),
            col("detected_at").alias("updated_at"),
        )
        .to(schemas.INCIDENT)
    )


def build_incident_events(anomalies: DataFrame) -> DataFrame:
    """Build one event per anomaly, timestamped with its ``detected_at``, even if the incident already exists."""
    return build_analysis_requests(
        add_severity(incident_ids(anomalies)), col("detected_at")
    )


def build_analysis_requests(incidents: DataFrame, ts: Column) -> DataFrame:
    """Build an analysis request event for each incident, timestamped with ``ts``."""
    return incidents.select(
        col("id").alias("incident_id"),
        "service",
        "severity",
        format_utc(ts).alias("timestamp"),
    )


def fill_incident_defaults(incidents: DataFrame, as_of: datetime) -> DataFrame:
    """Fill null incident fields with defaults. The incident store is schemaless, so any field may be null."""
    defaults = {name: lit(value) for name, value in INCIDENT_DEFAULTS.items()}
    defaults |= {
        "start_ts": timestamp_literal(as_of - DEFAULT_WINDOW),
        "end_ts": timestamp_literal(as_of),
    }
    return incidents.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def incident_windows(incidents: DataFrame, as_of: datetime) -> DataFrame:
    """Return the ``id``, ``service``, ``start_ts`` and ``end_ts`` used to match log rows to each incident."""
    return fill_incident_defaults(incidents, as_of).select(
        "id", "service", "start_ts", "end_ts"
    )


def count_requests(events: DataFrame) -> DataFrame:
    """Count events per incident ``id`` as ``requests``."""
    return events.groupBy(col("incident_id").alias("id")).agg(
        count("*").alias("requests")
    )


def add_incident_context(
    requests: DataFrame, incidents: DataFrame, as_of: datetime
) -> DataFrame:
    """Enrich requests with a ``found`` flag and incident fields, defaults applied. Unknown ids get null fields."""
    context = fill_incident_defaults(incidents, as_of).select(
        "id", lit(True).alias("found"), *CONTEXT_COLUMNS
    )
    return requests.join(context, "id", "left").fillna(False, "found")


def incident_episodes(incidents: DataFrame, as_of: datetime) -> DataFrame:
    """Merge incidents with overlapping or adjacent windows into episodes, per service and anomaly type.

    A sustained failure opens a new incident almost every minute; an episode represents the failure as a whole.
    An inverted window is treated as a zero-length window at its start.
    """
    windows = fill_incident_defaults(incidents, as_of).withColumn(
        "end_ts", greatest("start_ts", "end_ts")
    )
    measures = {
        "first": min_measure(struct("start_ts", "id")),
        "incidents": count_measure(),
        "critical": count_measure(col("severity") == CRITICAL),
    }
    return merge_windows(windows, ["service", "anomaly_type"], measures).select(
        col("first.id").alias("first_id"),
        "service",
        "anomaly_type",
        "start_ts",
        "end_ts",
        "incidents",
        "critical",
    )


def audit_incidents(incidents: DataFrame) -> DataFrame:
    """Validate incidents against the documented schema, returning one row per incident and ``problem``."""
    required_columns = [
        "status",
        "severity",
        "service",
        "start_ts",
        "end_ts",
        "ai_status",
    ]
    checks = {
        "missing_field": greatest(*map(isnull, required_columns)),
        "bad_status": ~col("status").isin(*schemas.INCIDENT_STATES),
        "bad_severity": ~col("severity").isin(*schemas.INCIDENT_SEVERITIES),
        "bad_ai_status": ~col("ai_status").isin(*schemas.ANALYSIS_STATES),
        "inverted_window": col("end_ts") < col("start_ts"),
        "bad_confidence": isnan("confidence") | ~col("confidence").between(0, 1),
        "empty_analysis": (col("ai_status") == COMPLETED)
        & (coalesce("ai_summary", lit("")) == ""),
    }
    violations = array(*(when(condition, name) for name, condition in checks.items()))
    return incidents.select("id", explode(violations).alias("problem")).filter(
        isnotnull("problem")
    )


def reconcile_notifications(incidents: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile stored incidents with delivered events, which must have a ``received_at``.

    ``state`` is ``matched``, ``unannounced`` (no event) or ``orphan`` (no incident). ``overdue`` flags
    unannounced incidents whose analysis is still pending. ``service`` and ``severity`` come from the incident.
    """
    delivered = events.groupBy(col("incident_id").alias("id")).agg(
        count("*").alias("deliveries"), F.min("received_at").alias("first_received")
    )
    stored = incidents.select(
        "id",
        "service",
        "severity",
        col("ai_status").eqNullSafe(PENDING).alias("pending"),
    )
    has_no_event = isnull("deliveries")
    return stored.join(delivered, "id", "full").select(
        "id",
        when(has_no_event, "unannounced")
        .when(isnull("pending"), "orphan")
        .otherwise("matched")
        .alias("state"),
        zeroifnull("deliveries").alias("deliveries"),
        "first_received",
        (has_no_event & col("pending")).alias("overdue"),
        "service",
        "severity",
    )
