"""Queries that create incidents, publish notifications and audit the incident table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logscope.operators import incidents as operators
from logscope.operators.detection import detect_anomalies
from logscope.operators.ingest import filter_valid, check_incident_envelopes
from logscope.plans import detection as jobs
from logscope.plans import status
from logscope.queries.snapshot import (
    AS_OF,
    create_empty_store,
    incidents,
    logs,
    messages,
    create_store_with_incidents,
    read_table,
    read_table_stream,
)
from logscope.rules import ALL_RULES
from logscope.streaming import live, monitoring
from logscope.streaming.replay import replay_arrivals

_SPIKE_COLUMNS = (
    "id",
    "service",
    "severity",
    "start_ts",
    "end_ts",
    "error_count",
    "current_rate",
    "baseline_rate",
)


def current_alerts(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each current anomaly with its incident id and severity, without writing to the store."""
    anomalies = detect_anomalies(logs(spark, folder), as_of, ALL_RULES)
    return operators.add_severity(operators.incident_ids(anomalies)).select(
        "id", "severity", *anomalies.columns
    )


def incident_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incident id of each reported anomaly."""
    return operators.incident_ids(read_table(spark, folder, "anomaly_reports")).select(
        "report_id", "id"
    )


def incident_severities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the severity of each reported anomaly."""
    return operators.add_severity(read_table(spark, folder, "anomaly_reports")).select(
        "report_id", "severity"
    )


def build_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Build incidents from the reported anomalies, including incidents that are already stored."""
    return operators.build_incidents(read_table(spark, folder, "anomaly_reports"))


def incident_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one notification per reported anomaly and return the stored events."""
    events = create_empty_store(spark).events
    events.append(
        operators.build_incident_events(read_table(spark, folder, "anomaly_reports"))
    )
    return events.read()


def insert_new_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Insert any missing incidents for the reported anomalies and return the updated incident table."""
    store = create_store_with_incidents(spark, folder)
    jobs.insert_new_incidents(read_table(spark, folder, "anomaly_reports"), store)
    return store.incidents.current()


def detection_run(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the error-spike detector once and return the detected incidents, flagging new ones as ``inserted``."""
    report = jobs.detection_run(
        logs(spark, folder), create_store_with_incidents(spark, folder), as_of
    )
    return report.incidents().select(*_SPIKE_COLUMNS, "inserted")


def detection_run_all_types(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run all detectors once and return the detected incidents with an ``events`` count and ``inserted`` flag."""
    report = jobs.detection_run(
        logs(spark, folder),
        create_store_with_incidents(spark, folder),
        as_of,
        ALL_RULES,
    )
    columns = (
        "id",
        "anomaly_type",
        "service",
        "severity",
        "start_ts",
        "end_ts",
        "error_count",
    )
    return (
        report.incidents()
        .withColumnRenamed("anomalies", "events")
        .select(*columns, "events", "inserted")
    )


def backfill_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every minute of history and return each new incident with the number of ``runs`` that detected it."""
    report = jobs.backfill_incidents(
        logs(spark, folder), create_store_with_incidents(spark, folder)
    )
    new_incidents = (
        report.incidents().filter("inserted").withColumnRenamed("anomalies", "runs")
    )
    return new_incidents.select(*_SPIKE_COLUMNS, "created_at", "runs")


def stream_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Return new incidents from streaming detection on logs replayed in arrival order, with a restart at ``AS_OF``."""
    store = create_store_with_incidents(spark, folder)
    existing_ids = store.incidents.keys()
    logs_df = logs(spark, folder).select("ts", "ingested_at", "service", "severity")
    replay_arrivals(
        logs_df,
        lambda stream, progress: monitoring.stream_incidents(stream, store, progress),
        [AS_OF],
    )
    return (
        store.incidents.current()
        .join(existing_ids, "id", "left_anti")
        .select(*_SPIKE_COLUMNS, "created_at")
    )


def stream_ingest_to_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the push and pull log sources into one table, run detection on it and return the new incidents."""
    store = create_store_with_incidents(spark, folder)
    existing_ids = store.incidents.keys()
    feeds = read_table_stream(spark, folder, "log_envelopes"), read_table_stream(
        spark, folder, "log_messages"
    )
    live.stream_ingest_to_incidents(*feeds, store, feeds_ended=True)
    return (
        store.incidents.current()
        .join(existing_ids, "id", "left_anti")
        .select(*_SPIKE_COLUMNS, "created_at")
    )


def resolve_recovered_incidents(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Resolve open error spikes whose service has recovered and return the status of every incident."""
    store = create_store_with_incidents(spark, folder)
    recovered = status.resolve_recovered_incidents(logs(spark, folder), store, as_of)
    return (
        store.incidents.current()
        .join(recovered, "id", "left")
        .select("id", "status", "updated_at", "recovered_at")
    )


def incident_context(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Look up each incident referenced by an event and return its details and whether it exists."""
    requests = operators.count_requests(_read_delivered_events(spark, folder))
    return operators.add_incident_context(requests, incidents(spark, folder), as_of)


def incident_episodes(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge overlapping incidents with the same service and anomaly type into episodes."""
    return operators.incident_episodes(incidents(spark, folder), as_of)


def audit_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Validate stored incidents against their documented constraints and return the violations."""
    return operators.audit_incidents(incidents(spark, folder))


def reconcile_notifications(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish missing notifications for pending incidents and return incidents matched with their events."""
    delivered_events = _read_delivered_events(spark, folder)
    return jobs.reconcile_notifications(
        incidents(spark, folder), delivered_events, create_empty_store(spark), as_of
    )


def _read_delivered_events(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid(
        check_incident_envelopes(messages(spark, folder, "incident_envelopes"))
    )
