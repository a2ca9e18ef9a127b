"""Dashboard metrics and reports on services, releases and log quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.operators import budgets, health, releases, reports, signatures, sketches
from logscope.queries.snapshot import AS_OF, incidents, logs


def log_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the log rows."""
    return reports.log_count(logs(spark, folder))


def overview_metrics(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the log count, error count and mean latency across all services for the last hour."""
    return reports.overview_metrics(logs(spark, folder), as_of)


def health_summary(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Format the last hour's metrics for the dashboard health cards."""
    return reports.health_summary(overview_metrics(spark, folder, as_of))


def dashboard_snapshot(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, limit: int = 50
) -> DataFrame:
    """Return the health card metrics and the ids of the most recent incidents."""
    return reports.dashboard_snapshot(
        logs(spark, folder), incidents(spark, folder), as_of, limit
    )


def list_incidents(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    """Return the most recent incidents."""
    return reports.list_incidents(incidents(spark, folder), limit)


def get_incident(
    spark: SparkSession, folder: str, incident_id: str | None = None
) -> DataFrame:
    """Look up an incident by id, defaulting to the highest id."""
    df = incidents(spark, folder)
    return reports.get_incident(
        df, df.agg(F.max("id")).scalar() if incident_id is None else incident_id
    )


def service_severity_breakdown(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the log count and mean latency per service and severity for the last ten minutes."""
    return reports.service_severity_breakdown(logs(spark, folder), as_of)


def latest_logs(spark: SparkSession, folder: str, limit: int = 5) -> DataFrame:
    """Return the most recent log rows."""
    return reports.latest_logs(logs(spark, folder), limit)


def incident_feed(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Format all incidents for display."""
    return reports.incident_feed(incidents(spark, folder), as_of)


def incident_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report incident counts and analysis progress per day, service and anomaly type."""
    return reports.incident_daily_report(incidents(spark, folder))


def endpoint_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report traffic, errors and tail latency per route."""
    return health.endpoint_health(logs(spark, folder))


def error_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute availability and latency error budget consumption per service and hour."""
    return budgets.error_budgets(logs(spark, folder))


def silent_services(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find gaps during which a previously active service emitted no logs."""
    return health.silent_services(logs(spark, folder), as_of)


def ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ingestion lag per service and hour."""
    return health.ingest_lag(logs(spark, folder))


def log_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate and incomplete log rows per service."""
    return health.log_quality_profile(logs(spark, folder))


def deploy_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each release's errors and latency with those of the previous release."""
    return releases.deploy_regressions(logs(spark, folder))


def message_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message template with the number of log rows it matches."""
    return signatures.message_templates(logs(spark, folder))


def signature_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List each service's error signatures with their occurrence history and an example message."""
    return signatures.signature_catalog(logs(spark, folder))


def template_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group error templates into families connected by single-word differences."""
    return signatures.template_families(logs(spark, folder))


def latency_percentile_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate latency percentiles per service by hour, by day and overall."""
    return sketches.latency_percentile_rollup(logs(spark, folder))


def approx_failed_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily counts of distinct and failed requests, per service and across all services."""
    return sketches.approx_failed_traces(logs(spark, folder))


def heavy_error_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: raw messages that each account for at least 0.5% of all errors."""
    return sketches.heavy_error_messages(logs(spark, folder))
