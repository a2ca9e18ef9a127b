"""Queries that collect log evidence for each incident."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logscope.operators import evidence, releases, similarity
from logscope.queries.snapshot import (
    AS_OF,
    create_empty_store,
    incidents,
    logs,
    read_table_stream,
)
from logscope.streaming import totals
from logscope.streaming.runner import Progress


def top_errors(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return the ten most frequent error groups in each incident window."""
    return evidence.top_errors(logs(spark, folder), incidents(spark, folder), as_of)


def incident_latency(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute mean latency and approximate latency percentiles for each incident window."""
    return evidence.incident_latency(
        logs(spark, folder), incidents(spark, folder), as_of
    )


def collect_evidence(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build one nested record per incident with its details, top errors and latency statistics."""
    return evidence.collect_evidence(
        logs(spark, folder), incidents(spark, folder), as_of
    )


def incident_signature_lift(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the lift of each error signature over its baseline, per incident."""
    return evidence.incident_signature_lift(
        logs(spark, folder), incidents(spark, folder), as_of
    )


def incident_deploys(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest release at the time of each incident and its share of the incident's errors."""
    return releases.incident_deploys(
        logs(spark, folder), incidents(spark, folder), as_of
    )


def uncovered_errors(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count errors not covered by any incident window, per service and hour."""
    return evidence.uncovered_errors(
        logs(spark, folder), incidents(spark, folder), as_of
    )


def similar_incidents(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the three most similar earlier analysed incidents for each incident without a completed analysis."""
    return similarity.similar_incidents(
        logs(spark, folder), incidents(spark, folder), as_of
    )


def stream_incident_evidence(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream the logs and return the resulting log counts per incident."""
    store = create_empty_store(spark)
    log_stream = read_table_stream(spark, folder, "service_logs")
    progress = Progress.of(store, "evidence")
    totals.stream_incident_evidence(
        log_stream, incidents(spark, folder), store, progress, as_of
    ).awaitTermination()
    return totals.read_current_evidence(store)
