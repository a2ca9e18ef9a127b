"""Queries for request traces, the service dependency graph and failure propagation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logscope.operators import traces
from logscope.plans.analysis import update_impacted_services
from logscope.queries.snapshot import (
    AS_OF,
    incidents,
    logs,
    create_store_with_incidents,
)


def trace_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each request trace, including the first service that failed."""
    return traces.trace_summaries(logs(spark, folder))


def service_handoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges of the service call graph and how often errors propagate along each."""
    return traces.service_handoffs(logs(spark, folder))


def impacted_services(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Update each incident's impacted services from its failed traces and return them with ``failed_traces``."""
    store = create_store_with_incidents(spark, folder)
    impact = update_impacted_services(logs(spark, folder), store, as_of)
    return impact.select("id", "failed_traces").join(
        store.incidents.current().select("id", "impacted_services"), "id"
    )


def outage_groups(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Assign each incident to an outage group."""
    return traces.outage_groups(logs(spark, folder), incidents(spark, folder), as_of)


def failure_reach(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the services at risk from the most recent open incidents."""
    return traces.failure_reach(logs(spark, folder), incidents(spark, folder), as_of)


def culprit_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Score each service by the share of all propagated failures attributed to it."""
    return traces.culprit_ranking(logs(spark, folder))
