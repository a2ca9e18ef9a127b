"""Rollups of the log table: per-minute totals, deduplicated records and error bursts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from logscope.functions.logs import has_latency, is_error
from logscope.functions.measures import (
    Measures,
    count_measure,
    max_measure,
    merge_aggregates,
    partial_aggregates,
    sum_measure,
)
from logscope.functions.times import MINUTE, floor_time, time_bucket_index
from logscope.operators.intervals import merge_windows
from logscope.schemas import LOG_COLUMNS, STORED_LOG

BURST_GAP_MINUTES = 5
MIN_BURST_ERRORS = 3


def minute_rollup(logs: DataFrame) -> DataFrame:
    """Aggregate request, error and latency totals per service and UTC minute."""
    return logs.groupBy("service", floor_time("ts", MINUTE).alias("minute")).agg(
        *partial_aggregates(_minute_measures())
    )


def merge_rollups(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge two minute rollups into the rollup of their combined logs."""
    return (
        first.unionByName(second)
        .groupBy("service", "minute")
        .agg(*merge_aggregates(_minute_measures()))
    )


def deduplicate_logs(logs: DataFrame) -> DataFrame:
    """Deduplicate rows on the eleven log columns, recording the number of occurrences in ``copies``.

    Each result row keeps the earliest ingest time and the minimum delivery and message ids.
    """
    return (
        logs.to(STORED_LOG)
        .groupBy(*LOG_COLUMNS)
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("ingested_at", "delivery_id", "message_id")
            ),
            F.sum(coalesce("copies", lit(1))).alias("copies"),
        )
    )


def burst_fragments(logs: DataFrame, gap_minutes: int = BURST_GAP_MINUTES) -> DataFrame:
    """Return the time range and count of errors per service and ``gap_minutes`` bucket, each part of a single burst."""
    return (
        logs.filter(is_error())
        .groupBy("service", time_bucket_index("ts", gap_minutes * MINUTE).alias("slot"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("error_count"),
        )
        .drop("slot")
    )


def merge_bursts(
    fragments: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Merge a service's fragments or bursts that are at most ``gap_minutes`` apart."""
    return merge_windows(
        fragments,
        ["service"],
        {"error_count": sum_measure("error_count")},
        gap_minutes * MINUTE,
    )


def error_bursts(
    logs: DataFrame,
    gap_minutes: int = BURST_GAP_MINUTES,
    min_errors: int = MIN_BURST_ERRORS,
) -> DataFrame:
    """Sessionize each service's errors into bursts in which consecutive errors are at most ``gap_minutes`` apart."""
    return merge_bursts(burst_fragments(logs, gap_minutes), gap_minutes).filter(
        col("error_count") >= min_errors
    )


def _minute_measures() -> Measures:
    return {
        "requests": count_measure(),
        "errors": count_measure(is_error()),
        "latency_count": count_measure(has_latency()),
        "latency_sum": sum_measure(zeroifnull("latency_ms")),
        "max_latency": max_measure("latency_ms"),
    }
