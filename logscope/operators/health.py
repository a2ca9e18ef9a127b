"""Health metrics for services, endpoints, log ingestion and log quality."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lead,
    sha2,
    struct,
    to_json,
    try_divide,
    unhex,
    unix_micros,
    zeroifnull,
)

from logscope.functions.logs import filter_by_period, has_trace, is_error
from logscope.functions.measures import count_measure, max_measure
from logscope.functions.text import normalize_route
from logscope.functions.times import (
    HOUR,
    MINUTE,
    Period,
    floor_time,
    timestamp_literal,
    micros_between,
    add_micros,
    time_bucket_index,
    time_bucket_start,
)
from logscope.operators.intervals import WINDOW_COLUMNS, WindowJoin
from logscope.operators.percentiles import summarize_with_percentiles
from logscope.schemas import LOG_COLUMNS
from logscope.session import materialize

# Lags are in microseconds and nearly all distinct. At a lag of one hour, the finer band is a few seconds wide.
_LAG_BAND_OPTIONS = {"band_bits": 1, "finer_bits": [9]}


def endpoint_health(logs: DataFrame) -> DataFrame:
    """Compute request, error and status class counts, error rate and exact p95 latency per service and route."""
    status = col("status_code")
    measures = {
        "requests": count_measure(),
        "errors": count_measure(is_error()),
        "status_4xx": count_measure(status.between(400, 499)),
        "status_5xx": count_measure(status.between(500, 599)),
    }
    with_route = logs.withColumn("route", normalize_route("request_path"))
    error_rate = try_divide("errors", "requests").alias("error_rate")
    return summarize_with_percentiles(
        with_route, ["service", "route"], "latency_ms", [95], measures
    ).select(
        "service",
        "route",
        "requests",
        "errors",
        error_rate,
        "status_4xx",
        "status_5xx",
        "p95",
    )


def silent_services(
    logs: DataFrame,
    as_of: datetime,
    silence_minutes: int = 5,
    activity_minutes: int = 55,
    min_rows: int = 10,
) -> DataFrame:
    """Find logging gaps longer than ``silence_minutes`` in previously active services, which rate metrics miss.

    A service is active if it has at least ``min_rows`` rows in the ``activity_minutes`` before the gap.
    ``resumed_at`` is null if the gap is still open at ``as_of``. Gaps are detected from per-minute aggregates rather
    than individual rows.
    """
    if min(silence_minutes, activity_minutes) < 1:
        raise ValueError("Silence and activity are measured over at least a minute")
    log_times = filter_by_period(logs, Period(end=as_of)).select("service", "ts")
    service_window = Window.partitionBy("service").orderBy("minute")
    # The activity period starts mid-minute. Only that partial minute has to be counted from the raw rows.
    gaps = materialize(
        log_times.groupBy("service", time_bucket_index("ts", MINUTE).alias("minute"))
        .agg(
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            count("*").alias("rows"),
        )
        .select(
            "service",
            "last_seen",
            lead("first_seen").over(service_window).alias("resumed_at"),
            F.sum("rows")
            .over(service_window.rangeBetween(1 - activity_minutes, 0))
            .alias("in_whole_minutes"),
            add_micros("last_seen", 1 - activity_minutes * MINUTE).alias("start_ts"),
            add_micros(
                time_bucket_start(col("minute") + 1 - activity_minutes, MINUTE), -1
            ).alias("end_ts"),
        )
        .filter(
            micros_between(
                "last_seen", coalesce("resumed_at", timestamp_literal(as_of))
            )
            > silence_minutes * MINUTE
        )
    )
    first_minute_counts = (
        WindowJoin(gaps.select(*WINDOW_COLUMNS))
        .pairs(log_times)
        .groupBy(*WINDOW_COLUMNS)
        .count()
    )
    rows_before = (col("in_whole_minutes") + zeroifnull("count")).alias("rows_before")
    return (
        gaps.join(first_minute_counts, WINDOW_COLUMNS, "left")
        .select("service", "last_seen", "resumed_at", rows_before)
        .filter(col("rows_before") >= min_rows)
    )


def ingest_lag(logs: DataFrame) -> DataFrame:
    """Summarize ingestion lag per service and ingestion hour, counting rows too late for the detection windows."""
    lag = col("lag")
    lags = logs.select(
        "service",
        floor_time("ingested_at", HOUR).alias("hour"),
        micros_between("ts", "ingested_at").alias("lag"),
    )
    measures = {
        "future_dated": count_measure(lag < 0),
        "over_5min": count_measure(lag > 5 * MINUTE),
        "over_60min": count_measure(lag > HOUR),
        "max_lag_us": max_measure(lag),
    }
    return summarize_with_percentiles(
        lags, ["service", "hour"], "lag", [50, 99], measures, **_LAG_BAND_OPTIONS
    ).select(
        "service",
        "hour",
        col("samples").alias("log_count"),
        "future_dated",
        "over_5min",
        "over_60min",
        col("p50").alias("p50_lag_us"),
        col("p99").alias("p99_lag_us"),
        "max_lag_us",
    )


def log_quality_profile(logs: DataFrame) -> DataFrame:
    """Count, per service, duplicate rows and missing or invalid values in fields used for detection and evidence."""
    quality_checks = {
        "no_severity": isnull("severity"),
        "no_latency": isnull("latency_ms"),
        "no_signature": isnull("error_signature"),
        "no_trace": ~has_trace(),
        "negative_latency": col("latency_ms") < 0,
        "hidden_errors": ~is_error() & col("severity").rlike(r"(?i)\A *error *\z"),
    }
    totals = logs.groupBy("service").agg(
        count("*").alias("log_count"),
        *(count_if(check).alias(name) for name, check in quality_checks.items())
    )
    # Deduplicate on a SHA-256 hash to avoid shuffling messages. JSON would truncate a timestamp to milliseconds,
    # so hash its epoch microseconds instead.
    record = struct(
        unix_micros("ts").alias("ts"), *(name for name in LOG_COLUMNS if name != "ts")
    )
    distinct_counts = (
        logs.select("service", unhex(sha2(to_json(record), 256)))
        .distinct()
        .groupBy("service")
        .count()
    )
    duplicate_count = (col("log_count") - col("count")).alias("repeated_rows")
    return totals.join(distinct_counts, "service").select(
        "service", "log_count", duplicate_count, *quality_checks
    )
