"""Point-in-time detectors for error spikes, latency spikes and novel error signatures.

Rows at or after ``as_of`` are excluded so that past runs are reproducible. With ``include_future``,
future-dated rows caused by clock skew count as recent instead.

The baseline and recent windows share one aggregation, which reduces the data to a few rows per service before any
shuffle.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from logscope.functions.logs import (
    filter_by_period,
    has_latency,
    is_error,
    is_error_with_signature,
)
from logscope.functions.measures import min_measure
from logscope.functions.times import MINUTE, Period, floor_time, timestamp_literal
from logscope.operators.percentiles import summarize_with_percentiles
from logscope.rules import (
    ERROR_RULE,
    LATENCY_RULE,
    NOVELTY_RULE,
    ErrorSpikeRule,
    LatencySpikeRule,
    NovelSignatureRule,
    Rule,
)
from logscope.schemas import (
    ANOMALY,
    ERROR_SPIKE,
    LATENCY_SPIKE,
    NOVEL_SIGNATURE,
    TIME,
    build_schema,
)

_ZERO_FILL_COLUMNS = [
    "error_count",
    "total_requests",
    "current_error_rate",
    "baseline_error_rate",
]
_MAGNITUDE_COLUMNS = ("error_count", "current_p95", "occurrence_count")


def error_window_stats(
    logs: DataFrame,
    as_of: datetime,
    rule: Rule = ERROR_RULE,
    *,
    by: Sequence[str] = (),
    include_future: bool = False,
) -> DataFrame:
    """Compute request count, error count and error rate in both windows for each service with rows in either.

    ``window_start`` and ``window_end`` are the first and last recent timestamps of any severity, floored to the minute.
    ``by`` lists additional grouping columns, such as ``env`` or ``deploy_id``.
    """
    is_recent = col("recent")
    error_condition = is_error()
    recent_ts = when(is_recent, col("ts"))

    def build_aggregates(prefix: str, in_window: Column) -> tuple[Column, ...]:
        requests = count_if(in_window)
        errors = count_if(in_window & error_condition)
        rate = try_divide(errors, requests)
        return (
            requests.alias(f"{prefix}_requests"),
            errors.alias(f"{prefix}_errors"),
            rate.alias(f"{prefix}_rate"),
        )

    return (
        _select_baseline_and_recent(logs, as_of, rule, include_future)
        .groupBy("service", *by)
        .agg(
            *build_aggregates("recent", is_recent),
            floor_time(F.min(recent_ts), MINUTE).alias("window_start"),
            floor_time(F.max(recent_ts), MINUTE).alias("window_end"),
            *build_aggregates("baseline", ~is_recent),
        )
    )


def recent_error_stats(
    logs: DataFrame, as_of: datetime, rule: Rule = ERROR_RULE
) -> DataFrame:
    """Compute the recent-window columns of :func:`error_window_stats`, reading only the recent rows."""
    stats = error_window_stats(
        filter_by_period(logs, Period(start=as_of - rule.recent)), as_of, rule
    )
    return stats.select(
        "service",
        "recent_requests",
        "recent_errors",
        "recent_rate",
        "window_start",
        "window_end",
    )


def baseline_error_stats(
    logs: DataFrame, as_of: datetime, rule: Rule = ERROR_RULE
) -> DataFrame:
    """Compute the baseline columns of :func:`error_window_stats`, reading only the baseline rows."""
    stats = error_window_stats(
        filter_by_period(logs, Period(end=as_of - rule.recent)), as_of, rule
    )
    return stats.select(
        "service", "baseline_requests", "baseline_errors", "baseline_rate"
    )


def error_spikes(
    logs: DataFrame,
    as_of: datetime,
    rule: ErrorSpikeRule = ERROR_RULE,
    *,
    by: Sequence[str] = (),
    include_future: bool = False,
) -> DataFrame:
    """Detect services whose error rate has spiked above their baseline.

    With ``by=["env"]`` each environment is evaluated separately, so production traffic cannot mask a failing canary.
    """
    return evaluate_error_rule(
        error_window_stats(logs, as_of, rule, by=by, include_future=include_future),
        rule,
        keep=by,
    )


def evaluate_error_rule(
    stats: DataFrame, rule: ErrorSpikeRule, keep: Sequence[str] = ()
) -> DataFrame:
    """Return findings for the error statistics that trigger ``rule``. A missing baseline is reported as 0."""
    return stats.filter(
        rule.fires(col("recent_errors"), col("recent_rate"), col("baseline_rate"))
    ).select(
        *keep,
        "service",
        "window_start",
        "window_end",
        col("recent_errors").alias("error_count"),
        col("recent_requests").alias("total_requests"),
        col("recent_rate").alias("current_error_rate"),
        coalesce("baseline_rate", lit(0.0)).alias("baseline_error_rate"),
        lit(rule.anomaly_type).alias("anomaly_type"),
    )


def latency_window_stats(
    logs: DataFrame,
    as_of: datetime,
    rule: Rule = LATENCY_RULE,
    *,
    include_future: bool = False,
) -> DataFrame:
    """Compute latency count, mean and approximate p95 per service for both windows in a single pass."""

    def build_aggregates(prefix: str, in_window: Column) -> tuple[Column, ...]:
        latency = when(in_window, col("latency_ms"))
        return (
            count(latency).alias(f"{prefix}_count"),
            avg(latency).alias(f"{prefix}_avg"),
            percentile_approx(latency, 0.95).alias(f"{prefix}_p95"),
        )

    latency_logs = _select_baseline_and_recent(
        logs.filter(has_latency()), as_of, rule, include_future
    )
    return latency_logs.groupBy("service").agg(
        *build_aggregates("recent", col("recent")),
        *build_aggregates("baseline", ~col("recent")),
    )


def latency_spikes(
    logs: DataFrame,
    as_of: datetime,
    rule: LatencySpikeRule = LATENCY_RULE,
    *,
    include_future: bool = False,
) -> DataFrame:
    """Detect services whose p95 latency has risen to a multiple of their baseline.

    Percentiles are exact. When about 5% of requests are slow, p95 falls on the boundary between fast and slow requests,
    where even a sketch's small rank error could change whether the rule fires.
    """
    latency_logs = _select_baseline_and_recent(
        logs.filter(has_latency()), as_of, rule, include_future
    )
    window_stats = summarize_with_percentiles(
        latency_logs,
        ["service", "recent"],
        "latency_ms",
        [95],
        {"first_ts": min_measure("ts")},
    )
    is_recent = col("recent")
    stats = window_stats.groupBy("service").agg(
        floor_time(F.max(when(is_recent, col("first_ts"))), MINUTE).alias(
            "window_start"
        ),
        F.max(when(is_recent, col("samples"))).alias("recent_count"),
        F.max(when(is_recent, col("p95"))).alias("recent_p95"),
        F.max(when(~is_recent, col("p95"))).alias("baseline_p95"),
    )
    return evaluate_latency_rule(stats, rule)


def evaluate_latency_rule(
    stats: DataFrame, rule: LatencySpikeRule, keep: Sequence[str] = ()
) -> DataFrame:
    """Return findings for the latency statistics that trigger ``rule``. A missing baseline is reported as 0."""
    return stats.filter(
        rule.fires(col("recent_count"), col("recent_p95"), col("baseline_p95"))
    ).select(
        *keep,
        "service",
        "window_start",
        col("recent_p95").alias("current_p95"),
        coalesce("baseline_p95", lit(0)).alias("baseline_p95"),
        col("recent_count").alias("request_count"),
        lit(rule.anomaly_type).alias("anomaly_type"),
    )


def signature_window_stats(
    logs: DataFrame,
    as_of: datetime,
    rule: Rule = NOVELTY_RULE,
    *,
    include_future: bool = False,
) -> DataFrame:
    """Compute the recent count, first recent timestamp and baseline presence per service and error signature."""
    is_recent = col("recent")
    return (
        _select_baseline_and_recent(
            logs.filter(is_error_with_signature()), as_of, rule, include_future
        )
        .groupBy("service", "error_signature")
        .agg(
            count_if(is_recent).alias("occurrence_count"),
            F.min(when(is_recent, col("ts"))).alias("first_seen"),
            bool_or(~is_recent).alias("known"),
        )
    )


def recent_signatures(
    logs: DataFrame, as_of: datetime, rule: Rule = NOVELTY_RULE
) -> DataFrame:
    """Return each service's error signatures in the recent window, with their count and first-seen timestamp."""
    return signature_window_stats(
        filter_by_period(logs, Period(start=as_of - rule.recent)), as_of, rule
    ).drop("known")


def known_signatures(
    logs: DataFrame, as_of: datetime, rule: Rule = NOVELTY_RULE
) -> DataFrame:
    """Return the distinct (service, error signature) pairs in the baseline window."""
    baseline = filter_by_period(
        logs, Period(as_of - rule.lookback, as_of - rule.recent)
    )
    return (
        baseline.filter(is_error_with_signature())
        .select("service", "error_signature")
        .distinct()
    )


def novel_signatures(
    logs: DataFrame,
    as_of: datetime,
    rule: NovelSignatureRule = NOVELTY_RULE,
    *,
    include_future: bool = False,
) -> DataFrame:
    """Detect recurring error signatures that are absent from their service's baseline."""
    return evaluate_signature_rule(
        signature_window_stats(logs, as_of, rule, include_future=include_future), rule
    )


def evaluate_signature_rule(
    stats: DataFrame, rule: NovelSignatureRule, keep: Sequence[str] = ()
) -> DataFrame:
    """Return findings for the signature statistics that trigger ``rule``."""
    return stats.filter(rule.fires(col("occurrence_count"), col("known"))).select(
        *keep,
        "service",
        "error_signature",
        "occurrence_count",
        col("first_seen").alias("window_start"),
        lit(rule.anomaly_type).alias("anomaly_type"),
    )


def to_anomalies(*findings: DataFrame) -> DataFrame:
    """Conform detector findings to the anomaly schema and union them, preserving ``tick`` if present.

    Missing error metrics are filled with 0; other missing columns are null.
    """
    schema = (
        build_schema(build_schema(tick=TIME), ANOMALY)
        if "tick" in findings[0].columns
        else ANOMALY
    )
    return reduce(DataFrame.union, (df.to(schema) for df in findings)).fillna(
        0, _ZERO_FILL_COLUMNS
    )


def sort_by_type_and_magnitude(findings: DataFrame) -> DataFrame:
    """Sort findings or anomalies by type, then by descending error count, p95 latency or occurrence count."""
    magnitude_order = [
        desc_nulls_last(name) for name in _MAGNITUDE_COLUMNS if name in findings.columns
    ]
    return findings.orderBy(
        "anomaly_type",
        *magnitude_order,
        *map(asc_nulls_last, ["service", *findings.columns]),
    )


def detect_anomalies(
    logs: DataFrame,
    as_of: datetime,
    rules: Sequence[Rule],
    *,
    include_future: bool = False,
) -> DataFrame:
    """Run the detector for each rule and return all findings as anomalies."""
    detectors = {
        ERROR_SPIKE: error_spikes,
        LATENCY_SPIKE: latency_spikes,
        NOVEL_SIGNATURE: novel_signatures,
    }
    return to_anomalies(
        *(
            detectors[rule.anomaly_type](
                logs, as_of, rule, include_future=include_future
            )
            for rule in rules
        )
    )


def _select_baseline_and_recent(
    logs: DataFrame, as_of: datetime, rule: Rule, include_future: bool
) -> DataFrame:
    lookback_logs = filter_by_period(
        logs, Period(as_of - rule.lookback, None if include_future else as_of)
    )
    return lookback_logs.withColumn(
        "recent", col("ts") >= timestamp_literal(as_of - rule.recent)
    )
