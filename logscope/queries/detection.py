"""Anomaly detection queries: point-in-time, rolling per-minute over historical logs, and streaming."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logscope.operators import detection, replay
from logscope.operators.monitors import Monitor, OverviewMonitor, monitor_for
from logscope.queries.snapshot import (
    AS_OF,
    create_empty_store,
    incidents,
    logs,
    read_table_stream,
)
from logscope.rules import (
    ALL_RULES,
    ERROR_RULE,
    LATENCY_RULE,
    NOVELTY_RULE,
    STRICT_ERROR_RULE,
    ErrorSpikeRule,
)
from logscope.sources.tables import AppendTable
from logscope.streaming import totals
from logscope.streaming.monitoring import stream_monitor
from logscope.streaming.replay import replay_arrivals
from logscope.streaming.runner import Progress


def error_window_stats(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return recent and baseline request and error counts for each active service."""
    return detection.error_window_stats(logs(spark, folder), as_of)


def recent_error_stats(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return request and error counts per service for the last five minutes."""
    return detection.recent_error_stats(logs(spark, folder), as_of)


def baseline_error_stats(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return request and error counts per service for the 55 minutes before the last five."""
    return detection.baseline_error_stats(logs(spark, folder), as_of)


def error_spikes(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    rule: ErrorSpikeRule = ERROR_RULE,
    include_future: bool = False,
) -> DataFrame:
    """Return services whose error rate has at least doubled, sorted by error count descending."""
    spikes = detection.error_spikes(
        logs(spark, folder), as_of, rule, include_future=include_future
    )
    return detection.sort_by_type_and_magnitude(spikes)


def error_spikes_strict(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return services with at least five errors and three times their baseline error rate."""
    return error_spikes(spark, folder, as_of, STRICT_ERROR_RULE)


def error_spikes_by_env(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Detect error spikes per service and environment, using a separate baseline for each."""
    return detection.error_spikes(logs(spark, folder), as_of, by=["env"])


def latency_window_stats(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return mean and approximate p95 latency per service for the recent and baseline windows."""
    return detection.latency_window_stats(logs(spark, folder), as_of)


def latency_spikes(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return services whose p95 latency has at least doubled, slowest first."""
    return detection.sort_by_type_and_magnitude(
        detection.latency_spikes(logs(spark, folder), as_of)
    )


def signature_window_stats(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each service's error signatures from the last day, with a recent count and a previously-seen flag."""
    return detection.signature_window_stats(logs(spark, folder), as_of)


def recent_signatures(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each service's error signatures from the last ten minutes."""
    return detection.recent_signatures(logs(spark, folder), as_of)


def known_signatures(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each service's error signatures from the last day, excluding the last ten minutes."""
    return detection.known_signatures(logs(spark, folder), as_of)


def novel_signatures(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return repeated error signatures not previously seen for their service in the last day."""
    return detection.sort_by_type_and_magnitude(
        detection.novel_signatures(logs(spark, folder), as_of)
    )


def to_anomalies(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Combine the results of all three detectors into one anomaly table."""
    return detection.detect_anomalies(logs(spark, folder), as_of, ALL_RULES)


def rolling_error_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect error spikes at every minute of the log history."""
    return replay.run_rolling_detection(logs(spark, folder), ERROR_RULE).drop(
        "anomaly_type"
    )


def rolling_latency_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect latency spikes at every minute of the log history."""
    return replay.run_rolling_detection(logs(spark, folder), LATENCY_RULE).drop(
        "anomaly_type"
    )


def rolling_novel_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Detect novel signatures at every minute of the log history."""
    return replay.run_rolling_detection(logs(spark, folder), NOVELTY_RULE).drop(
        "anomaly_type"
    )


def rolling_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Run all three detectors at every minute of the log history."""
    return replay.rolling_anomalies(logs(spark, folder))


def threshold_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a grid of error-spike thresholds, counting the alerts and incidents each would have raised."""
    return replay.threshold_backtest(logs(spark, folder))


def late_data_alert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live detector's missed alerts and false positives caused by late-arriving logs."""
    return replay.late_data_alert_changes(logs(spark, folder))


def incident_recovery(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the time the detector stopped firing after each error-spike incident."""
    return replay.incident_recovery(
        logs(spark, folder), incidents(spark, folder), as_of
    )


def stream_latency_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the logs in arrival order and return the latency alerts."""
    return _replay_monitor(
        logs(spark, folder),
        monitor_for(LATENCY_RULE),
        create_empty_store(spark).latency_alerts,
    )


def stream_novel_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the logs in arrival order and return the novel-signature alerts."""
    return _replay_monitor(
        logs(spark, folder),
        monitor_for(NOVELTY_RULE),
        create_empty_store(spark).novelty_alerts,
    )


def stream_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the logs in arrival order and return the dashboard's trailing-hour metrics for every minute."""
    return _replay_monitor(
        logs(spark, folder),
        OverviewMonitor(),
        create_empty_store(spark).overview_history,
    )


def stream_error_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the logs and return each service's error bursts."""
    store = create_empty_store(spark)
    log_stream = read_table_stream(spark, folder, "service_logs")
    totals.stream_error_bursts(
        log_stream, store, Progress.of(store, "bursts")
    ).awaitTermination()
    return totals.read_current_bursts(store)


def _replay_monitor(
    rows: DataFrame, monitor: Monitor, output: AppendTable
) -> DataFrame:
    """Stream the logs up to the snapshot time, then restart the stream to process later arrivals."""
    monitor_input = rows.select("ts", "ingested_at", *monitor.log_columns)
    replay_arrivals(
        monitor_input,
        lambda stream, progress: stream_monitor(
            stream, monitor, output.append, progress
        ),
        [AS_OF],
    )
    return output.read()
