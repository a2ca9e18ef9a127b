"""Tests for detector thresholds and window boundaries. Each case uses its name as the service name."""

from datetime import UTC, datetime

import pytest

from logscope import schemas
from logscope.functions.times import Period
from logscope.operators import detection, incidents, replay, reports
from logscope.queries.snapshot import AS_OF, logs
from logscope.rules import (
    ALL_RULES,
    STRICT_ERROR_RULE,
    ErrorSpikeRule,
    LatencySpikeRule,
    NovelSignatureRule,
)
from tests.builders import (
    ONE_MICROSECOND,
    minutes_ago,
    error,
    make_dataframe,
    log,
    make_request_logs,
)
from tests.compare import (
    assert_same_rows,
    collect_rows_by_key,
    collect_sorted_column,
    collect_rows,
)


def get_severity_by_service(findings_df) -> dict[str, str]:
    severity_df = incidents.add_severity(detection.to_anomalies(findings_df))
    return {row["service"]: row["severity"] for row in collect_rows(severity_df)}


def test_error_spike_thresholds(spark):
    cases = {
        "too few errors": ((2, 2), (0, 100), None, None),
        "no errors before": ((3, 1000), (0, 100), "INFO", None),
        "twice the assumed rate": ((3, 150), (0, 0), "INFO", None),
        "just under it": ((3, 151), (0, 0), None, None),
        "strict assumes no errors": ((5, 1000), (0, 0), None, "INFO"),
        "exactly doubled": ((4, 20), (10, 100), "WARNING", None),
        "not quite tripled as doubles": ((6, 20), (10, 100), "WARNING", None),
        "every second fails": ((10, 20), (10, 100), "CRITICAL", "CRITICAL"),
        "cannot double": ((20, 20), (60, 100), None, None),
    }
    rows = []
    for name, (recent, baseline, *_) in cases.items():
        rows += make_request_logs(
            *recent, minutes_ago(1), service=name
        ) + make_request_logs(*baseline, minutes_ago(30), service=name)
    logs_df = make_dataframe(spark, rows)
    default_spikes_df = detection.error_spikes(logs_df, AS_OF)
    assert get_severity_by_service(default_spikes_df) == {
        name: case[2] for name, case in cases.items() if case[2]
    }
    strict_severities = get_severity_by_service(
        detection.error_spikes(logs_df, AS_OF, STRICT_ERROR_RULE)
    )
    assert strict_severities == {
        name: case[3] for name, case in cases.items() if case[3]
    }


def test_low_baseline_service_alerts_at_error_rate_floor_regardless_of_factor(spark):
    rows = make_request_logs(
        4, 100, minutes_ago(30), service="quiet"
    ) + make_request_logs(3, 20, minutes_ago(1), service="quiet")
    rows += make_request_logs(
        5, 100, minutes_ago(30), service="noisy"
    ) + make_request_logs(3, 20, minutes_ago(1), service="noisy")
    assert collect_sorted_column(
        detection.error_spikes(
            make_dataframe(spark, rows), AS_OF, ErrorSpikeRule(factor=10)
        ),
        "service",
    ) == ["quiet"]


def test_latency_spike_thresholds(spark):
    cases = {
        "too few requests": (9, 10000, 100, None),
        "twice the assumed latency": (10, 200, None, "INFO"),
        "just under it": (10, 199, None, None),
        "slow": (10, 5000, 2500, "WARNING"),
        "very slow": (10, 10000, 5000, "CRITICAL"),
        "not quite doubled": (10, 10000, 5001, None),
    }
    rows = []
    for name, (request_count, recent_latency, baseline_latency, _) in cases.items():
        rows += [
            log(minutes_ago(1), service=name, latency_ms=recent_latency)
        ] * request_count
        rows += [
            log(minutes_ago(30), service=name, latency_ms=baseline_latency),
            log(minutes_ago(2), service=name),
        ]
    severities = get_severity_by_service(
        detection.latency_spikes(make_dataframe(spark, rows), AS_OF)
    )
    assert severities == {name: case[3] for name, case in cases.items() if case[3]}


def test_signature_is_novel_unless_seen_as_error_in_baseline(spark):
    history_by_case = {
        "never seen": [],
        "exactly a day ago": [error(minutes_ago(1440))],
        "over a day ago": [error(minutes_ago(1440) - ONE_MICROSECOND)],
        "just before the window": [error(minutes_ago(10) - ONE_MICROSECOND)],
        "not as an error": [log(minutes_ago(60))],
    }
    rows = [error(service="only twice", error_signature="S")] * 2 + [
        error(service="unsigned")
    ] * 3
    for name, history in history_by_case.items():
        rows += [
            row | {"service": name, "error_signature": "S"}
            for row in [error(minutes_ago(10))] * 3 + history
        ]
    services = collect_sorted_column(
        detection.novel_signatures(make_dataframe(spark, rows), AS_OF), "service"
    )
    assert services == ["never seen", "not as an error", "over a day ago"]


def test_window_bounds(spark):
    timestamps = [
        minutes_ago(60) - ONE_MICROSECOND,
        minutes_ago(60),
        minutes_ago(5) - ONE_MICROSECOND,
        minutes_ago(5),
        AS_OF - ONE_MICROSECOND,
        AS_OF,
        minutes_ago(-120),
    ]
    logs_df = make_dataframe(
        spark,
        [
            *map(error, timestamps),
            log(minutes_ago(1), severity="error"),
            log(minutes_ago(1), severity=None),
        ],
    )

    (stats,) = collect_rows(detection.error_window_stats(logs_df, AS_OF))
    assert (
        stats["recent_requests"],
        stats["recent_errors"],
        stats["baseline_errors"],
    ) == (4, 2, 2)
    assert (stats["window_start"], stats["window_end"]) == (
        minutes_ago(5),
        minutes_ago(1),
    )

    (stats_with_future,) = collect_rows(
        detection.error_window_stats(logs_df, AS_OF, include_future=True)
    )
    assert (stats_with_future["recent_errors"], stats_with_future["window_end"]) == (
        4,
        minutes_ago(-120),
    )

    assert collect_sorted_column(
        reports.overview_metrics(logs_df, AS_OF), "total_errors"
    ) == [3]


def test_incident_ids_are_stable(spark):
    cases = {
        "c04c765d5cd440ec": (
            "cart",
            datetime(2025, 12, 19, 23, 13, tzinfo=UTC),
            "ERROR_SPIKE",
        ),
        "50b4628b8ea472b5": (
            "größe",
            datetime(2024, 1, 1, 1, 22, 3, 123456, UTC),
            "NOVEL_SIGNATURE",
        ),
    }
    rows = [
        dict(zip(["service", "window_start", "anomaly_type"], case))
        for case in cases.values()
    ]
    rows_by_id = collect_rows_by_key(
        incidents.incident_ids(make_dataframe(spark, rows, schemas.ANOMALY))
    )
    assert {
        key: (row["service"], row["window_start"], row["anomaly_type"])
        for key, row in rows_by_id.items()
    } == cases


CUSTOM_RULES = (
    ErrorSpikeRule(recent_minutes=2, lookback_minutes=3, min_errors=1, factor=1.5),
    LatencySpikeRule(recent_minutes=1, lookback_minutes=7, min_requests=2, factor=1.1),
    NovelSignatureRule(recent_minutes=3, lookback_minutes=8, min_occurrences=1),
)


@pytest.mark.parametrize("rules", [ALL_RULES, CUSTOM_RULES], ids=["default", "custom"])
def test_replay_matches_point_in_time_detection_at_each_tick(spark, awkward, rules):
    logs_df = logs(spark, awkward)
    ticks = [minutes_ago(1), minutes_ago(0)]
    expected = [
        row | {"tick": tick}
        for tick in ticks
        for row in collect_rows(detection.detect_anomalies(logs_df, tick, rules))
    ]
    assert len({row["anomaly_type"] for row in expected}) == 3
    assert_same_rows(
        replay.rolling_anomalies(
            logs_df, rules, Period(ticks[0], ticks[-1] + ONE_MICROSECOND)
        ),
        expected,
    )


def test_alerts_are_unchanged_without_late_data(spark, awkward):
    logs_df = logs(spark, awkward)
    assert replay.late_data_alert_changes(
        logs_df.withColumn("ingested_at", logs_df.ts)
    ).isEmpty()


def test_rule_requires_baseline_window():
    with pytest.raises(ValueError, match="shorter than the look-back"):
        ErrorSpikeRule(recent_minutes=60)


def test_health_summary_rounds_half_toward_positive_infinity(spark):
    rows = make_request_logs(23, 78, minutes_ago(1)) + [
        log(latency_ms=-2),
        log(latency_ms=-3),
    ]
    (summary,) = collect_rows(
        reports.health_summary(
            reports.overview_metrics(make_dataframe(spark, rows), AS_OF)
        )
    )
    assert summary == {
        "total_logs": 80,
        "total_errors": 23,
        "error_pct": 28.8,
        "alarm": True,
        "avg_latency_ms": -2,
    }


def test_dashboard_snapshot_handles_empty_input(spark):
    (dashboard,) = collect_rows(
        reports.dashboard_snapshot(
            make_dataframe(spark, []),
            make_dataframe(spark, [], schemas.INCIDENT),
            AS_OF,
        )
    )
    assert list(dashboard.values()) == [0, 0, 0.0, False, 0, []]
