"""Edge-case tests for ties, nulls and boundaries, with hand-calculated expected results. All data is synthetic."""

from datetime import date

from logscope import schemas
from logscope.operators import (
    budgets,
    detection,
    evidence,
    health,
    incidents,
    releases,
    replay,
    reports,
    similarity,
    traces,
)
from logscope.queries.snapshot import AS_OF
from logscope.rules import ALL_RULES
from tests.builders import (
    ONE_MICROSECOND,
    minutes_ago,
    error,
    make_dataframe,
    make_incident,
    log,
    make_request_logs,
)
from tests.compare import assert_same_rows, collect_rows


def make_incidents_df(spark, *rows):
    return make_dataframe(spark, rows, schemas.INCIDENT)


def assert_rows(df, columns, *expected):
    """Assert that the space-separated columns contain exactly the expected rows, ignoring row order."""
    assert_same_rows(
        df.select(*columns.split()),
        [dict(zip(columns.split(), row, strict=True)) for row in expected],
    )


def test_list_incidents_breaks_ties_by_code_point_and_sorts_nulls_last(spark):
    incidents_df = make_incidents_df(
        spark,
        make_incident("0", start_ts=None),
        make_incident("a"),
        make_incident("B"),
        make_incident("z", start_ts=minutes_ago(4)),
    )
    assert_rows(
        reports.list_incidents(incidents_df),
        "position id",
        (1, "z"),
        (2, "B"),
        (3, "a"),
        (4, "0"),
    )
    assert_rows(reports.list_incidents(incidents_df, 2), "id", ("z",), ("B",))


def test_latest_logs_includes_future_rows_and_duplicates(spark):
    rows = [
        log(minutes_ago(-60), message="future"),
        log(severity=None),
        log(severity="WARN"),
        error(),
        error(),
        log(minutes_ago(2)),
    ]
    result_rows = collect_rows(reports.latest_logs(make_dataframe(spark, rows), 4))
    assert [row["severity"] for row in result_rows] == [
        "INFO",
        "ERROR",
        "ERROR",
        "WARN",
    ]


def test_severity_breakdown_excludes_window_bounds_and_optionally_includes_future_rows(
    spark,
):
    rows = [
        log(minutes_ago(10)),
        log(minutes_ago(10) + ONE_MICROSECOND, latency_ms=1),
        log(latency_ms=2),
        log(),
        log(AS_OF, latency_ms=9),
    ]
    logs_df = make_dataframe(spark, [*rows, log(severity=None), log(severity="error")])
    columns = "severity log_count avg_latency"
    expected = [(1, "INFO", 3, 1.5), (2, "error", 1, None), (3, None, 1, None)]
    assert_rows(
        reports.service_severity_breakdown(logs_df, AS_OF),
        f"position {columns}",
        *expected,
    )
    with_future_df = reports.service_severity_breakdown(
        logs_df, AS_OF, include_future=True
    )
    assert_rows(with_future_df.filter("position = 1"), columns, ("INFO", 4, 4.0))
    assert_rows(reports.overview_metrics(logs_df, AS_OF), "total_logs", (6,))
    assert_rows(
        reports.overview_metrics(logs_df, AS_OF, include_future=True),
        "total_logs",
        (7,),
    )


def test_anomalies_are_sorted_by_type_and_descending_magnitude(spark):
    error_counts = {"a": 10, "c": 30, "b": 30}
    rows = [
        error(service=service, latency_ms=9000 // count)
        for service, count in error_counts.items()
        for _ in range(count)
    ]
    result_rows = collect_rows(
        detection.sort_by_type_and_magnitude(
            detection.detect_anomalies(make_dataframe(spark, rows), AS_OF, ALL_RULES)
        )
    )
    assert "".join(row["service"] for row in result_rows) == "bca" + "abc"


def test_incident_feed_rounds_half_up_and_omits_incomplete_analysis(spark):
    analysis = {"ai_summary": "old", "debugging_queries": ["first", "second"]}
    incidents_df = make_incidents_df(
        spark,
        make_incident(
            "a",
            start_ts=minutes_ago(1) + ONE_MICROSECOND,
            current_rate=0.0625,
            anomaly_type="A_B_C",
            **analysis,
        ),
        make_incident(
            "b",
            start_ts=minutes_ago(-1) - ONE_MICROSECOND,
            ai_status="COMPLETED",
            anomaly_type=None,
            **analysis,
        ),
    )
    expected = [
        ("a", 59, "A B_C", 6.3, None, None),
        ("b", -59, None, None, "old", "first"),
    ]
    feed_df = reports.incident_feed(incidents_df, AS_OF)
    assert_rows(
        feed_df, "id age_seconds type_label current_pct summary first_query", *expected
    )


def test_daily_report_matches_labels_case_sensitively(spark):
    incidents_df = make_incidents_df(
        spark,
        make_incident(
            "a",
            start_ts=minutes_ago(720),
            severity="CRITICAL",
            ai_status="COMPLETED",
            confidence=1.5,
        ),
        make_incident(
            "b",
            severity="critical",
            status="open",
            ai_status="pending",
            confidence=0.1,
            anomaly_type=None,
        ),
        make_incident("c", start_ts=minutes_ago(720) - ONE_MICROSECOND),
        make_incident("d", start_ts=None, service=None, ai_status="FAILED"),
    )
    assert_rows(
        reports.incident_daily_report(incidents_df),
        "day service incidents critical still_open pending completed failed avg_confidence",
        (date(2025, 6, 11), "cart", 2, 1, 1, 0, 1, 0, 1.5),
        (date(2025, 6, 10), "cart", 1, 0, 1, 1, 0, 0, None),
        (None, "unknown", 1, 0, 1, 0, 0, 1, None),
    )


def test_incident_episodes_merges_adjacent_windows(spark):
    incidents_df = make_incidents_df(
        spark,
        make_incident("b", start_ts=minutes_ago(30), end_ts=minutes_ago(20)),
        make_incident(
            "a", start_ts=minutes_ago(30), end_ts=minutes_ago(40), severity="CRITICAL"
        ),
        make_incident("c", start_ts=minutes_ago(20), end_ts=minutes_ago(10)),
        make_incident(
            "d", start_ts=minutes_ago(10) + ONE_MICROSECOND, end_ts=minutes_ago(5)
        ),
        make_incident("e", start_ts=None, end_ts=None),
    )
    expected = [
        ("a", minutes_ago(30), minutes_ago(10), 3, 1),
        ("d", minutes_ago(10) + ONE_MICROSECOND, AS_OF, 2, 0),
    ]
    assert_rows(
        incidents.incident_episodes(incidents_df, AS_OF),
        "first_id start_ts end_ts incidents critical",
        *expected,
    )


def test_audit_incidents_reports_each_problem_once(spark):
    incidents_df = make_incidents_df(
        spark,
        make_incident("sound", confidence=1.0, end_ts=minutes_ago(5)),
        make_incident("bare", status=None, severity=None),
        make_incident(
            "odd",
            status="open",
            confidence=float("nan"),
            end_ts=minutes_ago(6),
            ai_status="COMPLETED",
            ai_summary="",
        ),
    )
    expected_problems = [
        ("odd", problem)
        for problem in (
            "bad_status",
            "bad_confidence",
            "inverted_window",
            "empty_analysis",
        )
    ]
    assert_rows(
        incidents.audit_incidents(incidents_df),
        "id problem",
        ("bare", "missing_field"),
        *expected_problems,
    )


def test_signature_lift_computes_shares_over_all_rows(spark):
    baseline_rows = [
        error(minutes_ago(60) - ONE_MICROSECOND, error_signature="B"),
        *make_request_logs(1, 8, minutes_ago(60), error_signature="A"),
    ]
    window_rows = [
        *make_request_logs(2, 3, minutes_ago(5), error_signature="A"),
        error(minutes_ago(1), error_signature="B"),
    ]
    lift_df = evidence.incident_signature_lift(
        make_dataframe(spark, baseline_rows + window_rows),
        make_incidents_df(spark, make_incident("i")),
        AS_OF,
    )
    expected = [("A", 2, 1, 0.5, 0.125, 4.0), ("B", 1, 0, 0.25, 0.0, None)]
    assert_rows(
        lift_df,
        "error_signature window_count baseline_count window_share baseline_share lift",
        *expected,
    )


def test_incident_deploys_selects_latest_release_and_breaks_ties_by_max_id(spark):
    rows = [
        error(minutes_ago(3), deploy_id="v1"),
        error(minutes_ago(1), deploy_id="v10"),
        error(minutes_ago(1), deploy_id="v2"),
    ]
    logs_df = make_dataframe(
        spark, [*rows, error(minutes_ago(1) + ONE_MICROSECOND, deploy_id="v3")]
    )
    result_df = releases.incident_deploys(
        logs_df,
        make_incidents_df(
            spark, make_incident("a"), make_incident("b", end_ts=minutes_ago(4))
        ),
        AS_OF,
    )
    assert_rows(
        result_df,
        "id deploy_id window_errors deploy_errors",
        ("a", "v2", 3, 1),
        ("b", None, 0, 0),
    )


def test_uncovered_errors_does_not_double_count_when_incidents_overlap(spark):
    logs_df = make_dataframe(
        spark,
        map(
            error,
            [
                minutes_ago(61),
                minutes_ago(5) - ONE_MICROSECOND,
                minutes_ago(5),
                minutes_ago(1),
                minutes_ago(1),
                minutes_ago(1) + ONE_MICROSECOND,
            ],
        ),
    )
    result_df = evidence.uncovered_errors(
        logs_df,
        make_incidents_df(
            spark, make_incident("a"), make_incident("b", start_ts=minutes_ago(3))
        ),
        AS_OF,
    )
    expected = [
        (minutes_ago(120), 1, 1, minutes_ago(61)),
        (minutes_ago(60), 5, 2, minutes_ago(5) - ONE_MICROSECOND),
    ]
    assert_rows(result_df, "hour errors uncovered first_uncovered", *expected)


def test_top_errors_ranks_by_window_total_not_per_minute_count(spark):
    rows = [
        error(minutes_ago(minute), message=f"burst {minute} {n}")
        for minute in (2, 3, 4)
        for n in range(12)
    ] * 2
    rows += [error(minutes_ago(minute), message="steady") for minute in (2, 3, 4)]
    incidents_df = make_incidents_df(
        spark, make_incident("a"), make_incident("b", end_ts=minutes_ago(3))
    )
    result_df = evidence.top_errors(
        make_dataframe(spark, rows), incidents_df, AS_OF, limit=1
    )
    assert_rows(
        result_df, "id message occurrences", ("a", "steady", 3), ("b", "burst 3 0", 2)
    )


def test_similar_incidents_ranks_by_similarity_then_recency_then_id(spark):
    signatures_by_age = {600: "AB", 500: "ABC", 400: "A", 300: "B", 200: "Z", 100: "AB"}
    logs_df = make_dataframe(
        spark,
        [
            error(minutes_ago(age), error_signature=signature)
            for age, signatures in signatures_by_age.items()
            for signature in signatures
        ],
    )
    incident_ages = {
        "same": 600,
        "wider": 500,
        "older": 400,
        "tie 2": 300,
        "tie 1": 300,
        "unlike": 200,
        "not earlier": 100,
    }
    analyzed_incidents = [
        make_incident(
            incident_id,
            start_ts=minutes_ago(age),
            end_ts=minutes_ago(age),
            ai_status="COMPLETED",
        )
        for incident_id, age in incident_ages.items()
    ]
    result_df = similarity.similar_incidents(
        logs_df,
        make_incidents_df(
            spark, *analyzed_incidents, make_incident("new", start_ts=minutes_ago(100))
        ),
        AS_OF,
    )
    assert_rows(
        result_df,
        "rank similar_id similarity",
        (1, "same", 1.0),
        (2, "wider", 2 / 3),
        (3, "tie 1", 0.5),
    )


def test_threshold_backtest_counts_five_alerts_and_one_incident_for_error_spike(spark):
    logs_df = make_dataframe(
        spark,
        make_request_logs(1, 8, minutes_ago(30))
        + make_request_logs(4, 8, minutes_ago(10)),
    )
    result_df = replay.threshold_backtest(
        logs_df,
        min_errors=[4, 5],
        factors=[4, 5],
        missing_rates=[0.0],
        floor_rates=[0.2],
    )
    expected = [(4, 4, 5, 1, 1), (4, 5, 0, 0, 0), (5, 4, 0, 0, 0), (5, 5, 0, 0, 0)]
    assert_rows(result_df, "min_errors factor alerts services incidents", *expected)


def test_endpoint_health_normalizes_route_ids_and_strips_query_strings(spark):
    rows = [
        log(request_path=f"/a/{n}?page={n}", latency_ms=n, status_code=389 + n)
        for n in range(1, 21)
    ]
    result_df = health.endpoint_health(
        make_dataframe(spark, [*rows, error(status_code=599), log(status_code=600)])
    )
    expected = [("/a/<NUM>", 20, 0.0, 10, 0, 19), (None, 2, 0.5, 0, 1, None)]
    assert_rows(
        result_df, "route requests error_rate status_4xx status_5xx p95", *expected
    )


def test_silent_services_requires_gap_over_five_minutes_and_ten_prior_rows(spark):
    rows = [log(minutes_ago(30))] * 9 + [
        log(minutes_ago(25)),
        log(minutes_ago(20) + ONE_MICROSECOND),
    ]
    rows += [log(minutes_ago(65), service="quiet")] + [
        log(minutes_ago(10), service="quiet")
    ] * 9
    expected = [
        ("cart", minutes_ago(25), minutes_ago(20) + ONE_MICROSECOND, 10),
        ("cart", minutes_ago(20) + ONE_MICROSECOND, None, 11),
    ]
    result_df = health.silent_services(make_dataframe(spark, rows), AS_OF)
    assert_rows(result_df, "service last_seen resumed_at rows_before", *expected)


def test_ingest_lag_thresholds_are_exclusive(spark):
    event_times = [
        AS_OF + ONE_MICROSECOND,
        AS_OF,
        minutes_ago(5),
        minutes_ago(5) - ONE_MICROSECOND,
        minutes_ago(60),
        minutes_ago(60) - ONE_MICROSECOND,
    ]
    result_df = health.ingest_lag(
        make_dataframe(spark, [log(ts, ingested_at=AS_OF) for ts in event_times])
    )
    expected = (6, 1, 3, 1, 300_000_000, 3_600_000_001)
    assert_rows(
        result_df,
        "log_count future_dated over_5min over_60min p50_lag_us p99_lag_us",
        expected,
    )


def test_duplicate_detection_ignores_only_ingest_time(spark):
    rows = [
        log(),
        log(ingested_at=AS_OF),
        log(minutes_ago(1) + ONE_MICROSECOND),
        log(trace_id=""),
        log(env=""),
        log(severity=" error "),
    ]
    result_df = health.log_quality_profile(
        make_dataframe(spark, [*rows, error(latency_ms=-1, trace_id="t")])
    )
    assert_rows(
        result_df,
        "log_count repeated_rows no_latency no_trace negative_latency hidden_errors",
        (7, 1, 6, 6, 1, 1),
    )


def test_rollback_is_not_counted_as_new_release(spark):
    rows = [
        error(minutes_ago(9), deploy_id="v1", error_signature="A", latency_ms=5),
        log(minutes_ago(1), deploy_id="v1"),
    ]
    rows += [
        error(minutes_ago(5), deploy_id="v2", error_signature=signature)
        for signature in ("A", "B", "B", None)
    ]
    assert_rows(
        releases.deploy_regressions(make_dataframe(spark, rows)),
        "deploy_id requests error_rate p95 previous_deploy previous_error_rate previous_p95 new_signatures",
        ("v1", 2, 0.5, 5, None, None, None, None),
        ("v2", 4, 1.0, None, "v1", 0.5, 5, 1),
    )


def test_trace_summaries_uses_earliest_error_as_origin(spark):
    rows = [
        error(minutes_ago(2), service="b", error_signature="A"),
        error(minutes_ago(2), service="a"),
        log(minutes_ago(3), latency_ms=7),
    ]
    rows = [
        row | {"trace_id": "t"}
        for row in [*rows, error(minutes_ago(2), service="a", error_signature="Z")]
    ]
    result_df = traces.trace_summaries(
        make_dataframe(spark, [*rows, log(trace_id="fine"), error(trace_id="")])
    )
    expected = [("t", 4, 3, 3, 7, "a", "Z"), ("fine", 1, 1, 0, None, None, None)]
    assert_rows(
        result_df,
        "trace_id log_count services errors max_latency_ms origin_service origin_signature",
        *expected,
    )


def test_outage_groups_links_incidents_transitively_by_shared_failed_traces(spark):
    failures = [("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("c", ""), ("d", "")]
    rows = [error(service=service, trace_id=trace_id) for service, trace_id in failures]
    rows.append(error(minutes_ago(9), service="d", trace_id="1"))
    logs_df = make_dataframe(spark, rows)
    incidents_df = make_incidents_df(
        spark, *(make_incident(service, service=service) for service in "abcd")
    )
    expected_groups = [*((service, "a", 3) for service in "abc"), ("d", "d", 1)]
    assert_rows(
        traces.outage_groups(logs_df, incidents_df, AS_OF),
        "id outage_id outage_services",
        *expected_groups,
    )
    expected_impact = [
        ("a", 1, [*"abd"]),
        ("b", 2, [*"abcd"]),
        ("c", 1, [*"bc"]),
        ("d", 0, ["d"]),
    ]
    assert_rows(
        traces.impacted_services(logs_df, incidents_df, AS_OF),
        "id failed_traces impacted_services",
        *expected_impact,
    )


def test_failure_reach_traverses_edges_seen_at_least_three_times(spark):
    rows = [
        error(minutes_ago(3 - position), service=service, trace_id=f"{edge} {n}")
        for edge, trace_count in {"ac": 3, "bc": 3, "cd": 3, "da": 3, "de": 2}.items()
        for n in range(trace_count)
        for position, service in enumerate(edge)
    ]
    incident_rows = [
        make_incident(service, service=service, start_ts=minutes_ago(10))
        for service in "ba"
    ]
    incident_rows.append(
        make_incident(
            "too old", service="e", start_ts=minutes_ago(10) - ONE_MICROSECOND
        )
    )
    result_df = traces.failure_reach(
        make_dataframe(spark, rows), make_incidents_df(spark, *incident_rows), AS_OF
    )
    assert_rows(
        result_df,
        "service hops nearest_source",
        ("a", 0, "a"),
        ("b", 0, "b"),
        ("c", 1, "a"),
        ("d", 2, "a"),
    )


def test_canary_error_spike_is_detected_only_when_grouped_by_env(spark):
    rows = (
        make_request_logs(10, 100, minutes_ago(30), env="prod")
        + make_request_logs(10, 100, minutes_ago(1), env="prod")
        + [error(env=None)] * 3
    )
    assert_rows(detection.error_spikes(make_dataframe(spark, rows), AS_OF), "service")
    assert_rows(
        detection.error_spikes(make_dataframe(spark, rows), AS_OF, by=["env"]),
        "env error_count",
        (None, 3),
    )


def test_error_budget_stays_overdrawn_until_errors_leave_rolling_window(spark):
    hourly_counts = {30: (1, 20), 29: (3, 20), 6: (0, 20), 5: (0, 20), 4: (9, 20)}
    rows = [
        row
        for hours_ago, (error_count, request_count) in hourly_counts.items()
        for row in make_request_logs(
            error_count, request_count, minutes_ago(60 * hours_ago)
        )
    ]
    result_df = budgets.error_budgets(
        make_dataframe(
            spark, rows + [log(service="slow", latency_ms=ms) for ms in (4999, 5000)]
        )
    )
    assert_rows(
        result_df.filter("service = 'cart'"),
        "hour burn_rate budget_used overdrawn_since",
        (minutes_ago(1800), 1.0, 1.0, None),
        (minutes_ago(1740), 3.0, 2.0, minutes_ago(1740)),
        (minutes_ago(360), 0.0, 1.5, minutes_ago(1740)),
        (minutes_ago(300), 0.0, 0.0, None),
        (minutes_ago(240), 9.0, 3.0, minutes_ago(240)),
    )
    assert_rows(
        result_df.filter("service = 'slow'"),
        "objective burn_rate",
        ("availability", 0.0),
        ("latency", 10.0),
    )
