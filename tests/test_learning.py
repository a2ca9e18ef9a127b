"""Evaluate the trained models on held-out data and injected faults. All messages are synthetic."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from logscope import schemas
from logscope.learning import (
    anomaly_scores,
    error_clusters,
    latency_limits,
    root_causes,
    severity,
)
from logscope.learning.precedents import build_precedent_analyst
from logscope.plans.analysis import analyze_requested
from logscope.queries import learning as queries
from logscope.queries.analysis import analyze_from_precedents
from logscope.queries.snapshot import AS_OF
from logscope.schemas import LOG_LEVELS
from tests import plain
from tests.builders import (
    minutes_ago,
    error,
    make_dataframe,
    make_incident,
    log,
    read_table,
)
from tests.compare import collect_rows_by_key, collect_sorted_column, collect_rows


def test_severity_model_beats_majority_class_baseline(spark, sample):
    logs = read_table(sample, "service_logs")
    training_label_counts = Counter(
        row["severity"]
        for row in logs
        if row["severity"] in LOG_LEVELS and row["ts"] < minutes_ago(180)
    )
    predictions = collect_rows(queries.classify_severity(spark, sample))
    assert len(predictions) == len(logs) - training_label_counts.total()
    assert {row["predicted"] for row in predictions} == set(LOG_LEVELS)

    labelled_rows = [row for row in predictions if row["severity"] in LOG_LEVELS]
    majority_class = training_label_counts.most_common(1)[0][0]
    misclassification_rate = fmean(
        row["predicted"] != row["severity"] for row in labelled_rows
    )
    assert (
        misclassification_rate
        <= fmean(majority_class != row["severity"] for row in labelled_rows) / 2
    )
    assert (
        fmean(
            row["predicted"] == "ERROR"
            for row in labelled_rows
            if row["severity"] == "ERROR"
        )
        >= 0.7
    )


def test_severity_prediction_ignores_label_and_handles_unseen_input(spark):
    training_rows = [
        error(message="disk broke"),
        log(severity="WARN", message="slow"),
    ] * 5
    model = severity.train_severity_model(make_dataframe(spark, training_rows))
    logs_df = make_dataframe(
        spark,
        [
            log(message="disk broke", severity=level)
            for level in ("WARN", "fatal", None)
        ],
    )
    assert (
        collect_sorted_column(severity.classify_severity(logs_df, model), "predicted")
        == ["ERROR"] * 3
    )
    unseen_df = make_dataframe(spark, [log(message="📦"), log(message=None)])
    assert set(
        collect_sorted_column(severity.classify_severity(unseen_df, model), "predicted")
    ) <= {"ERROR", "WARN"}
    untrained_model = severity.train_severity_model(
        make_dataframe(spark, [log(severity="info")])
    )
    assert (
        collect_sorted_column(
            severity.classify_severity(logs_df, untrained_model), "predicted"
        )
        == ["INFO"] * 3
    )


def test_root_cause_model_beats_majority_class_baseline(spark, sample):
    incidents_by_id = collect_rows_by_key(read_table(sample, "incidents"))
    causes = {
        key: row["ai_root_cause"]
        for key, row in incidents_by_id.items()
        if row["ai_status"] == "COMPLETED"
    }
    held_out_ids = {key for key, cause in causes.items() if cause and key[-1] in "0123"}
    training_labels = {
        key: cause for key, cause in causes.items() if cause and key not in held_out_ids
    }
    suggestions = collect_rows_by_key(queries.suggest_root_causes(spark, sample))
    assert suggestions.keys() == incidents_by_id.keys() - training_labels.keys()
    assert {key for key, row in suggestions.items() if row["held_out"]} == held_out_ids
    assert {row["suggested_cause"] for row in suggestions.values()} <= set(
        training_labels.values()
    )

    majority_class = Counter(training_labels.values()).most_common(1)[0][0]
    accuracy = fmean(
        suggestions[key]["suggested_cause"] == causes[key] for key in held_out_ids
    )
    assert (
        accuracy >= fmean(majority_class == causes[key] for key in held_out_ids) + 0.15
    )


def test_root_cause_generalizes_across_services_with_same_errors(spark):
    signatures = {"a": "DISK", "b": "LOCK", "c": "LOCK", "new": "DISK"}
    logs_df = make_dataframe(
        spark,
        [
            error(service=name, error_signature=signature)
            for name, signature in signatures.items()
        ]
        * 9,
    )
    known_causes = {"a": "disk", "b": "lock", "c": "lock"}
    analyzed = [
        make_incident(name, service=name, ai_status="COMPLETED", ai_root_cause=cause)
        for name, cause in known_causes.items()
    ]
    unanalyzed = [
        make_incident("new", service="new", ai_root_cause="stale"),
        {"id": "blank", "anomaly_type": "OTHER"},
    ]

    def get_suggested_causes(rows):
        suggestions = collect_rows_by_key(
            root_causes.suggest_root_causes(
                logs_df, make_dataframe(spark, rows, schemas.INCIDENT), AS_OF
            )
        )
        return {key: row["suggested_cause"] for key, row in suggestions.items()}

    assert get_suggested_causes(analyzed + unanalyzed) == {
        "new": "disk",
        "blank": "lock",
    }
    assert get_suggested_causes(unanalyzed) == {"new": None, "blank": None}


def test_draft_analysis_reuses_cause_and_latest_steps_and_suggests_valid_queries(
    spark, store
):
    service = "o'hare\\ %s"
    logs_df = make_dataframe(
        spark,
        [error(service=name, error_signature="DISK") for name in ("cart", service)] * 9,
    )
    analyzed = [
        make_incident(
            key,
            ai_status="COMPLETED",
            ai_root_cause="disk",
            ai_steps=steps,
            updated_at=minutes_ago(age),
        )
        for key, steps, age in [
            ("a", ["wait"], 3),
            ("b", ["add space"], 2),
            ("c", [], 1),
        ]
    ]
    store.incidents.upsert(
        make_dataframe(
            spark, [*analyzed, make_incident("new", service=service)], schemas.INCIDENT
        )
    )
    analyst = build_precedent_analyst(logs_df, store.incidents.current(), AS_OF)
    results = collect_rows_by_key(
        analyze_requested(["new", "a"], logs_df, store, analyst, AS_OF)
    )
    assert {key: row["outcome"] for key, row in results.items()} == {
        "new": "COMPLETED",
        "a": "CALL_FAILED",
    }

    draft = collect_rows_by_key(store.incidents.current())["new"]
    assert (draft["ai_root_cause"], draft["ai_steps"], draft["confidence"]) == (
        "disk",
        ["add space"],
        1,
    )
    assert service in draft["ai_summary"] and "boom" in draft["ai_summary"]
    logs_df.createOrReplaceTempView("logs")
    assert [
        collect_sorted_column(spark.sql(query), "requests")
        for query in draft["debugging_queries"]
    ] == [[9], [9]]


def test_every_pending_incident_gets_draft_analysis(spark, sample):
    incidents = read_table(sample, "incidents")
    causes = {
        row["ai_root_cause"] for row in incidents if row["ai_status"] == "COMPLETED"
    }
    drafts = collect_rows_by_key(analyze_from_precedents(spark, sample))
    assert drafts.keys() == {
        row["id"] for row in incidents if row["ai_status"] == "PENDING"
    }
    assert all(
        row["ai_status"] == "COMPLETED" and row["ai_root_cause"] in causes
        for row in drafts.values()
    )
    assert all(0 <= row["confidence"] <= 1 for row in drafts.values())


def test_latency_limits_flag_about_five_percent_of_held_out_requests(spark, sample):
    rows_with_latency = [
        row
        for row in read_table(sample, "service_logs")
        if row["latency_ms"] is not None
    ]
    results = collect_rows(queries.learned_latency_limits(spark, sample))
    assert len(results) == sum(
        row["ts"].second % 10 in (2, 7) for row in rows_with_latency
    )
    assert all(
        math.isfinite(row["limit_ms"])
        and row["slow"] == (row["latency_ms"] > row["limit_ms"])
        for row in results
    )
    assert 0.03 <= fmean(row["slow"] for row in results) <= 0.08
    flags_by_service = defaultdict(list)
    for row in results:
        flags_by_service[row["service"]].append(row["slow"])
    assert all(
        0.01 <= fmean(flags) <= 0.12
        for flags in flags_by_service.values()
        if len(flags) >= 300
    )


def test_rare_request_types_fall_back_to_coarser_latency_limit(spark):
    training_rows = [
        log(request_path=f"/fast/{n}", latency_ms=n) for n in range(1, 101)
    ]
    training_rows += [
        log(request_path="/slow", latency_ms=1000 + n) for n in range(1, 101)
    ]
    training_rows += [log(service="rare", latency_ms=9000)] * 19
    limits = latency_limits.learn_latency_limits(make_dataframe(spark, training_rows))
    rows = [log(request_path=path) for path in ("/fast/7?x", "/slow", None)] + [
        log(service="unheard of")
    ]
    assert collect_sorted_column(
        latency_limits.flag_slow_requests(make_dataframe(spark, rows), limits),
        "limit_ms",
    ) == [95, 1090, 1095, 9000]


def test_injected_faults_score_highest_despite_daily_traffic_peak(spark):
    rng, rows = random.Random(0), []
    error_minute = 10
    slow_minute = 20
    no_traffic_minute = 30
    for minute in range(2 * 1440):
        is_peak = minute % 1440 < 60
        for _ in range(
            0
            if minute == no_traffic_minute
            else rng.randint(18, 22) if is_peak else rng.randint(3, 5)
        ):
            is_error = rng.random() < (0.9 if minute == error_minute else 0.02)
            latency = round(rng.lognormvariate(8 if minute == slow_minute else 4, 0.3))
            rows.append(
                (error if is_error else log)(
                    minutes_ago(minute + 0.5), latency_ms=latency
                )
            )
    scores = collect_rows_by_key(
        anomaly_scores.anomaly_scores(make_dataframe(spark, rows), AS_OF), "minute"
    )
    assert len(scores) == 2 * 1440
    top_minutes = sorted(scores, key=lambda minute: scores[minute]["score"])[-3:]
    assert set(top_minutes) == {
        minutes_ago(error_minute + 1),
        minutes_ago(slow_minute + 1),
        minutes_ago(no_traffic_minute + 1),
    }
    assert scores[minutes_ago(no_traffic_minute + 1)]["volume_score"] < 0


@pytest.mark.parametrize("history", [180, 2 * 1440])
def test_sustained_fault_scores_above_all_healthy_minutes(spark, history):
    rng = random.Random(0)
    fault_minutes = range(10, 55)
    rows = [
        (error if rng.random() < (0.9 if minute in fault_minutes else 0.02) else log)(
            minutes_ago(minute + 0.5)
        )
        for minute in range(history)
        for _ in range(rng.randint(10, 14))
    ]
    scores = collect_rows_by_key(
        anomaly_scores.anomaly_scores(make_dataframe(spark, rows), AS_OF), "minute"
    )
    top_minutes = sorted(scores, key=lambda minute: scores[minute]["score"])[-45:]
    assert set(top_minutes) == {minutes_ago(minute + 1) for minute in fault_minutes}


def test_inactive_service_is_scored_until_as_of_without_gap_filling_to_outlier_timestamps(
    spark,
):
    inactive_minutes = 3 * 1440
    rows = [
        log(minutes_ago(minute + 0.5))
        for minute in range(inactive_minutes, inactive_minutes + 120)
    ] * 16
    rows += [
        log(minutes_ago(10**7), ingested_at=minutes_ago(inactive_minutes)),
        log(minutes_ago(-(10**7)), ingested_at=minutes_ago(inactive_minutes)),
    ]
    scores = collect_rows_by_key(
        anomaly_scores.anomaly_scores(make_dataframe(spark, rows), AS_OF), "minute"
    )
    assert len(scores) == inactive_minutes + 120 + 2
    assert {
        scores[minutes_ago(minute + 1)]["volume_score"]
        for minute in range(inactive_minutes)
    } == {-8}
    assert {
        scores[minutes_ago(minute + 1)]["score"]
        for minute in range(inactive_minutes, inactive_minutes + 120)
    } == {0}


def test_anomaly_scores_cover_every_log_row(spark, snapshot):
    scores = collect_rows(
        queries.learned_anomaly_scores(spark, snapshot).select("requests", "score")
    )
    assert sum(row["requests"] for row in scores) == len(
        read_table(snapshot, "service_logs")
    )
    assert all(math.isfinite(row["score"]) for row in scores)


def compute_clusters(spark, rows):
    assignments = collect_rows_by_key(
        error_clusters.cluster_error_messages(make_dataframe(spark, rows)), "signature"
    )
    clusters = defaultdict(set)
    for row in rows:
        clusters[assignments[plain.signature(row["message"])]["cluster"]].add(
            row["message"]
        )
    return sorted(map(sorted, clusters.values()))


def test_clustering_uses_full_text_and_ignores_cooccurrence_in_single_outage(spark):
    traceback_prefix = 'Traceback (most recent call last):\n  File "app.py", line 3, in main\n    serve(request)\n'
    topics = [
        ["connection to database refused", "database connection refused"],
        [
            "certificate of alpha expired",
            "the certificate of alpha has expired\n\tat tls.open(a.src:1)",
        ],
        [
            f"{traceback_prefix}MemoryError",
            f"{traceback_prefix}  File 'pool.py', line 9, in grow\nMemoryError",
        ],
        [f"{traceback_prefix}SSLError"],
    ]
    messages = [message for topic in topics for message in topic]
    rows = [
        error(minutes_ago(600 + n), message=message, service=f"service {n}")
        for n, message in enumerate(messages)
    ]
    unrelated = ["disk is full", "invalid coupon code entered by user"]
    rows += [
        error(minutes_ago(minute), message=message)
        for message in unrelated
        for minute in range(100, 220)
    ]
    assert compute_clusters(spark, rows) == sorted(
        map(sorted, topics + [[message] for message in unrelated])
    )


def test_multilingual_messages_cluster_by_cooccurrence_across_outages(spark):
    topics = {
        495: ["certificate expired", "Zertifikat ungültig", "证书已过期"],
        507: ["volume is full", "disque plein"],
    }
    rows = [
        error(
            minutes_ago(1440 * day),
            message=message,
            status_code=status,
            service=service,
        )
        for status, messages in topics.items()
        for message in messages
        for day, service in enumerate(["cart", "till", "cart"])
    ]
    assert compute_clusters(spark, rows) == sorted(map(sorted, topics.values()))


def test_clustering_ignores_ids_and_tolerates_background_errors(spark):
    rng = random.Random(0)
    topics = [
        [
            "volume {name} is out of space",
            "could not write block {token}",
            "disque plein",
        ],
        [
            "lock on {name} was not released",
            "transaction {token} rolled back",
            "事务{number}已回滚",
        ],
    ]

    def make_error_log(topic, minutes):
        fields = {
            "name": rng.choice(["red", "blue"]),
            "token": f"{rng.getrandbits(32):x}7",
            "number": minutes,
        }
        return error(
            minutes_ago(minutes),
            message=rng.choice(topics[topic]).format(**fields),
            status_code=500,
            topic=topic,
        )

    rows = [
        make_error_log(burst % 2, burst * 60 + 1)
        for burst in range(10)
        for _ in range(20)
    ]
    rows += [make_error_log(rng.randrange(2), rng.randrange(600)) for _ in range(300)]
    assignments = collect_rows_by_key(
        error_clusters.cluster_error_messages(make_dataframe(spark, rows)), "signature"
    )
    topic_cluster_pairs = {
        (row["topic"], assignments[plain.signature(row["message"])]["cluster"])
        for row in rows
    }
    assert (
        len(topic_cluster_pairs)
        == len({cluster for _, cluster in topic_cluster_pairs})
        == 2
    )


def test_every_error_template_is_in_one_cluster(spark, snapshot):
    error_messages = [
        row["message"]
        for row in read_table(snapshot, "service_logs")
        if row["severity"] == "ERROR"
    ]
    assignments = collect_rows_by_key(
        queries.cluster_error_messages(spark, snapshot), "signature"
    )
    assert {key: row["errors"] for key, row in assignments.items()} == Counter(
        filter(None, map(plain.signature, error_messages))
    )
    cluster_sizes = Counter(row["cluster"] for row in assignments.values())
    assert 1 < len(cluster_sizes) < len(assignments)
    assert all(
        row["cluster_templates"] == cluster_sizes[row["cluster"]]
        for row in assignments.values()
    )
