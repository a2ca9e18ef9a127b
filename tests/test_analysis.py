"""Tests for evidence, prompts, model calls and the analysis jobs. All models are stubs with synthetic responses."""

import json
import uuid
from collections import Counter
from operator import itemgetter
from pathlib import Path
from statistics import fmean

import pytest
from pyspark import TaskContext

from logscope import schemas
from logscope.operators.analysis import ANALYSIS_COLUMNS, build_analysis_prompts
from logscope.operators.evidence import ERROR_GROUP_COLUMNS, collect_evidence
from logscope.operators.incidents import CONTEXT_COLUMNS
from logscope.operators.inference import make_model_analyzer, quoting_analyst, run_model
from logscope.plans import analysis as jobs
from logscope.plans.end_to_end import envelopes_to_analyses
from logscope.plans.status import set_status
from logscope.queries import analysis as queries
from logscope.queries import evidence, evidence_sql, incidents_sql
from logscope.queries.snapshot import AS_OF
from logscope.queries.snapshot_sql import INCIDENTS_WITH_DEFAULTS
from logscope.schemas import TEXT, build_schema
from logscope.streaming.analysis import stream_analysis
from tests import plain
from tests.builders import (
    ONE_MICROSECOND,
    minutes_ago,
    make_envelope,
    error,
    make_dataframe,
    make_incident,
    payload,
    read_table,
    encode_envelope_body,
    write_snapshot,
)
from tests.compare import (
    assert_approx_percentile,
    assert_same_rows,
    collect_rows_by_key,
    collect_sorted_column,
    collect_rows,
    run_sql,
)
from tests.stops import run_with_injected_failures

QUESTION_SCHEMA = build_schema(id=TEXT, question_key=TEXT, prompt=TEXT)


class ReferenceSnapshot:
    """A snapshot loaded into Python objects, used to compute the expected analysis of each incident."""

    def __init__(self, snapshot_dir: str):
        self.logs = read_table(snapshot_dir, "service_logs")
        self.incidents = collect_rows_by_key(read_table(snapshot_dir, "incidents"))
        self.responses = sorted(
            read_table(snapshot_dir, "model_responses"),
            key=itemgetter("responded_at", "response_id"),
        )
        self.latest = {row["incident_id"]: row["answer"] for row in self.responses}
        events = (
            plain.validate_envelope(row, plain.parse_event)
            for row in read_table(snapshot_dir, "incident_envelopes")
        )
        self.requests = Counter(
            event["incident_id"] for event in events if not event["reason"]
        )

    def analysed(self, incident_id: str) -> dict:
        incident = self.incidents[incident_id]
        return plain.apply_model_response(
            incident, self.latest.get(incident_id), AS_OF
        ) | {
            "top_message": plain.top_message(incident, self.logs),
            "avg_latency": fmean(
                plain.get_latencies(plain.get_incident_logs(incident, self.logs)) or [0]
            ),
        }


@pytest.fixture
def fleet(snapshot):
    return ReferenceSnapshot(snapshot)


@pytest.fixture
def calls(tmp_path):
    """Create the directory where the stub model records each prompt it receives."""
    (tmp_path / "calls").mkdir()
    return tmp_path / "calls"


@pytest.fixture
def analyst(calls):
    def stub_model(prompt, **sampling_params):
        Path(calls, uuid.uuid4().hex).write_text(prompt)
        if "offline" in prompt:
            raise TimeoutError("no reply")
        return (
            "No idea."
            if "chatty" in prompt
            else '{"summary": "seen", "debugging_queries": ["DROP TABLE logs"]}'
        )

    return make_model_analyzer(stub_model)


def count_model_calls(calls: Path, substring: str) -> int:
    return sum(substring in path.read_text() for path in calls.iterdir())


def select_columns(rows, *columns: str) -> list[dict]:
    return [{column: row.get(column) for column in columns} for row in rows]


def assert_latency_stats(row: dict, latencies: list[int]) -> None:
    assert row["avg_latency"] == pytest.approx(fmean(latencies or [0]))
    for percentile in (50, 95, 99):
        assert_approx_percentile(row[f"p{percentile}"], latencies or [0], percentile)


def test_incident_latency_matches_reference(spark, snapshot, fleet):
    actual = collect_rows_by_key(evidence.incident_latency(spark, snapshot))
    assert actual.keys() == fleet.incidents.keys()
    for incident_id, row in actual.items():
        latencies = plain.get_latencies(
            plain.get_incident_logs(fleet.incidents[incident_id], fleet.logs)
        )
        assert row["samples"] == len(latencies)
        assert_latency_stats(row, latencies)


def test_evidence_and_prompts_match_reference(spark, snapshot, fleet):
    actual = collect_rows_by_key(evidence.collect_evidence(spark, snapshot))
    expected_context = run_sql(snapshot, f"WITH {INCIDENTS_WITH_DEFAULTS} FROM filled")
    assert_same_rows(
        select_columns(actual.values(), "id", *CONTEXT_COLUMNS),
        select_columns(expected_context, "id", *CONTEXT_COLUMNS),
    )
    ranked_errors = sorted(
        run_sql(snapshot, evidence_sql.TOP_ERRORS), key=lambda row: row["rank"]
    )
    prompts = collect_rows_by_key(queries.analysis_prompts(spark, snapshot))
    for incident_id, row in actual.items():
        expected_errors = select_columns(
            (entry for entry in ranked_errors if entry["id"] == incident_id),
            *ERROR_GROUP_COLUMNS,
            "occurrences",
        )
        assert row["top_errors"] == expected_errors
        assert_latency_stats(
            row,
            plain.get_latencies(
                plain.get_incident_logs(fleet.incidents[incident_id], fleet.logs)
            ),
        )
        statuses = [
            "" if entry["status_code"] is None else entry["status_code"]
            for entry in expected_errors
        ]
        expected_lines = [
            f"[{entry['occurrences']}x] (HTTP {status}) {entry['message'][:100]}"
            for entry, status in zip(expected_errors[:5], statuses)
        ]
        assert prompts[incident_id]["error_lines"] == expected_lines
        assert "\n".join(expected_lines) in prompts[incident_id]["prompt"]


def test_prompt_includes_evidence_and_requests_json(spark):
    rows = [
        error(message=f"fault {n} at 100%s", latency_ms=20 + n % 2, status_code=503)
        for n in range(12)
    ]
    incident = make_incident(
        "a",
        start_ts=minutes_ago(5) + ONE_MICROSECOND,
        error_count=41,
        current_rate=0.0625,
        baseline_rate=None,
    )
    evidence_df = collect_evidence(
        make_dataframe(spark, rows),
        make_dataframe(spark, [incident], schemas.INCIDENT),
        AS_OF,
    )
    (row,) = collect_rows(build_analysis_prompts(evidence_df))
    assert len(row["top_errors"]) == 10
    assert row["window_text"] == "2025-06-11 11:55:00Z to 2025-06-11 11:59:00Z"
    expected_parts = [
        "cart",
        "WARNING",
        "ERROR_SPIKE",
        row["window_text"],
        "41",
        "6.3%",
        "0.0%",
        "mean 21, p50 20, p95 21",
    ]
    expected_parts += ["[1x] (HTTP 503) fault 0 at 100%s", "JSON only"]
    expected_parts += ["summary", "root_cause", "mitigation_steps", "confidence"]
    assert [part for part in expected_parts if part not in row["prompt"]] == []
    assert row["prompt"].count("fault ") == 5


def test_failed_call_is_distinguished_from_empty_response(spark):
    def stub_model(prompt, **sampling_params):
        return {
            "settings": json.dumps(sampling_params),
            "nothing": None,
            "cut": "a\ud83d",
            "number": 5,
        }[prompt]

    prompts = [
        {"id": case, "prompt": case}
        for case in ("settings", "nothing", "cut", "number", "unknown")
    ]
    actual = collect_rows_by_key(
        run_model(make_dataframe(spark, prompts, QUESTION_SCHEMA), stub_model, tasks=2)
    )
    assert json.loads(actual.pop("settings")["answer"]) == {
        "temperature": 0.2,
        "top_p": 0.8,
        "max_output_tokens": 2048,
    }
    answers = {key: row["answer"] for key, row in actual.items()}
    assert answers == {"nothing": "", "cut": "a?", "number": None, "unknown": None}
    assert (actual["nothing"]["call_error"], actual["unknown"]["call_error"]) == (
        None,
        "KeyError: 'unknown'",
    )


def test_only_failed_calls_are_retried(spark, store, analyst, calls):
    prompts = ["offline", *(f"fine {n}" for n in range(9))]
    prompts_df = make_dataframe(
        spark,
        [{"id": prompt, "question_key": "1", "prompt": prompt} for prompt in prompts],
        QUESTION_SCHEMA,
    )
    for attempt in (1, 2):
        responses_df = jobs.run_cached_inference(
            prompts_df, analyst, store.answers, calls_per_load=4
        )
        assert [
            key
            for key, row in collect_rows_by_key(responses_df).items()
            if row["answer"] is None
        ] == ["offline"]
        assert responses_df.count() == 10
        assert (
            count_model_calls(calls, "fine"),
            count_model_calls(calls, "offline"),
        ) == (9, attempt)


def test_model_calls_use_default_parallelism(spark, store):
    prompts_df = make_dataframe(
        spark, [{"id": str(n), "prompt": str(n)} for n in range(200)], QUESTION_SCHEMA
    ).coalesce(1)
    responses_df = jobs.answer_prompts(
        prompts_df,
        lambda prompt, **_: str(TaskContext.get().partitionId()),
        store.answers,
    )
    assert (
        len(set(collect_sorted_column(responses_df, "answer")))
        == spark.sparkContext.defaultParallelism
    )


def test_each_inference_batch_reads_only_its_own_prompts(spark, store, analyst):
    input_files = []

    def recording_analyzer(batch_df):
        input_files.extend(batch_df.inputFiles())
        return analyst(batch_df)

    prompts_df = make_dataframe(
        spark,
        [{"id": str(n), "question_key": "1", "prompt": "fine"} for n in range(60)],
        QUESTION_SCHEMA,
    )
    assert (
        jobs.run_cached_inference(
            prompts_df, recording_analyzer, store.answers, calls_per_load=20
        ).count()
        == 60
    )
    assert (
        len(store.answers.loads()),
        len(input_files),
        spark.read.parquet(*input_files).count(),
    ) == (3, 3, 60)


def test_stale_analyses_are_requeued_with_exactly_one_event(spark, store):
    completed_fields = {
        "ai_status": "COMPLETED",
        "ai_summary": "old",
        "updated_at": minutes_ago(0.5),
    }
    services = ["stale", "reordered", "beyond now"]
    store.incidents.upsert(
        make_dataframe(
            spark,
            [
                make_incident(name, service=name, **completed_fields)
                for name in services
            ],
            schemas.INCIDENT,
        )
    )
    rows = [
        error(service=name, message=message) for name in services for message in "aab"
    ]
    rows += [error(service="stale", message="c", ingested_at=minutes_ago(0.5))]
    rows += [error(service="reordered", message="b", ingested_at=minutes_ago(0.2))] * 2
    rows += [error(service="beyond now", message="c", ingested_at=AS_OF)]
    store.logs.append(make_dataframe(spark, rows))
    assert (
        run_with_injected_failures(
            lambda: jobs.requeue_stale_analyses(store.logs, store, AS_OF)
        )
        == 4
    )

    get_state = itemgetter("ai_status", "updated_at", "ai_summary")
    assert {
        incident_id: get_state(row)
        for incident_id, row in collect_rows_by_key(store.incidents.current()).items()
    } == {
        "stale": ("PENDING", AS_OF, "old"),
        "reordered": get_state(completed_fields),
        "beyond now": get_state(completed_fields),
    }
    rerun_results = collect_rows_by_key(
        jobs.requeue_stale_analyses(store.logs, store, AS_OF)
    )
    assert list(rerun_results["reordered"].values()) == ["reordered", 3, 5, "a", "b", 0]
    assert collect_sorted_column(store.events.read(), "incident_id") == ["stale"]


def test_failure_before_upsert_does_not_repeat_model_calls(
    spark, store, analyst, calls, monkeypatch
):
    incidents = [
        make_incident(name, service=name, ai_summary="old")
        for name in ("fine", "chatty", "offline")
    ]
    store.incidents.upsert(
        make_dataframe(
            spark,
            [*incidents, make_incident("odd", ai_status="pending")],
            schemas.INCIDENT,
        )
    )
    store.logs.append(
        make_dataframe(
            spark,
            [error(service="fine", message="disk full"), error(minutes_ago(5000))],
        )
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(store.incidents, "upsert", None)
        jobs.analyze_pending(store.logs, store, analyst, AS_OF)

    results = collect_rows_by_key(
        jobs.analyze_pending(store.logs, store, analyst, AS_OF)
    )
    outcomes = {incident_id: row["outcome"] for incident_id, row in results.items()}
    assert outcomes == {
        "fine": "COMPLETED",
        "chatty": "FAILED",
        "offline": "CALL_FAILED",
    }
    assert (
        count_model_calls(calls, "disk full"),
        count_model_calls(calls, "chatty"),
    ) == (1, 1)
    stored_incidents = collect_rows_by_key(store.incidents.current())
    assert {
        incident_id: (row["ai_status"], row["ai_summary"], row["ai_raw_response"])
        for incident_id, row in stored_incidents.items()
    } == {
        "fine": ("COMPLETED", "seen", None),
        "chatty": ("FAILED", "old", "No idea."),
        "offline": ("PENDING", "old", None),
        "odd": ("pending", None, None),
    }

    reanalysis_df = jobs.analyze_requested(
        ["fine", "fine", "FINE"], store.logs, store, analyst, AS_OF
    )
    assert {
        incident_id: (row["requests"], row["outcome"])
        for incident_id, row in collect_rows_by_key(reanalysis_df).items()
    } == {
        "fine": (2, "COMPLETED"),
        "FINE": (1, "NOT_FOUND"),
    }
    assert count_model_calls(calls, "disk full") == 2


def test_status_update_during_inference_is_preserved(spark, store):
    def acknowledge_and_analyze(prompts_df):
        set_status(["a"], "ACKNOWLEDGED", store, AS_OF)
        return quoting_analyst(prompts_df)

    store.incidents.upsert(
        make_dataframe(spark, [make_incident("a")], schemas.INCIDENT)
    )
    jobs.analyze_pending(
        make_dataframe(spark, [error()]), store, acknowledge_and_analyze, AS_OF
    )
    assert select_columns(
        collect_rows(store.incidents.current()), "status", "ai_status"
    ) == [{"status": "ACKNOWLEDGED", "ai_status": "COMPLETED"}]


def test_end_to_end_recovers_from_failures_and_is_idempotent(spark, store):
    ts_by_service = {"cart": "2025-06-11T11:58:00Z", "late": "2025-06-11T11:58:30Z"}
    error_fields = {"severity": "ERROR", "message": 'disk "a" full'}
    bodies = [
        encode_envelope_body(payload(service=name, ts=ts, **error_fields))
        for name, ts in ts_by_service.items()
    ]
    envelopes_df = make_dataframe(
        spark,
        [make_envelope(n, body) for n, body in enumerate([*bodies * 3, None])],
        schemas.ENVELOPE,
    )
    assert (
        run_with_injected_failures(
            lambda: envelopes_to_analyses(envelopes_df, store, quoting_analyst, AS_OF)
        )
        == 10
    )
    envelopes_to_analyses(envelopes_df, store, quoting_analyst, minutes_ago(-60))

    stored_incidents = collect_rows_by_key(store.incidents.current(), "service")
    assert {
        name: (row["ai_status"], row["ai_summary"], row["updated_at"])
        for name, row in stored_incidents.items()
    } == {
        "cart": ("COMPLETED", 'disk "a" full', AS_OF),
        "late": ("FAILED", None, AS_OF),
    }
    tables = [store.logs, store.dead_letters, store.events, store.answers]
    assert [table.read().count() for table in tables] == [6, 1, 2, 2]


def test_end_to_end_matches_reference(spark, snapshot, tmp_path):
    validated_rows = (
        plain.validate_envelope(row, plain.parse_log)
        for row in read_table(snapshot, "log_envelopes")
    )
    logs = [plain.to_stored_log(row) for row in validated_rows if not row["reason"]]
    expected = run_sql(
        write_snapshot(tmp_path, service_logs=logs), incidents_sql.BACKFILL_INCIDENTS
    )
    assert expected
    for row in expected:
        row["ai_summary"] = plain.top_message(row, logs)
        row["ai_status"] = "COMPLETED" if row["ai_summary"] else "FAILED"
    actual_df = queries.envelopes_to_analyses(spark, snapshot)
    assert_same_rows(actual_df, select_columns(expected, *actual_df.columns))


def test_applying_response_backlog_matches_reference(spark, snapshot, fleet):
    expected = dict(fleet.incidents)
    expected_failed = {}
    for incident_id, responded_at, answer in (
        (r["incident_id"], r["responded_at"], r["answer"]) for r in fleet.responses
    ):
        if incident_id in expected:
            expected[incident_id] = plain.apply_model_response(
                expected[incident_id], answer, responded_at
            )
            if answer is not None and plain.parse_answer(answer) is None:
                expected_failed[incident_id] = plain.apply_model_response(
                    fleet.incidents[incident_id], answer, responded_at
                )
    assert_same_rows(
        queries.apply_analyses(spark, snapshot),
        select_columns(expected.values(), "id", *ANALYSIS_COLUMNS),
    )
    assert_same_rows(
        queries.mark_analysis_failed(spark, snapshot),
        select_columns(expected_failed.values(), "id", *ANALYSIS_COLUMNS),
    )


def test_applying_response_backlog_is_idempotent(spark, store):
    store.incidents.upsert(
        make_dataframe(
            spark, [make_incident("a"), make_incident("b")], schemas.INCIDENT
        )
    )
    answers = [("a", '{"summary": "s"}'), ("a", "junk"), ("unheard of", "{}")]
    responses = [
        {
            "response_id": response_id,
            "incident_id": incident_id,
            "responded_at": AS_OF,
            "answer": answer,
        }
        for response_id, (incident_id, answer) in enumerate(answers)
    ]
    updated_incident = plain.apply_model_response(
        plain.apply_model_response(make_incident("a"), '{"summary": "s"}', AS_OF),
        "junk",
        AS_OF,
    )
    for _ in range(2):
        jobs.apply_responses(
            make_dataframe(spark, responses, schemas.MODEL_RESPONSE), store
        )
        assert_same_rows(
            store.incidents.current(),
            make_dataframe(
                spark, [updated_incident, make_incident("b")], schemas.INCIDENT
            ),
        )


def test_pending_incident_analysis_matches_reference(spark, snapshot, fleet):
    expected = [
        fleet.analysed(incident_id)
        for incident_id, row in fleet.incidents.items()
        if row["ai_status"] == "PENDING"
    ]
    actual_df = queries.analyze_incidents(spark, snapshot)
    assert_same_rows(
        actual_df,
        select_columns(expected, "id", "top_message", "avg_latency", *ANALYSIS_COLUMNS),
    )


def test_requested_incident_analysis_matches_reference(spark, snapshot, fleet):
    expected = []
    for incident_id, request_count in fleet.requests.items():
        row = fleet.analysed(incident_id) if incident_id in fleet.incidents else {}
        outcome = (
            "NOT_FOUND"
            if not row
            else (
                "CALL_FAILED"
                if fleet.latest.get(incident_id) is None
                else row["ai_status"]
            )
        )
        expected.append(
            row | {"id": incident_id, "requests": request_count, "outcome": outcome}
        )
    columns = [
        "id",
        "requests",
        "outcome",
        "top_message",
        "ai_status",
        "ai_summary",
        "ai_raw_response",
        "updated_at",
    ]
    assert_same_rows(
        queries.analyze_requested_incidents(spark, snapshot),
        select_columns(expected, *columns),
    )


def test_stream_analysis_matches_reference(spark, snapshot, fleet):
    expected = [
        (
            fleet.analysed(incident_id)
            if incident_id in fleet.requests and row["ai_status"] != "COMPLETED"
            else row
        )
        for incident_id, row in fleet.incidents.items()
    ]
    assert_same_rows(
        queries.stream_analysis(spark, snapshot),
        select_columns(expected, "id", "top_message", *ANALYSIS_COLUMNS),
    )
