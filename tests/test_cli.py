"""End-to-end CLI tests on a small dataset."""

import json
from datetime import datetime

import pytest

from logscope import cli
from tests.builders import minutes_ago, make_envelope, payload, encode_envelope_body
from tests.compare import collect_sorted_column

AS_OF_ARGS = ("--as-of", "2025-06-11T14:00+02:00")


@pytest.fixture
def run(store, capsys):
    def run_command(*args) -> list[str]:
        cli.main(["--store", store.root, *map(str, args)])
        return capsys.readouterr().out.splitlines()

    return run_command


@pytest.fixture
def source(tmp_path):
    """Write envelopes as JSON Lines: one old record, an error burst, and a record received in the next minute."""
    error_body = encode_envelope_body(
        payload(
            ts="2025-06-11T11:58:00Z",
            severity="ERROR",
            message="disk full",
            trace_id="t",
        )
    )
    envelopes = [
        make_envelope(delivery_id, body)
        for delivery_id, body in enumerate(
            [encode_envelope_body(payload(ts="2025-06-01")), *[error_body] * 3]
        )
    ]
    envelopes.append(
        make_envelope(
            9,
            encode_envelope_body(
                payload(service="till", severity="ERROR", trace_id="t")
            ),
        )
        | {"received_at": minutes_ago(0)}
    )
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "1.json").write_text(
        "\n".join(
            json.dumps(envelope, default=datetime.isoformat) for envelope in envelopes
        )
    )
    return tmp_path / "inbox", "--format", "json"


def test_batch_commands(spark, store, run, source, tmp_path):
    run("ingest", *source)
    (summary,) = map(
        json.loads, run("detect", *AS_OF_ARGS, "--detectors", "errors", "novelty")
    )
    assert summary["anomalies_detected"] == 2
    assert run("backfill", "--start", "2025-06-11") == []
    for args_without_analyst in (
        ["analyze"],
        ["run-all", *source],
        ["stream-analysis"],
    ):
        with pytest.raises(SystemExit, match="analyst"):
            run(*args_without_analyst)
    assert (
        collect_sorted_column(store.incidents.current(), "ai_status") == ["PENDING"] * 2
    )
    assert [
        json.loads(line)["outcome"]
        for line in run("analyze", *AS_OF_ARGS, "--quote-errors")
    ] == ["COMPLETED"] * 2
    assert run("requeue-stale") == run("dead-letters") == []

    run("update-impact", *AS_OF_ARGS)
    (incident,) = map(json.loads, run("incident", summary["incident_ids"][0]))
    assert (incident["ai_summary"], incident["impacted_services"]) == (
        "disk full",
        ["cart", "till"],
    )
    run("report", "dashboard_snapshot", *AS_OF_ARGS, "--output", tmp_path / "dashboard")
    assert collect_sorted_column(
        spark.read.parquet(str(tmp_path / "dashboard")), "total_errors"
    ) == [4]

    assert (
        run("resolve-recovered", "--as-of", "2025-06-11T13:00") == []
    ), "the service has not logged since"
    run("set-status", "RESOLVED", *summary["incident_ids"])
    assert (
        collect_sorted_column(store.incidents.current(), "status") == ["RESOLVED"] * 2
    )
    assert [
        json.loads(line)["extra_deliveries"] for line in run("redeliveries", *source)
    ] == [4]

    run("update-rollup")
    assert collect_sorted_column(store.minute_rollup.current(), "requests") == [1, 1, 3]
    run("compact", "--first", "2025-06-11")
    (obsolete_path,) = run("archive", *AS_OF_ARGS)
    assert "log_date=2025-06-01" in obsolete_path
    assert len(run("logs", "--service", "cart")) == 1
    assert len(run("obsolete")) == 2
    run("maintain", *source, *AS_OF_ARGS)
    assert collect_sorted_column(store.archive.read(), "copies") == [1]


def test_streaming_commands(store, run, source):
    run("stream-ingest", *source)
    run("stream-incidents")
    run("stream-analysis", "--quote-errors")
    assert collect_sorted_column(store.incidents.current(), "ai_summary") == [
        "disk full"
    ]

    run("stream-monitor", "overview")
    run("stream-bursts")
    run("stream-evidence")
    assert collect_sorted_column(store.overview_history.read(), "total_errors") == [3]
    assert collect_sorted_column(store.error_bursts.current(), "error_count") == [1, 3]
    assert collect_sorted_column(store.incident_evidence.current(), "error_count") == [
        3
    ]


def test_stream_all_runs_end_to_end(store, run, source, tmp_path):
    (tmp_path / "pulled").mkdir()
    run("stream-all", *source, tmp_path / "pulled", "--patience-minutes", 0)
    assert collect_sorted_column(store.incidents.current(), "error_count") == [3]


def test_replay_ingests_repaired_dead_letter(store, run, tmp_path):
    dead_letter = {
        "delivery_id": 1,
        "received_at": "2025-06-11T11:00:00Z",
        "body": "made-up junk",
    }
    repair = {
        "repair_id": 1,
        "delivery_id": 1,
        "repaired_at": "2025-06-11T12:00:00Z",
        "body": encode_envelope_body(payload()),
    }
    for command, row, expected_state in [
        (["ingest"], dead_letter, "waiting"),
        (["replay", "logs"], repair, "done"),
    ]:
        (tmp_path / expected_state).write_text(json.dumps(row))
        run(*command, tmp_path / expected_state, "--format", "json")
        assert [json.loads(line)["state"] for line in run("dead-letters")] == [
            expected_state
        ]
    assert (
        len(run("report", "error_budgets"))
        == len(run("report", "anomaly_scores", *AS_OF_ARGS))
        == 1
    )
