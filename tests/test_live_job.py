"""Check that detection stays consistent with the log table regardless of feed order or other table operations."""

from logscope.queries import incidents as queries
from logscope.queries import incidents_sql
from tests import plain
from tests.builders import error, log, payload, read_table, write_snapshot
from tests.compare import assert_same_rows, run_sql


def test_streaming_incidents_match_sql_over_stored_logs(spark, snapshot, tmp_path):
    pushed_logs = [
        plain.validate_envelope(row, plain.parse_log)
        for row in read_table(snapshot, "log_envelopes")
    ]
    pulled_logs_by_id = {
        row["message_id"]: row | plain.parse_log(row["payload"])
        for row in read_table(snapshot, "log_messages")
    }
    stored_logs = [
        plain.to_stored_log(row)
        | {"ingested_at": row.get("received_at") or row["published_at"]}
        for row in [*pushed_logs, *pulled_logs_by_id.values()]
        if not row["reason"]
    ]
    reference_snapshot = write_snapshot(
        tmp_path, service_logs=stored_logs, incidents=read_table(snapshot, "incidents")
    )
    expected = run_sql(reference_snapshot, incidents_sql.STREAM_INCIDENTS)
    assert expected
    assert_same_rows(queries.stream_ingest_to_incidents(spark, snapshot), expected)
