"""Tests for batch and streaming ingestion. The malformed envelope bodies are synthetic."""

from collections import defaultdict

import pytest

from logscope import schemas
from logscope.plans import maintenance
from logscope.queries import storage
from logscope.queries.snapshot import AS_OF
from tests import plain
from tests.builders import (
    minutes_ago,
    make_envelope,
    make_dataframe,
    payload,
    read_table,
    encode_envelope_body,
)
from tests.compare import assert_same_rows, collect_sorted_column, collect_rows
from tests.stops import run_with_injected_failures

FIRST_BATCH = [
    make_envelope(1, encode_envelope_body(payload())),
    make_envelope(3, "junk"),
    make_envelope(5, encode_envelope_body(payload())),
]
SECOND_BATCH = [
    make_envelope(2, encode_envelope_body("{}")),
    make_envelope(4, encode_envelope_body(payload(ts="2020-01-01"))),
]


@pytest.fixture
def checked_logs(snapshot):
    return [
        plain.validate_envelope(row, plain.parse_log)
        for row in read_table(snapshot, "log_envelopes")
    ]


def assert_deliveries_stored_exactly_once(store):
    assert collect_sorted_column(store.logs.read(), "delivery_id") == [1, 4, 5]
    dead_letters = sorted(
        (row["delivery_id"], row["reason"], row["body"])
        for row in collect_rows(store.dead_letters.read())
    )
    assert dead_letters == [
        (2, "missing_ts", encode_envelope_body("{}")),
        (3, "bad_envelope", "junk"),
    ]


def test_maintenance_merges_late_rows_into_archive_without_rewriting_live_files(
    spark, store
):
    late_envelope = make_envelope(6, encode_envelope_body(payload(ts="2020-01-01"))) | {
        "received_at": minutes_ago(-1)
    }
    envelopes_df = make_dataframe(
        spark, [*FIRST_BATCH, *SECOND_BATCH, late_envelope], schemas.ENVELOPE
    )
    assert (
        run_with_injected_failures(
            lambda: maintenance.maintain_log_store(envelopes_df, store, AS_OF)
        )
        == 10
    )
    assert collect_sorted_column(store.archive.read(), "copies") == [1]
    live_files = store.logs.read().inputFiles()
    for _ in range(2):
        maintenance.maintain_log_store(envelopes_df, store, minutes_ago(-2))
        assert [
            (row["delivery_id"], row["copies"])
            for row in collect_rows(store.archive.read())
        ] == [(4, 2)]
    assert (store.logs.read().inputFiles(), store.dead_letters.read().count()) == (
        live_files,
        2,
    )


def test_snapshot_maintenance_matches_reference(spark, snapshot, checked_logs):
    latest_date = max(row["received_at"] for row in checked_logs).date()
    delivery_ids_by_record = defaultdict(list)
    for row in checked_logs:
        if not row["reason"]:
            delivery_ids_by_record[tuple(plain.to_stored_log(row).items())].append(
                row["delivery_id"]
            )
    expected = [
        dict(record) | {"delivery_id": min(ids), "copies": len(ids)}
        for record, ids in delivery_ids_by_record.items()
    ]
    for row in expected:
        row["tier"] = "archive" if row["log_date"] < latest_date else "live"
    assert_same_rows(storage.maintain_log_store(spark, snapshot), expected)
