"""Tests for parsing envelopes, log messages, incident events and model responses. Malformed inputs are synthetic."""

import json
from datetime import UTC, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from logscope.operators import analysis, ingest
from logscope.queries import analysis as analysis_queries
from logscope.schemas import LONG, TEXT, build_schema
from tests import plain
from tests.builders import make_dataframe, payload, read_table, encode_envelope_body
from tests.compare import assert_same_rows, collect_rows_by_key


def apply(spark, operator, input_column: str, texts) -> list[dict]:
    """Apply ``operator`` to ``texts`` and return the added columns for each row, in input order."""
    rows = [
        {"position": position, input_column: text}
        for position, text in enumerate(texts)
    ]
    results = collect_rows_by_key(
        operator(
            make_dataframe(
                spark, rows, build_schema(position=LONG, **{input_column: TEXT})
            )
        ).drop(input_column),
        "position",
    )
    return [
        {
            key: value
            for key, value in results[row["position"]].items()
            if key != "position"
        }
        for row in rows
    ]


def generate_examples(strategy, max_examples: int) -> list:
    """Collect a batch of Hypothesis examples so that a single Spark job can check them all."""
    examples = []

    @settings(
        max_examples=max_examples,
        derandomize=True,
        database=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(strategy)
    def collect_example(value):
        examples.append(value)

    collect_example()
    return examples


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**32), 2**32)
    | st.floats()
    | st.text(max_size=6),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.text(max_size=2), children, max_size=2),
    max_leaves=3,
)


@st.composite
def damaged(draw, text: str, keys: list[str]) -> str:
    """Fuzz the JSON object ``text`` by appending up to two members and applying up to two small text edits."""
    members = draw(st.lists(st.tuples(st.sampled_from(keys), JSON_VALUES), max_size=2))
    text = (
        text[:-1]
        + "".join(f", {json.dumps(key)}: {json.dumps(value)}" for key, value in members)
        + "}"
    )
    for _ in range(draw(st.integers(0, 2))):
        offset = draw(st.integers(0, len(text)))
        text = (
            text[:offset]
            + draw(st.text("{}[]\",:\\' \n\0/0-.e", max_size=2))
            + text[offset + draw(st.integers(0, 2)) :]
        )
    return text


def test_parse_logs_accepts_valid_messages_and_reports_first_rejection_reason(spark):
    cases = {
        payload(): None,
        f" \n{payload()}\t": None,
        payload(
            unknown={"a": [1, {"ts": 0}]}, error_signature="mine", severity=None
        ): None,
        payload(latency_ms=-(2**31)): None,
        payload(message='a "quoted" \\ text' * 20_000): None,
        '{"service": 5, "x": {"y": 1, "y": 2}, ' + payload()[1:]: None,
        "{}": "missing_ts",
        payload(ts="0001-01-01T02:00+02:00", service=""): "missing_ts",
        payload(service="\t\u00a0", message=""): "missing_service",
        payload(message=None): "missing_message",
    }
    invalid_objects = [
        None,
        "",
        "null",
        "[]",
        "5",
        "{bad",
        f"[{payload()}]",
        payload().replace('"', "'"),
    ]
    suffixes = [
        " x",
        "}",
        ",",
        payload(),
        ',{"end":0}',
        ',{"end":0}]}',
        '],"items":[{}',
        '],"x":[1',
        ',{"',
    ]
    wrong_types = [
        {"latency_ms": value} for value in ("12", 1.5, 40.0, 2**31, True, float("nan"))
    ]
    wrong_types += [
        {"service": 5},
        {"message": {}},
        {"error_signature": 1},
        {"ts": None},
        {"ts": 1749600000},
    ]
    cases |= dict.fromkeys(
        invalid_objects + [payload() + suffix for suffix in suffixes], "bad_json"
    )
    cases |= dict.fromkeys((payload(**fields) for fields in wrong_types), "bad_json")

    parsed = apply(spark, ingest.parse_logs, "payload", cases)
    assert {text: row["reason"] for text, row in zip(cases, parsed)} == cases
    assert parsed == [plain.parse_log(text) for text in cases]


def test_json_keys_are_normalized_and_duplicates_use_last_value(spark):
    members = [
        '"StatusCode": 1',
        '"STATUS_CODE": 2',
        '"status_code": 9, "statusCode": 3',
        '"st\\u0061tuscode": 4',
    ]
    members += [
        '"status_code": 9, "status_code": 5',
        '"StatusCode": 9, "status_code": null',
    ]
    parsed = apply(
        spark,
        ingest.parse_logs,
        "payload",
        [f"{payload()[:-1]}, {member}}}" for member in members],
    )
    assert [row["status_code"] for row in parsed] == [1, 2, 3, 4, 5, None]


def test_timestamps_are_validated_and_converted_to_utc(spark):
    cases = {
        "2025-12-19T10:00:00-05:00": datetime(2025, 12, 19, 15, tzinfo=UTC),
        "2025-12-19T23:59-02:00": datetime(2025, 12, 20, 1, 59, tzinfo=UTC),
        "2025-12-19T10:00": datetime(2025, 12, 19, 10, tzinfo=UTC),
        "2025-12-19T10:00:00.999999999": datetime(2025, 12, 19, 10, 0, 0, 999999, UTC),
        "2024-02-29": datetime(2024, 2, 29, tzinfo=UTC),
    }
    invalid = [
        "2025",
        "now",
        "2025-02-29",
        "2025-12-19 10:00",
        "2025-12-19T24:00",
        "2025-12-19T10:00:60Z",
        "",
    ]
    invalid += [
        "2025-12-19Z",
        "2025-12-19\n",
        "2025-12-19T10:00+0200",
        "0000-12-31T23:00-02:00",
        "٢٠٢٥-12-19",
    ]
    invalid += ["0001-01-01T00:00+01:00", "9999-12-31T23:30-01:00"]
    parsed = apply(
        spark,
        ingest.parse_logs,
        "payload",
        [payload(ts=text) for text in [*cases, *invalid]],
    )
    expected = [(ts, None) for ts in cases.values()] + [(None, "bad_json")] * len(
        invalid
    )
    assert [(row["ts"], row["reason"]) for row in parsed] == expected


def test_parse_logs_matches_reference_on_fuzzed_input(spark):
    keys = [
        "TS",
        "Service",
        "latency_ms",
        "StatusCode",
        "trace_id",
        "error_signature",
        "other",
    ]
    texts = generate_examples(damaged(payload(env='a"\\b'), keys), 1500)
    assert apply(spark, ingest.parse_logs, "payload", texts) == [
        plain.parse_log(text) for text in texts
    ]


def test_decode_envelopes(spark):
    cases = {
        '{"Message": {"DATA": "aG\\n k="}}': "hi",
        '{"message": {"data": ""}, "subscription": 5}': "",
        '{"message": 1, "MESSAGE": {"data": 1, "data": "aGk=", "messageId": 5}}': "hi",
        encode_envelope_body(b"a\xffb"): "a\ufffdb",
        '{"message": {"data": "aGk"}}': None,
        '{"message": {"data": "aG=k"}}': None,
        '{"message": {"data": "a-_="}}': None,
        '{"message": {"data": 1234}}': None,
        '{"message": {"da_ta": "aGk="}}': None,
        '{"message": "{\\"data\\": \\"aGk=\\"}"}': None,
        None: None,
    }
    decoded = apply(spark, ingest.decode_envelopes, "body", cases)
    assert [row["payload"] for row in decoded] == list(cases.values())
    assert decoded == [plain.decode_envelope(body) for body in cases]


def test_decode_envelopes_matches_reference_on_fuzzed_json_and_utf8(spark):
    utf8_bytes_strategy = st.lists(
        st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf4\xff"),
        max_size=6,
    )
    bodies = generate_examples(
        damaged(encode_envelope_body("hello"), ["Message", "subscription", "other"]),
        700,
    )
    bodies += [
        encode_envelope_body(bytes(values))
        for values in generate_examples(utf8_bytes_strategy, 700)
    ]
    assert apply(spark, ingest.decode_envelopes, "body", bodies) == [
        plain.decode_envelope(body) for body in bodies
    ]


def test_parse_incident_events(spark):
    cases = {
        '{"incident_id": "test-1", "timestamp": 5}': None,
        '{"IncidentId": " "}': None,
        '{"incident_id": ""}': "missing_incident_id",
        '{"incident_id": null, "service": "cart"}': "missing_incident_id",
        '{"incident_id": 5}': "bad_json",
        '{"severity": 1}': "bad_json",
    }
    parsed = apply(spark, ingest.parse_incident_events, "payload", cases)
    assert [row["reason"] for row in parsed] == list(cases.values())
    assert parsed == [plain.parse_event(text) for text in cases]


def expected_analysis(answer: str | None) -> dict:
    fields = plain.parse_answer(answer)
    return {"parsed": fields is not None} | (
        fields or dict.fromkeys(analysis.RESPONSE_COLUMNS)
    )


def test_parse_analyses(spark):
    valid = [
        "{}",
        "```json\n{}\n```",
        "\u2003```{}``` \n",
        "```json```{}",
        '{"confidence": -1e999}',
    ]
    valid += [
        '{"summary": null, "mitigation_steps": [null, "null"], "DebuggingQueries": null, "confidence": 85}'
    ]
    invalid = [
        None,
        "",
        "```",
        "```JSON\n{}\n```",
        "Here it is: {}",
        "{} Hope this helps",
        '{"summary": "cut',
    ]
    invalid += [
        '{"confidence": null}',
        '{"confidence": "0.5"}',
        '{"confidence": true}',
        '{"confidence": "NaN"}',
    ]
    invalid += [
        '{"mitigation_steps": "wait"}',
        '{"mitigation_steps": [1]}',
        '{"mitigation_steps": [["a"]]}',
    ]
    parsed = apply(spark, analysis.parse_analyses, "answer", valid + invalid)
    assert [row["parsed"] for row in parsed] == [True] * len(valid) + [False] * len(
        invalid
    )
    assert parsed == [expected_analysis(answer) for answer in valid + invalid]


def test_parse_analyses_matches_reference_on_fuzzed_input(spark):
    keys = ["summary", "RootCause", "mitigation_steps", "confidence", "other"]
    responses = generate_examples(
        damaged(
            '{"summary": "s", "debugging_queries": ["a", "b"], "confidence": 0.5}', keys
        ),
        1000,
    )
    assert apply(spark, analysis.parse_analyses, "answer", responses) == list(
        map(expected_analysis, responses)
    )


def test_parse_analyses_matches_reference_on_snapshot(spark, snapshot):
    expected = [
        {"response_id": row["response_id"], "incident_id": row["incident_id"]}
        | expected_analysis(row["answer"])
        for row in read_table(snapshot, "model_responses")
    ]
    assert_same_rows(analysis_queries.parse_analyses(spark, snapshot), expected)
