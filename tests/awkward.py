"""Randomly generated, schema-valid tables of edge cases. All text, including the malformed JSON, is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.builders import ONE_MICROSECOND, minutes_ago, payload, encode_envelope_body

SERVICES = ["edge-router"] * 5 + [
    "Edge-Router",
    "edge-router ",
    "unknown",
    "größe",
    "📦",
    "\uffff",
    "",
]
SEVERITY_VALUES = ["INFO"] * 8 + [
    "DEBUG",
    "WARN",
    "error",
    " ERROR",
    "\tERROR",
    "",
    None,
]
SIGNATURE_VALUES = ["A"] * 4 + ["B", "B", "C", "D", "E", "F", "a", "", None]
LATENCY_VALUES = [None, 0, -1, -500, 2**31 - 1, 100, 100, 101, 199, 200, 5000, 10000]
UUID = "123e4567-e89b-12d3-A456-426614174000"
MESSAGE_VALUES = [
    *(
        f"pool {name} has {state} slot"
        for name in ("red", "blue")
        for state in ("no", "one")
    ),
    *(
        "pool green had no slot",
        "pool green had no room",
        "a b c",
        "a b d",
        "took 12 ms",
        "took ٣٤\u00a0ms",
    ),
    *(f"{UUID} {UUID}", f"é{UUID}", f"𝒜{UUID}", f"📦{UUID}_", " \t", "", "📦" * 150),
    *(
        " ".join("x" if index == changed_index else "w" for index in range(200))
        for changed_index in (-1, 0, 63, 64, 199)
    ),
]
PATH_VALUES = [None, "", "?", "/a/1", "/a/22?b=3?c", "/A/1/", "/٣"]
MODEL_RESPONSE_VALUES = [
    *(
        None,
        "",
        "{}",
        "null",
        "Sure! {}",
        '{"summary": "cut',
        '{"confidence": null}',
        '{"confidence": "1"}',
    ),
    '```json\n{"Summary": "s", "rootCause": "r", "mitigation_steps": ["a", null], "confidence": 7}\n```',
    '{"summary": null, "debugging_queries": ["DROP TABLE logs"], "confidence": 1e-2}',
]
PAYLOAD_VALUES = [
    *(
        None,
        "",
        "[]",
        "{}",
        payload() + "x",
        payload(service="\u2003"),
        payload(message=None),
        payload(latency_ms=1.0),
    ),
    *(
        payload(ts=ts)
        for ts in (
            "0001-01-01",
            "0001-01-01T00:01",
            "1500-03-01T01:00+02:00",
            "9999-12-31T23:00:00Z",
        )
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table. Most fall within two hours so that windows, bursts and incidents overlap."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        minutes = choice(
            [
                rng.randint(-3, 15),
                rng.randint(-3, 130),
                choice([5, 10, 60, 720, 721, 1440, 1445, 2900]),
            ]
        )
        return minutes_ago(minutes) + choice(
            [
                timedelta(0),
                timedelta(0),
                ONE_MICROSECOND,
                -ONE_MICROSECOND,
                timedelta(seconds=rng.randrange(60)),
            ]
        )

    def make_log_row() -> dict:
        ts = random_timestamp()
        is_error = rng.random() < (0.7 if ts.minute % 30 > 22 else 0.08)
        return {
            "ts": ts,
            "service": choice(SERVICES),
            "severity": "ERROR" if is_error else choice(SEVERITY_VALUES),
            "status_code": choice([None, 0, 200, 399, 400, 499, 500, 599, 600]),
            "latency_ms": (
                choice(LATENCY_VALUES)
                if rng.random() < (0.3 if minutes_ago(4) < ts else 0.05)
                else rng.randrange(40)
            ),
            "error_signature": choice(
                SIGNATURE_VALUES + [f"new at {ts.minute // 10}"] * 4
            ),
            "message": choice(MESSAGE_VALUES),
            "trace_id": choice(
                [None, "", "hot", f"t{rng.randrange(30)}", f"{ts:%H%M}", f"{ts:%H%M}"]
            ),
            "request_path": choice(PATH_VALUES),
            "env": choice(["prod", "prod", "PROD", None]),
            "deploy_id": choice([None, "v1", "v2", f"v{ts.hour}.{ts.minute // 20}"]),
            "ingested_at": ts
            + timedelta(seconds=choice([0, 0, 0, 1, 60, 300, 301, 3600, 3601, -90])),
        }

    def make_incident_row(index: int) -> dict:
        start = random_timestamp()
        return {
            "id": f"{index:03x}",
            "status": choice(["OPEN"] + ["RESOLVED", "open", None] * 3),
            "severity": choice(["CRITICAL", "INFO", "critical", None]),
            "service": choice([*SERVICES, None, "without logs"]),
            "start_ts": choice([start] * 12 + [None]),
            "end_ts": choice(
                [start + timedelta(seconds=choice([-1, 0, 20, 60, 60, 240, 240, 4000]))]
                * 40
                + [None]
            ),
            "impacted_services": choice([None, [], ["edge-router"], [None]]),
            "error_count": choice([None, 3]),
            "baseline_rate": choice([None, 0.0625, float("nan")]),
            "current_rate": choice([None, 0.2875, 1.0, -0.0005]),
            "anomaly_type": choice(["ERROR_SPIKE", "LATENCY_SPIKE", "A_B_C", None]),
            "ai_status": choice(
                ["PENDING", "COMPLETED", "COMPLETED", "FAILED", "pending", None]
            ),
            "ai_summary": choice([None, "", "old"]),
            "ai_root_cause": choice([None, "", "disk", "lock"]),
            "ai_steps": choice([None, [], ["wait"]]),
            "confidence": choice([None, 0.5, 1.0, 1.5, -1.0, float("nan")]),
            "created_at": choice([None, start + timedelta(minutes=1)]),
            "updated_at": choice([None, start]),
            "debugging_queries": choice([None, [], [None], ["SELECT 1"]]),
            "ai_raw_response": choice([None, "old junk"]),
        }

    def make_report_row(index: int) -> dict:
        return {
            "report_id": -index,
            "detected_at": minutes_ago(choice([0, 1])),
            "service": choice(SERVICES),
            "window_start": choice(
                [
                    minutes_ago(5),
                    minutes_ago(5) + ONE_MICROSECOND,
                    datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
                ]
            ),
            "window_end": choice([None, minutes_ago(1)]),
            "error_count": choice([None, index]),
            "current_error_rate": choice([None, float("nan"), 0.19, 0.2, 0.5]),
            "anomaly_type": choice(
                ["ERROR_SPIKE", "LATENCY_SPIKE", "NOVEL_SIGNATURE", "error_spike"]
            ),
            "current_p95": choice([None, 4999, 5000, 10000]),
            "error_signature": choice([None, "A", "B"]),
            "occurrence_count": choice([None, 3, 4]),
        }

    def make_log_payload() -> str | None:
        row = make_log_row()
        return (
            choice(PAYLOAD_VALUES)
            if rng.random() < 0.2
            else json.dumps(row, default=datetime.isoformat)
        )

    def random_incident_id() -> str:
        return f"{rng.randrange(170):03x}"

    def make_event_payload() -> str:
        return json.dumps(
            {
                choice(["incident_id", "IncidentId"]): choice(
                    [random_incident_id()] * 8 + ["", " ", None, 5]
                )
            }
        )

    def make_envelopes(payloads: list[str | None]) -> list[dict]:
        bodies = [
            None if text is None else choice([encode_envelope_body(text)] * 20 + [text])
            for text in payloads
        ]
        return [
            {"delivery_id": index, "received_at": random_timestamp(), "body": body}
            for index, body in enumerate(bodies)
        ]

    logs = [make_log_row() for _ in range(1500)]
    logs += [
        row | {"ingested_at": row["ingested_at"] + ONE_MICROSECOND} for row in logs[:40]
    ] + [logs[0]] * 30
    logs.append(
        make_log_row()
        | {"ts": datetime(1969, 12, 31, 23, 59, 30, tzinfo=UTC), "service": "größe"}
    )
    extreme_time_range = {
        "start_ts": datetime(1, 1, 2, tzinfo=UTC),
        "end_ts": datetime(9999, 1, 1, tzinfo=UTC),
    }
    messages = [
        {
            "message_id": index,
            "published_at": random_timestamp(),
            "payload": make_log_payload(),
        }
        for index in range(200)
    ]
    return {
        "service_logs": logs,
        "incidents": [
            *map(make_incident_row, range(150)),
            make_incident_row(150) | extreme_time_range | {"service": "größe"},
        ],
        "anomaly_reports": [make_report_row(index) for index in range(300)],
        "log_envelopes": make_envelopes([make_log_payload() for _ in range(400)]),
        "log_messages": messages + messages[:30],
        "incident_envelopes": make_envelopes(
            [make_event_payload() for _ in range(200)] + [None, "{"]
        ),
        "model_responses": [
            {
                "response_id": index,
                "incident_id": random_incident_id(),
                "responded_at": minutes_ago(choice([1, 2])),
                "answer": answer,
            }
            for index, answer in enumerate(rng.choices(MODEL_RESPONSE_VALUES, k=400))
        ],
    }
