"""Row-by-row Python reference implementation of the parsing rules, used to verify the Spark expressions."""

import base64
import hashlib
import json
from collections import Counter
from datetime import UTC, datetime
from operator import itemgetter

import regex

from logscope.operators.ingest import PARSED_LOG_COLUMNS
from logscope.queries.snapshot import AS_OF
from tests.builders import minutes_ago

_MISSING = object()
_TIMESTAMP_PATTERN = regex.compile(
    r"\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?",
    regex.ASCII,
)
_BASE64_PATTERN = regex.compile(
    r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"
)
_UUID_PATTERN = regex.compile(
    r"(?<![\pL\p{Nd}_])[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![\pL\p{Nd}_])"
)


class _JsonObject:
    def __init__(self, pairs):
        self.pairs = pairs

    def get(
        self,
        key: str,
        *allowed_types: type,
        default=None,
        exact_underscores: bool = False,
    ):
        def normalize_key(name: str) -> str:
            return (name if exact_underscores else name.replace("_", "")).lower()

        value = {normalize_key(name): value for name, value in self.pairs}.get(
            normalize_key(key), _MISSING
        )
        if value is not _MISSING and allowed_types and type(value) not in allowed_types:
            raise ValueError(key)
        return default if value is _MISSING else value

    def text(self, key: str, default=None) -> str | None:
        return self.get(key, str, type(None), default=default)


def _parse_json_object(text: str | None) -> _JsonObject:
    value = json.loads(text or "", object_pairs_hook=_JsonObject, parse_constant=int)
    if not isinstance(value, _JsonObject):
        raise ValueError(text)
    return value


def _trim(text: str | None) -> str:
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text or "")


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with question marks. JSON can escape them, but UTF-8 cannot encode them."""
    return text.encode(errors="replace").decode()


def signature(message: str) -> str | None:
    masked = regex.sub(r"\p{Nd}+", "<NUM>", _UUID_PATTERN.sub("<UUID>", message))
    template = regex.sub(r"\p{White_Space}+", " ", masked).strip(" ")
    return (
        hashlib.sha256(template.encode()).hexdigest()[:16].upper() if template else None
    )


def decode_envelope(body: str | None) -> dict:
    try:
        envelope = _parse_json_object(body)
        message = envelope.get(
            "message", _JsonObject, default=_JsonObject([]), exact_underscores=True
        )
        data = regex.sub(
            r"[ \t\r\n]",
            "",
            message.get("data", str, default="?", exact_underscores=True),
        )
        if not _BASE64_PATTERN.fullmatch(data):
            raise ValueError(data)
    except ValueError:
        return {"ok": False, "message_id": None, "subscription": None, "payload": None}
    raw_metadata = {
        "message_id": message.get("messageId", exact_underscores=True),
        "subscription": envelope.get("subscription", exact_underscores=True),
    }
    metadata = {
        name: _replace_lone_surrogates(value) if isinstance(value, str) else None
        for name, value in raw_metadata.items()
    }
    return {
        "ok": True,
        "payload": base64.b64decode(data).decode(errors="replace"),
    } | metadata


def parse_log(payload: str | None) -> dict:
    null_row = dict.fromkeys(PARSED_LOG_COLUMNS)
    try:
        record = _parse_json_object(payload)
        record.text("error_signature")
        int_fields = {
            name: record.get(name, int, type(None))
            for name in ("status_code", "latency_ms")
        }
        row = {
            name: record.text(name)
            for name in PARSED_LOG_COLUMNS
            if name not in int_fields
        } | int_fields
        raw_ts = record.get("ts", str, default="0001-01-01")
        if not _TIMESTAMP_PATTERN.fullmatch(raw_ts) or any(
            not -(2**31) <= (value or 0) < 2**31 for value in int_fields.values()
        ):
            raise ValueError(payload)
        ts = datetime.fromisoformat(raw_ts)
        row["ts"] = ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)
    except (ValueError, OverflowError):
        return null_row | {"reason": "bad_json"}
    if row["ts"] == datetime.min.replace(tzinfo=UTC):
        return null_row | {"reason": "missing_ts"}
    for name in ("service", "message"):
        if not _trim(row[name]):
            return null_row | {"reason": f"missing_{name}"}
    return row | {"reason": None}


def parse_event(payload: str | None) -> dict:
    null_row = dict.fromkeys(["incident_id", "service", "severity"])
    try:
        event = {name: _parse_json_object(payload).text(name) for name in null_row}
    except ValueError:
        return null_row | {"reason": "bad_json"}
    return (
        event | {"reason": None}
        if event["incident_id"]
        else null_row | {"reason": "missing_incident_id"}
    )


def validate_envelope(envelope: dict, parse_payload) -> dict:
    decoded = decode_envelope(envelope["body"])
    return (
        envelope
        | parse_payload(decoded["payload"])
        | ({} if decoded["ok"] else {"reason": "bad_envelope"})
    )


def to_stored_log(parsed: dict) -> dict:
    row = {name: parsed[name] for name in PARSED_LOG_COLUMNS}
    return row | {
        "error_signature": signature(row["message"]),
        "log_date": row["ts"].date(),
    }


def parse_answer(answer: str | None) -> dict | None:
    try:
        record = _parse_json_object(
            _trim(
                _trim(answer)
                .removeprefix("```json")
                .removeprefix("```")
                .removesuffix("```")
            )
        )
        list_field_names = ("mitigation_steps", "debugging_queries")
        list_fields = {
            name: record.get(name, list, type(None), default=[])
            for name in list_field_names
        }
        if any(
            item is not None and not isinstance(item, str)
            for items in list_fields.values()
            for item in items or []
        ):
            raise ValueError(answer)
        text_fields = {
            name: record.text(name, default="") for name in ("summary", "root_cause")
        }
        return (
            text_fields
            | list_fields
            | {"confidence": float(record.get("confidence", int, float, default=0))}
        )
    except ValueError:
        return None


def apply_model_response(
    incident: dict, answer: str | None, responded_at: datetime
) -> dict:
    if answer is None:
        return incident
    analysis = parse_answer(answer)
    if analysis is None:
        return incident | {
            "ai_status": "FAILED",
            "ai_raw_response": answer,
            "updated_at": responded_at,
        }
    return incident | {
        "ai_status": "COMPLETED",
        "ai_summary": analysis["summary"],
        "ai_root_cause": analysis["root_cause"],
        "ai_steps": analysis["mitigation_steps"],
        "confidence": analysis["confidence"],
        "debugging_queries": analysis["debugging_queries"],
        "updated_at": responded_at,
    }


def get_incident_logs(incident: dict, logs: list[dict]) -> list[dict]:
    service = "unknown" if incident["service"] is None else incident["service"]
    start = incident["start_ts"] or minutes_ago(5)
    end = incident["end_ts"] or AS_OF
    return [
        row for row in logs if row["service"] == service and start <= row["ts"] <= end
    ]


def get_latencies(rows: list[dict]) -> list[int]:
    return [row["latency_ms"] for row in rows if row["latency_ms"] is not None]


def top_message(incident: dict, logs: list[dict]) -> str | None:
    errors = [
        row for row in get_incident_logs(incident, logs) if row["severity"] == "ERROR"
    ]
    group_counts = Counter(
        map(
            itemgetter("message", "error_signature", "status_code", "request_path"),
            errors,
        )
    )
    return (
        min(group_counts, key=lambda group: (-group_counts[group], group[0]))[0]
        if group_counts
        else None
    )
