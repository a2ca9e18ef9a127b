"""Parse raw push envelopes and broker messages into typed, validated rows.

Every step is a projection, so it needs no shuffle and supports both batch and streaming. Malformed input never
raises: invalid messages are passed through with a rejection ``reason``, so accepted plus rejected rows equal the input.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    try_to_binary,
    when,
)

from logscope.functions import strict_json
from logscope.functions.evaluation import with_column_no_pushdown
from logscope.functions.strict_json import Field
from logscope.functions.text import is_blank, is_standard_base64
from logscope.functions.times import EARLIEST_TIME, timestamp_literal, parse_iso_time
from logscope.operators.signatures import error_signatures
from logscope.schemas import LOG_COLUMNS

BAD_ENVELOPE = "bad_envelope"
BAD_JSON = "bad_json"
MISSING_TS = "missing_ts"
MISSING_SERVICE = "missing_service"
MISSING_MESSAGE = "missing_message"
MISSING_INCIDENT_ID = "missing_incident_id"

PARSED_LOG_COLUMNS = tuple(name for name in LOG_COLUMNS if name != "error_signature")

_STRING_FIELD = Field(strict_json.as_string)
_LOG_FIELDS = dict.fromkeys(LOG_COLUMNS, _STRING_FIELD) | {
    "ts": Field(strict_json.as_string, nullable=False),
    "status_code": Field(strict_json.as_int32),
    "latency_ms": Field(strict_json.as_int32),
}
_EVENT_FIELDS = dict.fromkeys(("incident_id", "service", "severity"), _STRING_FIELD)


def decode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Decode the push envelope in ``body``, adding ``ok``, ``message_id``, ``subscription`` and ``payload``.

    ``ok`` is true if the envelope is a JSON object whose ``message.data`` is base64. Otherwise the other three
    columns are null. Invalid UTF-8 bytes in the payload are replaced with U+FFFD.
    """
    envelope = col("_envelope")
    message = col("_message")
    data = col("_data")
    parsed = strict_json.read_object(
        envelopes,
        "_envelope",
        col("body"),
        ["message", "subscription"],
        ignore_underscores=False,
    )
    parsed = strict_json.read_inner_object(
        parsed,
        "_message",
        envelope["message"],
        ["data", "messageId"],
        ignore_underscores=False,
    )
    encoded = strict_json.as_string(message["data"])
    decoded = with_column_no_pushdown(
        parsed.withColumn("_data", try_to_binary(encoded, lit("base64"))),
        "payload",
        when(is_standard_base64(encoded, data), make_valid_utf8(data.cast("string"))),
    )
    is_valid = col("payload").isNotNull()
    return decoded.withColumns(
        {
            "ok": is_valid,
            "message_id": when(is_valid, strict_json.as_string(message["messageId"])),
            "subscription": when(
                is_valid, strict_json.as_string(envelope["subscription"])
            ),
        }
    ).drop("_envelope", "_message", "_data")


def parse_log_payloads(messages: DataFrame) -> DataFrame:
    """Parse the JSON ``payload`` into log columns, leaving ``ts`` as a string. Set ``reason`` for invalid JSON."""
    parsed = strict_json.parse_typed_object(
        messages, "_log", col("payload"), _LOG_FIELDS
    )
    fields = {name: col(f"_log.{name}") for name in PARSED_LOG_COLUMNS}
    return parsed.withColumns(fields | {"reason": when(isnull("_log"), BAD_JSON)}).drop(
        "_log"
    )


def normalize_timestamps(logs: DataFrame) -> DataFrame:
    """Convert ``ts`` from ISO 8601 with any offset to a UTC timestamp. Flag unparseable values as ``bad_json``."""
    parsed = with_column_no_pushdown(logs, "_instant", parse_iso_time(col("ts")))
    parse_error = when(isnotnull("ts") & isnull("_instant"), BAD_JSON)
    return parsed.withColumns(
        {"ts": col("_instant"), "reason": coalesce("reason", parse_error)}
    ).drop("_instant")


def validate_logs(logs: DataFrame) -> DataFrame:
    """Set ``reason`` for the first missing required field, preserving any existing reason.

    Producers send 0001-01-01T00:00:00Z as a sentinel for an unset timestamp, so it is treated as missing.
    """
    reason = (
        when(isnull("ts") | (col("ts") == timestamp_literal(EARLIEST_TIME)), MISSING_TS)
        .when(is_blank(col("service")), MISSING_SERVICE)
        .when(is_blank(col("message")), MISSING_MESSAGE)
    )
    return logs.withColumn(
        "reason", coalesce("reason", reason) if "reason" in logs.columns else reason
    )


def parse_logs(messages: DataFrame) -> DataFrame:
    """Parse ``payload`` into typed log columns and a rejection ``reason``. Log columns are null for rejected rows."""
    validated = validate_logs(normalize_timestamps(parse_log_payloads(messages)))
    is_valid = isnull("reason")
    return validated.withColumns(
        {name: when(is_valid, col(name)) for name in PARSED_LOG_COLUMNS}
    )


def parse_incident_events(messages: DataFrame) -> DataFrame:
    """Parse the incident event in ``payload``, adding ``incident_id``, ``service``, ``severity`` and ``reason``."""
    parsed = strict_json.parse_typed_object(
        messages, "_event", col("payload"), _EVENT_FIELDS
    )
    is_valid = coalesce(col("_event.incident_id") != "", lit(False))
    fields = {name: when(is_valid, col(f"_event.{name}")) for name in _EVENT_FIELDS}
    reason = when(isnull("_event"), BAD_JSON).when(~is_valid, MISSING_INCIDENT_ID)
    return parsed.withColumns(fields | {"reason": reason}).drop("_event")


def check_log_envelopes(envelopes: DataFrame) -> DataFrame:
    """Parse and validate log push envelopes, adding the log columns, error signature and ``reason``."""
    validated = _finalize_envelope_validation(parse_logs(decode_envelopes(envelopes)))
    return error_signatures(validated).withColumn("ingested_at", col("received_at"))


def check_broker_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate messages pulled from the broker, adding the log columns, error signature and ``reason``."""
    return error_signatures(parse_logs(messages)).withColumn(
        "ingested_at", col("published_at")
    )


def check_incident_envelopes(envelopes: DataFrame) -> DataFrame:
    """Parse and validate incident event push envelopes, adding the event columns and ``reason``."""
    return _finalize_envelope_validation(
        parse_incident_events(decode_envelopes(envelopes))
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that have no rejection reason."""
    return validated.filter(isnull("reason")).drop("reason")


def dead_letters(
    validated: DataFrame,
    source: str,
    delivery_id: str = "delivery_id",
    time: str = "received_at",
    body: str = "body",
) -> DataFrame:
    """Return rejected rows with their reason and raw body, for inspection or replay.

    ``source`` labels the input feed; ``delivery_id``, ``time`` and ``body`` are column names in that feed.
    """
    return validated.filter(isnotnull("reason")).select(
        lit(source).alias("source"),
        col(delivery_id).alias("delivery_id"),
        col(time).alias("received_at"),
        "reason",
        col(body).alias("body"),
    )


def _finalize_envelope_validation(parsed: DataFrame) -> DataFrame:
    """Override ``reason`` with ``bad_envelope`` for invalid envelopes, and drop the decoded envelope columns."""
    reason = when(col("ok"), col("reason")).otherwise(BAD_ENVELOPE)
    return parsed.withColumn("reason", reason).drop(
        "ok", "message_id", "subscription", "payload"
    )
