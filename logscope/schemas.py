"""Explicit schemas and enum values for all inputs and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ERROR_SPIKE = "ERROR_SPIKE"
LATENCY_SPIKE = "LATENCY_SPIKE"
NOVEL_SIGNATURE = "NOVEL_SIGNATURE"
CRITICAL, WARNING, INFO = INCIDENT_SEVERITIES = ("CRITICAL", "WARNING", "INFO")
PENDING, COMPLETED, FAILED = ANALYSIS_STATES = ("PENDING", "COMPLETED", "FAILED")
OPEN, ACKNOWLEDGED, INVESTIGATING, RESOLVED = INCIDENT_STATES = (
    "OPEN",
    "ACKNOWLEDGED",
    "INVESTIGATING",
    "RESOLVED",
)
LOG_LEVELS = ("DEBUG", "INFO", "WARN", "ERROR")

TEXT = StringType()
TEXTS = ArrayType(StringType())
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIME, DATE = TimestampType(), DateType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


LOG = build_schema(
    ts=TIME,
    service=TEXT,
    severity=TEXT,
    status_code=LONG,
    latency_ms=LONG,
    error_signature=TEXT,
    message=TEXT,
    trace_id=TEXT,
    request_path=TEXT,
    env=TEXT,
    deploy_id=TEXT,
)
LOG_COLUMNS = tuple(LOG.names)
REQUIRED_LOG_COLUMNS = ("ts", "service", "message")
INGESTED_LOG = build_schema(LOG, ingested_at=TIME)

# Stored rows also track their source (push delivery or broker message) and, after compaction, the merged row count.
STORED_LOG = build_schema(
    INGESTED_LOG, delivery_id=LONG, message_id=LONG, copies=LONG, log_date=DATE
)

ENVELOPE = build_schema(delivery_id=LONG, received_at=TIME, body=TEXT)
BROKER_MESSAGE = build_schema(message_id=LONG, published_at=TIME, payload=TEXT)
DEAD_LETTER = build_schema(
    source=TEXT, delivery_id=LONG, received_at=TIME, reason=TEXT, body=TEXT
)
REPAIR = build_schema(repair_id=LONG, delivery_id=LONG, repaired_at=TIME, body=TEXT)
REPAIR_ATTEMPT = build_schema(REPAIR, source=TEXT, reason=TEXT)
REPLAYED_DEAD_LETTER = build_schema(
    source=TEXT, delivery_id=LONG, replayed_at=TIME, incident_id=TEXT
)

ANOMALY = build_schema(
    service=TEXT,
    window_start=TIME,
    window_end=TIME,
    error_count=LONG,
    total_requests=LONG,
    current_error_rate=DOUBLE,
    baseline_error_rate=DOUBLE,
    anomaly_type=TEXT,
    current_p95=LONG,
    baseline_p95=LONG,
    error_signature=TEXT,
    occurrence_count=LONG,
)
ANOMALY_REPORT = build_schema(build_schema(report_id=LONG, detected_at=TIME), ANOMALY)

INCIDENT = build_schema(
    id=TEXT,
    status=TEXT,
    severity=TEXT,
    service=TEXT,
    start_ts=TIME,
    end_ts=TIME,
    impacted_services=TEXTS,
    error_count=LONG,
    baseline_rate=DOUBLE,
    current_rate=DOUBLE,
    anomaly_type=TEXT,
    ai_status=TEXT,
    ai_summary=TEXT,
    ai_root_cause=TEXT,
    ai_steps=TEXTS,
    confidence=DOUBLE,
    created_at=TIME,
    updated_at=TIME,
    debugging_queries=TEXTS,
    ai_raw_response=TEXT,
)
INCIDENT_EVENT = build_schema(
    incident_id=TEXT, service=TEXT, severity=TEXT, timestamp=TEXT
)
UNKNOWN_INCIDENT = build_schema(id=TEXT, requests=LONG, reported_at=TIME)

MODEL_RESPONSE = build_schema(
    response_id=LONG, incident_id=TEXT, responded_at=TIME, answer=TEXT, call_error=TEXT
)
STORED_ANSWER = build_schema(
    id=TEXT,
    question_key=TEXT,
    prompt=TEXT,
    top_message=TEXT,
    answer=TEXT,
    call_error=TEXT,
)

MINUTE_ROLLUP = build_schema(
    service=TEXT,
    minute=TIME,
    requests=LONG,
    errors=LONG,
    latency_count=LONG,
    latency_sum=LONG,
    max_latency=LONG,
)
EVIDENCE_TOTALS = build_schema(
    id=TEXT,
    log_count=LONG,
    error_count=LONG,
    late_errors=LONG,
    latency_count=LONG,
    latency_sum=DOUBLE,
)
ERROR_BURST = build_schema(service=TEXT, start_ts=TIME, end_ts=TIME, error_count=LONG)

LATENCY_ALERT = build_schema(
    tick=TIME,
    service=TEXT,
    window_start=TIME,
    current_p95=LONG,
    baseline_p95=LONG,
    request_count=LONG,
)
NOVELTY_ALERT = build_schema(
    tick=TIME,
    service=TEXT,
    error_signature=TEXT,
    occurrence_count=LONG,
    window_start=TIME,
)
OVERVIEW_READING = build_schema(
    tick=TIME,
    total_logs=LONG,
    total_errors=LONG,
    error_rate=DOUBLE,
    avg_latency=DOUBLE,
    alarm=BOOLEAN,
)
