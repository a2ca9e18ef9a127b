"""Builders for small test inputs. All services, messages and IDs are synthetic."""

import base64
import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logscope import schemas
from logscope.queries.snapshot import AS_OF, TABLES

ONE_MICROSECOND = timedelta(microseconds=1)


def minutes_ago(minutes: float) -> datetime:
    return AS_OF - timedelta(minutes=minutes)


def log(ts: datetime = minutes_ago(1), **fields) -> dict:
    return {
        "ts": ts,
        "service": "cart",
        "severity": "INFO",
        "message": "ok",
        "ingested_at": ts,
    } | fields


def error(ts: datetime = minutes_ago(1), **fields) -> dict:
    return log(ts, severity="ERROR", message="boom") | fields


def make_request_logs(
    num_errors: int, num_requests: int, ts: datetime, **fields
) -> list[dict]:
    return [error(ts, **fields)] * num_errors + [log(ts, **fields)] * (
        num_requests - num_errors
    )


def make_incident(incident_id: str, **fields) -> dict:
    defaults = {
        "status": "OPEN",
        "severity": "WARNING",
        "anomaly_type": "ERROR_SPIKE",
        "ai_status": "PENDING",
    }
    return (
        {
            "id": incident_id,
            "service": "cart",
            "start_ts": minutes_ago(5),
            "end_ts": minutes_ago(1),
        }
        | defaults
        | fields
    )


def payload(**fields) -> str:
    return json.dumps(
        {"ts": "2025-06-11T11:59:00Z", "service": "cart", "message": "ok"} | fields
    )


def encode_envelope_body(text: str | bytes) -> str:
    data = base64.b64encode(text.encode() if isinstance(text, str) else text).decode()
    return json.dumps(
        {"message": {"data": data, "messageId": "7"}, "subscription": "logs"}
    )


def make_envelope(delivery_id: int, body: str | None) -> dict:
    return {"delivery_id": delivery_id, "received_at": minutes_ago(0.5), "body": body}


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.INGESTED_LOG
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_snapshot(snapshot_dir: Path, **tables: list[dict]) -> str:
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            snapshot_dir / f"{name}.parquet",
        )
    return str(snapshot_dir)


def read_table(snapshot_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(snapshot_dir, f"{name}.parquet")).to_pylist()


def write_stream_file(
    source_dir: Path, rows: Iterable[dict], schema: StructType = schemas.INGESTED_LOG
) -> None:
    """Write a new Parquet file to a streaming source directory."""
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema),
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
    )
