"""Helpers for loading a snapshot: a folder with one ``<table>.parquet`` file or folder per input table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from logscope import schemas
from logscope.session import new_work_folder, ensure_parallelism
from logscope.sources.inputs import read_input, stream_input
from logscope.sources.store import Store

# Default reference time for queries that depend on the current time.
AS_OF = datetime(2025, 6, 11, 12, tzinfo=UTC)

TABLES = {
    "service_logs": schemas.INGESTED_LOG,
    "log_envelopes": schemas.ENVELOPE,
    "log_messages": schemas.BROKER_MESSAGE,
    "anomaly_reports": schemas.ANOMALY_REPORT,
    "incidents": schemas.INCIDENT,
    "incident_envelopes": schemas.ENVELOPE,
    "model_responses": schemas.MODEL_RESPONSE,
    "log_repairs": schemas.REPAIR,
    "incident_repairs": schemas.REPAIR,
}

_FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a snapshot table using its declared schema."""
    return read_input(spark, f"{folder}/{table_name}.parquet", TABLES[table_name])


def messages(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table of JSON messages with enough partitions to parse it on all cores."""
    return ensure_parallelism(read_table(spark, folder, table_name))


def read_table_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a snapshot table as a file stream, for jobs that do not depend on row order."""
    return stream_input(
        spark,
        f"{folder}/{table_name}.parquet",
        TABLES[table_name],
        files_per_batch=_FILES_PER_BATCH,
    )


def logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the snapshot's log table."""
    return read_table(spark, folder, "service_logs")


def incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the snapshot's incident table."""
    return read_table(spark, folder, "incidents")


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared checkpoint folder."""
    return Store(spark, new_work_folder(spark))


def create_store_with_incidents(spark: SparkSession, folder: str) -> Store:
    """Create a store seeded with the snapshot's incidents."""
    store = create_empty_store(spark)
    store.incidents.upsert(incidents(spark, folder))
    return store


def create_store_with_logs(spark: SparkSession, folder: str) -> Store:
    """Create a store seeded with the snapshot's logs."""
    store = create_empty_store(spark)
    store.logs.append(logs(spark, folder))
    return store
