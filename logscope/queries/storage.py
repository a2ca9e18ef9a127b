"""Queries that write, read and maintain the date-partitioned log table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from logscope.functions.logs import is_error
from logscope.functions.times import Period
from logscope.plans import maintenance
from logscope.queries.snapshot import (
    AS_OF,
    create_empty_store,
    logs,
    messages,
    create_store_with_logs,
)
from logscope.schemas import LOG_COLUMNS
from logscope.sources.store import Store


def write_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Append the logs in one batch per ingestion date and return statistics for each date partition."""
    table = create_empty_store(spark).logs
    for batch_name, batch_df in maintenance.split_into_daily_loads(logs(spark, folder)):
        table.append(batch_df, batch_name)
    counts = count("*").alias("log_count"), count_if(is_error()).alias("error_count")
    return (
        table.read()
        .groupBy("log_date")
        .agg(*counts, F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


def scan_logs(
    spark: SparkSession,
    folder: str,
    period: Period = Period(AS_OF - timedelta(hours=18), AS_OF),
    service: str | None = "edge-router",
) -> DataFrame:
    """Scan a time range of the log table for one service, or for all services if ``service`` is ``None``."""
    return (
        create_store_with_logs(spark, folder)
        .logs.scan(period, service)
        .select(*LOG_COLUMNS)
    )


def error_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Write a log table with recomputed error signatures and return each row's old and new signature."""
    updated_logs = maintenance.recompute_log_signatures(
        logs(spark, folder), create_empty_store(spark).logs
    )
    return updated_logs.select(
        "ts", "service", "message", "old_signature", "error_signature"
    )


def merge_minute_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the logs into the per-minute rollup in one batch per ingestion date and return the result."""
    rollup = create_empty_store(spark).minute_rollup
    for batch_name, batch_df in maintenance.split_into_daily_loads(logs(spark, folder)):
        maintenance.merge_minute_rollup(batch_df, rollup, batch_name)
    return rollup.current()


def compact_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the logs, compact them into a few files per date partition and return the resulting table."""
    table = create_empty_store(spark).logs
    maintenance.compact_into(logs(spark, folder), table)
    return table.read().select(*LOG_COLUMNS, "ingested_at", "log_date", "copies")


def archive_old_logs(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    retention: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Archive partitions past the retention period and return statistics per date, service and storage ``tier``."""
    store = create_store_with_logs(spark, folder)
    maintenance.archive_old_logs(store.logs, store.archive, as_of, retention)
    return (
        _read_all_tiers(store)
        .groupBy("log_date", "service", "tier")
        .agg(
            count("*").alias("log_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def maintain_log_store(
    spark: SparkSession, folder: str, retention: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Run maintenance at the end of each day with incoming envelopes and return every record with its ``tier``."""
    store = create_empty_store(spark)
    envelopes = messages(spark, folder, "log_envelopes")
    for day in maintenance.collect_distinct_days(envelopes, "received_at"):
        maintenance.maintain_log_store(envelopes, store, day.end, retention)
    return _read_all_tiers(store).select(
        "delivery_id", *LOG_COLUMNS, "log_date", "tier", "copies"
    )


def _read_all_tiers(store: Store) -> DataFrame:
    live_logs = store.logs.read().withColumn("tier", lit("live"))
    return live_logs.unionByName(
        store.archive.read().withColumn("tier", lit("archive"))
    )
