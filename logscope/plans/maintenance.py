"""Log table maintenance: loading, signature recomputation, rollups, compaction and archiving."""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from logscope.functions.times import (
    SECOND,
    Period,
    to_utc,
    time_bucket_index,
    start_of_day,
    utc_date,
    within_any,
)
from logscope.operators.rollups import merge_rollups, deduplicate_logs, minute_rollup
from logscope.operators.signatures import error_signatures
from logscope.plans.ingest import ingest_logs
from logscope.rules import NOVELTY_RULE
from logscope.schemas import STORED_LOG
from logscope.session import materialize, session_setting
from logscope.sources.log_table import LogTable
from logscope.sources.store import Store
from logscope.sources.tables import KeyedTable, empty_dataframe

_ONE_DAY = timedelta(days=1)
_PENDING_ARCHIVE = "leaving"
# Row count above which a one-second bucket may be skewed by duplicates, and the maximum number of such buckets handled.
_STORM_ROWS, _STORMS = 500_000, 1000


def collect_distinct_days(rows: DataFrame, timestamp_col: str) -> list[Period]:
    """Return the distinct UTC days in a timestamp column, oldest first. Collects one row per day to the driver."""
    days = sorted(
        day for (day,) in rows.select(utc_date(timestamp_col)).distinct().collect()
    )
    return [
        Period(
            start_of_day(day), None if day == date.max else start_of_day(day + _ONE_DAY)
        )
        for day in days
    ]


def split_into_daily_loads(logs: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Split a completed log export by the UTC day of ``ingested_at``, oldest first, with a load name for each day.

    Each load is a range filter, which skips the files and row groups of other days.
    """
    for day in collect_distinct_days(logs, "ingested_at"):
        yield f"ingested.{day.start.date()}", logs.filter(
            day.contains(col("ingested_at"))
        )


def recompute_log_signatures(logs: DataFrame, target: LogTable) -> DataFrame:
    """Write ``logs`` to a new log table with recomputed signatures, e.g. after the masking rule changes.

    Returns the rows with both ``old_signature`` and the new signature, so existing references can be migrated.
    """
    recomputed = error_signatures(
        logs.withColumn("old_signature", col("error_signature"))
    )
    target.append(recomputed, "resigned")
    return recomputed


def merge_minute_rollup(logs: DataFrame, rollup: KeyedTable, load: str) -> None:
    """Merge one load of logs into the per-minute rollup. Idempotent for a given load name.

    Only the affected days are read and only the affected minutes are upserted, so late-arriving rows are cheap.
    """
    incoming = materialize(minute_rollup(logs))
    existing = rollup.current(
        among=incoming,
        where=within_any(col("minute"), collect_distinct_days(incoming, "minute")),
    )
    rollup.upsert(merge_rollups(existing, incoming), load)


def update_minute_rollup(table: LogTable, rollup: KeyedTable) -> None:
    """Merge a log table's unprocessed loads into the rollup. Counts reflect the rows as originally appended."""
    merged_loads = {load.name for load in rollup.loads()}
    for load in table.additions():
        if load.tag not in merged_loads:
            merge_minute_rollup(table.read([load]), rollup, load.tag)


def compact_into(logs: DataFrame, target: LogTable) -> None:
    """Deduplicate ``logs`` and write them to a new log table with few files per day."""
    with _prefer_large_files(target):
        target.append(compacted(logs), "compacted")


def compact_days(
    table: LogTable, first: date = date.min, last: date = date.max
) -> None:
    """Compact a range of days in place. Readers see the old files until the new ones are complete.

    Days that an interrupted job started archiving are skipped, because the archive may already contain their rows.
    """
    if pending_archive := _get_pending_archive(table):
        first = max(first, pending_archive[0] + _ONE_DAY)
    if (loads := table.loads()) and first <= last:
        with _prefer_large_files(table):
            table.replace_days(
                first,
                last,
                loads[-1].sequence,
                compacted(table.read_days([(first, last)], loads)),
            )


def compacted(logs: DataFrame) -> DataFrame:
    """Deduplicate logs into balanced range partitions sorted by time, so scans can skip most of a day's files.

    Duplicates share a timestamp and land in the same partition, so one shuffle is enough. Seconds with very high row
    counts are deduplicated map-side first, since their duplicates would otherwise skew a single task.
    """
    rows = logs.to(STORED_LOG)
    second_bucket = time_bucket_index("ts", SECOND)
    skewed_counts = (
        rows.groupBy(second_bucket)
        .count()
        .filter(col("count") > _STORM_ROWS)
        .orderBy(desc("count"))
    )
    if skewed_buckets := [bucket for bucket, _ in skewed_counts.take(_STORMS)]:
        rows = rows.filter(~second_bucket.isin(skewed_buckets)).union(
            deduplicate_logs(rows.filter(second_bucket.isin(skewed_buckets))).to(
                STORED_LOG
            )
        )
    deduplicated = deduplicate_logs(
        rows.repartitionByRange("ts", "service", "trace_id", "latency_ms")
    )
    return deduplicated.withColumn("log_date", utc_date("ts")).sortWithinPartitions(
        "log_date", "ts"
    )


def archive_old_logs(
    live: LogTable,
    archive: LogTable,
    as_of: datetime,
    retention: timedelta = NOVELTY_RULE.lookback,
) -> None:
    """Archive the days that ended at least ``retention`` ago (default: the longest lookback).

    A marker in the live table first records which rows to archive. They are committed to the archive before being
    dropped, and the next run completes an interrupted one. Late-arriving rows for an archived day stay in the live
    table until the next run. The dropped files are listed by ``live.obsolete_folders()``.
    """
    _complete_pending_archive(live, archive)
    cutoff_date = (to_utc(as_of) - retention).date() - _ONE_DAY
    if not live.read_days([(date.min, cutoff_date)]).isEmpty():
        live.append(
            empty_dataframe(live.spark, STORED_LOG),
            f"{_PENDING_ARCHIVE}.{cutoff_date}.{live.loads()[-1].sequence}",
        )
        _complete_pending_archive(live, archive)


def maintain_log_store(
    envelopes: DataFrame,
    store: Store,
    as_of: datetime,
    retention: timedelta = NOVELTY_RULE.lookback,
) -> None:
    """Run one maintenance cycle: ingest new envelopes received before ``as_of``, archive old days and deduplicate.

    Only days with new rows are rewritten in either tier. Late-arriving rows for an archived day are deduplicated
    against the archive, and repeating a cycle changes no rows.
    """
    ingest_logs(envelopes.filter(Period(end=as_of).contains(col("received_at"))), store)
    archive_old_logs(store.logs, store.archive, as_of, retention)
    for table in (store.logs, store.archive):
        for first, last in table.changed_days():
            compact_days(table, first, last)


def _get_pending_archive(live: LogTable) -> tuple[date, int] | None:
    """Return the cutoff date and last load sequence of rows marked for archiving but not yet dropped, if any."""
    markers = [
        load.name.split(".")
        for load in live.loads()
        if load.name.startswith(f"{_PENDING_ARCHIVE}.")
    ]
    if not markers:
        return None
    pending_archive = date.fromisoformat(markers[-1][1]), int(markers[-1][2])
    return None if live.has_replaced(date.min, *pending_archive) else pending_archive


def _complete_pending_archive(live: LogTable, archive: LogTable) -> None:
    if pending_archive := _get_pending_archive(live):
        cutoff_date, max_sequence = pending_archive
        expired_logs = live.read_days(
            [(date.min, cutoff_date)],
            [load for load in live.loads() if load.sequence <= max_sequence],
        )
        archive.append(expired_logs, f"archived.{cutoff_date}.{max_sequence}")
        live.replace_days(date.min, cutoff_date, max_sequence)


def _prefer_large_files(table: LogTable) -> AbstractContextManager:
    return session_setting(
        table.spark, "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
    )
