"""Running aggregates over a log stream. Late data is never dropped, so the output tables hold the state."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, try_divide, unix_micros
from pyspark.sql.streaming import StreamingQuery

from logscope.functions.times import MINUTE, add_micros
from logscope.operators.evidence import evidence_totals
from logscope.operators.rollups import (
    BURST_GAP_MINUTES,
    MIN_BURST_ERRORS,
    burst_fragments,
    merge_bursts,
)
from logscope.session import materialize
from logscope.sources.log_table import Logs
from logscope.sources.store import Store
from logscope.streaming.runner import Progress


def stream_incident_evidence(
    logs: Logs, incidents: DataFrame, store: Store, progress: Progress, as_of: datetime
) -> StreamingQuery:
    """Incrementally update each incident's log totals. Read them with :func:`read_current_evidence`."""
    table = store.incident_evidence

    def upsert_totals(batch: DataFrame, load_name: str) -> None:
        deltas = materialize(evidence_totals(batch, incidents, as_of))
        combined = table.current(among=deltas).unionByName(deltas)
        table.upsert(
            combined.groupBy("id").agg(
                *(F.sum(c).alias(c) for c in deltas.drop("id").columns)
            ),
            load_name,
        )

    return progress.follow(
        logs, ["service", "ts", "severity", "latency_ms", "ingested_at"], upsert_totals
    )


def read_current_evidence(store: Store) -> DataFrame:
    """Return log and error counts, errors arriving after creation, and mean latency for each incident with logs."""
    avg_latency = try_divide("latency_sum", "latency_count").alias("avg_latency")
    return store.incident_evidence.current().select(
        "id", "log_count", "error_count", "late_errors", avg_latency
    )


def stream_error_bursts(
    logs: Logs, store: Store, progress: Progress, gap_minutes: int = BURST_GAP_MINUTES
) -> StreamingQuery:
    """Incrementally update each service's error bursts. Read them with :func:`read_current_bursts`.

    Each micro-batch is merged with the stored bursts it could overlap or extend. A late error may move a burst's
    start or merge two bursts; the superseded burst is soft-deleted by upserting it with an error count of zero.
    """
    gap = gap_minutes * MINUTE
    key = store.error_bursts.key

    def upsert_bursts(batch: DataFrame, load_name: str) -> None:
        fragments = materialize(burst_fragments(batch, gap_minutes))
        time_bounds = fragments.groupBy("service").agg(
            add_micros(F.min("start_ts"), -gap).alias("earliest"),
            add_micros(F.max("end_ts"), gap).alias("latest"),
        )
        # A burst's end_ts only increases, or becomes null on soft delete, so the scan can safely skip older bursts.
        earliest = timestamp_micros(
            lit(time_bounds.agg(F.min(unix_micros("earliest"))).first()[0])
        )
        candidate_bursts = (
            store.error_bursts.current(
                where=col("end_ts").isNull() | (col("end_ts") >= earliest)
            )
            .join(time_bounds, "service")
            .filter("error_count > 0 AND end_ts >= earliest AND start_ts <= latest")
            .select(*fragments.columns)
        )
        merged_bursts = merge_bursts(candidate_bursts.union(fragments), gap_minutes)
        changes = (
            merged_bursts.join(
                candidate_bursts.select(*key, col("error_count").alias("stored")),
                key,
                "full",
            )
            .fillna(0, ["error_count", "stored"])
            .filter("error_count != stored")
        )
        store.error_bursts.upsert(changes, load_name)

    return progress.follow(logs, ["service", "ts", "severity"], upsert_bursts)


def read_current_bursts(store: Store, min_errors: int = MIN_BURST_ERRORS) -> DataFrame:
    """Return bursts with at least ``min_errors`` errors, including ongoing ones."""
    return store.error_bursts.current().filter(col("error_count") >= max(min_errors, 1))
