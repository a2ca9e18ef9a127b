"""Streaming analysis of incidents as their events arrive.

Completed incidents are skipped, so duplicate events and micro-batches retried after a restart do not trigger
another model call for them.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from logscope.functions.times import timestamp_literal
from logscope.operators.inference import Analyzer
from logscope.operators.ingest import (
    filter_valid,
    check_incident_envelopes,
    dead_letters,
    parse_incident_events,
)
from logscope.plans.analysis import analyze_requested
from logscope.plans.ingest import INCIDENT_FEED
from logscope.schemas import ENVELOPE
from logscope.session import materialize, ensure_parallelism
from logscope.sources.log_table import Logs
from logscope.sources.store import Store
from logscope.streaming.runner import Progress


def stream_analysis(
    envelopes: DataFrame | None,
    logs: Logs,
    store: Store,
    analyzer: Analyzer,
    progress: Progress,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
) -> StreamingQuery:
    """Analyze the incidents referenced by a stream of push ``envelopes``, or by the store's events if it is None.

    Pass ``logs`` as a table so that each micro-batch sees newly stored rows. Invalid events go to the dead-letter
    table, and IDs with no matching incident go to the unknown incidents table.
    """

    def analyze_batch(batch: DataFrame, load_name: str) -> None:
        now, batch = clock(), ensure_parallelism(batch)
        events = materialize(
            _parse_event_lines(batch, now)
            if envelopes is None
            else check_incident_envelopes(batch)
        )
        store.dead_letters.append(dead_letters(events, INCIDENT_FEED), load_name)
        analyze_requested(
            filter_valid(events),
            logs,
            store,
            analyzer,
            now,
            skip_completed=True,
            load=load_name,
        )

    return progress.start(
        store.events.stream_lines() if envelopes is None else envelopes, analyze_batch
    )


def _parse_event_lines(lines: DataFrame, now: datetime) -> DataFrame:
    envelopes = lines.select(
        timestamp_literal(now).alias("received_at"), col("value").alias("body")
    ).to(ENVELOPE)
    return parse_incident_events(envelopes.withColumn("payload", col("body")))
