"""End-to-end pipeline from raw envelopes to analyzed incidents."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logscope.operators.incidents import build_analysis_requests
from logscope.operators.inference import Analyzer
from logscope.plans.analysis import analyze
from logscope.plans.detection import backfill_incidents
from logscope.plans.ingest import ingest_logs
from logscope.rules import ERROR_RULE, Rule
from logscope.schemas import PENDING
from logscope.session import materialize
from logscope.sources.store import Store


def envelopes_to_analyses(
    envelopes: DataFrame,
    store: Store,
    analyzer: Analyzer,
    as_of: datetime,
    rules: Sequence[Rule] = (ERROR_RULE,),
) -> None:
    """Ingest envelopes, run detection for every minute, publish incident events and analyze those incidents.

    Each stage reads the previous stage's stored output and skips completed work, so the job resumes after an
    interruption and is idempotent for the same input.
    """
    ingest_logs(envelopes, store)
    logs = store.logs.read()
    backfill_incidents(logs, store, rules=rules)

    unnotified = store.incidents.current().join(
        _read_notified_incident_ids(store), "id", "left_anti"
    )
    store.events.append(build_analysis_requests(unnotified, col("created_at")))

    notified = store.incidents.current(
        among=_read_notified_incident_ids(store), with_revision=True
    )
    analyze(
        materialize(notified.filter(col("ai_status") == PENDING)),
        logs,
        store,
        analyzer,
        as_of,
    )


def _read_notified_incident_ids(store: Store) -> DataFrame:
    return store.events.read().select(col("incident_id").alias("id"))
