"""Analysis jobs: collect evidence, run an analyzer and merge the responses into the incident table."""

import math
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    sha2,
    when,
    xxhash64,
)

from logscope.functions.times import timestamp_literal, utc_date
from logscope.operators import analysis, traces
from logscope.operators.evidence import collect_evidence, evidence_changes
from logscope.operators.incidents import (
    build_analysis_requests,
    count_requests,
    incident_windows,
)
from logscope.operators.inference import Analyzer, TextModel, make_model_analyzer
from logscope.operators.joins import fits_broadcast
from logscope.schemas import COMPLETED, FAILED, PENDING, TEXT, build_schema
from logscope.session import materialize, new_work_folder
from logscope.sources import files
from logscope.sources.log_table import DayRanges, Logs, LogTable
from logscope.sources.store import Store
from logscope.sources.tables import AppendTable

CALL_FAILED = "CALL_FAILED"
NOT_FOUND = "NOT_FOUND"
SKIPPED = "SKIPPED"

_BATCH_CALLS_PER_CORE = 2000
_REQUEUED = "requeued"


def run_cached_inference(
    prompts: DataFrame,
    analyzer: Analyzer,
    cache_table: AppendTable,
    calls_per_load: int | None = None,
) -> DataFrame:
    """Add ``answer`` and ``call_error`` to ``prompts``, calling the analyzer only on cache misses.

    The cache key is ``id`` and ``question_key``. Responses are persisted before they are read, so later actions and
    restarts do not repeat paid calls. They are written in batches of about ``calls_per_load`` (default: 2,000 per
    core), so an interruption loses at most one batch. Failed calls are also stored, but are retried on the next run.
    """
    key_columns = ["id", "question_key"]
    prompts = materialize(prompts)
    successful_calls = (
        cache_table.read()
        .filter(isnotnull("answer"))
        .select(*key_columns, "answer", "call_error")
    )
    requested_keys = prompts.select(*key_columns)
    if cache_table.loads() and fits_broadcast(requested_keys):
        requested_keys = broadcast(requested_keys)
    cache_hits = materialize(
        successful_calls.join(requested_keys, key_columns, "left_semi").dropDuplicates(
            key_columns
        )
    )
    batch_size = (
        calls_per_load
        or _BATCH_CALLS_PER_CORE * cache_table.spark.sparkContext.defaultParallelism
    )
    loads = [
        cache_table.append(analyzer(batch))
        for batch in _split_into_batches(
            prompts.join(cache_hits, key_columns, "left_anti"), batch_size
        )
    ]
    return prompts.join(
        cache_hits.union(cache_table.read(loads).select(cache_hits.columns)),
        key_columns,
    )


def _split_into_batches(prompts: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Split prompts into batches. Multiple batches are staged as partitions so that each reads only its own files."""
    spark = prompts.sparkSession
    num_batches = math.ceil(prompts.count() / batch_size)
    if num_batches == 1:
        yield prompts
    elif num_batches > 1:
        staging_dir = new_work_folder(spark)
        batched = prompts.withColumn("wave", pmod(xxhash64("id"), lit(num_batches)))
        batched.hint("rebalance", "wave").write.partitionBy("wave").parquet(staging_dir)
        for name in files.list_names(spark, staging_dir):
            if name.startswith("wave="):
                yield spark.read.schema(prompts.schema).parquet(f"{staging_dir}/{name}")


def answer_prompts(
    prompts: DataFrame, model: TextModel, cache_table: AppendTable
) -> DataFrame:
    """Return the ``answer`` and a ``failed`` flag for each ``id`` and ``prompt``, calling the model on cache misses."""
    responses = run_cached_inference(
        prompts.withColumn("question_key", sha2("prompt", 256)),
        make_model_analyzer(model),
        cache_table,
    )
    return responses.select(
        "id", "answer", isnull("answer").alias("failed"), "call_error"
    )


def analyze(
    incidents: DataFrame, logs: Logs, store: Store, analyzer: Analyzer, as_of: datetime
) -> DataFrame:
    """Analyze ``incidents`` (current rows from the store, including their revision) and upsert the results.

    Returns their evidence with ``top_message`` and an ``outcome``: COMPLETED, FAILED for an unparseable response, or
    CALL_FAILED, which leaves the incident unchanged. Responses are cached per incident revision: each is reused
    until it has been merged, and a later analysis makes a new call.
    """
    evidence = collect_evidence(
        _read_incident_logs(incidents, logs, as_of), incidents, as_of, keep=["revision"]
    )
    prompts = analysis.build_analysis_prompts(evidence).withColumns(
        {
            "question_key": col("revision").cast("string"),
            "top_message": get("top_errors", 0)["message"],
        }
    )
    responses = materialize(
        analysis.parse_analyses(
            run_cached_inference(prompts, analyzer, store.answers)
        ).drop("prompt")
    )
    response_columns = {
        "incident_id": col("id"),
        "responded_at": timestamp_literal(as_of),
        "response_id": lit(0),
    }
    # Model calls are slow, so re-read the incidents to preserve concurrent updates.
    latest_incidents = store.incidents.current(among=responses)
    store.incidents.upsert(
        analysis.apply_analyses(
            latest_incidents, responses.withColumns(response_columns)
        )
    )
    outcome = (
        when(isnull("answer"), CALL_FAILED)
        .when(col("parsed"), COMPLETED)
        .otherwise(FAILED)
    )
    return responses.select(*evidence.columns, "top_message", outcome.alias("outcome"))


def analyze_pending(
    logs: Logs, store: Store, analyzer: Analyzer, as_of: datetime
) -> DataFrame:
    """Run :func:`analyze` on every incident whose ``ai_status`` is PENDING."""
    pending = store.incidents.current(with_revision=True).filter(
        col("ai_status") == PENDING
    )
    return analyze(materialize(pending), logs, store, analyzer, as_of)


def analyze_requested(
    events: DataFrame | Sequence[str],
    logs: Logs,
    store: Store,
    analyzer: Analyzer,
    as_of: datetime,
    *,
    skip_completed: bool = False,
    load: str | None = None,
) -> DataFrame:
    """Run :func:`analyze` on each distinct incident in the events' ``incident_id`` column or in a list of ids.

    Returns each id with its ``requests``, ``top_message`` and ``outcome``, which can also be SKIPPED or NOT_FOUND.
    Ids that were not found are recorded in the store, and no incident is created for them.
    """
    if not isinstance(events, DataFrame):
        events = store.spark.createDataFrame(
            [(incident_id,) for incident_id in events], build_schema(incident_id=TEXT)
        )
    request_counts = count_requests(events)
    requested = materialize(
        request_counts.join(
            store.incidents.current(request_counts, with_revision=True), "id", "left"
        )
    )
    incident_exists = isnotnull("revision")
    store.unknown_incidents.append(
        requested.filter(~incident_exists).withColumn(
            "reported_at", timestamp_literal(as_of)
        ),
        load,
    )

    should_analyze = (
        incident_exists & ~col("ai_status").eqNullSafe(COMPLETED)
        if skip_completed
        else incident_exists
    )
    results = analyze(
        requested.filter(should_analyze), logs, store, analyzer, as_of
    ).select("id", "outcome", "top_message")
    outcome = coalesce("outcome", when(incident_exists, SKIPPED).otherwise(NOT_FOUND))
    return requested.join(results, "id", "left").select(
        "id", "requests", outcome.alias("outcome"), "top_message"
    )


def apply_responses(responses: DataFrame, store: Store) -> None:
    """Merge a backlog of recorded model responses into the incident table. The merge is idempotent."""
    store.incidents.upsert(
        analysis.apply_analyses(
            store.incidents.current(), analysis.parse_analyses(responses)
        )
    )


def update_impacted_services(
    logs: DataFrame, store: Store, as_of: datetime
) -> DataFrame:
    """Compute and return the impacted services of every incident, upserting only the rows that changed."""
    incidents = store.incidents.current()
    impacted = materialize(traces.impacted_services(logs, incidents, as_of))
    joined = incidents.withColumnRenamed("impacted_services", "stored").join(
        impacted, "id"
    )
    store.incidents.upsert(
        joined.filter(~col("impacted_services").eqNullSafe(col("stored")))
    )
    return impacted


def requeue_stale_analyses(logs: Logs, store: Store, as_of: datetime) -> DataFrame:
    """Requeue completed incidents for analysis when late-arriving logs have changed their top errors.

    They become PENDING and keep their analysis until it is replaced. Events are published after the upsert because the
    analyzer skips completed incidents; events left unpublished by an interrupted run are also sent. Returns the
    :func:`~logscope.operators.evidence.evidence_changes` of all analyses that were completed before ``as_of``.
    """
    is_completed = (col("ai_status") == COMPLETED) & (
        col("updated_at") < timestamp_literal(as_of)
    )
    completed = materialize(store.incidents.current().filter(is_completed))
    changes = materialize(
        evidence_changes(_read_incident_logs(completed, logs, as_of), completed, as_of)
    )
    stale = store.incidents.current(among=changes.filter("new_groups > 0"))
    requeued = stale.withColumns(
        {"ai_status": lit(PENDING), "updated_at": timestamp_literal(as_of)}
    )
    store.incidents.upsert(requeued, f"{_REQUEUED}.{uuid.uuid4().hex}")

    published_loads = {load.name for load in store.events.loads()}
    for load in store.incidents.loads():
        if load.name.startswith(f"{_REQUEUED}.") and load.name not in published_loads:
            store.events.append(
                build_analysis_requests(
                    store.incidents.read([load]), col("updated_at")
                ),
                load.name,
            )
    return changes


def _read_incident_logs(incidents: DataFrame, logs: Logs, as_of: datetime) -> DataFrame:
    return (
        logs.read_days(_get_incident_day_ranges(incidents, as_of))
        if isinstance(logs, LogTable)
        else logs
    )


def _get_incident_day_ranges(incidents: DataFrame, as_of: datetime) -> DayRanges:
    """Return the date ranges covering the incidents' logs. Collects one row per distinct start date to the driver."""
    day_ranges = (
        incident_windows(incidents, as_of)
        .groupBy(utc_date("start_ts"))
        .agg(F.max(utc_date("end_ts")))
    )
    return [(first, last) for first, last in day_ranges.collect()]
