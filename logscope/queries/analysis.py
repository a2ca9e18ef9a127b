"""Queries for prompts, model responses and analysis jobs. Model calls are replayed from the snapshot's responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.learning.precedents import build_precedent_analyst
from logscope.operators import analysis, feeds
from logscope.operators.analysis import ANALYSIS_COLUMNS, RESPONSE_COLUMNS
from logscope.operators.evidence import collect_evidence
from logscope.operators.inference import Analyzer, quoting_analyst, make_replay_analyzer
from logscope.plans import analysis as jobs
from logscope.plans import end_to_end
from logscope.plans.ingest import receive_incident_events
from logscope.queries.snapshot import (
    AS_OF,
    create_empty_store,
    incidents,
    logs,
    messages,
    create_store_with_incidents,
    read_table,
    read_table_stream,
)
from logscope.streaming import analysis as streams
from logscope.streaming.runner import Progress


def analysis_prompts(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the analysis prompt for each incident."""
    evidence = collect_evidence(logs(spark, folder), incidents(spark, folder), as_of)
    return analysis.build_analysis_prompts(evidence).select(
        "id", "window_text", "error_lines", "prompt"
    )


def parse_analyses(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the structured analysis, if any, from each recorded response."""
    parsed = analysis.parse_analyses(messages(spark, folder, "model_responses"))
    return parsed.select("response_id", "incident_id", "parsed", *RESPONSE_COLUMNS)


def model_call_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the recorded model calls per hour by outcome: failed, unusable or usable."""
    return feeds.model_call_report(
        analysis.parse_analyses(messages(spark, folder, "model_responses"))
    )


def apply_analyses(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all recorded responses and return every incident's analysis."""
    store = create_store_with_incidents(spark, folder)
    jobs.apply_responses(messages(spark, folder, "model_responses"), store)
    return store.incidents.current().select("id", *ANALYSIS_COLUMNS)


def mark_analysis_failed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incidents with an unparseable response, updated from the latest such response."""
    parsed = analysis.parse_analyses(messages(spark, folder, "model_responses"))
    return analysis.mark_analysis_failed(incidents(spark, folder), parsed).select(
        "id", *ANALYSIS_COLUMNS
    )


def analyze_incidents(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Analyze pending incidents and return the stored results with a summary of their evidence."""
    store = create_store_with_incidents(spark, folder)
    results = jobs.analyze_pending(
        logs(spark, folder), store, _load_replay_analyzer(spark, folder), as_of
    )
    stored = store.incidents.current().select("id", *ANALYSIS_COLUMNS)
    return results.select("id", "top_message", "avg_latency").join(stored, "id")


def analyze_from_precedents(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Analyze pending incidents using past analyses instead of a model, and return the stored results."""
    store = create_store_with_incidents(spark, folder)
    logs_df = logs(spark, folder)
    results = jobs.analyze_pending(
        logs_df,
        store,
        build_precedent_analyst(logs_df, store.incidents.current(), as_of),
        as_of,
    )
    return store.incidents.current(among=results).select("id", *ANALYSIS_COLUMNS)


def analyze_requested_incidents(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Analyze each incident requested by an envelope and return its outcome and updated state."""
    store = create_store_with_incidents(spark, folder)
    events = receive_incident_events(
        messages(spark, folder, "incident_envelopes"), store
    )
    analyzer = _load_replay_analyzer(spark, folder)
    results = jobs.analyze_requested(
        events, logs(spark, folder), store, analyzer, as_of
    )
    stored = store.incidents.current().select(
        "id", "ai_status", "ai_summary", "ai_raw_response", "updated_at"
    )
    return results.join(stored, "id", "left")


def stream_analysis(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream the incident envelopes and return all incidents, with the top error for those that were analyzed."""
    store = create_store_with_incidents(spark, folder)
    envelopes = read_table_stream(spark, folder, "incident_envelopes")
    progress = Progress.of(store, "analysis")
    analyzer = _load_replay_analyzer(spark, folder)
    streams.stream_analysis(
        envelopes, logs(spark, folder), store, analyzer, progress, lambda: as_of
    ).awaitTermination()
    top_messages = (
        store.answers.read()
        .groupBy("id")
        .agg(F.max("top_message").alias("top_message"))
    )
    return (
        store.incidents.current()
        .join(top_messages, "id", "left")
        .select("id", "top_message", *ANALYSIS_COLUMNS)
    )


def requeue_stale_analyses(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Requeue stale analyses and return each completed analysis's late-data evidence changes and resulting status."""
    store = create_store_with_incidents(spark, folder)
    changes = jobs.requeue_stale_analyses(logs(spark, folder), store, as_of)
    return changes.join(
        store.incidents.current().select("id", "ai_status", "updated_at"), "id"
    )


def envelopes_to_analyses(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the incidents detected from the log envelopes alone, each summarized by its most frequent error."""
    store = create_empty_store(spark)
    end_to_end.envelopes_to_analyses(
        messages(spark, folder, "log_envelopes"), store, quoting_analyst, as_of
    )
    return store.incidents.current().select(
        "id",
        "service",
        "severity",
        "start_ts",
        "end_ts",
        "error_count",
        "ai_status",
        "ai_summary",
    )


def _load_replay_analyzer(spark: SparkSession, folder: str) -> Analyzer:
    return make_replay_analyzer(read_table(spark, folder, "model_responses"))
