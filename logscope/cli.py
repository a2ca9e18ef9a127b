"""CLI for running jobs and reports on a store. Results are printed as JSON lines or written as Parquet."""

import inspect
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logscope import rules, schemas
from logscope.chat_model import ChatModelClient
from logscope.functions.times import Period, to_utc
from logscope.learning import anomaly_scores, error_clusters, root_causes
from logscope.learning.precedents import build_precedent_analyst
from logscope.operators import (
    budgets,
    evidence,
    feeds,
    health,
    incidents,
    releases,
    replay,
    reports,
    rollups,
    signatures,
    similarity,
    sketches,
    traces,
)
from logscope.operators.analysis import parse_analyses
from logscope.operators.inference import Analyzer, make_model_analyzer, quoting_analyst
from logscope.operators.ingest import (
    filter_valid,
    check_incident_envelopes,
    decode_envelopes,
)
from logscope.operators.monitors import OverviewMonitor, monitor_for
from logscope.plans import (
    analysis,
    detection,
    end_to_end,
    ingest,
    maintenance,
    repairs,
    status,
)
from logscope.session import build_session
from logscope.sources.inputs import read_input, stream_input
from logscope.sources.store import Store
from logscope.streaming.analysis import stream_analysis
from logscope.streaming.ingest import stream_ingest, stream_ingest_once
from logscope.streaming.live import stream_ingest_to_incidents
from logscope.streaming.monitoring import (
    obsolete_state_folders,
    stream_incidents,
    stream_monitor,
)
from logscope.streaming.runner import Progress
from logscope.streaming.totals import stream_error_bursts, stream_incident_evidence

DETECTORS = {
    "errors": rules.ERROR_RULE,
    "errors-strict": rules.STRICT_ERROR_RULE,
    "latency": rules.LATENCY_RULE,
    "novelty": rules.NOVELTY_RULE,
}

# Operators whose required arguments are a subset of ``logs``, ``incidents``, ``as_of`` and ``include_future``.
REPORTS = {
    report.__name__: report
    for report in (
        *(
            reports.dashboard_snapshot,
            reports.overview_metrics,
            reports.service_severity_breakdown,
        ),
        *(reports.log_count, reports.latest_logs),
        *(reports.list_incidents, reports.incident_feed, reports.incident_daily_report),
        *(incidents.incident_episodes, incidents.audit_incidents),
        *(
            evidence.collect_evidence,
            evidence.incident_signature_lift,
            evidence.uncovered_errors,
        ),
        *(
            similarity.similar_incidents,
            root_causes.suggest_root_causes,
            error_clusters.cluster_error_messages,
        ),
        *(replay.rolling_anomalies, replay.threshold_backtest),
        *(replay.late_data_alert_changes, replay.incident_recovery),
        *(
            health.endpoint_health,
            health.silent_services,
            health.ingest_lag,
            health.log_quality_profile,
        ),
        *(releases.deploy_regressions, releases.incident_deploys, rollups.error_bursts),
        *(
            signatures.message_templates,
            signatures.signature_catalog,
            signatures.template_families,
        ),
        *(
            sketches.latency_percentile_rollup,
            sketches.approx_failed_traces,
            sketches.heavy_error_messages,
        ),
        *(traces.trace_summaries, traces.service_handoffs, traces.outage_groups),
        *(traces.failure_reach, traces.culprit_ranking),
        *(budgets.error_budgets, anomaly_scores.anomaly_scores),
    )
}


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 command-line argument into a UTC datetime."""
    return to_utc(datetime.fromisoformat(text))


_OPTIONS = {
    "source": {"help": "file or folder of input"},
    "target": {"help": "folder of the new log table"},
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "id": {"help": "an incident id"},
    "ids": {"nargs": "+", "help": "incident ids"},
    "status": {"choices": schemas.INCIDENT_STATES},
    "check": {"choices": ["latency", "novelty", "overview"]},
    "feed": {"choices": repairs.REPAIRABLE_FEEDS},
    "messages": {"help": "file or folder of pulled broker messages"},
    "--format": {
        "default": "parquet",
        "choices": ["parquet", "orc", "json"],
        "help": "format of the input",
    },
    "--as-of": {"type": utc_time, "help": "the time of the run (default: now)"},
    "--start": {
        "type": utc_time,
        "help": "first instant of the period (default: unbounded)",
    },
    "--end": {
        "type": utc_time,
        "help": "first instant after the period (default: unbounded)",
    },
    "--service": {"help": "only this service"},
    "--detectors": {"nargs": "+", "choices": DETECTORS, "default": ["errors"]},
    "--detector": {"choices": DETECTORS, "default": "errors"},
    "--include-future": {
        "action": "store_true",
        "help": "count future-dated rows as recent",
    },
    "--ids": {"nargs": "+", "help": "these incidents, whatever their state"},
    "--requests": {"help": "file or folder of push envelopes that name incidents"},
    "--model": {
        "help": "a model's name at --endpoint, or else a callable as package.module:name"
    },
    "--endpoint": {"help": "URL of a chat-completions endpoint"},
    "--key-variable": {
        "help": "environment variable on the executors that holds the endpoint's API key"
    },
    "--model-tasks": {"type": int, "help": "number of tasks that call the model"},
    "--precedents": {
        "action": "store_true",
        "help": "without a model, draft analyses from the earlier ones",
    },
    "--quote-errors": {
        "action": "store_true",
        "help": "without a model, take the commonest error as the summary",
    },
    "--first": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "first day (default: all)",
    },
    "--last": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "last day (default: all)",
    },
    "--retention-hours": {"type": float, "default": 24},
    "--every": {
        "help": "keep running and look for input this often, e.g. '1 minute' (default: catch up and end)"
    },
    "--patience-minutes": {
        "type": int,
        "help": "how far a feed may lag before detection goes on without it",
    },
    "--feeds-ended": {
        "action": "store_true",
        "help": "no more input will come, so close the last minutes too",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of printing it"
    },
}
_INPUT_OPTIONS = ("source", "--format")
_MODEL_OPTIONS = (
    "--model",
    "--endpoint",
    "--key-variable",
    "--model-tasks",
    "--quote-errors",
)

Command = Callable[[Store, Namespace], DataFrame | StreamingQuery | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


@_register_command("ingest", *_INPUT_OPTIONS)
def _ingest(store: Store, args: Namespace) -> None:
    """Ingest push envelopes into the log table or the dead-letter table."""
    ingest.ingest_logs(_read_envelopes(store, args.source, args), store)


@_register_command("replay", "feed", *_INPUT_OPTIONS)
def _replay(store: Store, args: Namespace) -> None:
    """Replay a feed's dead letters with repaired payloads, once per dead letter."""
    repairs.replay_dead_letters(
        read_input(store.spark, args.source, schemas.REPAIR, args.format),
        args.feed,
        store,
    )


@_register_command("dead-letters", "--output")
def _dead_letters(store: Store, args: Namespace) -> DataFrame:
    """Show the status of each dead letter: done, rejected again or awaiting repair."""
    return repairs.letter_states(store)


@_register_command("detect", "--as-of", "--detectors", "--include-future")
def _detect(store: Store, args: Namespace) -> DataFrame:
    """Run detectors once, store new incidents and publish events."""
    as_of = _resolve_as_of(args)
    detector_rules = _get_detector_rules(args)
    logs = store.logs.scan(
        Period(as_of - max(rule.lookback for rule in detector_rules))
    )
    return detection.detection_run(
        logs, store, as_of, detector_rules, include_future=args.include_future
    ).summary(as_of)


@_register_command("backfill", "--start", "--end", "--detectors", "--output")
def _backfill(store: Store, args: Namespace) -> DataFrame:
    """Backfill incidents for a period as if detection had run every minute."""
    return detection.backfill_incidents(
        store.logs.read(),
        store,
        Period(args.start, args.end),
        _get_detector_rules(args),
    ).inserted


@_register_command(
    "analyze",
    "--as-of",
    "--ids",
    "--requests",
    "--format",
    *_MODEL_OPTIONS,
    "--precedents",
    "--output"
)
def _analyze(store: Store, args: Namespace) -> DataFrame:
    """Analyze the requested incidents, or the pending ones by default."""
    analyzer = _build_analyst(store, args)
    events = args.ids
    if args.requests:
        events = ingest.receive_incident_events(
            _read_envelopes(store, args.requests, args), store
        )
    if events is None:
        return analysis.analyze_pending(
            store.logs, store, analyzer, _resolve_as_of(args)
        ).select("id", "outcome")
    return analysis.analyze_requested(
        events, store.logs, store, analyzer, _resolve_as_of(args)
    ).select("id", "outcome")


@_register_command("requeue-stale", "--as-of", "--output")
def _requeue_stale(store: Store, args: Namespace) -> DataFrame:
    """Requeue incidents for analysis if late-arriving logs changed their top errors."""
    return analysis.requeue_stale_analyses(
        store.logs, store, _resolve_as_of(args)
    ).filter("new_groups > 0")


@_register_command(
    "run-all", *_INPUT_OPTIONS, "--as-of", "--detectors", *_MODEL_OPTIONS
)
def _run_all(store: Store, args: Namespace) -> None:
    """Ingest logs, run detection for every minute, publish events and analyze incidents."""
    envelopes = _read_envelopes(store, args.source, args)
    end_to_end.envelopes_to_analyses(
        envelopes,
        store,
        _build_analyst(store, args),
        _resolve_as_of(args),
        _get_detector_rules(args),
    )


@_register_command("apply-responses", *_INPUT_OPTIONS)
def _apply_responses(store: Store, args: Namespace) -> None:
    """Merge recorded model responses into the incidents."""
    analysis.apply_responses(_read_responses(store, args), store)


@_register_command("reconcile", *_INPUT_OPTIONS, "--as-of", "--output")
def _reconcile(store: Store, args: Namespace) -> DataFrame:
    """Publish events for pending incidents that no delivered envelope references."""
    delivered = filter_valid(
        check_incident_envelopes(_read_envelopes(store, args.source, args))
    )
    return detection.reconcile_notifications(
        store.incidents.current(), delivered, store, _resolve_as_of(args)
    )


@_register_command("set-status", "status", "ids", "--as-of")
def _set_status(store: Store, args: Namespace) -> None:
    """Acknowledge, resolve or reopen incidents."""
    status.set_status(args.ids, args.status, store, _resolve_as_of(args))


@_register_command("resolve-recovered", "--as-of", "--output")
def _resolve_recovered(store: Store, args: Namespace) -> DataFrame:
    """Resolve open error-spike incidents whose service has recovered."""
    return status.resolve_recovered_incidents(
        store.logs.read(), store, _resolve_as_of(args)
    )


@_register_command("update-impact", "--as-of")
def _update_impact(store: Store, args: Namespace) -> None:
    """Update each incident with the services that failed in the same requests."""
    analysis.update_impacted_services(store.logs.read(), store, _resolve_as_of(args))


@_register_command("update-rollup")
def _update_rollup(store: Store, args: Namespace) -> None:
    """Merge newly loaded logs into the per-minute rollup."""
    maintenance.update_minute_rollup(store.logs, store.minute_rollup)


@_register_command("resign", "target")
def _resign(store: Store, args: Namespace) -> None:
    """Copy the log table with recomputed signatures."""
    maintenance.recompute_log_signatures(
        store.logs.read(), Store(store.spark, store.root, logs=args.target).logs
    )


@_register_command("compact", "--first", "--last")
def _compact(store: Store, args: Namespace) -> None:
    """Compact and deduplicate daily partitions of the log table."""
    maintenance.compact_days(store.logs, args.first, args.last)


@_register_command("archive", "--as-of", "--retention-hours")
def _archive(store: Store, args: Namespace) -> None:
    """Move old log partitions to the archive and list the newly obsolete folders."""
    with _print_newly_obsolete_folders(store):
        maintenance.archive_old_logs(
            store.logs,
            store.archive,
            _resolve_as_of(args),
            timedelta(hours=args.retention_hours),
        )


@_register_command("maintain", *_INPUT_OPTIONS, "--as-of", "--retention-hours")
def _maintain(store: Store, args: Namespace) -> None:
    """Ingest, archive and compact logs, then list the newly obsolete folders."""
    envelopes = _read_envelopes(store, args.source, args)
    retention = timedelta(hours=args.retention_hours)
    with _print_newly_obsolete_folders(store):
        maintenance.maintain_log_store(
            envelopes, store, _resolve_as_of(args), retention
        )


@_register_command("obsolete")
def _obsolete(store: Store, args: Namespace) -> None:
    """List table and streaming state folders that are no longer read."""
    for folder in store.obsolete_folders() + obsolete_state_folders(store):
        print(folder)


@_register_command("logs", "--start", "--end", "--service", "--output")
def _logs(store: Store, args: Namespace) -> DataFrame:
    """Show the log rows for a period."""
    return store.logs.scan(Period(args.start, args.end), args.service).select(
        *schemas.LOG_COLUMNS
    )


@_register_command("incident", "id")
def _incident(store: Store, args: Namespace) -> DataFrame:
    """Show one incident."""
    return reports.get_incident(store.incidents.current(), args.id)


@_register_command(
    "report", "name", "--as-of", "--start", "--end", "--include-future", "--output"
)
def _report(store: Store, args: Namespace) -> DataFrame:
    """Run a report on the incidents and on the logs for a period."""
    input_loaders = {
        "logs": lambda: store.logs.scan(Period(args.start, args.end)),
        "incidents": store.incidents.current,
        "as_of": lambda: _resolve_as_of(args),
        "include_future": lambda: args.include_future,
    }
    report_params = inspect.signature(REPORTS[args.name]).parameters
    return REPORTS[args.name](
        **{
            name: load()
            for name, load in input_loaders.items()
            if name in report_params
        }
    )


@_register_command("redeliveries", *_INPUT_OPTIONS, "--output")
def _redeliveries(store: Store, args: Namespace) -> DataFrame:
    """Report how often the messages in push envelopes were redelivered."""
    return feeds.redelivery_report(
        decode_envelopes(_read_envelopes(store, args.source, args))
    )


@_register_command("model-calls", *_INPUT_OPTIONS, "--output")
def _model_calls(store: Store, args: Namespace) -> DataFrame:
    """Report how many recorded model calls failed or returned unusable responses."""
    return feeds.model_call_report(parse_analyses(_read_responses(store, args)))


@_register_command("stream-ingest", *_INPUT_OPTIONS, "--every")
def _stream_ingest(store: Store, args: Namespace) -> StreamingQuery:
    """Ingest a stream of push envelopes."""
    return stream_ingest(
        _read_stream(store, args, schemas.ENVELOPE),
        store,
        _build_stream_progress(store, args),
    )


@_register_command("stream-ingest-once", *_INPUT_OPTIONS, "--every")
def _stream_ingest_once(store: Store, args: Namespace) -> StreamingQuery:
    """Ingest and deduplicate a stream of pulled broker messages."""
    return stream_ingest_once(
        _read_stream(store, args, schemas.BROKER_MESSAGE),
        store,
        _build_stream_progress(store, args),
    )


@_register_command(
    "stream-all",
    *_INPUT_OPTIONS,
    "messages",
    "--detector",
    "--every",
    "--patience-minutes",
    "--feeds-ended"
)
def _stream_all(store: Store, args: Namespace) -> None:
    """Ingest streams of push envelopes and pulled messages, and open incidents from the ingested rows."""
    envelopes = _read_stream(store, args, schemas.ENVELOPE)
    messages = stream_input(
        store.spark, args.messages, schemas.BROKER_MESSAGE, args.format
    )
    max_feed_lag = (
        None
        if args.patience_minutes is None
        else timedelta(minutes=args.patience_minutes)
    )
    timing_options = {
        "interval": args.every,
        "patience": max_feed_lag,
        "feeds_ended": args.feeds_ended,
    }
    if stream_ingest_to_incidents(
        envelopes, messages, store, DETECTORS[args.detector], **timing_options
    ):
        store.spark.streams.awaitAnyTermination()


@_register_command("stream-incidents", "--detector", "--every")
def _stream_incidents(store: Store, args: Namespace) -> StreamingQuery:
    """Run per-minute detection on rows appended to the log table and open incidents."""
    progress = _build_stream_progress(store, args, args.detector)
    return stream_incidents(store.logs, store, progress, DETECTORS[args.detector])


@_register_command("stream-monitor", "check", "--every")
def _stream_monitor(store: Store, args: Namespace) -> StreamingQuery:
    """Record per-minute alerts or dashboard metrics from rows appended to the log table."""
    monitor, output_table = {
        "latency": (monitor_for(rules.LATENCY_RULE), store.latency_alerts),
        "novelty": (monitor_for(rules.NOVELTY_RULE), store.novelty_alerts),
        "overview": (OverviewMonitor(), store.overview_history),
    }[args.check]
    return stream_monitor(
        store.logs,
        monitor,
        output_table.append,
        _build_stream_progress(store, args, args.check),
    )


@_register_command("stream-bursts", "--every")
def _stream_bursts(store: Store, args: Namespace) -> StreamingQuery:
    """Update the error bursts table as rows are appended to the log table."""
    return stream_error_bursts(store.logs, store, _build_stream_progress(store, args))


@_register_command("stream-evidence", "--as-of", "--every")
def _stream_evidence(store: Store, args: Namespace) -> StreamingQuery:
    """Aggregate log rows into evidence counts for the incidents that exist when the job starts."""
    existing_incidents = store.incidents.current()
    return stream_incident_evidence(
        store.logs,
        existing_incidents,
        store,
        _build_stream_progress(store, args),
        _resolve_as_of(args),
    )


@_register_command(
    "stream-analysis", "--requests", "--format", *_MODEL_OPTIONS, "--every"
)
def _stream_analysis(store: Store, args: Namespace) -> StreamingQuery:
    """Analyze incidents from the store's event stream or the given request stream."""
    requests = (
        stream_input(store.spark, args.requests, schemas.ENVELOPE, args.format)
        if args.requests
        else None
    )
    return stream_analysis(
        requests,
        store.logs,
        store,
        _build_analyst(store, args),
        _build_stream_progress(store, args),
    )


def _resolve_as_of(args: Namespace) -> datetime:
    return args.as_of or datetime.now(UTC)


def _get_detector_rules(args: Namespace) -> list[rules.Rule]:
    return [DETECTORS[name] for name in args.detectors]


def _build_analyst(store: Store, args: Namespace) -> Analyzer:
    if args.endpoint:
        if args.model is None:
            raise SystemExit("--endpoint needs the name of a --model")
        return make_model_analyzer(
            ChatModelClient(args.endpoint, args.model, args.key_variable),
            tasks=args.model_tasks,
        )
    if args.model:
        return make_model_analyzer(
            pkgutil.resolve_name(args.model), tasks=args.model_tasks
        )
    if args.precedents:
        return build_precedent_analyst(
            store.logs.read(), store.incidents.current(), _resolve_as_of(args)
        )
    if args.quote_errors:
        return quoting_analyst
    raise SystemExit(
        "Choose an analyst, such as a --model: analysed incidents are no longer pending"
    )


def _read_envelopes(store: Store, path: str, args: Namespace) -> DataFrame:
    return read_input(store.spark, path, schemas.ENVELOPE, args.format)


def _read_responses(store: Store, args: Namespace) -> DataFrame:
    return read_input(store.spark, args.source, schemas.MODEL_RESPONSE, args.format)


def _read_stream(store: Store, args: Namespace, schema: StructType) -> DataFrame:
    return stream_input(store.spark, args.source, schema, args.format)


@contextmanager
def _print_newly_obsolete_folders(store: Store) -> Iterator[None]:
    already_obsolete = set(store.obsolete_folders())
    yield
    for folder in sorted(set(store.obsolete_folders()) - already_obsolete):
        print(folder)


def _build_stream_progress(store: Store, args: Namespace, *suffixes: str) -> Progress:
    return Progress.of(store, "-".join([args.command, *suffixes]), args.every)


def build_parser() -> ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = ArgumentParser(
        prog="logscope",
        description="Log ingest, anomaly detection and incident analysis.",
    )
    parser.add_argument("--store", required=True, help="root folder of the tables")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, output=None, precedents=False)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    result = args.run(
        Store(SparkSession.getActiveSession() or build_session(), args.store), args
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif args.output:
        result.write.parquet(args.output)
    elif result is not None:
        for (line,) in result.selectExpr(
            "to_json(struct(*), map('ignoreNullFields', 'false'))"
        ).toLocalIterator():
            print(line)
