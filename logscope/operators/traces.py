"""Reconstruct requests from trace ids and track failure propagation between services.

Trace ids can be heavily skewed: a single trace may hold a large share of all rows. Its rows are always pre-aggregated
map-side to one per service before any trace-level processing.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    flatten,
    inline,
    isnotnull,
    isnull,
    lead,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from logscope.functions.logs import has_trace, is_error
from logscope.functions.measures import (
    count_measure,
    max_measure,
    min_measure,
    merge_aggregates,
    partial_aggregates,
)
from logscope.functions.times import timestamp_literal
from logscope.operators.graphs import (
    components_by_shared_key,
    shortest_hop_counts,
    page_rank,
)
from logscope.operators.incidents import incident_windows
from logscope.operators.intervals import (
    WINDOW_COLUMNS,
    WindowJoin,
    build_distinct_window_join,
    merge_windows,
)
from logscope.schemas import OPEN
from logscope.session import materialize


def trace_summaries(logs: DataFrame) -> DataFrame:
    """Summarize each trace's time range, size and error count, and the service and signature of its first error."""
    error_struct = struct(
        "ts", "service", isnull("error_signature").alias("unsigned"), "error_signature"
    )
    measures = {
        "first_ts": min_measure("ts"),
        "last_ts": max_measure("ts"),
        "log_count": count_measure(),
        "errors": count_measure(is_error()),
        "max_latency_ms": max_measure("latency_ms"),
        "origin": min_measure(when(is_error(), error_struct)),
    }
    return (
        logs.filter(has_trace())
        .groupBy("trace_id", "service")
        .agg(*partial_aggregates(measures))
        .groupBy("trace_id")
        .agg(*merge_aggregates(measures), count("*").alias("services"))
        .select(
            *(
                "trace_id",
                "first_ts",
                "last_ts",
                "log_count",
                "services",
                "errors",
                "max_latency_ms",
            ),
            col("origin.service").alias("origin_service"),
            col("origin.error_signature").alias("origin_signature"),
        )
    )


def service_handoffs(logs: DataFrame) -> DataFrame:
    """Infer the service dependency graph from traces, counting how often errors propagate along each edge.

    A callee logs before its caller, so when two services first appear consecutively in a trace, the earlier is the
    ``callee`` and the later the ``caller``. A service failed in a trace if any of its rows is an error.
    """
    trace_window = Window.partitionBy("trace_id").orderBy("first_ts", "callee")
    return (
        logs.filter(has_trace())
        .groupBy("trace_id", col("service").alias("callee"))
        .agg(F.min("ts").alias("first_ts"), bool_or(is_error()).alias("failed"))
        .withColumns(
            {
                "caller": lead("callee").over(trace_window),
                "caller_failed": lead("failed").over(trace_window),
            }
        )
        .filter(isnotnull("caller"))
        .groupBy("callee", "caller")
        .agg(
            count("*").alias("handoffs"),
            count_if("failed").alias("callee_failed"),
            count_if(col("failed") & col("caller_failed")).alias("both_failed"),
        )
    )


def impacted_services(
    logs: DataFrame, incidents: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each incident's ``failed_traces`` count and the services with errors in those traces, including its own.

    Each trace is first reduced to a hash of its set of failed services, so a window joins each distinct set once.
    Most traces have a single error timestamp for the incident's service and are counted without grouping by trace id.
    """
    errors = _filter_traced_errors(logs)
    windows = incident_windows(incidents, as_of)
    traces = materialize(
        errors.groupBy("trace_id", "service")
        .agg((F.min("ts") < F.max("ts")).alias("again"), F.min("ts").alias("ts"))
        .groupBy("trace_id")
        .agg(sort_array(collect_list(struct("service", "ts", "again"))).alias("visits"))
        .withColumn("digest", unhex(sha2(to_json("visits.service"), 256)))
    )
    service_sets = traces.select(
        "digest", col("visits.service").alias("services")
    ).dropDuplicates(["digest"])
    trace_services = traces.select("trace_id", "digest", inline("visits"))
    repeated_errors = errors.join(
        trace_services.filter("again").drop("ts"), ["trace_id", "service"]
    )
    failures = repeated_errors.unionByName(
        trace_services.filter("NOT again").drop("trace_id"), allowMissingColumns=True
    )
    impact_by_window = (
        build_distinct_window_join(windows)
        .aggregate(failures, {"count": count_measure()}, ["digest", "trace_id"])
        .groupBy(*WINDOW_COLUMNS, "digest")
        .agg(F.sum(when(isnull("trace_id"), col("count")).otherwise(1)).alias("traces"))
        .join(service_sets, "digest")
        .groupBy(*WINDOW_COLUMNS)
        .agg(
            F.sum("traces").alias("failed_traces"),
            sort_array(array_distinct(flatten(collect_list("services")))).alias(
                "services"
            ),
        )
    )
    return windows.join(impact_by_window, WINDOW_COLUMNS, "left").select(
        "id",
        zeroifnull("failed_traces").alias("failed_traces"),
        coalesce("services", array("service")).alias("impacted_services"),
    )


def outage_groups(logs: DataFrame, incidents: DataFrame, as_of: datetime) -> DataFrame:
    """Group incidents across services into outages: connected components linked by shared failed traces.

    An outage is identified by its smallest incident id. An incident without links forms its own outage.

    Once trimmed to their first and last traced error, two windows of a service overlap if and only if they share one.
    Overlapping windows are merged first (``stretch``), so each error joins one window however many incidents cover it.
    """
    windows = incident_windows(incidents, as_of)
    errors = materialize(_filter_traced_errors(logs))
    bounds = {"first": min_measure("ts"), "last": max_measure("ts")}
    with_bounds = windows.join(
        build_distinct_window_join(windows).aggregate(errors, bounds), WINDOW_COLUMNS
    )
    trimmed_windows = materialize(
        with_bounds.select("id", "service", *bounds).toDF("id", *WINDOW_COLUMNS)
    )
    merged_window_join = WindowJoin(
        merge_windows(trimmed_windows, ["service"], {"stretch": min_measure("id")})
    )

    failures = merged_window_join.pairs(errors).select("stretch", "trace_id").distinct()
    components = components_by_shared_key(failures, "stretch", "trace_id")
    incident_components = (
        merged_window_join.pairs(
            trimmed_windows.select("id", "service", col("start_ts").alias("ts"))
        )
        .join(components, "stretch", "left")
        .select("id", "stretch", "component")
    )
    members = materialize(
        windows.join(incident_components, "id", "left").withColumn(
            "outage_id", coalesce("component", "stretch", "id")
        )
    )
    outage_sizes = members.groupBy("outage_id").agg(
        count("*").alias("outage_incidents"),
        count_distinct("service").alias("outage_services"),
    )
    return members.join(outage_sizes, "outage_id").select(
        "id", "outage_id", "outage_incidents", "outage_services"
    )


def failure_reach(
    logs: DataFrame,
    incidents: DataFrame,
    as_of: datetime,
    minutes: int = 10,
    min_handoffs: int = 3,
) -> DataFrame:
    """Return the services that open incidents from the last ``minutes`` could propagate to, with their hop counts.

    A failure is assumed to propagate from callee to caller if the logs show it did so at least ``min_handoffs`` times.
    """
    is_recent_open = (col("status") == OPEN) & (
        col("start_ts") >= timestamp_literal(as_of - timedelta(minutes=minutes))
    )
    sources = incidents.filter(is_recent_open & isnotnull("service")).select(
        col("service").alias("node")
    )
    edges = (
        service_handoffs(logs)
        .filter(col("both_failed") >= min_handoffs)
        .select("callee", "caller")
    )
    return shortest_hop_counts(sources, edges.toDF("node", "next")).toDF(
        "service", "hops", "nearest_source"
    )


def culprit_ranking(logs: DataFrame, damping: float = 0.85) -> DataFrame:
    """Score services as likely root causes of propagated failures across the fleet.

    Each caller-to-callee edge is weighted by the number of traces in which both failed. ``blamed`` is a service's
    weighted in-degree, and ``score`` is its PageRank, which also attributes failures transitively to its own callees.
    """
    failed_calls = (
        service_handoffs(logs)
        .filter("both_failed > 0")
        .select("caller", "callee", "both_failed")
    )
    edges = materialize(failed_calls.toDF("node", "next", "weight"))
    in_degrees = edges.groupBy(col("next").alias("node")).agg(
        F.sum("weight").alias("blamed")
    )
    return (
        page_rank(edges, damping)
        .join(in_degrees, "node", "left")
        .select(
            col("node").alias("service"), "score", zeroifnull("blamed").alias("blamed")
        )
    )


def _filter_traced_errors(logs: DataFrame) -> DataFrame:
    return logs.filter(is_error() & has_trace()).select("service", "ts", "trace_id")
