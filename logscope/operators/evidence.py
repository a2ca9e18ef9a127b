"""Aggregate log evidence for each incident.

A log row matches an incident if it has the same service and ``start_ts <= ts <= end_ts``. A row counts toward every
incident it matches. Each operator processes all incidents at once.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from logscope.functions.logs import has_latency, is_error
from logscope.functions.measures import (
    count_measure,
    quantile_sketch,
    sketch_percentiles,
    sum_measure,
)
from logscope.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    timestamp_literal,
    add_micros,
)
from logscope.operators.incidents import (
    CONTEXT_COLUMNS,
    incident_windows,
    fill_incident_defaults,
)
from logscope.operators.intervals import (
    WINDOW_COLUMNS,
    WindowJoin,
    build_distinct_window_join,
    merge_windows,
)
from logscope.operators.joins import join_null_safe

TOP_ERRORS = 10
ERROR_GROUP_COLUMNS = ("message", "error_signature", "status_code", "request_path")
_LATENCY_STAT_COLUMNS = ["avg_latency", "p50", "p95", "p99"]


def top_errors(
    logs: DataFrame, incidents: DataFrame, as_of: datetime, limit: int = TOP_ERRORS
) -> DataFrame:
    """Return each incident's most frequent error groups, with their ``rank`` and ``occurrences``.

    Errors are grouped by raw message, signature, status and path, so one signature may appear at several ranks.
    """
    windows = incident_windows(incidents, as_of)
    ranked = _rank_errors(logs, build_distinct_window_join(windows), limit)
    return windows.join(ranked, WINDOW_COLUMNS).select(
        "id", "rank", *ERROR_GROUP_COLUMNS, "occurrences"
    )


def incident_latency(
    logs: DataFrame, incidents: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute latency count, mean and approximate percentiles per incident. All are 0 if there are no samples."""
    windows = incident_windows(incidents, as_of)
    return (
        windows.join(
            _compute_latency_stats(logs, build_distinct_window_join(windows)),
            WINDOW_COLUMNS,
            "left",
        )
        .drop(*WINDOW_COLUMNS)
        .fillna(0)
    )


def collect_evidence(
    logs: DataFrame, incidents: DataFrame, as_of: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per incident with its context, ``top_errors`` array, latency statistics and ``keep`` columns."""
    filled_incidents = fill_incident_defaults(incidents, as_of)
    window_join = build_distinct_window_join(filled_incidents)
    ranked_error = struct(
        "rank", struct(*ERROR_GROUP_COLUMNS, "occurrences").alias("error")
    )
    errors = (
        _rank_errors(logs, window_join, TOP_ERRORS)
        .groupBy(*WINDOW_COLUMNS)
        .agg(sort_array(collect_list(ranked_error))["error"].alias("top_errors"))
    )
    return (
        filled_incidents.join(errors, WINDOW_COLUMNS, "left")
        .join(_compute_latency_stats(logs, window_join), WINDOW_COLUMNS, "left")
        .select(
            "id",
            *CONTEXT_COLUMNS,
            coalesce("top_errors", array()).alias("top_errors"),
            *_LATENCY_STAT_COLUMNS,
            *keep,
        )
        .fillna(0, _LATENCY_STAT_COLUMNS)
    )


def evidence_totals(
    logs: DataFrame, incidents: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute totals for each incident with matching logs. They are additive across any partitioning of the logs.

    ``late_errors`` counts the errors ingested after the incident was created.
    """
    filled_incidents = fill_incident_defaults(incidents, as_of)
    join_keys = [*WINDOW_COLUMNS, "created_at"]
    window_join = WindowJoin(
        filled_incidents.select(*join_keys).distinct(), slot_minutes=1
    )
    measures = {
        "log_count": count_measure(),
        "error_count": count_measure(is_error()),
        "latency_count": count_measure(has_latency()),
        "latency_sum": sum_measure(col("latency_ms").cast("double")),
    }
    error_counts = (
        logs.filter(is_error()).groupBy("service", "ts", "ingested_at").count()
    )
    late_counts = (
        window_join.pairs(error_counts)
        .filter("ingested_at > created_at")
        .groupBy(*join_keys)
        .agg(F.sum("count").alias("late"))
    )
    totals = join_null_safe(
        window_join.aggregate(logs, measures), late_counts, join_keys, "left"
    )
    return join_null_safe(
        filled_incidents.select("id", *join_keys), totals, join_keys
    ).select("id", *measures, zeroifnull("late").alias("late_errors"))


def evidence_changes(
    logs: DataFrame, incidents: DataFrame, as_of: datetime, limit: int = 5
) -> DataFrame:
    """Compare snapshots of each incident's errors as known at its ``updated_at`` (*then*) and at ``as_of`` (*now*).

    Returns the error count and top message of both snapshots, plus ``new_groups``: the number of error groups in the
    current top ``limit`` that were not in the earlier top ``limit``.
    """
    snapshot_keys = [*WINDOW_COLUMNS, "known_at"]
    is_current = col("now")
    snapshots = (
        fill_incident_defaults(incidents, as_of)
        .withColumn("now", explode(lit([False, True])))
        .select(
            "id",
            is_current,
            *WINDOW_COLUMNS,
            when(is_current, timestamp_literal(as_of))
            .otherwise(col("updated_at"))
            .alias("known_at"),
        )
    )
    window_join = WindowJoin(
        snapshots.select(*snapshot_keys).distinct(), slot_minutes=1
    )

    def pivot_snapshots(name: str, value: Column) -> list[Column]:
        return [
            F.max(when(~is_current, value)).alias(f"{name}_then"),
            F.max(when(is_current, value)).alias(f"{name}_now"),
        ]

    def collect_error_groups(in_snapshot: Column) -> Column:
        return collect_list(when(in_snapshot, struct(*ERROR_GROUP_COLUMNS)))

    totals = snapshots.join(
        window_join.count(logs.filter(is_error())), snapshot_keys, "left"
    ).groupBy("id")
    top_groups = snapshots.join(
        _rank_errors(logs, window_join, limit), snapshot_keys
    ).groupBy("id")
    top_message = when(col("rank") == 1, col("message"))
    new_groups = (
        size(
            array_except(
                collect_error_groups(is_current), collect_error_groups(~is_current)
            )
        )
        .cast("long")
        .alias("new_groups")
    )
    return (
        totals.agg(*pivot_snapshots("errors", zeroifnull("occurrences")))
        .join(
            top_groups.agg(*pivot_snapshots("top_message", top_message), new_groups),
            "id",
            "left",
        )
        .fillna(0, "new_groups")
    )


def incident_signature_lift(
    logs: DataFrame, incidents: DataFrame, as_of: datetime, baseline_minutes: int = 55
) -> DataFrame:
    """Compute each error signature's lift during an incident relative to the preceding ``baseline_minutes``.

    Shares are fractions of all rows in the window, regardless of severity. ``lift`` is null for a signature that is
    absent from the baseline.
    """
    windows = incident_windows(incidents, as_of)
    bound_columns = {"own_start": "start_ts", "own_end": "end_ts"}
    distinct_windows = (
        windows.select(*WINDOW_COLUMNS)
        .distinct()
        .withColumns({name: col(bound) for name, bound in bound_columns.items()})
    )
    baseline_windows = distinct_windows.withColumns(
        {
            "start_ts": add_micros("start_ts", -baseline_minutes * MINUTE),
            "end_ts": add_micros("start_ts", -1),
        }
    )
    all_windows = distinct_windows.withColumn("inside", lit(True)).union(
        baseline_windows.withColumn("inside", lit(False))
    )
    # Group non-error rows under a null signature so that the same aggregation also yields the totals.
    labeled_logs = logs.withColumn(
        "error_signature", when(is_error(), col("error_signature"))
    )
    in_incident = col("inside")
    count = col("count")

    def share_of_total(column: str) -> Column:
        return try_divide(
            column, F.sum(column).over(Window.partitionBy(*WINDOW_COLUMNS))
        )

    lifts = (
        WindowJoin(all_windows, slot_minutes=2)
        .aggregate(labeled_logs, {"count": count_measure()}, ["error_signature"])
        .groupBy("service", *bound_columns, "error_signature")
        .agg(
            F.sum(when(in_incident, count).otherwise(0)).alias("window_count"),
            F.sum(when(~in_incident, count).otherwise(0)).alias("baseline_count"),
        )
        .withColumnsRenamed(bound_columns)
        .withColumns(
            {
                "window_share": share_of_total("window_count"),
                "baseline_share": share_of_total("baseline_count"),
            }
        )
        .withColumn("lift", try_divide("window_share", "baseline_share"))
        .filter("error_signature IS NOT NULL AND window_count > 0")
    )
    return windows.join(lifts, WINDOW_COLUMNS).drop(*WINDOW_COLUMNS)


def uncovered_errors(
    logs: DataFrame, incidents: DataFrame, as_of: datetime
) -> DataFrame:
    """Count all errors and those outside any incident per service and hour, with the first uncovered timestamp.

    Overlapping incident windows are merged first, so each error matches at most one window.
    """
    error_counts = logs.filter(is_error()).groupBy("service", "ts").count()
    merged_windows = merge_windows(
        incident_windows(incidents, as_of).filter("start_ts <= end_ts"), ["service"], {}
    )
    covered_counts = (
        WindowJoin(merged_windows)
        .pairs(error_counts)
        .select("service", "ts", col("count").alias("covered"))
    )
    return (
        error_counts.join(covered_counts, ["service", "ts"], "left")
        .groupBy("service", floor_time("ts", HOUR).alias("hour"))
        .agg(
            F.sum("count").alias("errors"),
            F.sum(col("count") - zeroifnull("covered")).alias("uncovered"),
            F.min(when(isnull("covered"), col("ts"))).alias("first_uncovered"),
        )
    )


def _rank_errors(logs: DataFrame, window_join: WindowJoin, limit: int) -> DataFrame:
    return window_join.most_frequent(
        logs.filter(is_error()), ERROR_GROUP_COLUMNS, limit
    )


def _compute_latency_stats(logs: DataFrame, window_join: WindowJoin) -> DataFrame:
    """Compute latency statistics for each distinct window with samples, reusing per-minute sketches across windows."""
    measures = {
        "samples": count_measure(),
        "total": sum_measure(col("latency_ms").cast("double")),
        "sketch": quantile_sketch("latency_ms"),
    }
    totals = window_join.aggregate(logs.filter(has_latency()), measures)
    mean = (col("total") / col("samples")).alias("avg_latency")
    return totals.select(
        *WINDOW_COLUMNS, "samples", mean, *sketch_percentiles("sketch")
    )
