"""Regression analysis and incident attribution for releases, identified by ``deploy_id`` in the logs."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lag,
    lead,
    try_divide,
    when,
    zeroifnull,
)

from logscope.functions.logs import is_error, is_error_with_signature
from logscope.functions.measures import count_measure, min_measure
from logscope.functions.times import LATEST_TIME, timestamp_literal, add_micros
from logscope.operators.incidents import incident_windows
from logscope.operators.intervals import (
    WINDOW_COLUMNS,
    WindowJoin,
    build_distinct_window_join,
)
from logscope.operators.joins import join_null_safe
from logscope.operators.percentiles import summarize_with_percentiles
from logscope.session import materialize

_RELEASE_KEYS = ["service", "env", "deploy_id"]


def deploy_regressions(logs: DataFrame) -> DataFrame:
    """Compare each release with the previous release of the same service and environment.

    Releases are ordered by their earliest log timestamp, so a rollback does not count as a new release.
    ``new_signatures`` counts the error signatures not seen in the previous release.
    """
    release_logs = logs.filter(isnotnull("deploy_id"))
    measures = {
        "first_seen": min_measure("ts"),
        "requests": count_measure(),
        "errors": count_measure(is_error()),
    }
    release_window = Window.partitionBy("service", "env").orderBy(
        "first_seen", "deploy_id"
    )
    lag_cols = {
        "previous_deploy": "deploy_id",
        "previous_error_rate": "error_rate",
        "previous_p95": "p95",
    }
    releases = materialize(
        summarize_with_percentiles(
            release_logs, _RELEASE_KEYS, "latency_ms", [95], measures
        )
        .select(
            *_RELEASE_KEYS,
            "first_seen",
            "requests",
            try_divide("errors", "requests").alias("error_rate"),
            "p95"
        )
        .withColumns(
            {
                name: lag(column).over(release_window)
                for name, column in lag_cols.items()
            }
        )
    )

    signatures = (
        release_logs.filter(is_error_with_signature())
        .select(*_RELEASE_KEYS, "error_signature")
        .distinct()
    )
    previous_signatures = signatures.withColumnRenamed("deploy_id", "previous_deploy")
    with_previous_deploy = join_null_safe(
        signatures, releases.select(*_RELEASE_KEYS, "previous_deploy"), _RELEASE_KEYS
    )
    new_counts = (
        join_null_safe(
            with_previous_deploy,
            previous_signatures,
            previous_signatures.columns,
            "left_anti",
        )
        .groupBy(*_RELEASE_KEYS)
        .count()
    )
    new_signatures = when(isnotnull("previous_deploy"), zeroifnull("count"))
    return (
        join_null_safe(releases, new_counts, _RELEASE_KEYS, "left")
        .withColumn("new_signatures", new_signatures)
        .drop("count")
    )


def incident_deploys(
    logs: DataFrame, incidents: DataFrame, as_of: datetime
) -> DataFrame:
    """Join each incident to its service's latest release as of the incident's end.

    ``window_errors`` counts all errors in the incident window, and ``deploy_errors`` those logged by that release.
    """
    windows = incident_windows(incidents, as_of)
    next_start_ts = lead("start_ts").over(
        Window.partitionBy("service").orderBy("start_ts", "deploy_id")
    )
    release_intervals = (
        logs.filter(isnotnull("deploy_id"))
        .groupBy("service", "deploy_id")
        .agg(F.min("ts").alias("start_ts"))
        .withColumn(
            "end_ts",
            coalesce(add_micros(next_start_ts, -1), timestamp_literal(LATEST_TIME)),
        )
    )
    incident_ends = windows.select("id", "service", col("end_ts").alias("ts"))
    release_matches = WindowJoin(release_intervals, slot_minutes=360).pairs(
        incident_ends
    )
    latest_releases = release_matches.select(
        "id", "deploy_id", col("start_ts").alias("deployed_at")
    )
    error_counts = build_distinct_window_join(windows).aggregate(
        logs.filter(is_error()), {"errors": count_measure()}, ["deploy_id"]
    )
    is_same_deploy = col("logged_by") == col("deploy_id")
    return (
        windows.join(latest_releases, "id", "left")
        .join(
            error_counts.withColumnRenamed("deploy_id", "logged_by"),
            WINDOW_COLUMNS,
            "left",
        )
        .groupBy("id", "deploy_id", "deployed_at")
        .agg(
            F.sum(zeroifnull("errors")).alias("window_errors"),
            F.sum(when(is_same_deploy, col("errors")).otherwise(0)).alias(
                "deploy_errors"
            ),
        )
    )
