"""Replay the per-minute detectors over historical logs for backtesting, late-data and recovery analysis."""

from collections.abc import Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
    zeroifnull,
)

from logscope.functions.times import (
    ALL_TIME,
    MINUTE,
    Period,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from logscope.operators.detection import to_anomalies
from logscope.operators.incidents import fill_incident_defaults
from logscope.operators.monitors import ErrorSpikeMonitor, monitor_for
from logscope.rules import ALL_RULES, ERROR_RULE, ErrorSpikeRule, Rule, is_error_spike
from logscope.schemas import ERROR_SPIKE


def run_rolling_detection(
    logs: DataFrame, rule: Rule, ticks: Period = ALL_TIME
) -> DataFrame:
    """Run one detector at every whole minute (``tick``) of a period, including all late-arriving rows."""
    return monitor_for(rule).replay(logs, ticks)


def rolling_anomalies(
    logs: DataFrame, rules: Sequence[Rule] = ALL_RULES, ticks: Period = ALL_TIME
) -> DataFrame:
    """Run several detectors at every tick and combine their results into one anomalies table."""
    return to_anomalies(*(run_rolling_detection(logs, rule, ticks) for rule in rules))


def threshold_backtest(
    logs: DataFrame,
    min_errors: Sequence[int] = (3, 5, 10),
    factors: Sequence[float] = (2, 3, 5),
    missing_rates: Sequence[float] = (0.0, 0.01),
    floor_rates: Sequence[float] = (0.15, 0.2),
    base: ErrorSpikeRule = ERROR_RULE,
) -> DataFrame:
    """Count the ``alerts``, alerting ``services`` and ``incidents`` for every combination of error-spike thresholds.

    Window statistics are computed once; only the cheap threshold check is repeated for each combination.
    """
    threshold_names = ["min_errors", "factor", "missing_rate", "floor_rate"]
    combinations = list(
        dict.fromkeys(
            product(min_errors, factors, missing_rates, floor_rates, [base.quiet_rate])
        )
    )
    columns = zip([*threshold_names, "quiet_rate"], zip(*combinations))
    rule_col = explode(
        arrays_zip(*(lit(list(values)).alias(name) for name, values in columns))
    )

    monitor = ErrorSpikeMonitor(base)
    service_counts = (
        monitor.stats(monitor.cells(logs), size=logs.count())
        .filter(col("recent_errors") >= min(min_errors))
        .withColumn("rule", rule_col)
        .filter(
            is_error_spike(
                col("rule"),
                col("recent_errors"),
                col("recent_rate"),
                col("baseline_rate"),
            )
        )
        .groupBy("rule", "service")
        .agg(
            count("*").alias("alerts"),
            count_distinct("window_start").alias("incidents"),
        )
    )
    rule_grid = logs.sparkSession.range(1).select(rule_col.alias("rule"))
    return (
        service_counts.unionByName(rule_grid, allowMissingColumns=True)
        .groupBy(*(col(f"rule.{name}").alias(name) for name in threshold_names))
        .agg(
            zeroifnull(F.sum("alerts")).alias("alerts"),
            count("service").alias("services"),
            zeroifnull(F.sum("incidents")).alias("incidents"),
        )
    )


def late_data_alert_changes(
    logs: DataFrame, rule: ErrorSpikeRule = ERROR_RULE
) -> DataFrame:
    """Return the ticks where the alert state differs between the live view (no late rows) and the final view.

    ``change`` is ``missed`` or ``false_alarm``; the counts cover the recent window in each view.
    """
    monitor = ErrorSpikeMonitor(rule)
    is_live = col("live")
    both_views = (
        monitor.cells(logs, live=True)
        .withColumn("live", explode(lit([True, False])))
        .withColumn(
            "first_tick", when(is_live, col("first_tick")).otherwise(col("minute") + 1)
        )
    )
    is_firing = rule.fires(
        col("recent_errors"), col("recent_rate"), col("baseline_rate")
    )

    def build_view_aggregates(view: str, in_view: Column) -> tuple[Column, ...]:
        return (
            bool_or(in_view & is_firing).alias(f"{view}_fires"),
            F.sum(when(in_view, col("recent_errors")).otherwise(0)).alias(
                f"{view}_errors"
            ),
            F.sum(when(in_view, col("recent_requests")).otherwise(0)).alias(
                f"{view}_requests"
            ),
        )

    change = when(col("final_fires"), "missed").otherwise("false_alarm").alias("change")
    return (
        monitor.stats(both_views, ["service", "live"], size=2 * logs.count())
        .groupBy("service", "block", "tick")
        .agg(
            *build_view_aggregates("live", is_live),
            *build_view_aggregates("final", ~is_live),
        )
        .filter("live_fires != final_fires")
        .select(
            "tick",
            "service",
            change,
            "live_errors",
            "live_requests",
            "final_errors",
            "final_requests",
        )
    )


def incident_recovery(
    logs: DataFrame,
    incidents: DataFrame,
    as_of: datetime,
    rule: ErrorSpikeRule = ERROR_RULE,
) -> DataFrame:
    """For each error-spike incident, find the first tick after its end at which the service's alert is not firing."""
    # A service has at most one row per minute here, so its partition is bounded by the length of the history.
    row_number = F.row_number().over(Window.partitionBy("service").orderBy("tick"))
    firing_ticks = (
        run_rolling_detection(logs, rule)
        .select("service", time_bucket_index("tick", MINUTE).alias("tick"))
        .withColumn("streak", col("tick") - row_number)
        .withColumn(
            "calm_tick", F.max("tick").over(Window.partitionBy("service", "streak")) + 1
        )
    )
    spikes = fill_incident_defaults(incidents, as_of).filter(
        col("anomaly_type") == ERROR_SPIKE
    )
    recovery_tick = coalesce("calm_tick", "tick")
    recovered_at = time_bucket_start(recovery_tick, MINUTE)
    return (
        spikes.withColumn("tick", time_bucket_index("end_ts", MINUTE) + 1)
        .join(firing_ticks, ["service", "tick"], "left")
        .select(
            "id",
            recovered_at.alias("recovered_at"),
            (recovery_tick - col("tick")).alias("firing_minutes"),
            seconds_between("start_ts", recovered_at).alias("duration_seconds"),
        )
    )
