"""Incident status transitions: manual updates and automatic resolution after a service recovers."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_micros

from logscope.functions.logs import filter_by_period, is_error
from logscope.functions.measures import count_measure
from logscope.functions.times import (
    MINUTE,
    Period,
    from_micros,
    timestamp_literal,
    add_micros,
)
from logscope.operators.detection import recent_error_stats
from logscope.operators.incidents import fill_incident_defaults
from logscope.operators.intervals import (
    WINDOW_COLUMNS,
    WindowJoin,
    build_distinct_window_join,
    merge_windows,
)
from logscope.operators.replay import incident_recovery
from logscope.rules import ERROR_RULE, ErrorSpikeRule
from logscope.schemas import ERROR_SPIKE, INCIDENT_STATES, OPEN, RESOLVED
from logscope.session import materialize
from logscope.sources.store import Store

# Error rates at or above this never count as recovered, even if the fault predates its first incident.
_HIGH_ERROR_RATE = 0.5


def set_status(ids: Sequence[str], status: str, store: Store, as_of: datetime) -> None:
    """Update the status of the incidents with the given ids. Unknown ids are ignored."""
    if status not in INCIDENT_STATES:
        raise ValueError(f"The status must be one of {', '.join(INCIDENT_STATES)}")
    _upsert_status(
        store.incidents.current().filter(col("id").isin(list(ids))),
        status,
        store,
        as_of,
    )


def resolve_recovered_incidents(
    logs: DataFrame,
    store: Store,
    as_of: datetime,
    rule: ErrorSpikeRule = ERROR_RULE,
    min_requests: int = 5,
    tolerance: float = 1.5,
) -> DataFrame:
    """Resolve OPEN error spikes whose service has recovered, and return the time each one stopped firing.

    The detector also stops firing when a persistent fault raises the baseline or the service goes down. So the recent
    window must also contain at least ``min_requests``, with an error rate below ``rule.quiet_rate`` or at most
    ``tolerance`` times the pre-incident rate. Acknowledged incidents are left for manual resolution.
    """
    spikes = materialize(
        fill_incident_defaults(store.incidents.current(), as_of).filter(
            col("anomaly_type") == ERROR_SPIKE
        )
    )
    open_spikes = spikes.filter(col("status") == OPEN)
    min_end_micros = open_spikes.agg(F.min(unix_micros("end_ts"))).first()[0]
    scan_period = Period(
        as_of if min_end_micros is None else from_micros(min_end_micros), as_of
    ).extended_back(rule.lookback)
    recent_rate = col("recent_rate")
    recovered = materialize(
        incident_recovery(filter_by_period(logs, scan_period), open_spikes, as_of, rule)
        .filter(col("recovered_at") <= timestamp_literal(as_of))
        .join(_pre_incident_error_rates(logs, spikes, rule), "id")
        .join(
            recent_error_stats(logs, as_of, rule).filter(
                col("recent_requests") >= min_requests
            ),
            "service",
        )
        .filter(
            (recent_rate < rule.quiet_rate)
            | (
                (recent_rate <= col("usual_rate") * tolerance)
                & (recent_rate < _HIGH_ERROR_RATE)
            )
        )
        .select(
            "id",
            "recovered_at",
            "firing_minutes",
            "duration_seconds",
            "usual_rate",
            "recent_rate",
        )
    )
    _upsert_status(store.incidents.current(among=recovered), RESOLVED, store, as_of)
    return recovered


def _pre_incident_error_rates(
    logs: DataFrame, spikes: DataFrame, rule: ErrorSpikeRule
) -> DataFrame:
    """Compute each open spike's ``usual_rate`` over its service's last preceding spike-free lookback window."""
    lookback = rule.lookback_minutes * MINUTE
    clamped_spikes = spikes.withColumn("end_ts", greatest("start_ts", "end_ts"))
    spike_window_join = WindowJoin(
        merge_windows(clamped_spikes, ["service"], {}, gap=lookback)
    )
    spike_starts = spikes.filter(col("status") == OPEN).select(
        "id", "service", col("start_ts").alias("ts")
    )
    baseline_windows = spike_window_join.pairs(spike_starts).withColumns(
        {
            "start_ts": add_micros("start_ts", -lookback),
            "end_ts": add_micros("start_ts", -1),
        }
    )
    totals = build_distinct_window_join(baseline_windows, 10).aggregate(
        logs, {"requests": count_measure(), "errors": count_measure(is_error())}
    )
    usual_rate = (col("errors") / col("requests")).alias("usual_rate")
    return baseline_windows.join(totals, WINDOW_COLUMNS, "left").select(
        "id", "service", usual_rate
    )


def _upsert_status(
    incidents: DataFrame, status: str, store: Store, as_of: datetime
) -> None:
    changed = incidents.filter(~col("status").eqNullSafe(status))
    store.incidents.upsert(
        changed.withColumns(
            {"status": lit(status), "updated_at": timestamp_literal(as_of)}
        )
    )
