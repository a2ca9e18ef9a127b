"""Anomaly detection rules: lookback windows and alert thresholds.

Every detector compares a service's *recent* window, the last ``recent_minutes``, with its *baseline*, the rest of
the last ``lookback_minutes``. Batch runs, historical replays and streaming jobs all evaluate these rules, which
keeps their detection logic consistent.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from logscope.schemas import ERROR_SPIKE, LATENCY_SPIKE, NOVEL_SIGNATURE


@dataclass(frozen=True, kw_only=True)
class Rule:
    """Base rule that defines a detector's recent and lookback windows."""

    anomaly_type: ClassVar[str]
    recent_minutes: int = 5
    lookback_minutes: int = 60

    def __post_init__(self) -> None:
        if not 0 < self.recent_minutes < self.lookback_minutes:
            raise ValueError(
                "The recent window must be at least a minute long and shorter than the look-back"
            )

    @property
    def recent(self) -> timedelta:
        return timedelta(minutes=self.recent_minutes)

    @property
    def lookback(self) -> timedelta:
        return timedelta(minutes=self.lookback_minutes)


@dataclass(frozen=True, kw_only=True)
class ErrorSpikeRule(Rule):
    """Fires when recent errors reach ``min_errors`` and the error rate reaches ``factor`` times the baseline.

    The baseline rate defaults to ``missing_rate`` for a service with no baseline rows. If the baseline is below
    ``quiet_rate``, reaching ``floor_rate`` also satisfies the rate condition, regardless of ``factor``.
    """

    anomaly_type: ClassVar[str] = ERROR_SPIKE
    min_errors: int = 3
    factor: float = 2
    missing_rate: float = 0.01
    quiet_rate: float = 0.05
    floor_rate: float = 0.15

    def fires(self, errors: Column, rate: Column, baseline_rate: Column) -> Column:
        return is_error_spike(self, errors, rate, baseline_rate)


def is_error_spike(
    rule: ErrorSpikeRule | Column, errors: Column, rate: Column, baseline_rate: Column
) -> Column:
    """Build the error spike condition from a rule, or from a struct column with the same threshold fields."""
    is_elevated = rate >= coalesce(baseline_rate, lit(rule.missing_rate)) * rule.factor
    has_low_baseline = coalesce(baseline_rate, lit(0.0)) < rule.quiet_rate
    return (errors >= rule.min_errors) & (
        is_elevated | (has_low_baseline & (rate >= rule.floor_rate))
    )


@dataclass(frozen=True, kw_only=True)
class LatencySpikeRule(Rule):
    """Fires when recent p95 latency reaches ``factor`` times the baseline, given at least ``min_requests`` samples.

    The baseline p95 defaults to ``missing_p95`` milliseconds for a service with no baseline latencies.
    """

    anomaly_type: ClassVar[str] = LATENCY_SPIKE
    min_requests: int = 10
    factor: float = 2
    missing_p95: int = 100

    def fires(self, requests: Column, p95: Column, baseline_p95: Column) -> Column:
        threshold = coalesce(baseline_p95, lit(self.missing_p95)) * float(self.factor)
        return (requests >= self.min_requests) & (p95 >= threshold)


@dataclass(frozen=True, kw_only=True)
class NovelSignatureRule(Rule):
    """Fires when at least ``min_occurrences`` recent errors share a signature not seen in the service's baseline."""

    anomaly_type: ClassVar[str] = NOVEL_SIGNATURE
    recent_minutes: int = 10
    lookback_minutes: int = 24 * 60
    min_occurrences: int = 3

    def fires(self, occurrences: Column, in_baseline: Column) -> Column:
        return (occurrences >= self.min_occurrences) & ~in_baseline


ERROR_RULE = ErrorSpikeRule()
STRICT_ERROR_RULE = ErrorSpikeRule(
    min_errors=5, factor=3, missing_rate=0.0, floor_rate=0.2
)
LATENCY_RULE = LatencySpikeRule()
NOVELTY_RULE = NovelSignatureRule()
ALL_RULES = (ERROR_RULE, LATENCY_RULE, NOVELTY_RULE)
