"""Per-minute anomaly scoring against each service's time-of-day baseline, without fixed thresholds.

Baselines use medians so that a sustained fault is not absorbed into the baseline.
"""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expm1,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    median,
    percentile_approx,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from logscope.functions.logs import is_error
from logscope.functions.times import (
    MINUTE,
    epoch_micros,
    floor_div,
    micros_between,
    time_bucket_index,
    time_bucket_start,
)
from logscope.session import materialize

_MINUTES_PER_DAY = 24 * 60
# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
_MAD_TO_STDDEV = 1.4826


class _Signal(NamedTuple):
    """A variance-stabilized per-minute metric, with its sample count and minimum spread."""

    value: Column
    samples: Column
    least_spread: float


def anomaly_scores(logs: DataFrame, as_of: datetime) -> DataFrame:
    """Run :func:`score_minutes` for every service, using profiles learned from the same logs."""
    activity = minute_activity(logs, as_of)
    return score_minutes(activity, learn_profiles(activity))


def minute_activity(
    logs: DataFrame, as_of: datetime, max_delay: timedelta = timedelta(days=7)
) -> DataFrame:
    """Aggregate metrics per service and minute, filling gaps from each service's first row up to ``as_of``.

    Empty minutes are included because a drop in volume is also an anomaly; those after the service's last row are
    flagged as ``gone``. A row timestamped after ``as_of``, or more than ``max_delay`` before ingestion, is treated as
    clock skew. Its own minute is included, but it does not extend the gap-filled range.
    """
    minute = col("minute")
    last_minute = lit((epoch_micros(as_of) - 1) // MINUTE)
    log_latency = log1p(when(col("latency_ms") >= 0, col("latency_ms")))
    ingestion_delay = zeroifnull(micros_between("ts", "ingested_at"))
    active_minutes = materialize(
        logs.groupBy("service", time_bucket_index("ts", MINUTE).alias("minute")).agg(
            count("*").alias("requests"),
            count_if(is_error()).alias("errors"),
            count(log_latency).alias("latencies"),
            avg(log_latency).alias("log_latency"),
            bool_or(ingestion_delay <= max_delay // timedelta.resolution).alias(
                "timely"
            ),
        )
    )
    minutes_in_day = sequence(
        "first", least(col("first") + _MINUTES_PER_DAY - 1, last_minute)
    )
    minute_spine = (
        active_minutes.filter(col("timely") & (minute <= last_minute))
        .groupBy("service")
        .agg(F.min(minute).alias("first"), F.max(minute).alias("last_seen"))
        .withColumn(
            "first", explode(sequence("first", last_minute, lit(_MINUTES_PER_DAY)))
        )
        .repartition(logs.sparkSession.sparkContext.defaultParallelism)
        .select("service", "last_seen", explode(minutes_in_day).alias("minute"))
    )
    return materialize(
        minute_spine.join(active_minutes, ["service", "minute"], "full")
        .withColumn("gone", isnull("requests") & (minute > col("last_seen")))
        .withColumn("hour_of_day", pmod(floor_div(minute, 60), lit(24)))
        .fillna(0, ["requests", "errors", "latencies"])
        .drop("last_seen", "timely")
    )


def learn_profiles(activity: DataFrame) -> DataFrame:
    """Compute each signal's centre and spread per service and UTC ``hour_of_day`` from :func:`minute_activity`.

    The centre is the service's overall median, shifted toward that hour's daily medians only as far as a majority of
    days (at least two) agree. This captures daily seasonality but ignores a one-off bad hour. The spread is derived
    from the median absolute deviation from those centres. Empty minutes after a service's last row are excluded.
    """
    signals = _build_signals()
    signal_values = activity.withColumns(
        {name: when(~col("gone"), signal.value) for name, signal in signals.items()}
    )
    overall_medians = signal_values.groupBy("service").agg(
        *(percentile_approx(name, 0.5).alias(f"{name}_all") for name in signals)
    )
    centres = materialize(
        signal_values.groupBy(
            "service", "hour_of_day", floor_div(col("minute"), _MINUTES_PER_DAY)
        )
        .agg(*(median(name).alias(name) for name in signals))
        .groupBy("service", "hour_of_day")
        .agg(*(sort_array(collect_list(name)).alias(name) for name in signals))
        .join(overall_medians, "service")
        .select(
            "service",
            "hour_of_day",
            *(
                _clamp_to_daily_majority(col(name), col(f"{name}_all")).alias(
                    f"{name}_centre"
                )
                for name in signals
            ),
        )
    )

    def estimate_spread(name: str, signal: _Signal) -> Column:
        mad = percentile_approx(F.abs(_scaled_deviation(name, signal)), 0.5)
        return greatest(mad * _MAD_TO_STDDEV, lit(signal.least_spread)).alias(
            f"{name}_spread"
        )

    with_centres = activity.filter("NOT gone").join(centres, ["service", "hour_of_day"])
    return centres.join(
        with_centres.groupBy("service").agg(
            *(estimate_spread(*item) for item in signals.items())
        ),
        "service",
    )


def score_minutes(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute z-scores for each minute's volume, error rate and latency against the service's profile.

    ``score`` is the maximum of the absolute volume score and the signed error and latency scores, so unusually low
    error rates or latencies are not anomalous. Scores are null for a service and hour without a profile.
    """
    signals = _build_signals()
    scores = {
        f"{name}_score": _scaled_deviation(name, signal) / col(f"{name}_spread")
        for name, signal in signals.items()
    }
    return (
        activity.join(profiles, ["service", "hour_of_day"], "left")
        .withColumns(scores)
        .select(
            "service",
            time_bucket_start(col("minute"), MINUTE).alias("minute"),
            "requests",
            "errors",
            expm1("log_latency").alias("typical_latency_ms"),
            *scores,
            greatest(F.abs("volume_score"), "error_score", "latency_score").alias(
                "score"
            ),
        )
    )


def _clamp_to_daily_majority(sorted_medians: Column, overall_median: Column) -> Column:
    """Clamp ``overall_median`` so that no majority of daily medians (at least two) lies above or below it."""
    majority = greatest(floor_div(size(sorted_medians), 2) + 1, lit(2)).cast("int")
    lower_bound = try_element_at(sorted_medians, -majority)
    upper_bound = try_element_at(sorted_medians, majority)
    return least(greatest(overall_median, lower_bound), upper_bound)


def _scaled_deviation(name: str, signal: _Signal) -> Column:
    return (signal.value - col(f"{name}_centre")) * sqrt(signal.samples)


def _build_signals() -> dict[str, _Signal]:
    """Build the signals. Sampling noise alone gives sqrt(count) and arcsin(sqrt(rate)) a spread of 0.5."""
    return {
        "volume": _Signal(sqrt("requests"), lit(1), 0.5),
        "error": _Signal(
            asin(sqrt(try_divide("errors", "requests"))), col("requests"), 0.5
        ),
        "latency": _Signal(col("log_latency"), col("latencies"), 0.1),
    }
