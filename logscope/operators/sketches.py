"""Approximate aggregations over the full history. Each task holds at most one sketch per group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    create_map,
    explode,
    isnotnull,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from logscope.functions.logs import has_latency, has_trace, is_error
from logscope.functions.measures import (
    count_measure,
    merge_aggregates,
    partial_aggregates,
    quantile_sketch,
    sketch_percentiles,
)
from logscope.functions.times import DAY, HOUR, floor_time, utc_date

# A distinct-count sketch of 2^13 entries is exact up to that many values and then has a standard error of 1.1%.
_DISTINCT_SKETCH_BITS = 13


def latency_percentile_rollup(logs: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles per service at each ``grain``: ``hour``, ``day`` and ``all``.

    The logs are scanned once to build hourly sketches, which are merged for the coarser grains.
    """
    measures = {"samples": count_measure(), "sketch": quantile_sketch("latency_ms")}
    period_start_by_grain = create_map(
        *(lit("hour"), col("hour")),
        *(lit("day"), floor_time("hour", DAY)),
        *(lit("all"), lit(None))
    )
    return (
        logs.filter(has_latency())
        .groupBy("service", floor_time("ts", HOUR).alias("hour"))
        .agg(*partial_aggregates(measures))
        .select("*", explode(period_start_by_grain).alias("grain", "period_start"))
        .groupBy("service", "grain", "period_start")
        .agg(*merge_aggregates(measures))
        .select(
            "service", "grain", "period_start", "samples", *sketch_percentiles("sketch")
        )
    )


def approx_failed_traces(logs: DataFrame) -> DataFrame:
    """Estimate distinct and failed trace counts per day and service; a null service marks the fleet-wide total.

    A theta sketch keeps the smallest hashes of its values, so duplicates and row order do not affect the estimate,
    and the fleet-wide sketch is the union of the per-service sketches.
    """

    def estimate_distinct_count(sketch_col: str):
        return theta_sketch_estimate(
            theta_union_agg(sketch_col, _DISTINCT_SKETCH_BITS)
        ).alias(sketch_col)

    return (
        logs.filter(has_trace())
        .groupBy(utc_date("ts").alias("day"), "service")
        .agg(
            count("*").alias("log_count"),
            theta_sketch_agg("trace_id", _DISTINCT_SKETCH_BITS).alias("traces"),
            theta_sketch_agg(
                when(is_error(), col("trace_id")), _DISTINCT_SKETCH_BITS
            ).alias("failed_traces"),
        )
        .withColumn("service", explode(array("service", lit(None))))
        .groupBy("day", "service")
        .agg(
            F.sum("log_count").alias("log_count"),
            estimate_distinct_count("traces"),
            estimate_distinct_count("failed_traces"),
        )
    )


def heavy_error_messages(logs: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the raw messages that make up at least ``min_share`` of all errors (heavy hitters), with exact counts.

    Raw messages are mostly distinct, so counting them all would shuffle nearly every error. A frequent-items sketch
    yields at most ``2 / min_share`` candidates, including every heavy hitter; a second pass counts only those.
    """
    errors = logs.filter(is_error()).select("message")
    candidates = errors.freqItems(["message"], min_share / 2).select(
        explode("message_freqItems").alias("heavy")
    )
    return (
        errors.join(broadcast(candidates), col("message") == col("heavy"), "left")
        .groupBy(col("heavy").alias("message"))
        .agg(count("*").alias("occurrences"))
        .withColumn("total_errors", F.sum("occurrences").over(Window.partitionBy()))
        .filter(
            isnotnull("message")
            & (col("occurrences") / col("total_errors") >= min_share)
        )
    )
