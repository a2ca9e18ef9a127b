"""Learned p95 latency limits per request group, replacing a single fixed default.

Requests are grouped hierarchically by service, error status, route and environment. A group with too few samples
falls back to its parent's limit, dropping one key at a time from the end until the fleet-wide level is reached.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, lit, max_by, posexplode, xxhash64

from logscope.functions.logs import has_latency, is_error
from logscope.functions.text import normalize_route
from logscope.operators.percentiles import summarize_with_percentiles
from logscope.rules import LATENCY_RULE

# Minimum samples for a group at each level to get its own limit. Latency varies so much between services that
# a noisy per-service limit is better than the fleet-wide one.
_MIN_SAMPLES = {"_fleet": 1, "_service": 20, "_outcome": 60, "_route": 100, "_env": 100}
_GROUPING_LEVELS = list(_MIN_SAMPLES)


def learn_latency_limits(logs: DataFrame) -> DataFrame:
    """Compute the exact p95 latency (``limit_ms``) for each request group (``kind``) with enough samples."""
    histogram = (
        _with_grouping_keys(logs.filter(has_latency()))
        .groupBy(*_GROUPING_LEVELS, "latency_ms")
        .count()
    )
    by_level = histogram.select(
        posexplode(array(*_GROUPING_LEVELS)).alias("depth", "kind"),
        "latency_ms",
        "count",
    )
    limits = summarize_with_percentiles(
        by_level, ["kind", "depth"], "latency_ms", [95], {}, copies="count"
    )
    valid_limits = limits.filter(
        col("samples") >= get(lit(list(_MIN_SAMPLES.values())), "depth")
    )
    return valid_limits.select(
        "kind", "samples", col("p95").cast("double").alias("limit_ms")
    )


def flag_slow_requests(logs: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``limit_ms`` from the most specific matching group and flag requests that exceed it as ``slow``.

    Limits are resolved once per distinct group, so the log rows need only a single join.
    """
    keyed_logs = _with_grouping_keys(logs)
    join_key = _GROUPING_LEVELS[-1]
    resolved_limits = (
        keyed_logs.select(*_GROUPING_LEVELS)
        .distinct()
        .select(join_key, posexplode(array(*_GROUPING_LEVELS)).alias("depth", "kind"))
        .join(limits, "kind")
        .groupBy(join_key)
        .agg(max_by("limit_ms", "depth").alias("limit_ms"))
    )
    with_limits = (
        keyed_logs.join(resolved_limits, join_key, "left")
        .drop(*_GROUPING_LEVELS)
        .fillna(LATENCY_RULE.missing_p95, "limit_ms")
    )
    return with_limits.withColumn("slow", col("latency_ms") > col("limit_ms"))


def _with_grouping_keys(logs: DataFrame) -> DataFrame:
    """Add a hash key for each grouping level, from coarsest to finest."""
    dimensions = [
        lit("fleet"),
        col("service"),
        is_error(),
        normalize_route("request_path"),
        col("env"),
    ]
    hashes = [xxhash64(dimension) for dimension in dimensions]
    return logs.withColumns(
        {
            name: xxhash64(*hashes[:depth])
            for depth, name in enumerate(_GROUPING_LEVELS, 1)
        }
    )
