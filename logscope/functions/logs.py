"""Log row predicates and filters shared across operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from logscope.functions.times import Period, timestamp_literal, add_micros, utc_date


def is_error() -> Column:
    """True if the severity is exactly ``ERROR``. Other spellings and null count as non-errors."""
    return col("severity").eqNullSafe("ERROR")


def is_error_with_signature() -> Column:
    """True if the row is an error with a non-null ``error_signature``."""
    return is_error() & col("error_signature").isNotNull()


def has_latency() -> Column:
    """True if ``latency_ms`` is not null, regardless of its value."""
    return col("latency_ms").isNotNull()


def has_trace() -> Column:
    """True if the trace id is neither null nor empty."""
    return col("trace_id").isNotNull() & (col("trace_id") != "")


def filter_by_period(logs: DataFrame, period: Period) -> DataFrame:
    """Filter logs to ``period``, with partition pruning if the table is partitioned by ``log_date``."""
    filtered = logs.filter(period.contains(col("ts")))
    if "log_date" in logs.columns:
        if period.start is not None:
            filtered = filtered.filter(
                col("log_date") >= utc_date(timestamp_literal(period.start))
            )
        if period.end is not None:
            filtered = filtered.filter(
                col("log_date")
                <= utc_date(add_micros(timestamp_literal(period.end), -1))
            )
    return filtered
