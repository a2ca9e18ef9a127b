"""Root cause suggestions based on similar, previously analyzed incidents.

An incident's features (the ``clue`` column) are its error signatures, error status codes, service, anomaly type and
(service, start hour) pair. Each feature votes for the cause it co-occurred with most, and the vote is stronger the
more specific the feature is to that cause. Causes are free text and may be unique per incident, so the model is a
table with one row per feature rather than a feature-by-cause matrix.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
)

from logscope.functions.logs import is_error
from logscope.functions.measures import count_measure
from logscope.functions.times import HOUR, time_bucket_index
from logscope.operators.incidents import incident_windows, fill_incident_defaults
from logscope.operators.intervals import WINDOW_COLUMNS, build_distinct_window_join
from logscope.schemas import COMPLETED
from logscope.session import materialize


def has_root_cause() -> Column:
    """Return whether an incident has a completed analysis with a non-empty root cause."""
    return col("ai_status").eqNullSafe(COMPLETED) & (
        coalesce("ai_root_cause", lit("")) != ""
    )


def suggest_root_causes(
    logs: DataFrame,
    incidents: DataFrame,
    as_of: datetime,
    hold_out: Column | None = None,
) -> DataFrame:
    """Predict a ``suggested_cause`` for each incident outside the training set; null only if that set is empty.

    Labeled incidents matching ``hold_out`` are excluded from training and flagged ``held_out`` to measure accuracy.
    ``vote_share`` is the suggestion's share of the votes. An incident with no known features falls back to the most
    frequent cause, with a share of 0.
    """
    is_held_out = lit(False) if hold_out is None else has_root_cause() & hold_out
    is_training = has_root_cause() & ~is_held_out
    labels = incidents.filter(is_training).select(
        "id", col("ai_root_cause").alias("cause")
    )
    features = materialize(_extract_incident_features(logs, incidents, as_of))
    total_weight = F.sum("weight").alias("weight")
    # Round so that floating-point summation order cannot affect tie-breaking.
    top_cause = min_by("cause", struct(-F.round("weight", 9), "cause"))

    votes = (
        features.join(labels, "id")
        .groupBy("clue", "cause")
        .agg(total_weight)
        .groupBy("clue")
        .agg(
            top_cause.alias("cause"),
            ((F.max("weight") / (F.sum("weight") + 1)) ** 2).alias("strength"),
        )
    )
    predictions = (
        features.join(votes, "clue")
        .withColumn("weight", col("weight") * col("strength"))
        .groupBy("id", "cause")
        .agg(total_weight)
        .groupBy("id")
        .agg(
            top_cause.alias("winner"),
            F.round(F.max("weight") / F.sum("weight"), 3).alias("vote_share"),
        )
    )
    fallback_cause = (
        labels.groupBy("cause").agg(count("*").alias("weight")).agg(top_cause).scalar()
    )
    return (
        incidents.filter(~is_training)
        .join(predictions, "id", "left")
        .withColumns(
            {
                "held_out": is_held_out,
                "suggested_cause": coalesce("winner", fallback_cause),
            }
        )
        .select(
            "id",
            "held_out",
            "suggested_cause",
            zeroifnull("vote_share").alias("vote_share"),
        )
    )


def _extract_incident_features(
    logs: DataFrame, incidents: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each incident's hashed features. ``weight`` is sqrt(error count) for log features and 1 otherwise."""

    def hash_feature(namespace: str, *values: Column | str) -> Column:
        return xxhash64(lit(namespace), *values)

    error_columns = ["error_signature", "status_code"]
    errors = logs.filter(is_error())
    windows = incident_windows(incidents, as_of)
    log_features = (
        build_distinct_window_join(windows)
        .aggregate(errors, {"errors": count_measure()}, error_columns)
        .withColumn(
            "clue",
            explode(array(*(hash_feature(name, name) for name in error_columns))),
        )
        .groupBy(*WINDOW_COLUMNS, "clue")
        .agg(sqrt(F.sum("errors")).alias("weight"))
        .join(windows, WINDOW_COLUMNS)
        .select("id", "clue", "weight")
    )
    hour = time_bucket_index("start_ts", HOUR)
    metadata_features = [
        hash_feature("service", "service"),
        hash_feature("type", "anomaly_type"),
        hash_feature("hour", "service", hour),
    ]
    return log_features.union(
        fill_incident_defaults(incidents, as_of).select(
            "id", explode(array(*metadata_features)), lit(1.0)
        )
    )
