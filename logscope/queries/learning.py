"""Queries that train ML models on the snapshot. Predictive models are applied to rows excluded from training."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, substring

from logscope.functions.logs import has_latency
from logscope.functions.times import SECOND, timestamp_literal, time_bucket_index
from logscope.learning import (
    anomaly_scores,
    error_clusters,
    latency_limits,
    root_causes,
    severity,
)
from logscope.queries.snapshot import AS_OF, incidents, logs
from logscope.schemas import LOG_LEVELS


def classify_severity(
    spark: SparkSession,
    folder: str,
    train_before: datetime = AS_OF - timedelta(hours=3),
) -> DataFrame:
    """Train on rows with a valid log level before ``train_before`` and predict the level of all other rows."""
    df = logs(spark, folder)
    is_train = (
        col("severity").isin(*LOG_LEVELS)
        & (col("ts") < timestamp_literal(train_before))
    ).eqNullSafe(True)
    predictions = severity.classify_severity(
        df.filter(~is_train), severity.train_severity_model(df.filter(is_train))
    )
    return predictions.select("ts", "service", "message", "severity", "predicted")


def suggest_root_causes(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Suggest a root cause for each unlabelled incident and for a 25% holdout of labelled ones, split by id."""
    is_holdout = substring("id", -1, 1).isin("0", "1", "2", "3")
    suggestions = root_causes.suggest_root_causes(
        logs(spark, folder), incidents(spark, folder), as_of, is_holdout
    )
    return suggestions.select("id", "held_out", "suggested_cause")


def learned_latency_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out requests from every fifth second and check them against latency limits learned from the rest."""
    df = logs(spark, folder).filter(has_latency())
    is_holdout = pmod(time_bucket_index("ts", SECOND), lit(10)).isin(2, 7)
    limits = latency_limits.learn_latency_limits(df.filter(~is_holdout))
    flagged = latency_limits.flag_slow_requests(df.filter(is_holdout), limits)
    return flagged.select(
        "ts", "service", "request_path", "latency_ms", "limit_ms", "slow"
    )


def learned_anomaly_scores(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score each service and minute against its time-of-day baseline, including empty minutes up to ``as_of``."""
    return anomaly_scores.anomaly_scores(logs(spark, folder), as_of)


def cluster_error_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each error template to a cluster of semantically similar errors."""
    return error_clusters.cluster_error_messages(logs(spark, folder))
