"""Health reports for the pipeline's external dependencies: the message broker and the LLM."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from logscope.functions.times import HOUR, floor_time, seconds_between


def redelivery_report(decoded_messages: DataFrame) -> DataFrame:
    """Report message redelivery counts and maximum delay per subscription and hour of first delivery.

    Push ingestion stores every delivery, so ``extra_deliveries`` measures how much duplicates inflate detector counts.
    ``longest_delay_seconds`` is how long a consumer would need to retain message ids to deduplicate all redeliveries.
    """
    deliveries = col("deliveries")
    return (
        decoded_messages.filter(isnotnull("message_id"))
        .groupBy("subscription", "message_id")
        .agg(
            count("*").alias("deliveries"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
        .groupBy("subscription", floor_time("first", HOUR).alias("hour"))
        .agg(
            count("*").alias("messages"),
            count_if(deliveries > 1).alias("redelivered"),
            F.sum(deliveries - 1).alias("extra_deliveries"),
            F.max(seconds_between("first", "last")).alias("longest_delay_seconds"),
        )
    )


def model_call_report(analyses: DataFrame) -> DataFrame:
    """Report hourly model call outcomes from parsed responses, to help detect model or prompt regressions.

    Each call is ``failed``, ``unusable`` or ``usable``. A usable answer marks its incident COMPLETED even with no
    summary (``without_summary``) or a confidence outside [0, 1] (``bad_confidence``), so only this report flags those.
    """
    has_valid_confidence = col("confidence").between(0, 1)
    return analyses.groupBy(floor_time("responded_at", HOUR).alias("hour")).agg(
        count("*").alias("calls"),
        count_if(isnull("answer")).alias("failed"),
        count_if(isnotnull("answer") & ~col("parsed")).alias("unusable"),
        count_if("parsed").alias("usable"),
        count_if(col("parsed") & (coalesce("summary", lit("")) == "")).alias(
            "without_summary"
        ),
        count_if(~has_valid_confidence).alias("bad_confidence"),
        avg(when(has_valid_confidence, col("confidence"))).alias("avg_confidence"),
    )
