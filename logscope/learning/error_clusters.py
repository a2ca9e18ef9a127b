"""Clustering of equivalent error messages across services, phrasings and languages.

Messages are first grouped by text similarity into *wordings* (:mod:`logscope.learning.wordings`). Wordings for the
same fault may share no words, but they repeatedly co-occur in the same *occasion*: a combination of service, short
time window and status code. Each wording is therefore also linked to the one with the most similar per-occasion
counts, so the number of clusters is determined by the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    regexp_replace,
    sha2,
    sqrt,
    stack,
    struct,
    xxhash64,
)

from logscope.functions.logs import is_error
from logscope.functions.text import (
    is_blank,
    message_template,
    template_signature,
    trim_white_space,
)
from logscope.functions.times import MINUTE, floor_div, time_bucket_index
from logscope.learning.wordings import cluster_by_text_similarity
from logscope.operators.graphs import connected_components
from logscope.session import materialize

# An ASCII token containing a digit, such as a record id or a hash.
_IDENTIFIER = r"(?<![\w-])[\w-]*?\d[\w-]*"
# Episodes are time buckets as long as an outage, so a single outage spans at most two.
_MIN_EPISODES = 3


def cluster_error_messages(
    logs: DataFrame,
    min_similarity: float = 0.6,
    min_likeness: float = 0.15,
    occasion_minutes: int = 5,
    outage_hours: int = 3,
) -> DataFrame:
    """Assign each error template a ``cluster``, identified by the signature of its most frequent template.

    Texts are linked if their term vectors have a cosine similarity of at least ``min_similarity``. Wordings are linked
    if their per-occasion counts have a cosine similarity of at least ``min_likeness`` and a single outage of
    ``outage_hours`` cannot explain their co-occurrence.
    """
    error_counts = materialize(_count_errors_per_window(logs, occasion_minutes))
    text_clusters = cluster_by_text_similarity(
        error_counts.select("text_id", "text").distinct(), min_similarity
    )
    clustered_counts = materialize(
        error_counts.drop("text").join(text_clusters, "text_id")
    )

    episode = floor_div(col("slot") * occasion_minutes, outage_hours * 60)
    cooccurrence_edges = _best_cooccurrence_matches(
        clustered_counts.withColumn("spell", episode), min_likeness
    )
    components = connected_components(cooccurrence_edges).toDF("wording", "topic")
    members = (
        clustered_counts.groupBy("template")
        .agg(F.min("wording").alias("wording"), F.sum("errors").alias("errors"))
        .join(components, "wording", "left")
        .withColumns(
            {
                "signature": template_signature(col("template")),
                "topic": coalesce("topic", "wording"),
            }
        )
    )
    most_frequent = min_by(
        struct("signature", "template"), struct(-col("errors"), "template")
    )
    summaries = members.groupBy("topic").agg(
        most_frequent["signature"].alias("cluster"),
        most_frequent["template"].alias("cluster_example"),
        count("*").alias("cluster_templates"),
        F.sum("errors").alias("cluster_errors"),
    )
    return (
        members.select("topic", "template", "signature", "errors")
        .join(summaries, "topic")
        .drop("topic")
    )


def _count_errors_per_window(logs: DataFrame, occasion_minutes: int) -> DataFrame:
    """Count ``errors`` per template, text and occasion. ``text`` is the full multiline message with ids masked."""
    message = col("message")
    time_bucket = time_bucket_index("ts", occasion_minutes * MINUTE)
    return (
        logs.filter(is_error() & ~is_blank(message))
        .groupBy(
            message_template(message).alias("template"),
            regexp_replace(trim_white_space(message), _IDENTIFIER, "0").alias("text"),
            time_bucket.alias("slot"),
            xxhash64("service", time_bucket, "status_code").alias("occasion"),
        )
        .agg(count("*").alias("errors"))
        .withColumn("text_id", sha2("text", 256))
    )


def _best_cooccurrence_matches(
    error_counts: DataFrame, min_likeness: float
) -> DataFrame:
    """Return the best co-occurrence match (``companion``) for each ``wording``, if any meets the thresholds.

    Within each occasion, wordings are compared only with the most frequent one. This keeps the cost linear and is
    enough to link every wording of a fault to its dominant one.
    """
    counts = error_counts.groupBy("occasion", "spell", "wording").agg(
        F.sum("errors").cast("double").alias("errors")
    )
    norms = counts.groupBy("wording").agg(sqrt(F.sum(col("errors") ** 2)).alias("norm"))
    weights = materialize(
        counts.join(norms, "wording").withColumn("weight", col("errors") / col("norm"))
    )
    top_wordings = weights.groupBy("occasion").agg(
        min_by(
            struct("wording", "weight"), struct(-col("errors"), -col("norm"), "wording")
        ).alias("leader")
    )
    return (
        weights.join(top_wordings, "occasion")
        .filter("wording != leader.wording")
        .groupBy(
            least("wording", "leader.wording").alias("a"),
            greatest("wording", "leader.wording").alias("b"),
        )
        # Round so that floating-point summation order cannot affect tie-breaking.
        .agg(
            F.round(F.sum(col("weight") * col("leader.weight")), 9).alias("likeness"),
            count_distinct("spell").alias("spells"),
        )
        .filter((col("likeness") >= min_likeness) & (col("spells") >= _MIN_EPISODES))
        .select(
            "likeness", stack(lit(2), "a", "b", "b", "a").alias("wording", "companion")
        )
        .groupBy("wording")
        .agg(max_by("companion", struct("likeness", "companion")).alias("companion"))
    )
