"""Top-k similarity search that matches unexplained incidents to earlier explained (analysed) ones by error signature.

A common signature links nearly all incidents of a service, so comparing every pair that shares one would be
quadratic. Three optimizations avoid this while keeping the result exact:

1. The latest explained incidents are usually similar and win all ties. They set a similarity threshold (``bar``).
2. Exceeding the threshold requires so many shared signatures that one must be among the incident's rarer ones. A
   common signature is therefore looked up only in sets whose size could still qualify (prefix and length filtering).
3. Incidents with the same set of signatures share a *profile*, and the search runs once per profile and threshold.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    dense_rank,
    desc,
    explode,
    expr,
    first,
    inline,
    isnull,
    lead,
    least,
    rank,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from logscope.functions.logs import is_error_with_signature
from logscope.functions.measures import count_measure
from logscope.functions.times import (
    DAY,
    HOUR,
    LATEST_TIME,
    timestamp_literal,
    add_micros,
    time_bucket_index,
)
from logscope.operators.incidents import fill_incident_defaults
from logscope.operators.intervals import (
    WINDOW_COLUMNS,
    WindowJoin,
    build_distinct_window_join,
)
from logscope.schemas import COMPLETED
from logscope.session import materialize

_MATCH_COLUMNS = ["id", "similar_id", "similar_start", "similarity"]


def similar_incidents(
    logs: DataFrame, incidents: DataFrame, as_of: datetime, limit: int = 3
) -> DataFrame:
    """For each incident that is not COMPLETED, return the top matches among its service's earlier COMPLETED ones.

    ``similarity`` is the Jaccard index of their sets of error signatures and must be above 0. Ties are broken by latest
    start, then by smallest id. ``root_cause`` is the root cause of the matched incident.
    """
    flagged = fill_incident_defaults(incidents, as_of).withColumn(
        "explained", col("ai_status").eqNullSafe(COMPLETED)
    )
    profiled = materialize(_add_signature_profiles(logs, flagged, limit))
    unexplained = materialize(_add_similarity_threshold(profiled, limit))
    explained = profiled.filter("explained")
    latest_matches = unexplained.select("id", inline("latest")).filter("similarity > 0")
    better_matches = _get_latest_profile_members(
        _find_profiles_above_threshold(unexplained, explained, limit), explained, limit
    )

    rank_window = Window.partitionBy("id").orderBy(
        desc("similarity"), desc("similar_start"), "similar_id"
    )
    root_causes = incidents.select(
        col("id").alias("similar_id"), col("ai_root_cause").alias("root_cause")
    )
    return (
        latest_matches.select(*_MATCH_COLUMNS)
        .union(better_matches.select(*_MATCH_COLUMNS))
        .withColumn("rank", dense_rank().over(rank_window))
        .filter(col("rank") <= limit)
        .distinct()
        .join(root_causes, "similar_id")
        .join(unexplained.select("id", *WINDOW_COLUMNS), "id")
        .drop("id")
        .join(flagged.filter("NOT explained"), WINDOW_COLUMNS)
        .select("id", "rank", "similar_id", "similarity", "root_cause")
    )


def _jaccard(left: Column | str, right: Column | str) -> Column:
    intersection_size = array_size(array_intersect(left, right))
    return intersection_size / (
        array_size(left) + array_size(right) - intersection_size
    )


def _add_signature_profiles(
    logs: DataFrame, incidents: DataFrame, limit: int
) -> DataFrame:
    """Add sorted distinct ``signatures`` and a ``profile`` hash, dropping incidents without error signatures.

    Among incidents with the same window, keep one unexplained incident as a representative and at most ``limit``
    explained ones, since no more could be selected as matches.
    """
    profiles = (
        build_distinct_window_join(incidents)
        .aggregate(
            logs.filter(is_error_with_signature()),
            {"errors": count_measure()},
            ["error_signature"],
        )
        .groupBy(*WINDOW_COLUMNS)
        .agg(sort_array(collect_list("error_signature")).alias("signatures"))
        .withColumn("profile", sha2(to_json(struct("service", "signatures")), 256))
    )
    return (
        incidents.withColumn(
            "copy",
            row_number().over(
                Window.partitionBy(*WINDOW_COLUMNS, "explained").orderBy("id")
            ),
        )
        .filter((col("copy") <= limit) & (col("explained") | (col("copy") == 1)))
        .select("id", *WINDOW_COLUMNS, "explained")
        .join(profiles, WINDOW_COLUMNS)
    )


def _add_similarity_threshold(profiled: DataFrame, limit: int) -> DataFrame:
    """Return unexplained incidents with their ``latest`` explained predecessors and the minimum similarity as ``bar``.

    With fewer than ``limit`` predecessors, no other candidates exist and the threshold is 1. Incidents are scanned in
    order within hourly partitions, and only an hour's last ``limit`` candidates carry over to the service's later hours.
    """
    sort_cols = ["start_ts", "explained", desc("id")]
    bucketed = profiled.withColumns(
        {
            "hour": time_bucket_index("start_ts", HOUR),
            "offer": when(col("explained"), struct("id", "start_ts", "signatures")),
        }
    )

    def get_preceding_candidates(window: WindowSpec) -> Column:
        return array(
            *(
                expr(f"lag(offer, {offset}) IGNORE NULLS").over(window)
                for offset in range(1, limit + 1)
            )
        )

    def score(candidate: Column) -> Column:
        similarity = _jaccard("signatures", candidate["signatures"]).alias("similarity")
        return struct(
            candidate["id"].alias("similar_id"),
            candidate["start_ts"].alias("similar_start"),
            similarity,
        )

    hour_window = Window.partitionBy("service", "hour")
    recency_rank = row_number().over(hour_window.orderBy(desc("start_ts"), "id"))
    latest_per_hour = (
        bucketed.filter("explained")
        .withColumn("age", recency_rank)
        .filter(col("age") <= limit)
    )
    query_hours = bucketed.filter("NOT explained").select("service", "hour").distinct()
    prior_hour_candidates = (
        latest_per_hour.unionByName(query_hours, allowMissingColumns=True)
        .withColumn(
            "carried",
            get_preceding_candidates(
                Window.partitionBy("service").orderBy("hour", *sort_cols)
            ),
        )
        .filter(isnull("id"))
        .select("service", "hour", "carried")
    )
    return (
        bucketed.withColumn(
            "latest", get_preceding_candidates(hour_window.orderBy(*sort_cols))
        )
        .filter("NOT explained")
        .join(prior_hour_candidates, ["service", "hour"])
        .withColumn(
            "latest",
            transform(
                F.slice(array_compact(concat("latest", "carried")), 1, limit), score
            ),
        )
        .withColumn(
            "bar",
            when(size("latest") == limit, array_min("latest.similarity")).otherwise(
                1.0
            ),
        )
        .drop("offer", "hour", "carried")
    )


def _find_profiles_above_threshold(
    unexplained: DataFrame, explained: DataFrame, limit: int
) -> DataFrame:
    """For each unexplained incident, find the top explained profiles that exceed its threshold and began before it."""
    search_keys = ["service", "profile", "bar"]
    signatures = first("signatures")
    query_profiles = (
        unexplained.filter("bar < 1")
        .groupBy(*search_keys)
        .agg(signatures.alias("signatures"), F.max("start_ts").alias("last_start"))
    )
    candidate_profiles = explained.groupBy(
        "service", col("profile").alias("other")
    ).agg(signatures.alias("other_signatures"), F.min("start_ts").alias("first_start"))
    index_cols = explode("other_signatures").alias("signature"), size(
        "other_signatures"
    ).alias("other_size")
    inverted_index = candidate_profiles.select(
        "service", "other", "first_start", *index_cols
    )

    # With signatures ranked by descending frequency, the rank of the rarest shared one bounds the intersection size.
    max_overlap = least("place", "other_size")
    index_keys = ["service", "signature", "other_size"]
    frequency_order = [desc("count"), "signature"]
    pairs = (
        query_profiles.withColumn("size", size("signatures"))
        .select(
            *search_keys, "last_start", "size", explode("signatures").alias("signature")
        )
        .join(
            inverted_index.groupBy("service", "signature").count(),
            ["service", "signature"],
        )
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy(*search_keys).orderBy(*frequency_order)
            ),
        )
        .join(inverted_index.select(*index_keys).distinct(), ["service", "signature"])
        .filter(
            max_overlap / (col("size") + col("other_size") - max_overlap) > col("bar")
        )
        .join(inverted_index, index_keys)
        .filter("first_start < last_start")
        .select(*search_keys, "other")
        .distinct()
        .join(query_profiles, search_keys)
        .join(candidate_profiles, ["service", "other"])
        .withColumn("similarity", _jaccard("signatures", "other_signatures"))
        .filter("similarity > bar")
    )
    return (
        unexplained.join(
            pairs.select(*search_keys, "other", "first_start", "similarity"),
            search_keys,
        )
        .filter("first_start < start_ts")
        .withColumn(
            "place", rank().over(Window.partitionBy("id").orderBy(desc("similarity")))
        )
        .filter(col("place") <= limit)
        .select("id", col("start_ts").alias("ts"), "other", "similarity")
    )


def _get_latest_profile_members(
    matched_profiles: DataFrame, explained: DataFrame, limit: int
) -> DataFrame:
    """Expand each matched profile into its latest incidents before ``ts``, up to ``limit`` per day."""
    day_window = Window.partitionBy(
        "profile", time_bucket_index("start_ts", DAY)
    ).orderBy("start_ts", desc("id"))
    validity_intervals = explained.select(
        col("profile").alias("other"),
        col("id").alias("similar_id"),
        col("start_ts").alias("similar_start"),
        coalesce(
            lead("start_ts", limit).over(day_window), timestamp_literal(LATEST_TIME)
        ).alias("end_ts"),
    ).withColumn("start_ts", add_micros("similar_start", 1))
    return WindowJoin(validity_intervals, ["other"], slot_minutes=360).pairs(
        matched_profiles
    )
