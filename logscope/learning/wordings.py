"""Text clustering by TF-IDF cosine similarity.

Texts whose only unindented line differs by a single word, such as a name, form a *family*. Families are then compared
by the cosine similarity of their TF-IDF vectors. Every line contributes, but lines shared by many families are
down-weighted, as are indented lines such as stack frames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    log1p,
    lower,
    max_by,
    pmod,
    sequence,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
)

from logscope.functions.text import (
    is_blank,
    message_template,
    template_signature,
    distinct_words,
)
from logscope.operators.graphs import connected_components
from logscope.operators.signatures import with_families
from logscope.session import materialize

# L2 norm of the vector for indented lines, relative to a norm of 1 for unindented lines.
_INDENTED_WEIGHT = 0.3
_FAMILIES_PER_SALT = 256
# Relax pruning bounds by this much so that rounding errors cannot exclude a pair exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6


def cluster_by_text_similarity(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Assign a cluster id (``wording``) to each ``text_id``. Input rows of ``text_id`` and ``text`` must be unique."""
    lines = materialize(
        texts.select("text_id", explode(split("text", r"\R")).alias("raw"))
        .filter(~is_blank(col("raw")))
        .select(
            "text_id",
            col("raw").rlike(r"^\s").alias("indented"),
            message_template(col("raw")).alias("line"),
        )
        .distinct()
    )
    families = materialize(_assign_text_groups(lines))
    vectors = materialize(
        _build_term_vectors(
            materialize(lines.join(families, "text_id").drop("text_id").distinct())
        )
    )
    clusters = connected_components(
        _build_similarity_edges(vectors, min_similarity)
    ).toDF("family", "wording")
    return families.join(clusters, "family", "left").select(
        "text_id", coalesce("wording", "family").alias("wording")
    )


def _assign_text_groups(lines: DataFrame) -> DataFrame:
    """Assign each text to a ``family``.

    A text with multiple unindented lines gets its own family, because one word may be all that identifies its error.
    """
    unindented_line = when(~col("indented"), col("line"))
    text_templates = lines.groupBy("text_id").agg(
        when(count(unindented_line) == 1, F.max(unindented_line)).alias("template")
    )
    templates = text_templates.select("template").dropna().distinct()
    families = with_families(
        templates.withColumn("signature", template_signature(col("template")))
    )
    return text_templates.join(families, "template", "left").select(
        "text_id", coalesce("family", "text_id").alias("family")
    )


def _build_term_vectors(lines: DataFrame) -> DataFrame:
    """Build each family's unit vector as rows of ``term``, ``weight`` and document frequency (``families``)."""
    group_keys = ["family", "indented", "shared"]
    counted_lines = lines.join(lines.groupBy("line").count(), "line").withColumn(
        "shared", col("count") > 1
    )
    # Each group of lines counts as one line, so a long shared stack trace cannot outweigh a short distinctive line.
    terms = (
        counted_lines.join(
            counted_lines.groupBy(*group_keys).agg(count("*").alias("of_its_kind")),
            group_keys,
        )
        .withColumn("word", explode(distinct_words(lower("line"))))
        .withColumn("term", xxhash64("indented", "word"))
    )
    idf = log1p(lines.select("family").distinct().count() / col("families"))
    normalized_idf = idf / sqrt(
        F.sum(idf**2).over(Window.partitionBy("family", "indented", "line"))
    )
    weights = materialize(
        terms.join(
            terms.groupBy("term").agg(count_distinct("family").alias("families")),
            "term",
        )
        .withColumn("weight", normalized_idf / col("count") / col("of_its_kind"))
        .groupBy("family", "indented", "term", "families")
        .agg(F.sum("weight").alias("weight"))
    )
    scale = when(col("indented"), _INDENTED_WEIGHT).otherwise(1.0)
    return _l2_normalize(
        _l2_normalize(weights, ["family", "indented"]).withColumn(
            "weight", col("weight") * scale
        ),
        ["family"],
    )


def _l2_normalize(weights: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    norms = weights.groupBy(*group_keys).agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    return (
        weights.join(norms, list(group_keys))
        .withColumn("weight", col("weight") / col("length"))
        .drop("length")
    )


def _build_similarity_edges(vectors: DataFrame, min_similarity: float) -> DataFrame:
    """Return family pairs that yield the same connected components as an all-pairs join at ``min_similarity``.

    Uses prefix filtering: with terms ordered rarest first, ``rest`` is the L2 norm of the suffix starting at a term.
    Cosine similarity is at most the product of both suffix norms at the rarest shared term, so a family is indexed
    only under terms whose suffix norm meets the threshold. Comparing against one representative per term links most
    similar families cheaply. Candidates that remain in different components are then compared.
    """
    # Round so that floating-point summation order cannot affect tie-breaking.
    shared_terms = vectors.filter("families > 1").withColumn(
        "weight", F.round("weight", 9)
    )
    suffix_window = Window.partitionBy("family").orderBy(desc("families"), "term")
    suffix_norm = sqrt(F.sum(col("weight") ** 2).over(suffix_window))
    threshold = min_similarity - _ROUNDING_TOLERANCE
    prefix_index = materialize(
        shared_terms.select(
            "family", "term", "families", suffix_norm.alias("rest")
        ).filter(col("rest") >= threshold)
    )
    representatives = prefix_index.groupBy("term").agg(
        max_by("family", struct("rest", "family")).alias("other")
    )
    seed_pairs = prefix_index.join(representatives, "term").filter("family != other")
    components = connected_components(
        _filter_by_cosine_similarity(seed_pairs, shared_terms, min_similarity)
    ).toDF("family", "component")
    with_components = materialize(
        prefix_index.join(components, "family", "left").withColumn(
            "component", coalesce("component", "family")
        )
    )
    return components.union(
        _filter_by_cosine_similarity(
            _find_cross_component_candidates(with_components, threshold),
            shared_terms,
            min_similarity,
        )
    )


def _find_cross_component_candidates(
    prefix_index: DataFrame, threshold: float
) -> DataFrame:
    """Return cross-component pairs sharing a term at which the product of their suffix norms meets ``threshold``.

    Families are joined to each term's components before their members, so pairs within a component are never generated.
    """
    num_partitions = int(
        prefix_index.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salts = least(ceil(col("families") / _FAMILIES_PER_SALT), lit(num_partitions))
    salted = prefix_index.select(
        "term", pmod(xxhash64("family"), num_salts), "component", "family", "rest"
    )
    members = salted.toDF("term", "salt", "other_component", "other", "other_rest")
    component_bounds = members.groupBy("term", "salt", "other_component").agg(
        F.max("other_rest").alias("longest")
    )
    return (
        prefix_index.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
        .join(component_bounds, ["term", "salt"])
        .filter(
            (col("component") < col("other_component"))
            & (col("rest") * col("longest") >= threshold)
        )
        .join(members, ["term", "salt", "other_component"])
        .filter(col("rest") * col("other_rest") >= threshold)
    )


def _filter_by_cosine_similarity(
    candidates: DataFrame, vectors: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the (``family``, ``other``) pairs with a cosine similarity of at least ``min_similarity``."""
    weights = vectors.select("family", "term", "weight")
    return (
        candidates.select("family", "other")
        .distinct()
        .join(weights, "family")
        .join(weights.toDF("other", "term", "other_weight"), ["other", "term"])
        .groupBy("family", "other")
        .agg(F.sum(col("weight") * col("other_weight")).alias("cosine"))
        .filter(col("cosine") >= min_similarity)
        .drop("cosine")
    )
