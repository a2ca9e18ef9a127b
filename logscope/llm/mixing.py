"""Mix sources to target weights using only DataFrame operations.

Each source gets a share of the budget and first contributes as many full epochs as fit. The remainder is a weighted
sample without replacement: every document gets an exponential random key divided by its quality, and documents are
selected in key order until their sizes fill the remainder (Efraimidis and Spirakis, "Weighted random sampling with a
reservoir", 2006).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from logscope.llm.frames import (
    join_lookup,
    checkpoint_and_release,
    with_prefix_sum,
    unique_column_name,
)
from logscope.llm.texts import WORD_PATTERN, text_or_empty

_MIN_QUALITY = 1e-9


def word_count() -> Column:
    """Count the words in ``text``."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN))


def prose_share() -> Column:
    """Return a simple quality weight: the fraction of characters in ``text`` that are letters or whitespace."""
    return 1 - try_divide(regexp_count("text", lit(r"[^\p{L}\s]")), length("text"))


@dataclass(frozen=True)
class MixRule:
    """Settings for a mix of ``budget_share`` times the corpus size, with at most ``max_epochs`` epochs per source.

    ``size`` and ``quality`` return a document's size, in words or tokens, and its sampling weight.
    """

    budget_share: float = 1.0
    max_epochs: float = 3.0
    size: Callable[[], Column] = word_count
    quality: Callable[[], Column] = prose_share
    seed: int = 0

    def __post_init__(self):
        if self.budget_share < 0 or self.max_epochs < 0:
            raise ValueError("The budget and the number of epochs cannot be negative")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    ranked_sources = with_prefix_sum(
        checkpoint_and_release(docs.select("source").distinct()),
        lit(1),
        [asc_nulls_last("source")],
    )
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    return ranked_sources.select(
        "source",
        get(weights, (col("before") % len(weight_cycle)).cast("int")).alias("weight"),
    )


def build_mix_plan(
    docs: DataFrame, weights: DataFrame, rule: MixRule = MixRule()
) -> DataFrame:
    """Compute how many copies of each input row the mix contains.

    Columns: ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` (``copies`` times ``size``),
    ``source`` and ``copies``.

    ``weights`` has ``source`` and ``weight`` columns. The budget is allocated by weight, and any excess over a source's
    epoch cap is redistributed to the others. Documents are never split, so a source misses its target by at most half
    the size of its last draw. Results depend only on the input rows and the seed.

    A null source is treated like any other. A source without a positive weight contributes nothing, and the weights of
    a source listed more than once are summed. A null text has size 0. Documents with null, NaN or non-positive quality
    are sampled last. Rows with the same id (even null), text and quality each count and are sampled together.
    """
    keyed_docs = _assign_sampling_keys(docs, rule)
    docs_with_quotas = join_lookup(
        keyed_docs,
        _compute_source_quotas(keyed_docs, weights, rule),
        ["source"],
        col("key"),
    )
    copies = _copy_count(col("key"), col("epochs"), col("last_key"))
    sampled_size = (copies * col("size")).alias("taken")
    return docs_with_quotas.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size,
        "source",
        copies.alias("copies"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, rule: MixRule = MixRule()
) -> DataFrame:
    """Repeat each row of ``docs``, with all its columns, as many times as :func:`build_mix_plan` specifies.

    Each row needs only its source's epoch count and cutoff key, so texts are not shuffled unless there are too many
    sources to broadcast.
    """
    epochs_col, last_key_col, copy_col = (
        unique_column_name(name, docs) for name in ("epochs", "last_key", "copy")
    )
    quotas = _compute_source_quotas(
        _assign_sampling_keys(docs, rule), weights, rule
    ).select("source", "epochs", "last_key")
    docs_with_quotas = join_lookup(
        docs, quotas.toDF("source", epochs_col, last_key_col), ["source"], col("doc_id")
    )
    copies = _copy_count(_sampling_key(rule), col(epochs_col), col(last_key_col)).cast(
        "int"
    )
    return docs_with_quotas.withColumn(
        copy_col, explode(array_repeat(lit(0), copies))
    ).drop(epochs_col, last_key_col, copy_col)


def _sampling_key(rule: MixRule) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(lit(rule.seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    return -log(uniform) / greatest(
        nanvl(rule.quality().cast("double"), lit(0.0)), lit(_MIN_QUALITY)
    )


def _copy_count(key: Column, epochs: Column, last_key: Column) -> Column:
    return epochs + when(key <= last_key, 1).otherwise(0)


def _assign_sampling_keys(docs: DataFrame, rule: MixRule) -> DataFrame:
    size = greatest(rule.size().cast("long"), lit(0))
    return checkpoint_and_release(
        docs.select(
            "doc_id", "source", size.alias("size"), _sampling_key(rule).alias("key")
        )
    )


def _compute_source_quotas(
    keyed_docs: DataFrame, weights: DataFrame, rule: MixRule
) -> DataFrame:
    """Return each source's ``source_size``, ``target``, full ``epochs`` and ``last_key`` (cutoff for an extra copy)."""
    targets = _allocate_budget(keyed_docs, weights, rule)
    sizes_by_key = keyed_docs.groupBy("source", "key").agg(F.sum("size").alias("size"))
    cumulative_sizes = join_lookup(
        with_prefix_sum(sizes_by_key, col("size"), ["key"], by=["source"]),
        targets,
        ["source"],
        col("key"),
    )
    within_quota = col("before") + col("size") / 2 < col("target") - col(
        "epochs"
    ) * col("source_size")
    return checkpoint_and_release(
        cumulative_sizes.groupBy(targets.columns).agg(
            F.max(when(within_quota, col("key"))).alias("last_key")
        )
    )


def _allocate_budget(
    keyed_docs: DataFrame, weights: DataFrame, rule: MixRule
) -> DataFrame:
    """Allocate the budget by water-filling: raise the budget per unit of weight until no more sources hit their cap."""
    cleaned_weights = weights.select(
        "source", nanvl(col("weight").cast("double"), lit(0.0)).alias("weight")
    )
    sources = checkpoint_and_release(
        keyed_docs.unionByName(cleaned_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            greatest(F.sum("weight"), lit(0.0)).alias("weight"),
        )
        .filter("source_size IS NOT NULL")
    )
    size = col("source_size")
    weight = col("weight")
    size_cap = size * float(rule.max_epochs)
    budget_per_weight = 0.0
    while True:
        is_capped = budget_per_weight * weight > size_cap
        remaining_budget = F.sum(
            size * float(rule.budget_share) - when(is_capped, size_cap).otherwise(0)
        )
        next_budget_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if (
            next_budget_per_weight is None
            or next_budget_per_weight <= budget_per_weight
        ):
            break
        budget_per_weight = next_budget_per_weight
    target = least(size_cap, budget_per_weight * weight)
    epochs = coalesce(floor(try_divide(target, size)), lit(0))
    return sources.select(
        "source", size, target.alias("target"), epochs.alias("epochs")
    )
