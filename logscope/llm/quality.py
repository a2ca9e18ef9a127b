"""Quality filtering with two fixed rules and a decision list learned from labelled documents."""

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from logscope.llm.decision_lists import DecisionList, learn_decision_list
from logscope.llm.frames import checkpoint_and_release, unique_column_name
from logscope.session import register_pickle_by_value

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
STATISTICS = (*BASE_STATISTICS, "n_lines", "n_capitals", "n_digits")

# Characters that are typical of markup and spam.
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_SPACES_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text. All counts are 0 for a null or empty text.

    * ``n_words`` and ``word_chars`` (code points in those words)
    * ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals`` (A-Z) and ``n_digits`` (0-9)
    * ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line)
    * ``n_repeat_words`` (words in trigrams that occur more than once)
    """
    register_pickle_by_value()

    @arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def statistics(texts: pa.Array) -> pa.Array:
        stats = [_compute_text_statistics(text.as_py() or b"") for text in texts]
        return pa.array(stats, pa.struct(dict.fromkeys(STATISTICS, pa.int64())))

    return statistics(text.cast("binary"))


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DecisionList:
    """Learn rules that flag the documents whose ``quality`` in ``labels`` is 0.

    The rules are fitted on at most ``max_examples`` labelled documents, sampled by a hash of their id, and only their
    statistics are collected to the driver. Documents that fail the base rules are excluded from training.

    Labels with a null id or quality are ignored. Labels and rows are deduplicated, but conflicting ones are all kept.
    The decision list is empty unless both classes have examples.
    """
    valid_labels = (
        labels.select("doc_id", (col("quality").cast("int") == 0).alias("poor"))
        .dropna()
        .distinct()
    )
    sampling_key = xxhash64("doc_id")
    # Downsample first to keep the sort small when there are many labels.
    downsampled_labels = valid_labels.where(
        pmod(sampling_key, max(valid_labels.count() // (2 * max_examples), 1)) == 0
    )
    sample = downsampled_labels.orderBy(sampling_key, "poor").limit(max_examples)
    labelled_docs = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    docs_with_stats = checkpoint_and_release(
        labelled_docs.select(
            "doc_id", "poor", text_statistics(col("text")).alias("counts")
        )
    )
    features = [
        value.alias(name) for name, value in _feature_columns(col("counts")).items()
    ]
    eligible_docs = docs_with_stats.where(~_fails_base_rules(col("counts"))).distinct()
    training_docs = eligible_docs.orderBy(sampling_key, "poor", "counts").limit(
        max_examples
    )
    examples = training_docs.select("poor", *features).toArrow().to_pandas()
    return learn_decision_list(examples.drop(columns="poor"), examples["poor"])


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's ``doc_id``, :func:`text_statistics`, ``base_failed``, ``kept`` and first matching ``rule``.

    A text fails the base rules if it has fewer than 50 words or more than half of its words are in repeated trigrams.
    A row is kept if it passes the base rules and matches no learned rule. Null and empty texts fail. Every row gets its
    own result, including duplicates and rows with a null id, and no shuffle is needed.
    """
    docs_with_stats = docs.select(
        "doc_id", text_statistics(col("text")).alias("counts")
    )
    result_cols = [
        value.alias(name)
        for name, value in _quality_result_columns(col("counts"), rules).items()
    ]
    return docs_with_stats.select("doc_id", "counts.*", *result_cols)


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`evaluate_quality` keeps, preserving all columns."""
    stats_col = unique_column_name("counts", docs)
    docs_with_stats = docs.withColumn(stats_col, text_statistics(col("text")))
    return docs_with_stats.where(
        _quality_result_columns(col(stats_col), rules)["kept"]
    ).drop(stats_col)


def _fails_base_rules(stats: Column) -> Column:
    num_words = stats["n_words"]
    return (num_words < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * num_words
    )


def _quality_result_columns(stats: Column, rules: DecisionList) -> dict[str, Column]:
    base_failed = _fails_base_rules(stats)
    matched_rule = rules.first_match(_feature_columns(stats))
    return {
        "base_failed": base_failed,
        "kept": ~base_failed & matched_rule.isNull(),
        "rule": matched_rule,
    }


def _feature_columns(stats: Column) -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return stats[numerator] / greatest(stats[denominator], lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": stats["n_words"].cast("double"),
    }


def _compute_text_statistics(text: bytes) -> dict[str, int]:
    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text) - count_bytes(_SPACES_AND_CONTINUATION_BYTES),
        "n_symbols": count_bytes(_SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_words_in_repeated_trigrams(words),
        "n_lines": len(lines),
        "n_capitals": count_bytes(_CAPITALS),
        "n_digits": count_bytes(_DIGITS),
    }


def _count_words_in_repeated_trigrams(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(trigram_counts.get, trigrams), np.int64) > 1
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
