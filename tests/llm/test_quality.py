"""Tests that quality statistics match a reference implementation and learned rules generalize to held-out data."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from logscope.llm import queries
from logscope.llm.decision_lists import Condition, DecisionList, learn_decision_list
from logscope.llm.quality import (
    BASE_STATISTICS,
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tests.compare import (
    assert_same_rows,
    collect_sorted_column,
    get_physical_plan,
    collect_rows,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def reference_statistics(doc_id, text):
    words = split_words(text)
    lines = (text or "").split("\n")
    trigram_counts = Counter(
        tuple(words[start : start + 3]) for start in range(len(words) - 2)
    )
    repeated_positions = {
        start + i
        for start in range(len(words) - 2)
        if trigram_counts[tuple(words[start : start + 3])] > 1
        for i in range(3)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_statistics_match_reference_on_sample_data(spark, sample, sample_documents):
    quality_df = queries.quality_results(spark, sample)
    expected = [
        reference_statistics(row["doc_id"], row["text"]) for row in sample_documents
    ]
    assert_same_rows(quality_df.drop("kept", "rule"), expected)
    assert all(
        row["kept"] == (not row["base_failed"] and row["rule"] is None)
        for row in collect_rows(quality_df)
    )


@pytest.mark.parametrize("max_examples", [100, 50_000])
def test_learned_rules_generalize_to_holdout_set(spark, sample, max_examples):
    docs_df = queries.read_table(spark, sample, "documents")
    labels_df = queries.read_table(spark, sample, "labels")
    quality_df = evaluate_quality(
        docs_df,
        learn_quality_rules(docs_df, labels_df.where("doc_id % 2 = 0"), max_examples),
    )
    holdout_rows = collect_rows(
        quality_df.where("NOT base_failed").join(
            labels_df.where("doc_id % 2 = 1"), "doc_id"
        )
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row["kept"] == bool(quality)
                    for row in holdout_rows
                    if row["quality"] == quality
                ]
            )
            >= 0.95
        )
    assert "Exchange" not in get_physical_plan(quality_df)


def test_conjunctions_are_recovered_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((8000, 4)), columns=list("abcd"))
    true_labels = ((features.a > 0.7) & (features.b <= 0.4)) | (features.c > 0.9)
    model = learn_decision_list(
        features[:4000], (true_labels ^ (rng.random(8000) < 0.05))[:4000]
    )
    holdout_df = spark.createDataFrame(features[4000:].assign(truth=true_labels))
    num_correct = holdout_df.where(
        model.first_match(holdout_df).isNotNull() == holdout_df.truth
    ).count()
    assert num_correct >= 0.985 * 4000
    assert {
        frozenset(condition.feature for condition in rule) for rule in model.rules[:2]
    } == {
        frozenset("ab"),
        frozenset("c"),
    }


def test_rule_threshold_ignores_examples_covered_by_later_rule():
    good_examples = [(n / 1000, 0.0) for n in range(100)]
    features = pd.DataFrame(
        good_examples + [(0.9, 0.0)] * 30 + [(0.05, 1.0)] * 9 + [(0.11, 1.0)] * 3,
        columns=["a", "b"],
    )
    model = learn_decision_list(
        features, pd.Series(features.index >= len(good_examples))
    )
    assert str(model) == "flag if a > 0.4995\nflag if b > 0.5\notherwise pass"


def test_first_matching_rule_takes_precedence(spark):
    rules = DecisionList(
        (
            (Condition("id", True, 1), Condition("id", False, 2)),
            (Condition("id", True, 0),),
        )
    )
    df = spark.range(4)
    matches = collect_rows(df.select(rules.first_match(df).alias("rule")))
    assert [row["rule"] for row in matches] == [
        None,
        "id > 0",
        "id > 1 AND id <= 2",
        "id > 0",
    ]


def test_base_rules_handle_edge_case_rows_and_threshold_boundaries(spark):
    repeated_text = f"{random_text(15, 1)} {random_text(15, 1)}"
    rows = [
        *make_edge_case_rows(),
        (60, random_text(49, 2)),
        (61, random_text(50, 2)),
        (61, random_text(50, 2)),
        (None, random_text(50, 3)),
    ]
    rows += [
        (62, f"{repeated_text} {random_text(30, 4)}"),
        (63, f"{repeated_text} {random_text(29, 4)}"),
    ]
    rows += [(64, "a #\n\n \na #\n \na # \na #\r\na #")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    quality_df = evaluate_quality(docs_df, DecisionList()).select(
        "doc_id", *BASE_STATISTICS, "base_failed"
    )
    assert_same_rows(quality_df, [reference_statistics(*row) for row in rows])
    filtered_df = drop_low_quality(docs_df, DecisionList())
    assert (filtered_df.columns, collect_sorted_column(filtered_df, "doc_id")) == (
        docs_df.columns,
        [50, 61, 61, 62, None],
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(1, 0), (2, 0)],
        [(1, 1), (2, None), (None, 0), (9, 0)],
        [(1, 0), (1, 1)] * 3,
    ],
)
def test_uninformative_labels_produce_no_rules(spark, labels):
    rows = [
        (1, random_text(60, 1)),
        (1, random_text(60, 1)),
        (2, random_text(90, 2)),
        (9, None),
        (None, random_text(70, 3)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert (
        learn_quality_rules(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
        == DecisionList()
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        collect_rows(
            evaluate_quality(
                docs_df,
                learn_quality_rules(
                    docs_df, spark.createDataFrame([(1, 0)], LABEL_SCHEMA)
                ),
            )
        )
        == []
    )
