"""Tests that mixing meets each source's target using full epochs plus a quality-weighted sample for the remainder."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit

from logscope.llm import queries
from logscope.llm.mixing import (
    MixRule,
    assign_cyclic_weights,
    build_mix_plan,
    mix_sources,
)
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)

WEIGHT_SCHEMA = "source string, weight double"


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while weights:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if budget_per_weight * weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                budget_per_weight * weights.pop(source), 3 * sizes[source]
            )
    return targets


def assert_matches_targets(plan, rows):
    expected = Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    )
    assert (
        Counter((row["doc_id"], row["size"], row["source"]) for row in plan) == expected
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows, epochs = rows_by_source[source], int(
            target / max(sizes[source], 1)
        )
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert all(epochs <= row["copies"] <= min(epochs + 1, 3) for row in source_rows)
        assert all(row["taken"] == row["copies"] * row["size"] for row in source_rows)
        max_draw_size = max(
            size * count
            for (_, size, doc_source), count in expected.items()
            if doc_source == source
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target) <= max_draw_size / 2
        )


def test_mix_meets_targets_on_sample_data(spark, sample, sample_documents):
    plan_df = queries.source_mix(spark, sample)
    assert_matches_targets(
        collect_rows(plan_df),
        [(row["doc_id"], row["text"], row["source"]) for row in sample_documents],
    )


def test_mix_handles_edge_case_rows_and_skewed_sources(spark, either_join):
    sources = ["hot", "hot", "hot", "Z", "\uffff", "😀", "", None]
    rows = [(doc_id, text, "odd") for doc_id, text in make_edge_case_rows()] + [
        (99, None, "void")
    ]
    rows += [
        (100 + i, random_text(20 + i % 90, i), sources[i % 8]) for i in range(1200)
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    weights_df = assign_cyclic_weights(docs_df, [5, 2, 1])
    plan = collect_rows(build_mix_plan(docs_df, weights_df))
    assert_matches_targets(plan, rows)

    mixed_df = mix_sources(docs_df.repartition(7), weights_df)
    assert mixed_df.columns == docs_df.columns
    assert "Python" not in get_physical_plan(mixed_df)
    planned_copies = Counter(
        row["doc_id"] for row in plan for _ in range(row["copies"])
    )
    assert (
        Counter(row["doc_id"] for row in collect_rows(mixed_df.select("doc_id")))
        == planned_copies
    )


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs_df = documents(spark, [(doc_id, "word", "web") for doc_id in range(12_000)])
    weights_df = spark.createDataFrame([("web", 1.0)], WEIGHT_SCHEMA)

    def sample_doc_ids(seed):
        rule = MixRule(
            budget_share=0.05,
            quality=lambda: lit([None, 1.0, 4.0])[col("doc_id") % 3],
            seed=seed,
        )
        return {
            row["doc_id"]
            for row in collect_rows(mix_sources(docs_df, weights_df, rule))
        }

    sampled_ids = sample_doc_ids(0)
    counts_by_quality = Counter(doc_id % 3 for doc_id in sampled_ids)
    assert (len(sampled_ids), counts_by_quality[0]) == (600, 0)
    assert 3 < counts_by_quality[2] / counts_by_quality[1] < 5
    assert len(sampled_ids & sample_doc_ids(1)) < 150


def test_mix_caps_oversized_budget_and_ignores_invalid_weights(spark):
    docs_df = documents(
        spark, [(doc_id, "two words", source) for doc_id, source in enumerate("abcde")]
    )
    weights = [
        ("a", 1.0),
        ("a", 2.0),
        ("b", None),
        ("c", float("nan")),
        ("d", -1.0),
        ("absent", 9.0),
    ]
    plan_df = build_mix_plan(
        docs_df, spark.createDataFrame(weights, WEIGHT_SCHEMA), MixRule(budget_share=10)
    )
    expected = [
        {"source": source, "taken": 6 if source == "a" else 0} for source in "abcde"
    ]
    assert_same_rows(plan_df.select("source", "taken"), expected)


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        collect_rows(build_mix_plan(docs_df, assign_cyclic_weights(docs_df, [1]))) == []
    )
