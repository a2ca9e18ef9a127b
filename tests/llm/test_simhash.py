"""Verify that SimHash groups match a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from logscope.llm import queries, vantage_trees
from logscope.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.compare import assert_same_rows, collect_sorted_column, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    make_shingles,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    hashes = [
        xxh64_intdigest(shingle.encode(), 42) for shingle in make_shingles(text, 3)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return components


def find_pairs_within_distance(values, distance):
    bits = np.array([value % 2**64 for value in values], np.uint64)
    return [
        (values[a], values[b])
        for a, b in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= distance)
    ]


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = list({value for _, value in fingerprints})
    components = find_connected_components(
        distinct, find_pairs_within_distance(distinct, 3)
    )
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value] and other_id is not None
        ]
        yield {
            "doc_id": doc_id,
            "fingerprint": value,
            "component_id": min(member_ids, default=None),
        }


def make_clustered_fingerprints():
    """Generate random fingerprints, neighbors near the distance threshold, a long chain and one dense cluster."""
    rng = random.Random(1)

    def flip_random_bits(value, num_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    values = [rng.getrandbits(64) for _ in range(2500)]
    values += [flip_random_bits(value, rng.randint(1, 5)) for value in values[:1500]]
    for _ in range(200):
        values.append(flip_random_bits(values[-1], 3))
    values += [
        flip_random_bits(values[0], rng.randint(1, 6), bit_width=16)
        for _ in range(1500)
    ]
    return list({value - 2**63 for value in values})


@pytest.mark.parametrize(
    ("distance", "shard_rows"), [(0, 500), (3, 100), (3, 10**6), (5, 1000)]
)
def test_the_tree_connects_what_all_pairs_connect(spark, distance, shard_rows):
    values = make_clustered_fingerprints()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = [
        tuple(row.values())
        for row in collect_rows(
            vantage_trees.link_fingerprints(fingerprints_df, distance, shard_rows)
        )
    ]
    actual = find_connected_components(values, edges)
    expected = find_connected_components(
        values, find_pairs_within_distance(values, distance)
    )
    assert all(min(actual[value]) == min(expected[value]) for value in values)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 5])
@pytest.mark.parametrize("large_rows", [1, 300])
def test_segment_splits_find_all_pairs_within_distance(
    monkeypatch, distance, large_rows
):
    monkeypatch.setattr(vantage_trees, "_MIN_ROWS_PER_SEGMENT_SPLIT", large_rows)
    monkeypatch.setattr(vantage_trees, "_PAIRS_PER_LEAF", 1024)
    values = [value % 2**64 for value in make_clustered_fingerprints()]
    leaves = vantage_trees._iter_close_pairs(
        vantage_trees._Branch(np.array(values, np.uint64)), distance
    )
    actual = {
        (min(pair), max(pair))
        for pairs in leaves
        for pair in pairs.T.tolist()
        if pair[0] != pair[1]
    }
    assert actual == {
        pair
        for pair in find_pairs_within_distance(values, distance)
        if pair[0] < pair[1]
    }


def test_segment_sharding_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(vantage_trees, "_MIN_ROWS_PER_SEGMENT_SPLIT", 1)
    test_the_tree_connects_what_all_pairs_connect(spark, distance=3, shard_rows=100)


def test_vp_tree_prunes_most_pairs():
    points = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    stack = [vantage_trees._Branch(points)]
    num_comparisons = 0
    while stack:
        branch = stack.pop()
        num_pairs = len(branch.points) * len(
            branch.points if branch.queries is None else branch.queries
        )
        if num_pairs > vantage_trees._PAIRS_PER_LEAF:
            stack += branch.children(branch.median_split(), 3)
        else:
            num_comparisons += num_pairs
    assert num_comparisons < 0.05 * len(points) ** 2


def test_sample_groups_match_reference(spark, sample, sample_documents):
    expected = list(
        reference_groups([(row["doc_id"], row["text"]) for row in sample_documents])
    )
    assert any(row["doc_id"] != row["component_id"] for row in expected)
    expected_hex = [
        row | {"fingerprint": f"{row['fingerprint']:016x}"} for row in expected
    ]
    assert_same_rows(queries.near_duplicates(spark, sample), expected_hex)


def test_edge_cases_and_large_duplicate_group_match_reference(spark, either_join):
    rows = [
        *make_edge_case_rows(),
        (None, "ONE"),
        *((100 + i, "copied  many\ntimes over") for i in range(600)),
    ]
    result = collect_rows(
        near_duplicate_groups(with_conflicting_columns(documents(spark, rows)))
    )
    assert_same_rows(
        [row | {"fingerprint": row["fingerprint"] % 2**64} for row in result],
        reference_groups(rows),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = random_text(2000, 1)
    rows = [
        (3, long_text),
        (2, long_text + " more"),
        (None, long_text),
        (4, "x", "b"),
        (4, "x", "a"),
        (4, "y"),
        (5, None),
        (6, ""),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (None, "z"), (None, "z")]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = documents(
        spark,
        [(2, long_text + " more"), (4, "x", "a"), (4, "y"), (5, None), (None, "z")],
    )
    assert_same_rows(deduplicated_df.select(expected.columns), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_column(near_duplicate_groups(documents(spark, [])), "doc_id")
        == []
    )
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
