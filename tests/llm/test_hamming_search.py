"""Tests that multi-index Hamming search exactly matches brute-force search."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from logscope.llm import queries, queries_sql
from logscope.llm.hamming_search import MultiIndex, find_nearest_neighbors, sign_code
from tests.builders import read_table
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.llm.corpus import with_conflicting_columns

CODE_SCHEMA = "id long, code array<long>"


def brute_force_knn(query_rows, corpus_rows, k):
    for query_id, query_code in query_rows:
        neighbors = sorted(
            ((query_code ^ code).bit_count(), row_id) for row_id, code in corpus_rows
        )[:k]
        for rank, (distance, row_id) in enumerate(neighbors, 1):
            yield {
                "query_id": query_id,
                "rank": rank,
                "neighbor_id": row_id,
                "distance": distance,
            }


def codes_to_integers(rows):
    return [
        (row_id, sum((word % 2**64) << (64 * i) for i, word in enumerate(code)))
        for row_id, code in rows
    ]


@pytest.mark.parametrize(
    ("words", "k", "shard_rows"),
    [(1, 10, 300), (1, 1, 10**6), (3, 25, 500), (1, 15, 12)],
)
def test_matches_brute_force_with_ties_and_skewed_codes(spark, words, k, shard_rows):
    rng = random.Random(words)
    codes = [[rng.getrandbits(64) - 2**63 for _ in range(words)] for _ in range(800)]
    codes += [
        [codes[0][0] ^ 1 << rng.randrange(40), *codes[0][1:]] for _ in range(200)
    ] + [codes[1]] * 500
    rows = list(enumerate(rng.sample(codes, len(codes))))
    query_df, corpus_df = (
        spark.createDataFrame(data, CODE_SCHEMA) for data in (rows[::25], rows)
    )
    neighbors_df = find_nearest_neighbors(
        query_df, corpus_df, k, shard_rows, block_queries=20
    )
    assert_same_rows(
        neighbors_df,
        brute_force_knn(codes_to_integers(rows[::25]), codes_to_integers(rows), k),
    )


def test_search_stops_once_candidates_cover_nearest_neighbors():
    codes = np.random.default_rng(0).integers(0, 2**64, (100_000, 1), np.uint64)
    codes[1:6] = codes[0] ^ np.array([[1], [3], [7], [15], [31]], np.uint64)
    index = MultiIndex(codes)
    assert index.nearest(codes[0], 6).tolist() == [[0, 1, 2, 3, 4, 5]] * 2
    assert len(index.covering_candidates(codes[0], 6)[0]) < 200


def test_cross_shard_distance_bound_stops_search_early_and_keeps_ties():
    codes = np.random.default_rng(0).integers(0, 2**64, (100_000, 1), np.uint64)
    codes[1:4] = codes[0] ^ np.array([[0xFF], [0xFF00], [0x1FF]], np.uint64)
    index = MultiIndex(codes)
    assert index.nearest(codes[0], 10, bound=8).tolist() == [[0, 1, 2], [0, 8, 8]]
    assert index.nearest(~codes[0], 10, bound=2).tolist() == [[], []]
    bounded = index.covering_candidates(codes[0], 10, bound=8)
    unbounded = index.covering_candidates(codes[0], 10)
    assert 10 * len(bounded[0]) < len(unbounded[0])


def test_search_has_full_recall_on_sample_data(spark, sample):
    embeddings = read_table(sample, "embeddings")
    rows = [
        (
            row["vec_id"],
            sum((value > 0) << i for i, value in enumerate(row["embedding"])),
        )
        for row in embeddings
    ]
    query_rows = [row for row in rows if row[0] % 50 == 0]
    actual = collect_rows(queries.nearest_embeddings(spark, sample))
    assert_same_rows(actual, brute_force_knn(query_rows, rows, 10))
    assert_same_rows(actual, run_sql(sample, queries_sql.NEAREST_EMBEDDINGS))


def test_sign_code_handles_edge_case_vectors(spark):
    vectors = [
        None,
        [],
        [1.0, -1.0, None, float("nan"), 0.0, 2.0],
        [-1.0] * 63 + [1.0, 1.0],
    ]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "vector array<float>"
    )
    result = collect_rows(vectors_df.select(sign_code(col("vector")).alias("code")))
    assert [row["code"] for row in result] == [None, None, [0b100001], [-(2**63), 1]]


def test_search_handles_edge_case_rows(spark):
    rows = [
        (1, [0]),
        (1, [0]),
        (2, [7]),
        (2, [3]),
        (3, [1, 1]),
        (4, None),
        (None, [0]),
        (5, []),
        (6, [-1, None]),
    ]
    codes_df = with_conflicting_columns(spark.createDataFrame(rows, CODE_SCHEMA))
    valid_rows = codes_to_integers(
        [(1, [0]), (2, [3]), (3, [1, 1]), (5, []), (6, [-1])]
    )
    assert_same_rows(
        find_nearest_neighbors(codes_df, codes_df),
        brute_force_knn(valid_rows, valid_rows, 10),
    )


def test_empty_queries_or_corpus_return_no_rows(spark):
    codes_df = spark.createDataFrame([(1, [1])], CODE_SCHEMA)
    assert (
        collect_rows(find_nearest_neighbors(codes_df, codes_df.limit(0)))
        == collect_rows(find_nearest_neighbors(codes_df.limit(0), codes_df))
        == []
    )
