"""Check that text clustering groups every pair that meets the similarity threshold. All messages are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations, product

import pytest

from logscope.learning.wordings import cluster_by_text_similarity
from logscope.schemas import TEXT, build_schema
from tests.builders import make_dataframe
from tests.compare import collect_rows

WORDS = ["".join(letters) for letters in product("ghklmnprst", "iou", "vwxz")]


def group_keys_by_label(labels):
    return {
        frozenset(key for key in labels if labels[key] == label)
        for label in labels.values()
    }


def compute_wording_groups(spark, texts, min_similarity):
    rows = [
        {"text_id": str(text_id), "text": " ".join(words)}
        for text_id, words in enumerate(texts)
    ]
    assignments = collect_rows(
        cluster_by_text_similarity(
            make_dataframe(spark, rows, build_schema(text_id=TEXT, text=TEXT)),
            min_similarity,
        )
    )
    return group_keys_by_label(
        {int(row["text_id"]): row["wording"] for row in assignments}
    )


def test_long_messages_cluster_despite_different_top_weighted_terms(spark):
    common_words = WORDS[:30]
    first_rare_words = WORDS[30:36]
    second_rare_words = WORDS[36:42]
    texts = [
        common_words + first_rare_words,
        common_words + second_rare_words,
        first_rare_words + WORDS[42:62],
        second_rare_words + WORDS[62:82],
        common_words + WORDS[82:],
    ]
    assert compute_wording_groups(spark, texts, 0.6) == set(
        map(frozenset, [{0, 1}, {2}, {3}, {4}])
    )


@pytest.mark.parametrize("min_similarity", [0.55, 0.6])
def test_clusters_match_connected_components_of_cosine_similarity_graph(
    spark, min_similarity
):
    rng = random.Random(0)
    texts = [[WORDS[-1], *rng.sample(WORDS[:60], 18)] for _ in range(300)]
    idf = {
        word: math.log1p(len(texts) / count)
        for word, count in Counter(sum(texts, [])).items()
    }
    norms = [math.hypot(*map(idf.get, words)) for words in texts]
    labels = {text_id: text_id for text_id in range(len(texts))}
    for a, b in combinations(range(len(texts)), 2):
        if (
            sum(idf[word] ** 2 for word in {*texts[a]} & {*texts[b]})
            >= min_similarity * norms[a] * norms[b]
        ):
            labels = {
                key: labels[a] if label == labels[b] else label
                for key, label in labels.items()
            }
    assert compute_wording_groups(spark, texts, min_similarity) == group_keys_by_label(
        labels
    )
