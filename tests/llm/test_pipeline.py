"""Tests that each corpus pipeline stage is applied to the output. The test documents and credentials are synthetic."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from logscope.llm.tokenizing import resolve_tokenizer_path
from tests.compare import collect_sorted_column, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def test_pipeline_builds_sequences_end_to_end(spark, tmp_path):
    clean_rows = [
        (doc_id, random_text(200, doc_id), "a" if doc_id < 10 else "b")
        for doc_id in range(40)
    ]
    spam_rows = [
        (doc_id, random_text(200, doc_id).replace(" ", "$$$ "), "a")
        for doc_id in range(40, 60)
    ]
    secret_row = (
        60,
        f"{random_text(100, 60)} password=made-up-for-this-test {random_text(99, 61)}",
        "a",
    )
    duplicate_rows = [
        (61, clean_rows[0][1], "b"),
        (62, clean_rows[1][1].replace(" ", "\n", 1), "a"),
    ]
    docs_df = documents(
        spark,
        [*clean_rows, *spam_rows, secret_row, *duplicate_rows, (63, "too short", "a")],
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.range(0, 60, 2).selectExpr(
        "id AS doc_id", "INT(id < 40) AS quality"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    chunks = collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    copy_counts = Counter(chunk["doc_id"] for chunk in chunks if chunk["start"] == 0)
    assert set(copy_counts) <= {*range(40), 60}
    # 41 documents of 200 words remain after filtering; the first source's target is 5/7 of that total.
    assert {copy_counts[doc_id] for doc_id in [*range(10), 60]} == {2, 3}
    assert (
        copy_counts.total(),
        sum(copy_counts[doc_id] for doc_id in range(10, 40)),
    ) == (41, 12)
    assert collect_sorted_column(chunks, "sequence_id") == list(range(len(chunks)))

    redacted_chunks = sorted(
        {(chunk["start"], chunk["ids"]) for chunk in chunks if chunk["doc_id"] == 60}
    )
    token_ids = np.frombuffer(
        b"".join(token_bytes for _, token_bytes in redacted_chunks), "<u4"
    ).tolist()
    text = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json")).decode(
        token_ids[:-1]
    )
    assert text == f"{random_text(100, 60)} [REDACTED] {random_text(99, 61)}"


def test_n_chars_is_updated_only_for_redacted_documents(spark, sample):
    docs_df = documents(
        spark, [(1, "é token=made-up-for-this-test"), (2, "clean"), (3, None)]
    )
    redacted_df = corpus_pipeline.redact(
        spark, docs_df.selectExpr("*", "99L AS n_chars"), sample
    )
    assert (
        collect_sorted_column(redacted_df, "n_chars"),
        dict(redacted_df.dtypes)["n_chars"],
    ) == ([12, 99, 99], "bigint")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, sample, name, stage):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()).selectExpr(
            "*", "'en' AS lang", "0L AS n_chars"
        )
    )
    all_ids = collect_sorted_column(docs_df, "doc_id")
    result_df = stage(spark, docs_df, sample)
    if name == "packing":
        assert collect_sorted_column(result_df.filter("start = 0"), "doc_id") == all_ids
    else:
        deduplicated_ids = [0, *range(4, 14), 50, 51, 52, 52, None]
        assert collect_sorted_column(result_df, "doc_id") == {
            "quality_rules": [50],
            "simhash_near_dedup": deduplicated_ids,
        }.get(name, all_ids)
        assert result_df.columns == docs_df.columns
    assert collect_rows(stage(spark, docs_df.limit(0), sample)) == []
