"""Tests for int64 boundary IDs and invalid UTF-8. The corrupted text and the secret in it are synthetic."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from logscope.llm import queries
from logscope.llm.secret_scan import redact_secrets
from logscope.llm.tokenizing import resolve_tokenizer_path
from tests.compare import collect_rows
from tests.llm.corpus import random_text

LOWEST = -(2**63)
HIGHEST = 2**63 - 1
CORRUPTED = 0
TEXTS = {
    HIGHEST: random_text(200, 1).encode(),
    CORRUPTED: b"\xff\xfe caf\xc3 \xed\xa0\x80 \xf0\x9f before token=made-up-for-this-test after",
    LOWEST: random_text(200, 1).encode(),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("extreme")
    ids = list(TEXTS)
    texts = pa.array(TEXTS.values(), pa.binary()).view(pa.string())
    pq.write_table(pa.table({"doc_id": ids, "text": texts}), path / "documents.parquet")
    pq.write_table(
        pa.table({"page_id": ids, "url": list("abc"), "html": texts}),
        path / "pages.parquet",
    )
    return str(path)


def test_component_id_is_min_doc_id(spark, folder):
    component_ids = {
        row["doc_id"]: row["component_id"]
        for row in collect_rows(queries.near_duplicates(spark, folder))
    }
    assert component_ids == {LOWEST: LOWEST, HIGHEST: LOWEST, CORRUPTED: CORRUPTED}


def test_token_store_orders_ids_by_signed_value(spark, folder):
    stored_rows = collect_rows(queries.stored_tokens(spark, folder).orderBy("start"))
    assert [row["doc_id"] for row in stored_rows] == sorted(TEXTS)


def test_invalid_bytes_count_as_replacement_characters(spark, folder):
    model = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    expected = {
        doc_id: len(model.encode(text.decode(errors="replace")))
        for doc_id, text in TEXTS.items()
    }
    assert {
        row["doc_id"]: row["n_tokens"]
        for row in collect_rows(queries.token_counts(spark, folder))
    } == expected


def test_invalid_bytes_do_not_shift_redaction_offsets(spark, folder):
    (row,) = collect_rows(
        redact_secrets(
            queries.read_table(spark, folder, "documents").filter(
                f"doc_id = {CORRUPTED}"
            )
        )
    )
    assert row["text"].endswith(" before [REDACTED] after")


def test_archives_preserve_invalid_bytes_and_link_duplicates_to_min_id(spark, folder):
    pages = {
        row["page_id"]: row
        for row in collect_rows(queries.archived_pages(spark, folder))
    }
    assert [pages[page_id]["refers_to"] for page_id in TEXTS] == [LOWEST, None, None]
    assert all(
        pages[page_id]["payload_digest"] == hashlib.sha256(html).hexdigest()
        for page_id, html in TEXTS.items()
    )
