"""Predefined queries that run the corpus operators with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``embeddings`` (vec_id, embedding)
and ``pages`` (page_id, url, html). Vocabularies are loaded from ``TOKENIZER_DIR``, and output files are written to new
shared work folders.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from logscope.llm import (
    hamming_search,
    mixing,
    packing,
    quality,
    secret_scan,
    simhash,
    token_store,
    warc,
)
from logscope.llm.token_counts import count_tokens
from logscope.llm.tokenizing import resolve_tokenizer_path
from logscope.session import new_work_folder, ensure_parallelism

SOURCE_WEIGHTS = (5, 2, 1)
# The pages have no timestamp, but every WARC record requires one.
CAPTURED_AT = datetime(2025, 6, 11, 12, tzinfo=UTC)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash of 3-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups = simhash.near_duplicate_groups(
        ensure_parallelism(read_table(spark, folder, "documents")),
        shingle_words=3,
        max_distance=3,
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, find the ten nearest of all embeddings by sign code."""
    code = hamming_search.sign_code(col("embedding"))
    codes = read_table(spark, folder, "embeddings").select(
        col("vec_id").alias("id"), code.alias("code")
    )
    return hamming_search.find_nearest_neighbors(
        codes.filter(col("id") % 50 == 0), codes, k=10
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    return count_tokens(
        ensure_parallelism(read_table(spark, folder, "documents")),
        resolve_tokenizer_path("piece_bpe_32k.model"),
        limit=4096,
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix capped at three epochs."""
    docs = read_table(spark, folder, "documents")
    return mixing.build_mix_plan(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of those spans, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    return secret_scan.scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences of up to 1,024 tokens and return each chunk's position, checksum and ``ids``."""
    folder = new_work_folder(docs.sparkSession)
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    chunks = packing.pack_documents(
        ensure_parallelism(docs), folder, tokenizer_path, end_id=0, max_length=1024
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "ids",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents and return each chunk's position and checksum, without the token ids."""
    return training_sequences(read_table(spark, folder, "documents")).drop("ids")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, read them back, and return each one's offset, token count and checksum."""
    store_path = new_work_folder(spark)
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    token_store.write_token_store(
        read_table(spark, folder, "documents"), store_path, tokenizer_path, end_id=1
    )
    stored_docs = token_store.read_token_store(spark, store_path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the rules learned from ``labels``."""
    docs = ensure_parallelism(read_table(spark, folder, "documents"))
    results = quality.evaluate_quality(
        docs, quality.learn_quality_rules(docs, read_table(spark, folder, "labels"))
    )
    return results.select(
        "doc_id", *quality.BASE_STATISTICS, "base_failed", "kept", "rule"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, make the archives seekable, and report each record as read back through the index."""
    work_folder = new_work_folder(spark)
    warc.write_archives(
        read_table(spark, folder, "pages"), f"{work_folder}/whole", CAPTURED_AT
    )
    reports = warc.normalize_archives(
        spark, f"{work_folder}/whole", f"{work_folder}/seekable"
    )
    if failure := reports.filter("error IS NOT NULL").first():
        raise OSError(f"{failure.source} is damaged: {failure.error}")
    pages = warc.extract_captured_pages(
        warc.read_records(warc.read_index(spark, f"{work_folder}/seekable"))
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
