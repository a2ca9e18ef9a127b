"""Build training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes the session, the previous stage's output and the input table directory. All stages but the last
preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from logscope.llm import mixing, quality, secret_scan, simhash
from logscope.llm.frames import unique_column_name
from logscope.llm.queries import SOURCE_WEIGHTS, read_table, training_sequences
from logscope.session import build_session, new_work_folder, ensure_parallelism


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the rules learned from ``labels``, including null and empty texts.

    Only the text is evaluated, so duplicate rows get the same result and nulls in other columns have no effect.
    """
    docs = ensure_parallelism(docs)
    return quality.drop_low_quality(
        docs, quality.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates.

    Exact duplicates form one group, as do all texts without words.
    """
    return simhash.drop_near_duplicates(
        ensure_parallelism(docs), shingle_words=3, max_distance=3
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars``. No rows are dropped; rows with no secrets or null text are unchanged."""
    if "n_chars" not in docs.columns:
        return secret_scan.redact_secrets(docs)
    original_col = unique_column_name("original", docs)
    redacted = secret_scan.redact_secrets(docs.withColumn(original_col, col("text")))
    n_chars = when(col("text") != col(original_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving ids. Null counts as a separate source.

    Null and empty texts have zero weight, and duplicate rows are sampled together.
    """
    return mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into token id sequences. Null or empty text yields only the end token."""
    return training_sequences(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared work directory for the next stage."""
    work_dir = new_work_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into training sequences.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)
