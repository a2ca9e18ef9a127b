"""Build training sequences by power-of-two decomposition.

Each document is split into chunks of the maximum length, and the remainder into chunks whose lengths are powers of two.
Every chunk is a separate sequence, bucketed by length. No sequence needs padding or crosses a document boundary, and
each batch is sampled from one bucket (Pouransari et al., "Dataset Decomposition", 2024).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    floor,
    inline,
    lit,
    sequence,
    struct,
    substring,
    transform,
)

from logscope.llm.arrays import bind
from logscope.llm.frames import join_lookup, checkpoint_and_release, with_prefix_sum
from logscope.llm.texts import block_sized_batches
from logscope.llm.tokenizing import ID_TYPE, encode_documents

_BUCKET_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary, length long"


def pack_documents(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 1024,
) -> DataFrame:
    """Tokenize and chunk ``docs``, write the chunks to a new table in ``folder``, and return :func:`read_sequences`.

    The table is partitioned by ``length``. Tokens are written by the task that produced them and are never shuffled.

    Every token, including the trailing ``end_id``, belongs to exactly one chunk. A null or empty text produces one
    chunk containing only ``end_id``. Duplicate rows, such as those from a mix, and rows with a null id are all packed.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The longest sequence must be a power of two")
    encoded = encode_documents(docs, tokenizer_path, end_id)
    chunks = encoded.select(
        "doc_id",
        inline(bind(col("ids"), lambda token_ids: _pieces(token_ids, max_length))),
    )
    with block_sized_batches(docs.sparkSession):
        chunks.write.partitionBy("length").option(
            "parquet.enable.dictionary", False
        ).parquet(folder)
    return read_sequences(docs.sparkSession, folder)


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Read a packed table and assign consecutive sequence ids from 0, in descending order of bucket length.

    Columns: ``sequence_id``, ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_id``, ``start`` (the
    chunk's offset within the document) and ``doc_tokens``. Sequence ids are stable across reads of the same table.
    """
    sequences = (
        spark.read.schema(_BUCKET_SCHEMA)
        .parquet(folder)
        .select("*", "_metadata.file_name", "_metadata.row_index")
    )
    file_row_counts = checkpoint_and_release(
        sequences.groupBy("length", "file_name").count()
    )
    file_offsets = checkpoint_and_release(
        with_prefix_sum(file_row_counts, col("count"), [desc("length"), "file_name"])
    )
    with_offsets = join_lookup(
        sequences, file_offsets, ["length", "file_name"], col("row_index"), "inner"
    )
    return with_offsets.selectExpr(
        "before + row_index AS sequence_id",
        "length",
        "ids",
        "doc_id",
        "start",
        "doc_tokens",
    )


def _pieces(token_ids: Column, max_length: int) -> Column:
    num_tokens = floor(F.length(token_ids) / ID_TYPE.itemsize)

    def build_chunk(start: Column, length: Column) -> Column:
        chunk_tokens = substring(
            token_ids,
            (start * ID_TYPE.itemsize + 1).cast("int"),
            length * ID_TYPE.itemsize,
        )
        return struct(
            start.alias("start"),
            num_tokens.alias("doc_tokens"),
            chunk_tokens.alias("ids"),
            length.alias("length"),
        )

    full_chunk_starts = F.filter(
        sequence(lit(0), num_tokens, lit(max_length)),
        lambda start: start + max_length <= num_tokens,
    )
    powers_of_two = array(*(lit(1 << bit) for bit in range(max_length.bit_length())))
    remainder_lengths = F.filter(
        powers_of_two, lambda length: (num_tokens % max_length).bitwiseAND(length) > 0
    )
    return concat(
        transform(full_chunk_starts, lambda start: build_chunk(start, lit(max_length))),
        transform(
            remainder_lengths,
            lambda length: build_chunk(num_tokens - num_tokens % (2 * length), length),
        ),
    )
