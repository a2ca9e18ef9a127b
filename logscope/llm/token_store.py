"""Storage for a tokenized corpus as a single stream of token ids with random access.

A store is a folder of shards (:mod:`logscope.llm.addressable_codes`) and a Parquet ``manifest`` with each shard's
offset in the stream. The manifest is written last, so a store without one is incomplete.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    floor,
    sequence,
    xxhash64,
)

from logscope.llm.addressable_codes import CodeReader, write_codes
from logscope.llm.frames import checkpoint_and_release, with_prefix_sum
from logscope.llm.task_files import (
    create_file,
    validate_output_folder,
    open_file,
    qualify_path,
)
from logscope.llm.texts import (
    block_sized_batches,
    unflatten_bytes,
    flatten_bytes,
    iter_ranges_by_size,
    select_utf8_texts,
)
from logscope.llm.tokenizing import ID_TYPE, build_encoder

_MANIFEST_SCHEMA = "shard string, n_tokens long, start long"
_TOKENS_PER_READ = 1 << 20


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 8_000_000,
) -> None:
    """Tokenize each text, append ``end_id`` and write the tokens to a new ``folder`` in ascending ``doc_id`` order.

    A shard holds whole documents totaling about ``shard_tokens`` tokens, which bounds task memory. Task retries are
    idempotent: they write the same shards under the same names.

    A null or empty text is stored as just ``end_id``. All rows are stored, including duplicates. Null ids sort last,
    and rows that share an id are ordered by text hash. Empty input produces an empty store.
    """
    folder = validate_output_folder(docs.sparkSession, folder)
    encode = build_encoder(docs.sparkSession, tokenizer_path, end_id)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, blocks in enumerate(
            _group_into_shards(encode(batches), shard_tokens)
        ):
            shard = f"{TaskContext.get().partitionId():07}-{shard_index:06}.dac"
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "n_tokens": [_write_shard(f"{folder}/{shard}", blocks)],
                }
            )

    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    sorted_docs = (
        select_utf8_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with block_sized_batches(docs.sparkSession):
        shards = checkpoint_and_release(
            sorted_docs.mapInArrow(write_partition, "shard string, n_tokens long")
        )
    manifest = with_prefix_sum(shards, col("n_tokens"), ["shard"]).withColumnRenamed(
        "before", "start"
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document: ``doc_id``, ``start`` (offset in the stream), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    folder = qualify_path(spark, folder)

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_shard_documents(
                    f"{folder}/{entry['shard']}", entry["start"]
                )

    shards = _read_manifest(spark, folder).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return shards.mapInArrow(
        read_shards, "doc_id long, n_tokens long, start long, ids binary"
    )


def read_tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the ``token_id`` at each distinct stream ``position``. Null and out-of-range positions are dropped."""
    folder = qualify_path(positions.sparkSession, folder)

    def fetch_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["shard"].unique():
                shard_requests = batch.filter(pc.equal(batch["shard"], shard))
                with open_file(f"{folder}/{shard}") as file:
                    reader = CodeReader(file)
                    ids = [
                        int(reader.read(offset, offset + 1)[0])
                        for offset in shard_requests["within"].to_pylist()
                    ]
                yield pa.record_batch(
                    {"position": shard_requests["position"], "token_id": ids}
                )

    # Bin the stream into fixed-size ranges so that the range join of positions to shards runs as an equi-join.
    start = col("start")
    position = col("position")
    end = start + col("n_tokens")
    shard_bins = sequence(
        floor(start / _TOKENS_PER_READ), floor(end / _TOKENS_PER_READ)
    )
    shards = _read_manifest(positions.sparkSession, folder).withColumn(
        "stretch", explode(shard_bins)
    )
    binned_positions = positions.select(
        position.cast("long"), floor(position / _TOKENS_PER_READ).alias("stretch")
    ).distinct()
    matched = binned_positions.join(shards, "stretch").filter(
        (position >= start) & (position < end)
    )
    requests = matched.select(
        "shard", position, (position - start).alias("within")
    ).sortWithinPartitions(position)
    return requests.mapInArrow(fetch_tokens, "position long, token_id long")


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _group_into_shards(
    blocks: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[list[pa.RecordBatch]]:
    """Yield one list of blocks per shard. The list is cleared and reused for the next shard."""
    buffer: list[pa.RecordBatch] = []
    for block in blocks:
        buffer.append(block)
        if (
            sum(buffered_block["ids"].nbytes for buffered_block in buffer)
            >= shard_tokens * ID_TYPE.itemsize
        ):
            yield buffer
            buffer.clear()
    if buffer:
        yield buffer


def _write_shard(path: str, blocks: list[pa.RecordBatch]) -> int:
    table = pa.Table.from_batches(blocks)
    token_counts = (
        pc.binary_length(table["ids"]).to_numpy().astype(np.int64) // ID_TYPE.itemsize
    )
    ids = [flatten_bytes(block["ids"])[0].view(ID_TYPE) for block in blocks]
    with create_file(path) as stream:
        write_codes(
            stream, ids, pa.table({"doc_id": table["doc_id"], "n_tokens": token_counts})
        )
    return int(token_counts.sum())


def _read_shard_documents(path: str, shard_start: int) -> Iterator[pa.RecordBatch]:
    with open_file(path) as file:
        reader = CodeReader(file)
        documents = reader.documents()
        token_counts = documents["n_tokens"].to_numpy()
        offsets = np.cumulative_sum(token_counts, include_initial=True)
        for start, end in iter_ranges_by_size(token_counts, _TOKENS_PER_READ):
            batch_offsets = offsets[start : end + 1]
            ids = unflatten_bytes(
                reader.read(int(batch_offsets[0]), int(batch_offsets[-1])),
                (batch_offsets - batch_offsets[0]) * ID_TYPE.itemsize,
            )
            yield documents[start:end].append_column(
                "start", pa.array(shard_start + batch_offsets[:-1])
            ).append_column("ids", ids)
