"""Helpers for processing texts in size-bounded blocks and memoizing expensive work on repeated fragments."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from logscope.session import session_setting

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BLOCK_BYTES = 4 << 20
_MEMO_ENTRIES = 600_000
_MAX_CACHE_KEY_BYTES = 32


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as non-null, valid UTF-8 bytes."""
    return docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(text_or_empty()).cast("binary").alias("text"),
    )


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches into blocks of whole rows, each exceeding 4 MiB of ``text`` by at most one row."""
    for batch in batches:
        for start, end in iter_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _BLOCK_BYTES
        ):
            yield batch.slice(start, end - start)


def block_sized_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit Arrow batches to the block size, which saves memory in both the JVM and Python workers."""
    return session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BLOCK_BYTES)
    )


def iter_ranges_by_size(sizes: np.ndarray, target: int) -> Iterator[tuple[int, int]]:
    """Split ``sizes`` into consecutive index ranges whose totals exceed ``target`` by at most one item."""
    _, starts = np.unique((np.cumsum(sizes) - sizes) // target, return_index=True)
    return pairwise([*starts.tolist(), len(sizes)])


def flatten_bytes(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their start offsets, followed by the final end offset."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array without copying ``data``. This is the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class Fragments(NamedTuple):
    """Dictionary-encoded fragments: text ``i`` consists of ``distinct[j] for j in codes[bounds[i]:bounds[i+1]]``."""

    distinct: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray


def split_into_fragments(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> Fragments:
    """Split ``texts`` at the offsets that ``find_boundaries`` returns for their concatenated bytes."""
    data, text_offsets = flatten_bytes(texts.cast(pa.binary()))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[find_boundaries(data)] = True
    fragment_offsets = np.flatnonzero(is_boundary)
    encoded = unflatten_bytes(data, fragment_offsets).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Fragments(
        distinct,
        encoded.indices.to_numpy(),
        np.searchsorted(fragment_offsets, text_offsets),
    )


def get_or_compute(
    memo: dict, keys: list[bytes], compute: Callable[[list[str]], Iterable]
) -> list:
    """Look up each key in ``memo``, passing cache misses to ``compute`` as decoded strings.

    The cache is bounded. When it is full, the newest quarter is evicted, since frequent fragments tend to appear first.
    """
    values = list(map(memo.get, keys))
    miss_indices = [i for i, value in enumerate(values) if value is None]
    for i, value in zip(
        miss_indices, compute([keys[i].decode() for i in miss_indices]), strict=True
    ):
        values[i] = value
        if len(keys[i]) <= _MAX_CACHE_KEY_BYTES:
            memo[keys[i]] = value
    if len(memo) > _MEMO_ENTRIES:
        for _ in range(len(memo) - _MEMO_ENTRIES * 3 // 4):
            memo.popitem()
    return values
