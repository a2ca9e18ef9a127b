"""Exact nearest-neighbour search over binary codes using incremental multi-index hashing.

Each code is split into ``m`` segments, with one hash table per segment. Search step ``t`` probes segment ``t mod m`` at
radius ``t div m``. Any code not found by then differs in more than ``t`` bits, so the search stops as soon as ``k``
verified candidates are within distance ``t`` (Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with
Multi-Index Hashing", 2014).

A large table is indexed in shards, which are searched in batches of increasing size. Each query's current ``k``-th
distance bounds its search in the next batch, so most shards are probed only at the radii the final result needs.
"""

from itertools import count
from math import ceil, inf, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    lit,
    nanvl,
    pmod,
    reverse,
    row_number,
    sequence,
    shiftleft,
    size,
    transform,
    when,
)

from logscope.llm.arrays import bind
from logscope.llm.frames import checkpoint_and_release
from logscope.session import register_pickle_by_value

_NEIGHBOR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "neighbor_id": pa.int64(), "distance": pa.int32()}
)
_BATCH_GROWTH_FACTOR = 8


def sign_code(vector: Column) -> Column:
    """Encode a vector as an array of 64-bit words, with a bit set for each positive component.

    Null and NaN components produce a zero bit. A null or empty vector produces a null code.
    """

    def pack_word(components: Column) -> Column:
        def append_sign_bit(bits: Column, component: Column) -> Column:
            is_positive = coalesce(nanvl(component, lit(0.0)) > 0, lit(False))
            return shiftleft(bits, 1).bitwiseOR(is_positive.cast("long"))

        return aggregate(reverse(components), lit(0).cast("long"), append_sign_bit)

    def pack_vector(bound: Column) -> Column:
        return transform(
            sequence(lit(1), size(bound), lit(64)),
            lambda start: pack_word(F.slice(bound, start, 64)),
        )

    return when(size(vector) > 0, bind(vector, pack_vector))


def find_nearest_neighbors(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    shard_rows: int = 1_000_000,
    block_queries: int = 100_000,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as ``query_id``, 1-based ``rank``, ``neighbor_id`` and ``distance``.

    Both inputs need an integer ``id`` and a ``code``, an array of 64-bit words. ``corpus`` is indexed in shards of
    about ``shard_rows`` rows. Each task searches one shard for a block of about ``block_queries`` queries, and Spark
    merges the per-shard results.

    Ties are broken by the smaller id, and a query that is also in the corpus matches itself. If the corpus has fewer
    than ``k`` rows, all are returned. Shorter codes are zero-padded. In both inputs, rows with a null id or code are
    dropped, and duplicate ids are resolved by keeping the smallest code.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    register_pickle_by_value()
    # Rows with the same code tie for every query, so only the k smallest ids can appear in a result.
    rank_within_code = row_number().over(Window.partitionBy("code").orderBy("id"))
    corpus = checkpoint_and_release(
        _deduplicate_valid_codes(corpus)
        .withColumn("place", rank_within_code)
        .filter(col("place") <= k)
        .drop("place")
    )
    queries = checkpoint_and_release(_deduplicate_valid_codes(queries))
    num_shards = max(ceil(corpus.count() / shard_rows), 1)
    min_blocks = queries.count() / block_queries
    corpus = _assign_hash_partitions(corpus, "shard", num_shards)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    def search_batch(shard_batch: range, bounded_queries: DataFrame) -> DataFrame:
        num_blocks = ceil(
            max(
                min_blocks,
                corpus.sparkSession.sparkContext.defaultParallelism / len(shard_batch),
            )
        )
        return (
            _replicate_and_group(
                _assign_hash_partitions(bounded_queries, "block", num_blocks),
                "shard",
                shard_batch,
            )
            .cogroup(
                _replicate_and_group(
                    corpus.filter(
                        col("shard").between(shard_batch[0], shard_batch[-1])
                    ),
                    "block",
                    range(num_blocks),
                )
            )
            .applyInArrow(search, "query_id long, neighbor_id long, distance int")
        )

    shard_batch = range(1)
    top_k = _rank_top_k(
        search_batch(shard_batch, queries.withColumn("bound", lit(inf))), k
    )
    while shard_batch := range(
        shard_batch.stop, min(shard_batch.stop * _BATCH_GROWTH_FACTOR, num_shards)
    ):
        top_k = checkpoint_and_release(top_k)
        bounds = top_k.filter(col("rank") == k).selectExpr(
            "query_id AS id", "double(distance) AS bound"
        )
        bounded_queries = queries.join(bounds, "id", "left").fillna(inf, "bound")
        top_k = _rank_top_k(
            top_k.drop("rank").unionByName(search_batch(shard_batch, bounded_queries)),
            k,
        )
    return top_k


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "neighbor_id", "distance"
    ).filter(col("rank") <= k)


def _deduplicate_valid_codes(rows: DataFrame) -> DataFrame:
    valid_rows = rows.select(col("id").cast("long"), "code").dropna()
    return valid_rows.groupBy("id").agg(F.min("code").alias("code"))


def _assign_hash_partitions(
    rows: DataFrame, partition_col: str, num_partitions: int
) -> DataFrame:
    return rows.withColumn(partition_col, pmod(F.hash("id"), lit(num_partitions)))


def _replicate_and_group(
    rows: DataFrame, partition_col: str, partition_ids: range
) -> GroupedData:
    """Replicate each row across ``partition_ids`` in ``partition_col``, then group by block and shard."""
    return rows.withColumn(
        partition_col, explode(sequence(lit(partition_ids[0]), lit(partition_ids[-1])))
    ).groupBy("block", "shard")


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not queries.num_rows or not shard.num_rows:
        return _NEIGHBOR_SCHEMA.empty_table()
    shard, k = shard.sort_by("id"), min(k, shard.num_rows)
    num_words = max(
        1,
        *(
            pc.max(pc.list_value_length(table["code"])).as_py()
            for table in (queries, shard)
        ),
    )
    index = MultiIndex(_to_code_matrix(shard["code"], num_words))
    # Queries with the same code share a bound and a result, so search each distinct code once.
    unique_codes, first_indices, inverse_indices = np.unique(
        _to_code_matrix(queries["code"], num_words),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    results = [
        index.nearest(code, k, bound)
        for code, bound in zip(unique_codes, queries["bound"].to_numpy()[first_indices])
    ]
    positions, distances = np.hstack([results[i] for i in inverse_indices])
    query_ids = np.repeat(
        queries["id"].to_numpy(), [results[i].shape[1] for i in inverse_indices]
    )
    return pa.table(
        [query_ids, shard["id"].take(positions), distances], schema=_NEIGHBOR_SCHEMA
    )


def _to_code_matrix(codes: pa.ChunkedArray, num_words: int) -> np.ndarray:
    matrix = np.zeros((len(codes), num_words), np.int64)
    value_mask = np.arange(num_words) < pc.list_value_length(codes).to_numpy()[:, None]
    matrix[value_mask] = pc.list_flatten(codes).fill_null(0).to_numpy()
    return matrix.view(np.uint64)


class MultiIndex:
    """The hash tables of one shard. Segments are about log2(rows) bits wide, so a bucket holds about one code."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        num_bits = 64 * codes.shape[1]
        num_segments = ceil(num_bits / max(log2(len(codes)), 4))
        # Assign bits to segments round-robin so that padding and correlated adjacent bits do not fill one segment.
        self._bits = [
            np.arange(first_bit, num_bits, num_segments, dtype=np.uint64)
            for first_bit in range(num_segments)
        ]
        self._tables = []
        for bit_positions in self._bits:
            keys = np.concatenate(
                [
                    _keys(chunk, bit_positions)
                    for chunk in np.array_split(codes, len(codes) // 50_000 + 1)
                ]
            )
            sizes = np.bincount(keys, minlength=1 << len(bit_positions))
            self._tables.append((np.argsort(keys), np.cumsum(sizes) - sizes, sizes))
        self._flips = {}
        for width in set(map(len, self._bits)):
            hamming_weights = np.bitwise_count(np.arange(1 << width))
            self._flips[width] = [
                np.flatnonzero(hamming_weights == radius) for radius in range(width + 1)
            ]
        self._seen = np.zeros(len(codes), bool)

    def nearest(self, code: np.ndarray, k: int, bound: float = inf) -> np.ndarray:
        """Return positions and distances of the ``k`` nearest codes within ``bound``, breaking ties by position."""
        positions, distances = self.covering_candidates(code, k, bound)
        if len(distances) >= k:
            bound = min(bound, np.partition(distances, k - 1)[k - 1])
        within_bound = np.flatnonzero(distances <= bound)
        top_k = within_bound[
            np.lexsort([positions[within_bound], distances[within_bound]])[:k]
        ]
        return np.stack([positions[top_k], distances[top_k]])

    def covering_candidates(
        self, code: np.ndarray, k: int, bound: float = inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate positions and distances, probing until the ``k``-th distance or ``bound`` is covered."""
        keys = [_keys(code[None], bit_positions) for bit_positions in self._bits]
        positions = distances = np.empty(0, np.int64)
        for covered_distance in count():
            radius, segment = divmod(covered_distance, len(keys))
            new_positions = self._unseen_in(
                segment, keys[segment] ^ self._flips[len(self._bits[segment])][radius]
            )
            positions = np.append(positions, new_positions)
            distances = np.append(
                distances,
                np.bitwise_count(self._codes[new_positions] ^ code).sum(
                    axis=1, dtype=np.int64
                ),
            )
            if (
                covered_distance >= bound
                or np.count_nonzero(distances <= covered_distance) >= k
                or len(positions) == len(self._codes)
            ):
                self._seen[positions] = False
                return positions, distances

    def _unseen_in(self, segment: int, buckets: np.ndarray) -> np.ndarray:
        positions, starts, sizes = self._tables[segment]
        starts, sizes = starts[buckets], sizes[buckets]
        candidates = positions[
            np.repeat(starts + sizes - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        ]
        new_positions = candidates[~self._seen[candidates]]
        self._seen[new_positions] = True
        return new_positions


def _keys(codes: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
    """Pack the bits of each code at ``bit_positions`` into an integer bucket key."""
    bits = (codes[:, bit_positions // 64] >> (bit_positions % 64)) & 1
    return bits.view(np.int64) @ (1 << np.arange(len(bit_positions)))
