"""Near-duplicate detection with SimHash (Charikar 2002), based on the Hamming distance between text fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnull,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from logscope.llm.frames import join_lookup, checkpoint_and_release, unique_column_name
from logscope.llm.texts import text_or_empty
from logscope.llm.vantage_trees import link_fingerprints
from logscope.operators.graphs import connected_components
from logscope.session import register_pickle_by_value

_SEED = 42


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as a long. A bit is set if it is set in more than half of the XXH64 shingle hashes.

    Shingles are n-grams of ``shingle_words`` words with A-Z lowercased, including duplicates. A shorter text is a
    single shingle. Null texts and texts without words have a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    register_pickle_by_value()

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Only distinct fingerprints are
    searched, so exact duplicates add no search cost. No text is shuffled.

    Texts without words all have a fingerprint of zero and form one group. Duplicate rows and rows that share an id
    each produce an output row. Rows with a null id are grouped but never supply the ``component_id``, which is null
    if every id in the group is null.
    """
    fingerprints = checkpoint_and_release(
        docs.select(
            "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
    )
    members = checkpoint_and_release(
        _group_fingerprints(fingerprints, col("doc_id"), max_distance)
    )
    groups = members.groupBy("root").agg(
        F.min("first").alias("component_id"), F.sum("rows").alias("rows")
    )
    component_ids = checkpoint_and_release(groups.filter("rows > 1").drop("rows"))
    component_lookup = join_lookup(
        members, component_ids, ["root"], col("fingerprint"), "inner"
    ).select("fingerprint", "component_id")
    grouped = join_lookup(
        fingerprints,
        checkpoint_and_release(component_lookup),
        ["fingerprint"],
        col("doc_id"),
    )
    return grouped.withColumn("component_id", coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls last. Ties are broken by text hash and then by the other columns,
    so the result is deterministic and exact duplicates collapse to one row. Texts are shuffled once, by id rather
    than by group.
    """
    row_key = struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(text_or_empty()).alias("digest"),
    )
    fingerprints = checkpoint_and_release(
        docs.select(
            row_key.alias("row"),
            fingerprint(col("text"), shingle_words).alias("fingerprint"),
        )
    )
    key_col = unique_column_name("row", docs)
    row_number_col = unique_column_name("copy", docs)
    keys_to_keep = checkpoint_and_release(
        _group_fingerprints(fingerprints, col("row"), max_distance)
        .groupBy("root")
        .agg(F.min("first").alias(key_col))
    )
    other_columns = to_json(
        struct(
            *(f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text")
        )
    )
    ranked = docs.withColumn(key_col, row_key).withColumn(
        row_number_col,
        row_number().over(
            Window.partitionBy(key_col).orderBy(other_columns, isnull("text"))
        ),
    )
    return (
        ranked.filter(col(row_number_col) == 1)
        .join(keys_to_keep, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )


def _group_fingerprints(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each fingerprint's row count (``rows``), minimum ``sort_key`` (``first``) and component ``root``."""
    distinct = checkpoint_and_release(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        )
    )
    roots = connected_components(link_fingerprints(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    return distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])
