"""Builders for small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Texts that tend to break tokenizers and offsets: unusual whitespace, combining marks, non-BMP characters, special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  leading and   trailing  \n\n",
    "no\u00a0 break\u2003 spaces\u3000\n and\x85 \x1c separators\x1f !\x1c x",
    "ÉCOLE İstanbul ΣΟΦΟΣ. straße e\u0301 a \u0301b 😀 𐐀 中文没有空格 ▁marked▁ ▁",
    "it's they'll don't. 's ,x a.b,c 1,000.50 ... !!!",
    "<s> a</s> <unk> <0x41> x  <|endoftext|> y<|startoftext|>.",
    "\x00nul\ufeff \ufffd line;\r\n}\r\n\r\r",
    "a" * 3000,
    " " * 100 + "x",
]

# Column names that the operators use internally, including case variants.
CONFLICTING_COLUMN_NAMES = (
    *(
        "fingerprint",
        "component_id",
        "root",
        "row",
        "ROW_",
        "copy",
        "counts",
        "kept",
        "rule",
        "spans",
        "size",
        "key",
    ),
    *(
        "weight",
        "target",
        "epochs",
        "last_key",
        "salt",
        "ways",
        "other_source",
        "before",
        "ids",
        "start",
        "length",
    ),
    *(
        "n_tokens",
        "tokens",
        "first",
        "payload",
        "digest",
        "original",
        "shard",
        "block",
        "rank",
        "poor",
        "dotted.name",
    ),
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from tuples of ``doc_id``, ``text`` and optionally ``source``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: create_map(lit("extra"), lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )


def random_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def random_text(num_words: int, seed: int) -> str:
    return " ".join(random_words(num_words, seed))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with the edge-case texts, a very long text, a duplicate row, an ID with two texts and a null ID."""
    id_edge_cases = [(51, "twice"), (51, "twice"), (52, "a"), (52, "b"), (None, "c")]
    return [*enumerate(EDGE_CASE_TEXTS), (50, random_text(60_000, 0)), *id_edge_cases]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text: str | None, shingle_size: int) -> list[str]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
