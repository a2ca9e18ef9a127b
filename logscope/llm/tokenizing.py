"""Encode full texts into token ids that exactly match the output of the ``tokenizers`` library.

The library spends most of its time on repeated words, so texts are split at boundaries that no token can span and
each Python worker tokenizes only the fragments missing from its cache. Preprocessing accounts for two thirds of the
cost of a new word, so plain words are translated with a character map and passed directly to the model.
"""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path
from struct import pack
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from logscope.llm.texts import (
    iter_blocks,
    unflatten_bytes,
    flatten_bytes,
    split_into_fragments,
    get_or_compute,
    select_utf8_texts,
)
from logscope.session import register_pickle_by_value

# Token ids are packed into a binary column as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_MAX_VOCABULARY_BYTES = 64 << 20
# Small batches are faster because the library's intermediate data fits in the CPU cache.
_FRAGMENTS_PER_CALL = 50
_PROBE_TEXT = "It's  a test, of the U.S.\n\nAnd 1,000.5 more...\n  café 中文 in.com,or Internationalization \t\n"

Encoder = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the ``content`` of a local vocabulary file, with a ``model`` placeholder and an empty ``memo`` cache.

    Each Python worker reuses its copy across the tasks of a job, so it loads the model and warms the cache only once.
    """
    if os.path.getsize(path) > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be sent to every executor")
    register_pickle_by_value()
    return spark.sparkContext.broadcast(
        SimpleNamespace(content=Path(path).read_bytes(), model=None, memo={})
    )


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return each row's ``doc_id`` and binary ``ids``: the token ids of its full text, followed by ``end_id``.

    No other special tokens, padding or truncation are applied. A null or empty text encodes to just ``end_id``.
    """
    return select_utf8_texts(docs).mapInArrow(
        build_encoder(docs.sparkSession, tokenizer_path, end_id),
        "doc_id long, ids binary",
    )


def build_encoder(spark: SparkSession, tokenizer_path: str, end_id: int) -> Encoder:
    """Build the ``mapInArrow`` function used by :func:`encode_documents`, for tasks that process the ids further."""
    vocabulary = broadcast_vocabulary(spark, tokenizer_path)
    find_boundaries = (
        _find_word_boundaries
        if _supports_word_splitting(_load_tokenizer(vocabulary.value.content))
        else _no_boundaries
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_state = vocabulary.value
        worker_state.model = worker_state.model or _load_tokenizer(worker_state.content)
        for block in iter_blocks(batches):
            ids = _encode(
                block["text"], worker_state.model, worker_state.memo, find_boundaries
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "ids": pc.binary_join_element_wise(ids, _pack_ids([end_id]), b""),
                }
            )

    return encode_partition


def _load_tokenizer(content: bytes) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _encode(
    texts: pa.Array, tokenizer: Tokenizer, memo: dict, find_boundaries: Callable
) -> pa.BinaryArray:
    tokenize = partial(
        _encode_words if find_boundaries is _find_word_boundaries else _encode_texts,
        tokenizer,
    )
    fragments = split_into_fragments(texts, find_boundaries)
    ids, offsets = flatten_bytes(
        pa.array(get_or_compute(memo, fragments.distinct, tokenize), pa.binary()).take(
            fragments.codes
        )
    )
    return unflatten_bytes(ids, offsets[fragments.bounds])


def _encode_texts(tokenizer: Tokenizer, texts: Iterable[str]) -> Iterator[bytes]:
    for batch in batched(texts, _FRAGMENTS_PER_CALL):
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            yield _pack_ids(encoding.ids)


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> Iterable[bytes]:
    """Encode like :func:`_encode_texts`, with a fast path for plain words (a space or newline, then only letters)."""
    whitespace_map, letter_map = _build_character_maps(tokenizer, set("".join(words)))
    if not letter_map:
        return _encode_texts(tokenizer, words)
    match_plain_word = re.compile(
        f"[{''.join(whitespace_map)}][{''.join(letter_map)}]+"
    ).fullmatch
    plain_mask = list(map(bool, map(match_plain_word, words)))
    translation_table = str.maketrans(whitespace_map | letter_map)
    tokenize = tokenizer.model.tokenize
    fallback_ids = _encode_texts(
        tokenizer, (word for word, is_plain in zip(words, plain_mask) if not is_plain)
    )
    return (
        (
            _pack_ids(
                [token.id for token in tokenize(word.translate(translation_table))]
            )
            if is_plain
            else next(fallback_ids)
        )
        for word, is_plain in zip(words, plain_mask)
    )


def _build_character_maps(
    tokenizer: Tokenizer, characters: set[str]
) -> tuple[dict[str, str], dict[str, str]]:
    """Map leading whitespace and the cased letters in ``characters`` to their normalized, pre-tokenized forms.

    Characters that split a word or whose form depends on their position are omitted. Both maps are empty if a
    tokenizer rule can span multiple letters.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    if tokenizer.pre_tokenizer is None or _has_multi_character_rules(tokenizer):
        return {}, {}
    whitespace_map, letter_map = {}, {}
    for whitespace in " \n":
        match pre_tokenize(f"{whitespace}a"):
            case [word] if word.endswith("a"):
                whitespace_map[whitespace] = word[:-1]
    for letter in characters:
        if " " in whitespace_map and letter.isalpha() and letter.swapcase() != letter:
            mapped = "".join(pre_tokenize(f" {letter}")).removeprefix(
                whitespace_map[" "]
            )
            if mapped and pre_tokenize(f" {letter}a{letter}") == [
                f"{whitespace_map[' ']}{mapped}a{mapped}"
            ]:
                letter_map[letter] = mapped
    return whitespace_map, letter_map


def _has_multi_character_rules(tokenizer: Tokenizer) -> bool:
    """Return whether any added token is alphabetic or the normalizer replaces anything other than whitespace."""

    def replaces_text(step: dict) -> bool:
        pattern = "".join(step.get("pattern", {}).values())
        return bool(pattern.replace(r"\s", "").strip(" +")) or any(
            map(replaces_text, step.get("normalizers", []))
        )

    if any(
        token.content.strip().isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return True
    return tokenizer.normalizer is not None and replaces_text(
        json.loads(tokenizer.normalizer.__getstate__())
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return offsets of spaces and newlines after a visible character, and periods and commas after an ASCII letter."""
    whitespace_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (
        data.take(whitespace_offsets - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, all non-ASCII whitespace is encoded as C2 plus one byte, or as E1 to E3 plus two bytes.
    follows_visible = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    punctuation_offsets = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_lower = data.take(punctuation_offsets - 1, mode="clip") | 0x20
    return np.concatenate(
        [
            whitespace_offsets[follows_visible],
            punctuation_offsets[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))],
        ]
    )


def _no_boundaries(data: np.ndarray) -> np.ndarray:
    return np.empty(0, int)


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Return whether word splitting preserves a probe text's ids. False if, for example, every input gets a prefix."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = pa.array([" ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])])
    return _encode(probe, tokenizer, {}, _find_word_boundaries).equals(
        _encode(probe, tokenizer, {}, _no_boundaries)
    )
