"""Token counting for SentencePiece BPE models, applying merges without materializing token ids."""

from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from logscope.llm.texts import (
    iter_blocks,
    split_into_fragments,
    get_or_compute,
    select_utf8_texts,
)
from logscope.llm.tokenizing import broadcast_vocabulary

# SentencePiece represents a space with this character.
_SPACE_MARKER = "▁"


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (``n_tokens > limit``) for each full text.

    ``model_path`` must be a SentencePiece BPE model with byte fallback and no user-defined symbols. Counts match
    SentencePiece's, excluding BOS and EOS tokens; strings such as ``<s>`` are ordinary text. No shuffle is needed.

    Each input row produces one output row, including duplicates and null ids. A null or empty text has 0 tokens.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, model_path)
    BpeMerger(vocabulary.value.content).check_against_library()

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker_state = vocabulary.value
        worker_state.model = worker_state.model or BpeMerger(worker_state.content)
        for block in iter_blocks(batches):
            n_bytes = pc.binary_length(block["text"]).cast(pa.int64())
            n_tokens = worker_state.model.count_texts(
                block["text"].cast(pa.string()).to_pylist(), worker_state.memo
            )
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    counts = select_utf8_texts(docs).mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


class BpeMerger:
    """Count tokens using BPE merge ranks. For counting, SentencePiece only loads the model and normalizes texts."""

    def __init__(self, content: bytes):
        self._model = model = SentencePieceProcessor(model_proto=content)
        self._ranks = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): -model.get_score(
                piece_id
            )
            for piece_id in range(len(model))
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
        # A merge cannot cross a character boundary if the byte pair at that boundary never occurs in a piece.
        self._separates = np.ones((256, 256), bool)
        self._separates[:, 0x80:0xC0] = False
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self._ranks), np.uint8
        )
        self._separates[piece_bytes[:-1], piece_bytes[1:]] = False

    def check_against_library(self) -> None:
        """Reject unsupported models by comparing token counts with SentencePiece on a sample of the vocabulary."""
        probe_text = "".join(list(self._ranks)[::20]) + "\U0010fffd"
        if self.count_texts([probe_text], {})[0] != len(self._model.encode(probe_text)):
            raise ValueError(
                "Expected a SentencePiece BPE model with byte fallback and no user-defined symbols"
            )

    def count_texts(self, texts: list[str], memo: dict[bytes, int]) -> np.ndarray:
        """Count the tokens in each text by splitting where no merge can cross and summing the fragment counts."""
        normalized = [
            self._model.normalize(text).replace(_SPACE_MARKER, " ") for text in texts
        ]
        fragments = split_into_fragments(
            pa.array(normalized),
            lambda data: np.flatnonzero(self._separates[data[:-1], data[1:]]) + 1,
        )
        counts = np.array(
            get_or_compute(
                memo, fragments.distinct, lambda misses: map(self.count, misses)
            ),
            np.int64,
        )
        return np.diff(
            np.cumulative_sum(counts[fragments.codes], include_initial=True)[
                fragments.bounds
            ]
        )

    def count(self, text: str) -> int:
        """Count tokens as initial symbols minus merges. Out-of-vocabulary characters start as one symbol per byte.

        Symbols form a linked list over the offsets of ``text``. A heap holds the adjacent pairs that form a vocabulary
        piece, lowest rank first and leftmost on ties. A pair is stale once either of its symbols has changed.
        """
        get_rank, n_chars = self._ranks.get, len(text)
        n_symbols = sum(
            [
                1 if character in self._ranks else len(character.encode())
                for character in text
            ]
        )
        next_offset = list(range(1, n_chars + 1))
        prev_offset = list(range(-1, n_chars - 1))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(n_chars - 1)
            if (rank := get_rank(text[i : i + 2])) is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            _, left, right, end = heappop(heap)
            if next_offset[left] != right or next_offset[right] != end:
                continue
            n_merges += 1
            next_offset[left], next_offset[right] = end, -1
            if (
                left > 0
                and (rank := get_rank(text[prev_offset[left] : end])) is not None
            ):
                heappush(heap, (rank, prev_offset[left], left, end))
            if end < n_chars:
                prev_offset[end] = left
                if (rank := get_rank(text[left : next_offset[end]])) is not None:
                    heappush(heap, (rank, left, end, next_offset[end]))
        return n_symbols - n_merges
