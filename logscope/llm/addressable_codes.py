"""A token id file format using directly addressable codes (Brisaboa, Ladra and Navarro, "DACs", 2013).

Ids are remapped by frequency and split into chunks, least significant bits first. Level 0 holds the first chunk of
every token. Its bitmap marks the tokens that continue, the next level holds their second chunks in the same order,
and so on. A token's index in the next level is the number of set bits before it, which a rank directory provides after
scanning at most 512 bits. Any token can therefore be accessed with a few small reads, without decoding its neighbors.

Layout: the magic bytes, the JSON header's length as an unsigned 32-bit integer, the header, and then the sections.
The header stores each section's offset and length. All numbers are little-endian.

=================  ============================================================================
``vocabulary``     unsigned 32-bit ids, the most frequent first
``documents``      an Arrow stream with the ``doc_id`` and ``n_tokens`` of each document
``chunks<L>``      the chunks of level L; 4-bit chunks are packed two per byte, low nibble first
``continues<L>``   the continuation bitmap of level L, LSB first; omitted for the last level
``ranks<L>``       unsigned 32-bit counts of the set bits before every 512th bit of that bitmap
=================  ============================================================================
"""

import json
from itertools import accumulate

import numpy as np
import pyarrow as pa

_MAGIC = b"DAC1"
_CHUNK_BITS = (8, 4, 4, 8, 8)
_BYTES_PER_RANK = 64
_UINT32 = np.dtype("<u4")


def write_codes(
    stream: pa.NativeFile, token_batches: list[np.ndarray], documents: pa.Table
) -> None:
    """Encode and write the concatenated ``token_batches``, which hold the token ids of ``documents`` in order."""
    vocab_size = max(int(batch.max()) for batch in token_batches) + 1
    frequencies = sum(
        np.bincount(batch, minlength=vocab_size) for batch in token_batches
    )
    vocabulary = np.argsort(-frequencies, kind="stable")
    id_to_code = np.argsort(vocabulary).astype(
        np.promote_types(np.min_scalar_type(vocab_size), np.uint16)
    )
    values = np.concatenate([id_to_code.take(batch) for batch in token_batches])

    document_index = pa.BufferOutputStream()
    with pa.ipc.new_stream(document_index, documents.schema) as writer:
        writer.write_table(documents.combine_chunks())
    used_ids = vocabulary[: np.count_nonzero(frequencies)].astype(_UINT32)
    sections = {"vocabulary": used_ids, "documents": document_index.getvalue()}
    for level, bits in enumerate(_CHUNK_BITS):
        sections[f"chunks{level}"] = _pack_chunks(values.astype(np.uint8), bits)
        has_next_chunk = values >= 1 << bits
        if not has_next_chunk.any():
            break
        bitmap = sections[f"continues{level}"] = np.packbits(
            has_next_chunk, bitorder="little"
        )
        ranks = np.cumulative_sum(
            np.bitwise_count(bitmap), dtype=_UINT32, include_initial=True
        )
        sections[f"ranks{level}"] = ranks[::_BYTES_PER_RANK].copy()
        values = values.compress(has_next_chunk) >> bits

    lengths = [memoryview(section).nbytes for section in sections.values()]
    section_index = dict(zip(sections, zip(accumulate(lengths, initial=0), lengths)))
    header = json.dumps(
        {
            "n_tokens": sum(map(len, token_batches)),
            "chunk_bits": _CHUNK_BITS,
            "sections": section_index,
        }
    ).encode()
    stream.write(_MAGIC + len(header).to_bytes(4, "little") + header)
    for section in sections.values():
        stream.write(section)


def _pack_chunks(chunks: np.ndarray, bits: int) -> np.ndarray:
    if bits == 8:
        return chunks
    padded = np.pad(chunks, (0, len(chunks) % 2))
    return padded[::2] & 0x0F | padded[1::2] << 4


class CodeReader:
    """Random-access reader for an open DAC file. Only the header and the vocabulary are held in memory."""

    def __init__(self, file: pa.NativeFile):
        preamble = file.read_at(8, 0)
        if preamble[:4] != _MAGIC:
            raise ValueError("Not a file of directly addressable codes")
        self._file = file
        self._body = 8 + int.from_bytes(preamble[4:], "little")
        header = json.loads(file.read_at(self._body - 8, 8))
        self.n_tokens = header["n_tokens"]
        self._chunk_bits = header["chunk_bits"]
        self._sections = header["sections"]
        self._vocabulary = self._bytes("vocabulary").view(_UINT32)

    def documents(self) -> pa.RecordBatch:
        """Return each document's ``doc_id`` and ``n_tokens``, in storage order."""
        return pa.ipc.open_stream(
            pa.py_buffer(self._bytes("documents"))
        ).read_next_batch()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"Tokens {start} to {stop} are not among the file's {self.n_tokens}"
            )
        return self._vocabulary.take(self._values(0, start, stop))

    def _values(self, level: int, start: int, stop: int) -> np.ndarray:
        values = self._chunks(level, start, stop).astype(np.uint32)
        if f"continues{level}" in self._sections:
            block, bit_offset = divmod(start, 8 * _BYTES_PER_RANK)
            bitmap = self._bytes(
                f"continues{level}", block * _BYTES_PER_RANK, (stop + 7) // 8
            )
            flags = np.unpackbits(
                bitmap, count=bit_offset + stop - start, bitorder="little"
            ).view(bool)
            if len(continuation_indices := np.flatnonzero(flags[bit_offset:])):
                block_rank = self._bytes(
                    f"ranks{level}", 4 * block, 4 * block + 4
                ).view(_UINT32)[0]
                rank = int(block_rank) + int(np.count_nonzero(flags[:bit_offset]))
                values[continuation_indices] |= (
                    self._values(level + 1, rank, rank + len(continuation_indices))
                    << self._chunk_bits[level]
                )
        return values

    def _chunks(self, level: int, start: int, stop: int) -> np.ndarray:
        if self._chunk_bits[level] == 8:
            return self._bytes(f"chunks{level}", start, stop)
        packed = self._bytes(f"chunks{level}", start // 2, (stop + 1) // 2)
        return np.stack([packed & 0x0F, packed >> 4], axis=1).ravel()[start % 2 :][
            : stop - start
        ]

    def _bytes(
        self, section: str, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        offset, length = self._sections[section]
        num_bytes = (length if stop is None else stop) - start
        data = self._file.read_at(num_bytes, self._body + offset + start)
        if len(data) < num_bytes:
            raise EOFError(f"The file ends within its section {section}")
        return np.frombuffer(data, np.uint8)
