"""Streaming parser for WARC record framing (ISO 28500). Records are read in chunks to bound memory use."""

from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"

_MAX_HEADER_BYTES = 16 << 20
_MAX_LENGTH_DIGITS = 64
_CHUNK_BYTES = 1 << 20


class MalformedRecordError(ValueError):
    """Raised when the next WARC record in the stream is invalid or truncated."""


class RecordHeader(NamedTuple):
    """A record header: its ``raw`` bytes, including the final blank line, and ``fields`` keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]


def read_header(stream: BinaryIO) -> RecordHeader | None:
    """Read the next record header, skipping leading blank lines. Return None at the end of the stream."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedRecordError(f"Expected a record, found {line[:40]!r}")
    raw, fields, name = bytearray(line), {}, ""
    while (line := stream.readline(_MAX_HEADER_BYTES - len(raw))) not in (
        b"\r\n",
        b"\n",
    ):
        if not line.endswith(b"\n"):
            raise MalformedRecordError("A header is cut off or too long")
        raw += line
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip(" \t\r\n")
    content_length = fields.get("content-length", "")
    if not content_length.isdecimal() or len(content_length) > _MAX_LENGTH_DIGITS:
        raise MalformedRecordError("A record has no valid Content-Length")
    return RecordHeader(bytes(raw + line), fields)


def read_block(stream: BinaryIO, header: RecordHeader) -> Iterator[bytes]:
    """Yield the content block after ``header`` in chunks, then consume and validate the record terminator."""
    remaining_bytes = int(header.fields["content-length"])
    while remaining_bytes and (
        chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))
    ):
        remaining_bytes -= len(chunk)
        yield chunk
    if stream.read(len(RECORD_END)) != RECORD_END:
        raise MalformedRecordError(
            "A record is cut off or longer than its Content-Length"
        )
