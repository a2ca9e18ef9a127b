"""Write pages as WARC records, make archives seekable, and read them in parallel.

Spark and many crawlers compress an archive as a single gzip stream, which is not splittable.
:func:`normalize_archives` decompresses such a file once, rewrites each record as a separate gzip member and stores the
member offsets in a sidecar index. This gives every task random access to any record.
"""

import gzip
import io
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_hexdigest

from logscope.llm.frames import join_lookup, checkpoint_and_release
from logscope.llm.task_files import (
    create_file,
    validate_output_folder,
    open_file,
    qualify_path,
)
from logscope.llm.warc_records import (
    RECORD_END,
    RecordHeader,
    MalformedRecordError,
    read_block,
    read_header,
)
from logscope.session import register_pickle_by_value
from logscope.sources.files import make_folder

# Profile URI that the WARC standard defines for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_SUFFIX = ".index.jsonl"
_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
_COMPRESSED_BYTES_PER_READER = 4 << 20
_PAYLOAD_BYTES_PER_BATCH = 8 << 20


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 100
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to single-stream gzip archives in a new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response record
    and its duplicates become revisit records with no payload. Smaller payloads are always written as responses.

    Null html becomes an empty payload and a null or empty URL becomes ``about:blank``. Spaces, tabs and line breaks in
    URLs are percent-encoded. Every row produces a record, so duplicate rows produce identical records. A page with a
    null id can be a revisit but never the target of one.
    """
    payload = coalesce("html", lit(""))
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        _target_uri().alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    originals = (
        hashed_pages.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    records = join_lookup(
        hashed_pages, checkpoint_and_release(originals), ["digest"], col("page_id")
    ).select(_format_record(captured_at))
    records.write.option("zlib.compress.level", "BEST_SPEED").text(
        folder, "gzip", lineSep=RECORD_END.decode()
    )


def normalize_archives(
    spark: SparkSession, source: str, folder: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite the archives at ``source`` to a new ``folder``, with a gzip member per record and an index per archive.

    Record bytes and order are preserved regardless of the input's member boundaries. Each file is streamed by a single
    task that buffers one compressed record at a time. Returns one row per file with its ``source``, the new ``archive``
    name, the number of ``records`` and an ``error``, which is null unless the file is corrupt. Complete records before
    the point of corruption are kept.
    """
    register_pickle_by_value()
    folder = validate_output_folder(spark, folder)
    make_folder(spark, folder)

    def normalize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalize_archive(path, folder, compression_level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    paths = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(source)
        .select("path")
    )
    return checkpoint_and_release(
        paths.mapInArrow(normalize_partition, from_arrow_schema(_REPORT_SCHEMA))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the record index: ``archive``, ``offset``, ``length``, ``record_type``, ``record_id``, ``url``."""
    entries = spark.read.schema(_INDEX_SCHEMA).json(
        folder, mode="FAILFAST", pathGlobFilter=f"*{_INDEX_SUFFIX}"
    )
    return entries.withColumn(
        "archive", concat(lit(f"{qualify_path(spark, folder)}/"), "archive")
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records listed in the output of :func:`read_index`. Filter the index first to read a subset.

    Columns: ``headers`` keyed by lowercase name, ``http_head`` (null for non-HTTP records) and ``payload``.
    """
    register_pickle_by_value()
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = index.select("archive", "offset", "length")
    partitioned = members.repartition(
        num_partitions, "archive", floor(col("offset") / _COMPRESSED_BYTES_PER_READER)
    )
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        _fetch_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def extract_captured_pages(records: DataFrame) -> DataFrame:
    """Extract the response and revisit records from the output of :func:`read_records`.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page), the stored ``payload``,
    and ``payload_bytes`` and ``payload_digest`` (SHA-256) of the full payload. The last two are computed for responses
    and read from the headers for revisits. Page ids are null in archives written by other tools.
    """
    headers = col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_bytes = regexp_extract(
        "http_head", r"(?im)^content-length: *(\d+)", 1
    ).try_cast("long")
    declared_digest = regexp_substr(
        headers["warc-payload-digest"], lit("(?<=^sha256:).+")
    )
    return records.where(headers["warc-type"].isin("response", "revisit")).select(
        headers["page-id"].try_cast("long").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].try_cast("long").alias("refers_to"),
        "payload",
        when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha2("payload", 256))
        .alias("payload_digest"),
    )


def _target_uri() -> Column:
    url = coalesce(nullif("url", lit("")), lit("about:blank"))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return url


def _format_record(captured_at: datetime) -> Column:
    """Format a page as a WARC record, without the two trailing CRLFs."""
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": octet_length("payload"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    stored_payload = when(is_revisit, "").otherwise(col("payload"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id")),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("original"))),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": when(is_revisit, col("original")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header) + octet_length(stored_payload),
    }
    return concat(_format_header("WARC/1.1", warc_fields), http_header, stored_payload)


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format the header lines and the terminating blank line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID from the payload digest and the page id, or the URL if the id is null."""
    name_hash = md5(concat_ws(" ", "digest", coalesce(page_id.cast("string"), "url")))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _normalize_archive(source: str, folder: str, compression_level: int) -> dict:
    # Hash the full path so that files with the same name in different folders do not collide.
    archive = f"{source.rpartition('/')[2].partition('.')[0]}-{xxh64_hexdigest(source.encode())}.warc.gz"
    report = {"source": source, "archive": archive, "records": 0, "error": None}
    with (
        open_file(source) as source_file,
        gzip.GzipFile(fileobj=source_file, mode="rb") as stream,
        create_file(f"{folder}/{archive}{_INDEX_SUFFIX}") as index_file,
        create_file(f"{folder}/{archive}") as archive_file,
    ):
        try:
            while header := read_header(stream):
                member = _compress_record(
                    header, read_block(stream, header), compression_level
                )
                entry = {
                    "archive": archive,
                    "offset": archive_file.tell(),
                    "length": len(member),
                    "record_type": header.fields.get("warc-type"),
                    "record_id": header.fields.get("warc-record-id"),
                    "url": header.fields.get("warc-target-uri"),
                }
                archive_file.write(member)
                index_file.write(f"{json.dumps(entry)}\n".encode())
                report["records"] += 1
        except (MalformedRecordError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            report["error"] = str(exc)
    return report


def _compress_record(
    header: RecordHeader, block: Iterable[bytes], compression_level: int
) -> bytes:
    compressor = zlib.compressobj(compression_level, wbits=16 + zlib.MAX_WBITS)
    return (
        b"".join(map(compressor.compress, chain([header.raw], block, [RECORD_END])))
        + compressor.flush()
    )


def _fetch_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for archive, members in batch.to_pandas().groupby("archive"):
            with open_file(archive) as file:
                for offset, length in zip(members["offset"], members["length"]):
                    buffer.append(
                        _parse_record(gzip.decompress(file.read_at(length, offset)))
                    )
                    buffered_bytes += len(buffer[-1]["payload"])
                    if buffered_bytes >= _PAYLOAD_BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    header = read_header(stream)
    block = b"".join(read_block(stream, header))
    if not header.fields.get("content-type", "").startswith("application/http"):
        return {"headers": header.fields, "http_head": None, "payload": block}
    http_header, *payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return {
        "headers": header.fields,
        "http_head": http_header.decode("latin-1"),
        "payload": b"".join(payload),
    }
