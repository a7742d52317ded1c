"""Read and write WARC 1.1 files (ISO 28500) on any file system that Spark supports."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.llm.arrays import SLICE_BYTES, slice_batches
from watchfloor.llm.tables import store
from watchfloor.operators.rows import with_columns_evaluated_once
from watchfloor.sources import folders

_VERSION_MARKER = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_GZIP_OPTIONS = {"level": 1, "wbits": 31}
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f<>]")
_LINE_BREAKS = re.compile(r"[\r\n]+")
_HEADER_PATTERN = re.compile(rb"WARC/1\.\d\r\n(.*?)\r\n\r\n", re.DOTALL)
_CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,20}")
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "declared_digest": pa.string(),
        "complete": pa.bool_(),
    }
)
RECORD_SCHEMA = (
    "file string, record_id string, record_type string, url string, captured_at string, concurrent_to array<string>, "
    "refers_to string, http_head string, payload binary, payload_bytes long, payload_digest string, "
    "declared_digest string, complete boolean"
)


def write_archives(captures: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write a new directory of ``.warc.gz`` files with a request, a response and a metadata record for each capture.

    A capture has a ``capture_id``, ``url``, ``captured_at``, ``request_head`` and ``response_head`` (both without the
    trailing blank line), a binary ``payload`` and a ``metadata`` map. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the capture with the smallest id stores the bytes, and the others become revisit records pointing to it.

    A null payload, head or map is treated as empty, a null URL as ``about:blank`` and a null timestamp as the epoch. A
    null id sorts first. Record ids are deterministic, so duplicate rows produce identical records. Payloads are never
    truncated, empty input produces an archive with no records, and extra input columns are ignored.
    """
    captured_at_utc = F.expr(
        "timestampadd(MICROSECOND, coalesce(unix_micros(captured_at), 0), TIMESTAMP_NTZ '1970-01-01')"
    )
    normalized_df = captures.select(
        "capture_id",
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.concat(
            F.translate(captured_at_utc.cast("string"), " ", "T"), F.lit("Z")
        ).alias("date"),
        *(
            F.coalesce(head_col, F.lit("")).alias(head_col)
            for head_col in ("request_head", "response_head")
        ),
        F.coalesce("payload", F.lit(b"")).alias("payload"),
        "metadata",
    )
    hashed_df = with_columns_evaluated_once(
        normalized_df, content=F.unhex(F.sha2("payload", 256))
    )
    keyed_df = hashed_df.withColumn(
        "key", F.md5(F.concat_ws(" ", "capture_id", "date", F.hex("content"), "url"))
    )
    capture = F.struct("capture_id", "key", "url", "date")
    candidates_df = keyed_df.filter(F.length("payload") >= min_revisit_bytes).select(
        "content", capture.alias("capture")
    )
    candidates_df = candidates_df.groupBy("content").agg(
        F.min("capture").alias("original"), F.max("capture").alias("last")
    )
    originals_df = store(candidates_df.filter("original <> last").drop("last"))

    # Use the text writer because it commits files safely and writes bytes unchanged. The line separator that it appends
    # to each row supplies the last byte of the row's last gzip member.
    compressed_df = (
        keyed_df.join(originals_df, "content", "left")
        .drop("content")
        .mapInArrow(_compress_captures, "value binary")
    )
    writer = compressed_df.select(F.col("value").cast("string")).write.options(
        lineSep="\0", compression="none"
    )
    writer.text(path)
    for file in folders.glob_paths(
        captures.sparkSession, f"{folders.escape_glob(path)}/part-*.txt"
    ):
        folders.rename(
            captures.sparkSession, file, f"{file.removesuffix('.txt')}.warc.gz"
        )


def read_records(spark: SparkSession, path: str, salvage: bool = False) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path`` into one row per record, with the columns of ``RECORD_SCHEMA``.

    An HTTP block is split into ``http_head`` and ``payload``; any other block is all payload. The size and base32 SHA-1
    digest are computed from the bytes read. Each file is streamed through one task, a record at a time. Bytes outside
    any record are skipped, and a truncated record is returned partially, with ``complete`` set to false.

    A corrupt gzip file, such as an interrupted download, raises an error that names the file. With ``salvage``, the
    records before the corruption are returned instead, and Spark logs the file.
    """
    chunks_df = spark.read.options(
        lineSep=_VERSION_MARKER.decode(),
        pathGlobFilter="*.gz",
        ignoreCorruptFiles=salvage,
    ).text(path)
    chunks_df = chunks_df.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary")
    )
    return chunks_df.mapInArrow(_parse_batches, RECORD_SCHEMA).withColumn(
        "captured_at", F.try_to_timestamp("captured_at")
    )


def extract_warc_field(block: Column, name: str) -> Column:
    """Return the value of the named field in a metadata record's block, or null if it is missing."""
    values = F.regexp_extract_all(
        block.cast("string"), F.lit(rf"(?imd)^\Q{name}\E:[ \t]*([^\r\n]*)")
    )
    return F.get(values, 0)


def _compress_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each record as its own gzip member so indexers can seek to it. Omit each capture's final zero byte."""
    for batch in slice_batches(batches, "payload"):
        compressed = (
            b"".join(zlib.compress(record, **_GZIP_OPTIONS) for record in _records(row))
            for row in batch.to_pylist()
        )
        # A gzip member ends with its uncompressed size, whose last byte is zero below 16 MiB. If not, add an empty member.
        values = [
            (data + zlib.compress(b"", **_GZIP_OPTIONS) if data[-1] else data)[:-1]
            for data in compressed
        ]
        yield pa.record_batch({"value": pa.array(values, pa.binary())})


def _records(capture: dict) -> list[bytes]:
    request_id, response_id, metadata_id = (
        _make_record_id(capture["key"], index) for index in range(3)
    )
    payload = capture["payload"]
    original = capture["original"] or capture
    common_fields = {
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _escape_uri(capture["url"]),
    }
    response_fields = {
        "WARC-Concurrent-To": request_id,
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    record_type = "response"
    if original["key"] != capture["key"]:
        record_type, payload = "revisit", b""
        response_fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _make_record_id(original["key"], 1),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    request_fields = {"Content-Type": "application/http;msgtype=request"}
    metadata_fields = {
        "WARC-Concurrent-To": response_id,
        "Content-Type": "application/warc-fields",
    }
    metadata_entries = (
        f"{name}: {value}"
        for name, value in capture["metadata"] or ()
        if value is not None
    )
    metadata_lines = (
        _LINE_BREAKS.sub(" ", entry) + "\r\n" for entry in metadata_entries
    )
    return [
        _serialize_record(
            "request",
            request_id,
            common_fields | request_fields,
            capture["request_head"].encode() + _BLANK_LINE,
        ),
        _serialize_record(
            record_type,
            response_id,
            common_fields | response_fields,
            capture["response_head"].encode() + _BLANK_LINE + payload,
        ),
        _serialize_record(
            "metadata",
            metadata_id,
            common_fields | metadata_fields,
            "".join(metadata_lines).encode(),
        ),
    ]


def _serialize_record(
    record_type: str, record_id: str, fields: dict[str, str], block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        **fields,
        "Content-Length": len(block),
    }
    header = "".join([f"{name}: {value}\r\n" for name, value in fields.items()])
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, _BLANK_LINE])


def _make_record_id(key: str, index: int) -> str:
    """Build a version 8 (custom) UUID from a capture's hex key and the record's index within the capture."""
    return f"<urn:uuid:{key[:8]}-{key[8:12]}-8{key[13:16]}-8{key[17:20]}-{key[20:31]}{index}>"


def _escape_uri(url: str) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: f"%{ord(match[0]):02X}", url)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slices = slice_batches(batches, "value")
    chunks = (
        chunk
        for batch in slices
        for chunk in zip(*(column.to_pylist() for column in batch.columns), strict=True)
    )
    rows, buffered_bytes = [], 0
    for file, fields, block in _reassemble_records(chunks):
        rows.append(_record_to_row(file, fields, block))
        buffered_bytes += len(block) + 512
        if buffered_bytes > SLICE_BYTES:
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), _RECORD_ARROW_SCHEMA
            )
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(
            list(map(list, zip(*rows, strict=True))), _RECORD_ARROW_SCHEMA
        )


def _reassemble_records(
    chunks: Iterable[tuple[str, bytes]],
) -> Iterator[tuple[str, dict[str, str], bytes]]:
    """Yield each record's file, header fields and block from chunks that were split on the version marker.

    The marker can also appear inside a record's URL or payload, so chunks are buffered until the block reaches the
    declared ``Content-Length``.
    """
    current_file = None
    buffer = bytearray()
    fields = None
    content_length = 0
    for file, chunk in chunks:
        if file != current_file:
            if fields:
                yield current_file, fields, bytes(buffer)
            current_file = file
            buffer = bytearray()
            fields = None
        if (
            not fields
            and chunk[:1].isdigit()
            and chunk[1:3] == b"\r\n"
            and not _is_truncated_header(buffer)
        ):
            buffer.clear()
        buffer += _VERSION_MARKER + chunk
        if not fields and (header_match := _HEADER_PATTERN.match(buffer)):
            fields = _fields(header_match[1])
            raw_length = fields.get("content-length", "")
            fields, content_length = (
                (fields, int(raw_length))
                if _CONTENT_LENGTH_PATTERN.fullmatch(raw_length)
                else (None, 0)
            )
            del buffer[: header_match.end()]
        if fields and len(buffer) >= content_length:
            yield file, fields, bytes(buffer[:content_length])
            buffer, fields = bytearray(), None
        elif not fields and not _is_truncated_header(buffer):
            buffer.clear()
    if fields:
        yield current_file, fields, bytes(buffer)


def _is_truncated_header(buffer: bytearray) -> bool:
    """Return whether the buffer starts a record and ends in the middle of a header line."""
    return (
        buffer[len(_VERSION_MARKER) + 1 :].startswith(b"\r\n")
        and _BLANK_LINE not in buffer
        and not buffer.endswith(b"\n")
    )


def _fields(header: bytes) -> dict[str, str]:
    """Parse a header into fields keyed by lowercase name, unfolding lines and joining the values of repeated fields."""
    fields = {}
    for line in (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    ):
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]} {value}" if name in fields else value
    return fields


def _record_to_row(file: str, fields: dict[str, str], block: bytes) -> tuple:
    http_head, payload = None, block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    return (
        file,
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        fields.get("warc-target-uri", "").strip("<>") or None,
        fields.get("warc-date"),
        fields.get("warc-concurrent-to", "").split(),
        fields.get("warc-refers-to"),
        None if http_head is None else http_head.decode(errors="replace"),
        payload,
        len(payload),
        _payload_digest(payload),
        fields.get("warc-payload-digest"),
        len(block) == int(fields["content-length"]),
    )
