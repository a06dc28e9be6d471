"""Read and write WARC 1.1 archives, deduplicating payloads with revisit records.

By convention, each record is a separate gzip member, so an index can reference it by offset. Tasks stream their files
through Arrow's file systems (local, HDFS, S3, GCS) one record at a time. Each task attempt uses unique file names, and
only files from successful attempts are returned. At worst, a lost executor leaves orphaned files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    nullif,
    sha2,
    struct,
    translate,
    unhex,
)

from martworks.llm.frames import clean_text, map_batches, store
from martworks.operators.skew import lookup_join
from martworks.session import qualify_path, get_shuffle_partitions

RESPONSE, REVISIT = "response", "revisit"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
FALLBACK_URL = "about:invalid"
FALLBACK_TIMESTAMP = "1970-01-01 00:00:00"
END_OF_HEADERS = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS

TARGET_FILE_BYTES = 1 << 30
READ_BUFFER_BYTES = 1 << 16
BATCH_BYTES = 8 << 20

CAPTURE_SCHEMA = (
    "page_id BIGINT, url STRING, captured_at TIMESTAMP_NTZ, record_type STRING, record_id STRING, refers_to BIGINT, "
    "payload_bytes BIGINT, payload_digest STRING, path STRING, offset BIGINT, length BIGINT"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = TARGET_FILE_BYTES,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    captured_at: str | None = None,
) -> DataFrame:
    """Write one WARC record per row to ``folder`` and return a (path, records, bytes) manifest of the output files.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the rest as revisits. ``captured_at`` names a UTC timestamp column; missing times default to the epoch.

    A null payload is written as empty, and a null or empty URL as ``about:invalid``. Spaces and control characters in
    URLs are percent-encoded. Null ids sort lowest. Rows tied for the largest id are all written as responses, so
    duplicate rows produce duplicate records. Other columns are ignored, and empty input produces no files.
    """
    raw_timestamp = col(captured_at) if captured_at else lit(None)
    timestamp = coalesce(
        raw_timestamp.cast("timestamp_ntz").cast("string"), lit(FALLBACK_TIMESTAMP)
    )
    normalized_pages = pages.select(
        col(page_id).cast("long").alias("page_id"),
        coalesce(nullif(clean_text(url), lit("")), lit(FALLBACK_URL)).alias("url"),
        concat(translate(timestamp, " ", "T"), lit("Z")).alias("date"),
        coalesce(col(html).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("key", unhex(sha2("payload", 256)))

    dedup_candidates = store(
        normalized_pages.where(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    original_expr = F.max(struct("page_id", "url", "date")).alias("original")
    originals = (
        dedup_candidates.groupBy("key")
        .agg(original_expr, count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    records = lookup_join(
        normalized_pages, store(originals), "key", like=dedup_candidates
    )
    output_dir = qualify_path(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        members = (
            _build_gzip_member(page.as_py())
            for batch in batches
            for page in batch.to_struct_array()
        )
        for first_member in members:
            yield _write_file(output_dir, chain([first_member], members), file_bytes)

    return store(
        map_batches(
            records, "path STRING, records BIGINT, bytes BIGINT", write_partition
        )
    )


def read_archives(
    files: DataFrame, payloads: bool = True, path: str = "path"
) -> DataFrame:
    """Read response and revisit records as ``CAPTURE_SCHEMA`` rows, plus a ``payload`` column if ``payloads`` is set.

    A response's size and digest (base32 SHA-1) are computed from its payload. A revisit has no payload and reports the
    size and digest of the original. Null paths are skipped and duplicate paths are read once. A truncated or corrupt
    file, or a payload digest mismatch, raises an error with the file path and offset.
    """
    schema = f"{CAPTURE_SCHEMA}, payload BINARY" if payloads else CAPTURE_SCHEMA

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        buffer, buffered_bytes = [], 0
        for capture in (
            record
            for batch in batches
            for file_path in batch["path"]
            for record in _read_captures(file_path.as_py())
        ):
            buffer.append(capture)
            buffered_bytes += capture["length"] + len(capture["payload"] or b"")
            if buffered_bytes >= BATCH_BYTES:
                yield _rows_to_columns(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield _rows_to_columns(buffer)

    paths = files.select(col(path).alias("path")).dropna().distinct()
    return map_batches(
        paths.repartition(get_shuffle_partitions(files.sparkSession)),
        schema,
        read_partition,
    )


def _rows_to_columns(rows: list[dict]) -> dict:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a Spark path to an Arrow file system and path. Spark paths are unescaped and use ``s3a`` for S3."""
    scheme, _, rest = (
        path.partition(":") if re.match(r"\w+:/", path) else ("file", "", path)
    )
    if scheme == "file":
        return fs.LocalFileSystem(), re.sub("^/+", "/", rest)
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _write_file(folder: str, members: Iterator[bytes], file_bytes: int) -> dict:
    """Write gzip members to a new WARC file until it reaches ``file_bytes`` or the iterator is exhausted."""
    file_name, (file_system, fs_path) = (
        f"{uuid.uuid4().hex}.warc.gz",
        _resolve_filesystem(folder),
    )
    warcinfo_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    file_system.create_dir(fs_path)
    with file_system.open_output_stream(
        f"{fs_path}/{file_name}", compression=None, buffer_size=READ_BUFFER_BYTES
    ) as file:
        num_records, bytes_written = 0, file.write(
            _record(
                warcinfo_headers,
                b"software: martworks\r\nformat: WARC File Format 1.1\r\n",
            )
        )
        for member in members:
            num_records, bytes_written = num_records + 1, bytes_written + file.write(
                member
            )
            if bytes_written >= file_bytes:
                break
    return {
        "path": [f"{folder}/{file_name}"],
        "records": [num_records],
        "bytes": [bytes_written],
    }


def _build_gzip_member(page: dict) -> bytes:
    payload = page["payload"]
    original = page["original"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _make_record_id(page, page["key"]),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original, page["key"]),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return _record(headers, http_headers if is_revisit else http_headers + payload)


def _record(headers: dict, block: bytes) -> bytes:
    compressor = zlib.compressobj(3, wbits=GZIP_WBITS)
    record = (
        _format_headers("WARC/1.1", headers | {"Content-Length": len(block)})
        + block
        + END_OF_HEADERS
    )
    return compressor.compress(record) + compressor.flush()


def _format_headers(first_line: str, headers: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + END_OF_HEADERS


def _make_record_id(page: dict, payload_hash: bytes) -> str:
    """Build a deterministic record id, so that a revisit can reference a response written by another task."""
    capture_key = f"{page['page_id']} {page['url']} {page['date']} {payload_hash.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_captures(path: str) -> Iterator[dict]:
    (file_system, fs_path), offset = _resolve_filesystem(path), 0
    with file_system.open_input_stream(fs_path, compression=None) as file:
        try:
            for record, length in _iter_gzip_members(file):
                if capture := _parse_capture(record):
                    yield capture | {"path": path, "offset": offset, "length": length}
                offset += length
        except (ValueError, KeyError, zlib.error) as exc:
            raise ValueError(
                f"The record at offset {offset} of {path} is damaged: {exc}"
            ) from exc


def _iter_gzip_members(file: BinaryIO) -> Iterator[tuple[bytes, int]]:
    """Yield the decompressed content and compressed length of each gzip member."""
    buffer = file.read(READ_BUFFER_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not buffer:
                raise ValueError("the file ends within it")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or file.read(READ_BUFFER_BYTES)
        yield b"".join(chunks), length


def _parse_capture(record: bytes) -> dict | None:
    headers, body = _split_headers_and_body(record)
    if (
        not record.startswith(b"WARC/")
        or body[int(headers["content-length"]) :] != END_OF_HEADERS
    ):
        raise ValueError("it is not one whole WARC record")
    if (record_type := headers["warc-type"]) not in (RESPONSE, REVISIT):
        return None
    block = body[: -len(END_OF_HEADERS)]
    http_headers, payload = (
        _split_headers_and_body(block) if block.startswith(b"HTTP/") else ({}, block)
    )
    declared_digest = re.fullmatch(
        "sha1:([A-Z2-7]{32})", headers.get("warc-payload-digest", "")
    )
    digest = (
        _digest(payload)
        if record_type == RESPONSE
        else declared_digest and declared_digest[1]
    )
    if declared_digest and declared_digest[1] != digest:
        raise ValueError("its payload does not have the stated digest")
    return {
        "page_id": _get_int_header(headers, "page-id"),
        "url": headers["warc-target-uri"],
        "captured_at": np.datetime64(
            headers["warc-date"].removesuffix("Z"), "us"
        ).item(),
        "record_type": record_type,
        "record_id": headers["warc-record-id"],
        "refers_to": _get_int_header(headers, "refers-to-page-id"),
        "payload_bytes": (
            len(payload)
            if record_type == RESPONSE
            else _get_int_header(http_headers, "content-length")
        ),
        "payload_digest": digest,
        "payload": payload if record_type == RESPONSE else None,
    }


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body. The first line is skipped."""
    head, _, body = message.partition(END_OF_HEADERS)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _get_int_header(headers: dict[str, str], name: str) -> int | None:
    return int(headers[name]) if name in headers else None
