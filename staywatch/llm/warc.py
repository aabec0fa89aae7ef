"""Read and write WARC 1.1 archives with payload deduplication.

Each record is a separate gzip member, so any record can be read from its offset. The first page
with a given payload gets a ``response`` record, and duplicates get a ``revisit`` record that
references it. The ``Page-ID`` and ``Refers-To-Page-ID`` header fields hold the page ids.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.pandas.types import from_arrow_schema

from staywatch.functions.expressions import quoted
from staywatch.llm.file_sets import FileSet, manifest_path, read_manifest_splits
from staywatch.llm.ragged import split_batches_by_size
from staywatch.operators.joins import lookup_join
from staywatch.sources.workspace import short_lived_tables, staged_and_freed

# The file size recommended by the WARC standard, and the target size of a read split.
FILE_BYTES = 10**9
SPLIT_BYTES = 4 * 2**20
COMPRESSION_LEVEL = 1

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholders for a missing URL or timestamp, since a record requires both.
NO_URL = "about:invalid"
NO_DATE = "1970-01-01T00:00:00.000000Z"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "refers_to": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: str | None = None,
    min_revisit_bytes: int = 0,
    target_file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` rows in a new directory and return its manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes the response. ``captured_at`` names a timestamp column; timestamps without
    a time zone are treated as UTC.

    Null ``html`` becomes an empty payload, and payloads are never truncated. Null URLs and
    timestamps are written as ``NO_URL`` and ``NO_DATE``, and invalid URI characters are
    percent-encoded. Null ids sort last. Every row gets a record; rows that tie for a payload's
    smallest id are all responses. Other columns are ignored; empty input gives an empty manifest.
    """
    files = FileSet.new(pages.sparkSession, output_dir)
    df = pages.selectExpr(
        "BIGINT(page_id) AS page_id",
        f"BINARY(coalesce(STRING(url), '{NO_URL}')) AS url",
        f"{_warc_date_expr(captured_at)} AS date",
        "BINARY(coalesce(STRING(html), '')) AS payload",
    )
    # Records store a SHA-1 digest, but SHA-1 collisions can be crafted, so add a second hash.
    df = df.selectExpr(
        "*", "unhex(sha1(payload)) AS sha1", "xxhash64(payload) AS check"
    )
    original_expr = (
        "min(struct(page_id IS NULL AS unnamed, page_id, url, date)) AS original"
    )
    originals = (
        df.where(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("sha1", "check")
        .agg(expr(original_expr), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches_by_size(batches, "payload", SPLIT_BYTES)
        splits = _group_into_splits(
            _record(**row) for chunk in chunks for row in chunk.to_pylist()
        )
        for file_index, first_split in enumerate(splits):
            name, file = files.create(file_index, ".warc.gz")
            manifest_rows = []
            with file:
                file.write(_build_warcinfo(name))
                for records in chain([first_split], splits):
                    location = {"file": name, "offset": file.tell()}
                    length = file.write(b"".join(records))
                    manifest_rows.append(
                        {**location, "length": length, "n_records": len(records)}
                    )
                    if file.tell() >= target_file_bytes:
                        break
            yield pa.RecordBatch.from_pylist(manifest_rows)

    with short_lived_tables(pages.sparkSession) as stage:
        joined = lookup_join(df, stage(originals), ["sha1", "check"]).drop("check")
        manifest = joined.mapInArrow(
            write_partition, "file string, offset long, length long, n_records long"
        )
        return staged_and_freed(manifest, manifest_path(output_dir))


def read_archives(
    spark: SparkSession, input_dir: str, with_payloads: bool = False
) -> DataFrame:
    """Read one row per capture, ending with its record's ``file``, ``offset`` and ``length``.

    The preceding columns are ``page_id``, ``url``, ``date`` (ISO 8601), ``record_type``,
    ``payload_digest`` (base-32 SHA-1), ``payload_bytes`` and ``refers_to`` (a revisit's original
    page id). ``with_payloads`` adds the ``payload`` of responses. A payload digest mismatch or a
    corrupt file fails the read.
    """
    files = FileSet.at(spark, input_dir)
    schema = (
        _CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payloads
        else _CAPTURE_SCHEMA
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            name, start = split["file"], split["offset"]
            captures = [
                {
                    **_parse_capture(record),
                    "file": name,
                    "offset": start + offset,
                    "length": length,
                }
                for offset, length, record in _iter_gzip_members(
                    files.read(name, start, split["length"])
                )
            ]
            yield pa.RecordBatch.from_pylist(captures, schema)

    return read_manifest_splits(spark, input_dir).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _warc_date_expr(column: str | None) -> str:
    if column is None:
        return f"'{NO_DATE}'"
    fmt = '''"yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"'''
    options = (
        f"map('timeZone', 'UTC', 'timestampFormat', {fmt}, 'timestampNTZFormat', {fmt})"
    )
    # Unlike date_format, to_csv accepts a time zone and does not shift TIMESTAMP_NTZ values.
    return f"IF({quoted(column)} IS NULL, '{NO_DATE}', to_csv(struct({quoted(column)}), {options}))"


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _compress_record(fields: dict[str, object], block: bytes) -> bytes:
    fields = {**fields, "Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)
    return zlib.compress(record, COMPRESSION_LEVEL, _GZIP_WBITS)


def _build_warcinfo(filename: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        fields, b"software: staywatch\r\nformat: WARC File Format 1.1\r\n"
    )


def _record(
    page_id: int | None,
    url: bytes,
    date: str,
    payload: bytes,
    sha1: bytes,
    original: dict | None,
) -> bytes:
    is_revisit = original is not None and original["page_id"] != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, url, date, sha1),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if is_revisit:
        original_id = original["page_id"]
        original_url = original["url"]
        original_date = original["date"]
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original_id, original_url, original_date, sha1
            ),
            "WARC-Refers-To-Target-URI": quote(original_url, _URI_CHARACTERS),
            "WARC-Refers-To-Date": original_date,
            "Refers-To-Page-ID": original_id,
        }
    return _compress_record(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _group_into_splits(records: Iterable[bytes]) -> Iterator[list[bytes]]:
    split, size = [], 0
    for record in records:
        split.append(record)
        size += len(record)
        if size >= SPLIT_BYTES:
            yield split
            split, size = [], 0
    if split:
        yield split


def _iter_gzip_members(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    view, end = memoryview(content), 0
    while end < len(content):
        start = end
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            if not (chunk := view[end : end + 8192]):
                raise ValueError("an archive ends within a record")
            parts.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
        yield start, end - start, b"".join(parts)


def _parse_message(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record or HTTP message into header fields and body, skipping the start line."""
    header, _, body = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return fields, body[: int(fields["Content-Length"])]


def _parse_capture(record: bytes) -> dict[str, object]:
    fields, block = _parse_message(record)
    http_headers, payload = _parse_message(block)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if (
        is_response
        and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
    ):
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not fit its digest"
        )
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "date": fields["WARC-Date"],
        "record_type": fields["WARC-Type"],
        "payload_digest": digest,
        "payload_bytes": int(http_headers["Content-Length"]),
        "refers_to": refers_to and int(refers_to),
        "payload": payload if is_response else None,
    }
