"""Read and write web archives in the WARC format (ISO 28500).

A *record* is a row with ``headers``, an ordered list of name-value pairs, and a binary ``block``.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_replace,
    transform,
)

from tillbook.llm.tasks import BLOCK_BYTES, Batches, map_blocks

Headers = list[tuple[str, str]]

HEADERS_TYPE = "array<struct<name: string, value: string>>"
HEADERS_ARROW_TYPE = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))

_WARC_VERSION = "WARC/1.1"
_CRLF = "\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_FOLDED_LINE_PATTERN = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,9}")
_PARSED_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "headers": HEADERS_ARROW_TYPE,
        "block": pa.binary(),
        "error": pa.string(),
    }
)


def get_header(name: str) -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null."""
    matches = F.filter("headers", lambda field: lower(field["name"]) == name.lower())
    return get(matches, 0)["value"]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all plain or gzipped archives under a path, adding ``path`` and ``error`` columns.

    Each task loads a whole file as stored, which Spark limits to 2 GB, and decompresses it record
    by record. Corrupt input produces a row whose ``error`` is ``not_a_record``, ``bad_length``,
    ``truncated`` or ``bad_compression``. For the first two, parsing resumes at the next record.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = f"path string, headers {HEADERS_TYPE}, block binary, error string"
    return map_blocks(files, _parse_files, schema)


def write_warc(records: DataFrame, output_dir: str, compression: str = "gzip") -> None:
    """Write one archive per partition to a new directory; ``compression`` is gzip or none.

    ``Content-Length`` is computed from the block, and a null block is written as empty. Headers
    with a null name or value are dropped, and line breaks in the rest are replaced with spaces.
    """
    block = coalesce("block", lit(b""))
    fields = F.filter("headers", lambda field: lower(field["name"]) != "content-length")
    lines = transform(
        fields, lambda field: concat(field["name"], lit(": "), field["value"])
    )
    lines = transform(lines, lambda line: regexp_replace(line, "[\r\n]", " "))
    length_line = concat(lit("Content-Length: "), F.length(block))
    header = concat_ws(_CRLF, lit(_WARC_VERSION), lines, length_line, lit(_CRLF))
    # The text writer outputs a string's bytes unchanged and uses the standard commit protocol.
    serialized = records.select(concat(header.cast("binary"), block).cast("string"))
    serialized.write.text(output_dir, compression=compression, lineSep=_CRLF * 2)


def parse_headers(raw_headers: bytes) -> Headers:
    """Parse WARC or HTTP ``name: value`` header fields in order, skipping any other lines."""
    unfolded = _FOLDED_LINE_PATTERN.sub(" ", raw_headers.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\n"))
    return [
        (name.strip(), value.strip(" \t\r")) for name, colon, value in fields if colon
    ]


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def to_record_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    """Group records into Arrow batches of bounded size."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row["block"]) + 64 * (len(row["headers"]) + 1)
        if n_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _parse_files(files: pa.RecordBatch) -> Batches:
    for path, content in zip(files["path"].to_pylist(), files["content"]):
        stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
        if stream.peek(2).startswith(_GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream)
        rows = (
            dict(zip(_PARSED_SCHEMA.names, (path, *record)))
            for record in _iter_records(stream)
        )
        yield from to_record_batches(rows, _PARSED_SCHEMA)


def _iter_records(stream: BinaryIO) -> Iterator[tuple[Headers, bytes, str | None]]:
    in_corrupt_region = False
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                headers, block, error = _read_record(stream)
                in_corrupt_region = error is not None
                yield headers, block, error
            elif line.strip() and not in_corrupt_region:
                in_corrupt_region = True
                yield [], line, "not_a_record"
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield [], b"", "bad_compression"


def _read_record(stream: BinaryIO) -> tuple[Headers, bytes, str | None]:
    lines = []
    while (line := stream.readline()).strip(b"\r\n"):
        lines.append(line)
    headers = parse_headers(b"".join(lines))
    length = headers_to_dict(headers).get("content-length", "")
    if not _CONTENT_LENGTH_PATTERN.fullmatch(length):
        return headers, b"", "bad_length"
    block = stream.read(int(length))
    return headers, block, None if len(block) == int(length) else "truncated"
