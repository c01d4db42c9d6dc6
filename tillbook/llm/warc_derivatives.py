"""Derive metadata and plain-text records from the responses in a web archive.

Runs in a single pass with no shuffle. Record ids are derived deterministically from the source
record, so task retries and reruns produce identical records.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import to_byte_strings
from tillbook.llm.tasks import Batches, map_blocks
from tillbook.llm.warc import (
    HEADERS_ARROW_TYPE,
    HEADERS_TYPE,
    Headers,
    headers_to_dict,
    to_record_batches,
)
from tillbook.llm.web_pages import Response

# These headers describe the source record or its block, so they do not apply to derived records.
_NON_INHERITED_HEADERS = frozenset(
    "content-length content-type warc-block-digest warc-concurrent-to warc-identified-payload-type"
    " warc-ip-address warc-payload-digest warc-record-id warc-refers-to warc-segment-number"
    " warc-type warc-warcinfo-id".split()
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_SUMMARY_COLUMNS = (
    "record_type",
    "record_id",
    "refers_to",
    "target_uri",
    "block_digest",
    "source_digest",
)
_DERIVED_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_SUMMARY_COLUMNS, pa.string()),
        "problems": pa.list_(pa.string()),
        "headers": HEADERS_ARROW_TYPE,
        "block": pa.binary(),
    }
)


def derive_records(records: DataFrame) -> DataFrame:
    """Build a plain-text ``conversion`` record and a ``metadata`` record for each response.

    Both reference the response in ``WARC-Refers-To``, inherit its URI, date and custom headers, and
    include a digest of their own block. The metadata is JSON containing all the source's WARC and
    HTTP headers, its digests, the page's title, language, meta tags and links, and the conversion
    record's id. In addition to ``headers`` and ``block``, the output has ``record_type``,
    ``record_id``, ``refers_to``, ``target_uri``, ``block_digest``, ``source_digest`` (the source's
    payload digest) and ``problems``, which can contain ``block_digest_mismatch``,
    ``payload_digest_mismatch``, ``not_text`` or ``bad_encoding``. The last two leave the text empty.

    Other record types and rows with null headers are skipped. A null block is treated as empty,
    and headers with a null name or value are ignored. Missing digests are computed, and a missing
    id is generated from the content. Responses are not deduplicated, and long pages are not
    truncated. Extra columns are ignored, and empty input returns an empty result.
    """
    summary_ddl = ", ".join(f"{name} string" for name in _SUMMARY_COLUMNS)
    schema = (
        f"{summary_ddl}, problems array<string>, headers {HEADERS_TYPE}, block binary"
    )
    sources = records.filter("headers IS NOT NULL").select("headers", "block")
    return map_blocks(sources, _derive_block, schema)


def _derive_block(records: pa.RecordBatch) -> Batches:
    fields = zip(
        *(child.to_pylist() for child in records["headers"].flatten().flatten())
    )
    all_headers = [
        [field for field in islice(fields, n_fields) if None not in field]
        for n_fields in records["headers"].value_lengths().to_pylist()
    ]
    sources = zip(all_headers, to_byte_strings(records["block"]))
    return to_record_batches(
        (row for source in sources for row in _build_derived_records(*source)),
        _DERIVED_SCHEMA,
    )


def _build_derived_records(headers: Headers, block: bytes) -> Iterator[dict]:
    source_headers = headers_to_dict(headers)
    if source_headers.get("warc-type", "").lower() != "response":
        return
    response = Response.parse(block)
    page, parse_error = response.page()
    digests = {}
    problems = [parse_error] if parse_error else []
    for part, content in (("block", block), ("payload", response.payload)):
        declared_digest = source_headers.get(f"warc-{part}-digest")
        digests[part] = declared_digest or _compute_digest(content)
        if declared_digest and _is_digest_mismatch(declared_digest, content):
            problems.append(f"{part}_digest_mismatch")
    source_id = source_headers.get("warc-record-id") or _make_record_id(
        json.dumps(headers), digests["block"]
    )
    inherited_headers = [
        field for field in headers if field[0].lower() not in _NON_INHERITED_HEADERS
    ]

    def build_record(record_type: str, content_type: str, text: str) -> dict:
        content = text.encode()
        record_id = _make_record_id(source_id, digests["block"], record_type)
        digest = _compute_digest(content)
        return {
            "record_type": record_type,
            "record_id": record_id,
            "refers_to": source_id,
            "target_uri": source_headers.get("warc-target-uri"),
            "block_digest": digest,
            "source_digest": digests["payload"],
            "problems": problems,
            "headers": [
                ("WARC-Type", record_type),
                ("WARC-Record-ID", record_id),
                ("WARC-Refers-To", source_id),
                *inherited_headers,
                ("WARC-Block-Digest", digest),
                ("Content-Type", content_type),
                ("Content-Length", str(len(content))),
            ],
            "block": content,
        }

    conversion = build_record("conversion", "text/plain; charset=utf-8", page.text)
    metadata = {
        "source": {"record_id": source_id, "headers": headers, "digests": digests},
        "http": {"status": response.status, "headers": response.headers},
        "page": {name: value for name, value in vars(page).items() if name != "text"},
        "conversion": {
            name: conversion[name] for name in ("record_id", "block_digest")
        },
        "problems": problems,
    }
    yield build_record("metadata", "application/json", json.dumps(metadata))
    yield conversion


def _make_record_id(*key_parts: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(key_parts)).urn}>"


def _compute_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _is_digest_mismatch(declared_digest: str, content: bytes) -> bool:
    """Return True if a base16 or base32 digest fails to verify. Unknown algorithms return False."""
    label, _, expected = declared_digest.lower().rstrip("=").partition(":")
    if (algorithm := label.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, content).digest()
    return expected != actual.hex() and expected != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")
