"""Parse an archived HTTP response: read headers, decode the body, and extract text and metadata."""

from __future__ import annotations

import codecs
import re
import zlib
from dataclasses import dataclass, field
from html import unescape

from tillbook.llm.warc import Headers, headers_to_dict, parse_headers

MAX_DECOMPRESSED_BYTES = 1 << 27

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/\S+ +(\d{3})")
_CHUNK_SIZE_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n"
)
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHARSET_PRESCAN_BYTES = 1024
_HTML_TYPES = ("", "text/html", "application/xhtml+xml")

# Every construct may terminate at end of input, so malformed markup never forces a rescan.
_TAG_ATTRIBUTES_REGEX = r"""((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|noscript|template|svg)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+){_TAG_ATTRIBUTES_REGEX}|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
# HTML elements whose opening and closing tags produce a line break.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary"
    " table td th tr ul".split()
)


@dataclass
class ParsedPage:
    """A page's visible text, one line per block element, and the metadata from its markup."""

    text: str = ""
    title: str | None = None
    language: str | None = None
    meta: dict[str, str] = field(default_factory=dict)
    links: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Response:
    """An HTTP response. ``payload`` is the raw, undecoded body."""

    status: int | None
    headers: Headers
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> Response:
        """Parse a record block. If there is no status line, the whole block is the payload."""
        if not (status_match := _STATUS_LINE_PATTERN.match(block)):
            return cls(None, [], block)
        header_end = _HEADER_END_PATTERN.search(block)
        raw_headers = block[: header_end.start()].partition(b"\n")[2]
        return cls(
            int(status_match[1]), parse_headers(raw_headers), block[header_end.end() :]
        )

    def page(self) -> tuple[ParsedPage, str | None]:
        """Return ``(page, None)``, or an empty page with ``not_text`` or ``bad_encoding``."""
        headers = {
            name: value.lower() for name, value in headers_to_dict(self.headers).items()
        }
        content_type = headers.get("content-type", "")
        media_type = content_type.partition(";")[0].strip()
        if media_type not in _HTML_TYPES and not media_type.startswith("text/"):
            return ParsedPage(), "not_text"
        is_chunked = "chunked" in headers.get("transfer-encoding", "")
        body = _decode_chunked(self.payload) if is_chunked else self.payload
        if headers.get("content-encoding", "") not in ("", "identity"):
            if (body := _decompress(body)) is None:
                return ParsedPage(), "bad_encoding"
        text = _decode_body(body, content_type)
        return parse_html(text) if media_type in _HTML_TYPES else ParsedPage(text), None


def parse_html(html: str) -> ParsedPage:
    """Extract text and metadata in a single pass, skipping comments, scripts and styles."""
    first_text, *parts = _MARKUP_PATTERN.split(
        _OVERLONG_CHAR_REF_PATTERN.sub("�", html)
    )
    page, lines = ParsedPage(), [[first_text]]
    for tag, attributes, text in zip(parts[1::4], parts[2::4], parts[3::4]):
        name = tag.lower() if tag else ""
        if name.lstrip("/") in _BLOCK_TAGS:
            lines.append([])
        elif name == "title":
            page.title, text = page.title or _normalize_text(text), ""
        elif attributes and name in ("a", "html", "meta"):
            _collect_tag_metadata(page, name, attributes)
        if text:
            lines[-1].append(text)
    page.text = "\n".join(
        filter(None, (_normalize_text("".join(line)) for line in lines if line))
    )
    return page


def _collect_tag_metadata(page: ParsedPage, tag: str, attributes: str) -> None:
    matches = reversed(_ATTRIBUTE_PATTERN.findall(attributes))
    values = {
        name.lower(): unescape("".join(value_groups)) for name, *value_groups in matches
    }
    if tag == "a" and "href" in values:
        page.links.append(values["href"].strip())
    elif tag == "html":
        page.language = page.language or values.get("lang")
    elif tag == "meta" and (name := values.get("name") or values.get("property")):
        page.meta.setdefault(name.lower(), values.get("content", ""))


def _normalize_text(text: str) -> str:
    return " ".join(unescape(text).split())


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding. A payload stored without chunk sizes is returned as is."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(payload, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(payload[size_match.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else payload


def _decompress(body: bytes) -> bytes | None:
    """Decompress gzip, zlib or raw deflate. Return None if corrupt or over the size limit."""
    for window_bits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            content = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
        except zlib.error:
            continue
        return content if decompressor.eof else None
    return None


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode using the BOM, the header charset, the in-page charset or UTF-8, in that order."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    if not body.startswith(codecs.BOM_UTF8):
        prefix = body[:_CHARSET_PRESCAN_BYTES].decode("latin-1")
        for charset_match in _CHARSET_PATTERN.finditer(f"{content_type} {prefix}"):
            try:
                return (
                    body.decode(charset_match[1], "replace")
                    .encode(errors="replace")
                    .decode()
                )
            except (LookupError, UnicodeError):
                continue
    return body.decode("utf-8-sig", "replace")
