"""Tests for WARC I/O and derived records. All pages, URLs and corrupt inputs are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import generate_text, with_conflicting_columns
from tillbook.cli import main
from tillbook.llm.__main__ import CORPUS_JOBS
from tillbook.llm.warc import HEADERS_TYPE, get_header, read_warc, write_warc
from tillbook.llm.warc_derivatives import derive_records
from tillbook.llm.web_pages import ParsedPage, Response, parse_html

HTML_PAGE = (
    '<!DOCTYPE html><html LANG=fr><head><title>Caf&eacute;\n menu</title><meta name="Author"'
    " content='A > B'><style>p {}</style><script>let end = \"</p>\";</script></head>"
    '<body><!-- <p>hidden --><h1>To<b>day</b></h1><p>1 < 2 &amp;\n tea<br>see <a href="/a?b&amp;c"'
    ' title="x>y">more</a>'
).encode()
EXPECTED_TEXT = b"Today\n1 < 2 & tea\nsee more"


def sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_http_response(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def build_response_record(
    record_number: int, body: bytes, **overrides
) -> tuple[list, bytes]:
    block = build_http_response(body, "Content-Type: text/html")
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{record_number}>",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Target-URI": f"https://example.org/{record_number}",
        "Crawl": "spring",
        "WARC-Block-Digest": sha1_digest(block),
        "WARC-Payload-Digest": f"SHA-256:{hashlib.sha256(body).hexdigest()}",
    }
    return list((headers | overrides).items()), block


def create_records_df(spark, rows):
    records_df = spark.createDataFrame(rows, f"headers {HEADERS_TYPE}, block binary")
    return with_conflicting_columns(records_df)


def test_derived_records_reference_source_and_preserve_headers_and_digests(spark):
    headers, block = build_response_record(1, HTML_PAGE)
    metadata, conversion = derive_records(
        create_records_df(spark, [(headers, block)])
    ).collect()
    assert conversion.block == EXPECTED_TEXT
    assert dict(conversion.headers) == {
        "WARC-Type": "conversion",
        "WARC-Record-ID": conversion.record_id,
        "WARC-Refers-To": "<urn:test:1>",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Target-URI": "https://example.org/1",
        "Crawl": "spring",
        "WARC-Block-Digest": sha1_digest(EXPECTED_TEXT),
        "Content-Type": "text/plain; charset=utf-8",
        "Content-Length": str(len(EXPECTED_TEXT)),
    }
    assert (
        metadata.refers_to == "<urn:test:1>"
        and metadata.record_id != conversion.record_id
    )
    assert metadata.block_digest == sha1_digest(metadata.block)
    assert json.loads(metadata.block) == {
        "source": {
            "record_id": "<urn:test:1>",
            "headers": [list(field) for field in headers],
            "digests": {
                "block": sha1_digest(block),
                "payload": dict(headers)["WARC-Payload-Digest"],
            },
        },
        "http": {"status": 200, "headers": [["Content-Type", "text/html"]]},
        "page": {
            "title": "Café menu",
            "language": "fr",
            "meta": {"author": "A > B"},
            "links": ["/a?b&c"],
        },
        "conversion": {
            "record_id": conversion.record_id,
            "block_digest": sha1_digest(EXPECTED_TEXT),
        },
        "problems": [],
    }


def test_derive_records_handles_edge_cases(spark):
    long_text = " ".join(generate_text(1, 200_000).split()).encode()
    rows = [
        *[build_response_record(1, HTML_PAGE)] * 2,
        build_response_record(2, b"<p>" + long_text),
        build_response_record(
            3, b"changed", **{"WARC-Payload-Digest": sha1_digest(b"original")}
        ),
        build_response_record(4, HTML_PAGE, **{"WARC-Type": "request"}),
        (
            [("warc-type", "Response"), None, ("WARC-Target-URI", None), (None, "x")],
            None,
        ),
        (None, b"no headers"),
        ([], b""),
    ]
    derived = derive_records(create_records_df(spark, rows)).collect()
    assert derived[:2] == derived[2:4]
    assert [(row.block, row.problems) for row in derived[5::2]] == [
        (long_text, []),
        (b"changed", ["payload_digest_mismatch"]),
        (b"", []),
    ]
    assert derived[-1].source_digest == sha1_digest(b"") and derived[
        -1
    ].refers_to.startswith("<urn:uuid:")
    assert derive_records(create_records_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("block", "text", "problem"),
    [
        (
            build_http_response(
                b"3\r\n<p>\r\n2;x\r\nhi\r\n0\r\n\r\n", "Transfer-Encoding: chunked"
            ),
            "hi",
            None,
        ),
        (build_http_response(b"<p>hi", "Transfer-Encoding: chunked"), "hi", None),
        (
            build_http_response(
                gzip.compress(b"<p>hi", mtime=0), "Content-Encoding: GZIP"
            ),
            "hi",
            None,
        ),
        (
            build_http_response(
                zlib.compress(b"<p>hi", wbits=-15), "Content-Encoding: deflate"
            ),
            "hi",
            None,
        ),
        (
            build_http_response(b"\xff\xff", "Content-Encoding: gzip"),
            "",
            "bad_encoding",
        ),
        (
            build_http_response(
                b"\xe9", "Content-Type: text/html;", " charset=ISO-8859-1"
            ),
            "é",
            None,
        ),
        (
            build_http_response(
                b"<meta charset=koi8-r>\xc4\xc1", "Content-Type: text/html; charset=x"
            ),
            "да",
            None,
        ),
        (build_http_response("é".encode("utf-16")), "é", None),
        (
            build_http_response(b"a <b>\n\xff", "Content-Type: text/plain"),
            "a <b>\n�",
            None,
        ),
        (build_http_response(b"\x89PNG", "Content-Type: image/png"), "", "not_text"),
        (b"<p>no head", "no head", None),
        (b"HTTP/1.1 304 Not Modified", "", None),
    ],
)
def test_decodes_body_according_to_headers(block, text, problem):
    page, actual_problem = Response.parse(block).page()
    assert (page.text, actual_problem) == (text, problem)


@pytest.mark.parametrize(
    "opening", ["<a href='", "<!--", "<script>", "<a ", "<a b=", "<!"]
)
def test_parses_unterminated_markup_in_single_pass(opening):
    assert parse_html("seen" + opening * 100_000).text == "seen"


def test_replaces_oversized_character_reference():
    assert parse_html(f"&#{'9' * 5000};") == ParsedPage("�")


def test_page_text_matches_stdlib_html_parser(data_root):
    class TextExtractor(HTMLParser):
        seen = ""

        def handle_data(self, data):
            if self.cdata_elem is None and self.lasttag != "title":
                self.seen += data

    for html in pq.read_table(data_root / "sf0.01" / "pages.parquet")[
        "html"
    ].to_pylist():
        extractor = TextExtractor()
        extractor.feed(html)
        extractor.close()
        assert "".join(parse_html(html).text.split()) == "".join(extractor.seen.split())


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_warc_write_read_round_trip(spark, target, compression):
    sources = [
        build_response_record(1, HTML_PAGE),
        build_response_record(2, bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"),
    ]
    derived_df = derive_records(create_records_df(spark, sources)).select(
        "headers", "block"
    )
    written_df = derived_df.union(
        create_records_df(spark, sources).select("headers", "block")
    )
    write_warc(written_df, target, compression)

    def collect_summary(df):
        return sorted(
            df.select(
                get_header("warc-record-id"), get_header("Crawl"), "block"
            ).collect()
        )

    loaded_df = read_warc(spark, target)
    assert (
        collect_summary(loaded_df) == collect_summary(written_df)
        and loaded_df.filter("error IS NOT NULL").isEmpty()
    )
    assert loaded_df.select("headers", "block").intersect(derived_df).count() == 4


def test_cli_writes_conversion_and_metadata_archives(spark, tmp_path, target):
    write_warc(
        create_records_df(spark, [build_response_record(1, HTML_PAGE)]),
        crawl_dir := str(tmp_path / "crawl"),
    )
    main(["archive_derivatives", crawl_dir, "--output-dir", target], CORPUS_JOBS)

    (conversion,) = read_warc(spark, f"{target}/conversion").collect()
    (metadata,) = read_warc(spark, f"{target}/metadata").collect()
    conversion_id = json.loads(metadata.block)["conversion"]["record_id"]
    assert (conversion.block, dict(conversion.headers)["WARC-Record-ID"]) == (
        EXPECTED_TEXT,
        conversion_id,
    )


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    valid_record = b"WARC/1.0\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    bad_length = b"WARC/1.0\r\nContent-Length: many\r\n\r\nlost\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(
        valid_record + b"junk\nmore\n" + valid_record + bad_length + valid_record[:-5]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(valid_record) * 2 + gzip.compress(valid_record)[:12]
    )
    errors = {"a.warc": [], "b.warc.gz": []}
    for row in read_warc(spark, str(tmp_path)).collect():
        errors[row.path.rpartition("/")[2]].append(row.error)
    assert errors == {
        "a.warc": [None, "not_a_record", None, "bad_length", "truncated"],
        "b.warc.gz": [None, None, "bad_compression"],
    }
