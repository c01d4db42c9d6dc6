"""Test byte-pair encoding against the tokenizers library and a naive merge loop."""

from __future__ import annotations

import hashlib
import json
import os
import struct
import unicodedata
from collections import Counter
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    build_edge_case_corpus,
    collect_row_counts,
    read_stored_texts,
)
from tillbook.llm.bpe import Tokenizer, decode, encode, merge_symbols
from tillbook.llm.queries import TOKENIZER_FILE, encoded_documents

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
EDGE_CASE_TEXTS = [
    "It's 1984, isn't it?  We'LL see... 'tis ''s",
    "ΟΔΟΣ Σίσυφος İstanbul ǅ ẞ é Å ﬁ ½ ²",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext|",
    "tab\tnew\r\nline\u0085  　​\x1c\x1f\x00᠎﻿ end  ",
    "日本語のテキスト 한국어 한 👩‍👩‍👧 🙂🙂",
    "a" * 20_000,
    "=" * 3000,
]


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, BYTE_LEVEL_FILE])
def ours_and_theirs(request):
    path = tokenizer_path(request.param)
    return Tokenizer(path), tokenizers.Tokenizer.from_file(path)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 1), max_size=40),
    st.permutations(list(product(range(4), repeat=2))),
)
def test_heap_merge_matches_naive_merge(symbols, pairs):
    merges = {pair: (rank, 2 + rank % 3) for rank, pair in enumerate(pairs[:10])}
    expected = list(symbols)
    while candidates := [
        (merges[p], pos) for pos, p in enumerate(pairwise(expected)) if p in merges
    ]:
        (_, merged), pos = min(candidates)
        expected[pos : pos + 2] = [merged]
    assert merge_symbols(symbols, merges) == expected


def test_encode_and_decode_match_reference_tokenizer(ours_and_theirs):
    tokenizer, reference = ours_and_theirs
    assigned_chars = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    texts = EDGE_CASE_TEXTS + [
        "a".join(assigned_chars[n : n + 200])
        for n in range(0, len(assigned_chars), 200)
    ]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(ours_and_theirs):
    tokenizer, reference = ours_and_theirs
    decoded = tokenizer.decode(
        pa.array([[65, None, 10**6, -1, 127], None, []], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [reference.decode([65, 127]), "", ""]


def test_byte_level_tokenizer_round_trips_all_texts(spark):
    tokenizer = Tokenizer(tokenizer_path(BYTE_LEVEL_FILE))
    rows = [*build_edge_case_corpus(), *enumerate(EDGE_CASE_TEXTS)]
    decoded_df = decode(encode(create_documents_df(spark, rows), tokenizer), tokenizer)
    expected = Counter((doc_id, text or "", "extra") for doc_id, text in rows)
    assert collect_row_counts(decoded_df, "doc_id", "decoded_text", "word") == expected
    assert decode(
        encode(create_documents_df(spark, []), tokenizer), tokenizer
    ).isEmpty()


def test_job_digests_match_reference_tokenizer(spark, data_root, target):
    rows = [
        *read_stored_texts(data_root / "sf0.001"),
        *build_edge_case_corpus(),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    create_documents_df(spark, rows).write.parquet(f"{target}/documents.parquet")
    reference = tokenizers.Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    expected = Counter()
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        expected[
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ] += 1
    assert collect_row_counts(encoded_documents(spark, target)) == expected


def test_rejects_unsupported_tokenizer_settings(tmp_path):
    spec = json.loads(Path(tokenizer_path(TOKENIZER_FILE)).read_text())
    spec["model"] |= {"dropout": 0.1, "vocab": {}, "merges": []}
    (tmp_path / "dropout.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        Tokenizer(tmp_path / "dropout.json")
