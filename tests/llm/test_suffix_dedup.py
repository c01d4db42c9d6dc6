"""Tests for repeated substring removal and maximal repeats against a brute-force index."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    build_edge_case_corpus,
    collect_row_counts,
    read_stored_texts,
)
from tillbook.llm.queries import repeated_string_removal
from tillbook.llm.suffix_array import Segments
from tillbook.llm.suffix_dedup import maximal_repeats, remove_repeats


def find_repeated_occurrences(
    texts: list[bytes], length: int
) -> list[list[tuple[int, int]]]:
    """Return the (row, offset) occurrences of each repeated substring of the given length."""
    substring_index = defaultdict(list)
    for row, text in enumerate(texts):
        for start in range(len(text) - length + 1):
            substring_index[text[start : start + length]].append((row, start))
    return [
        occurrences for occurrences in substring_index.values() if len(occurrences) > 1
    ]


def all_match_at_offset(texts: list[bytes], occurrences, offset: int) -> bool:
    in_bounds = all(0 <= start + offset < len(texts[row]) for row, start in occurrences)
    return (
        in_bounds
        and len({texts[row][start + offset] for row, start in occurrences}) == 1
    )


def brute_force_repeat_removal(rows, length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    masks = [bytearray(len(text)) for text in texts]
    for occurrences in find_repeated_occurrences(texts, length):
        for row, start in occurrences:
            masks[row][start : start + length] = b"x" * length
    return [
        (
            doc_id,
            tuple(run.span() for run in re.finditer(b"x+", mask)),
            bytes(byte for byte, removed in zip(text, mask) if not removed),
        )
        for (doc_id, _), text, mask in zip(rows, texts, masks)
    ]


def collect_removal_results(docs_df, **options) -> Counter:
    rows = remove_repeats(docs_df, **options).collect()
    return Counter(
        (r.doc_id, tuple(map(tuple, r.removed_spans)), r.kept_bytes) for r in rows
    )


def generate_two_letter_corpus(seed: int) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    parts = ["".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(8)] + [
        "a" * 70
    ]
    return [
        (n // 2, "".join(rng.choices(parts, k=rng.randint(0, 7)))) for n in range(40)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", min_size=3, max_size=25), min_size=1, max_size=4))
def test_interval_scan_finds_all_maximal_repeats_and_occurrences(strings):
    texts = [text.encode() for text in strings]
    counts = {
        "n_windows": [len(text) - 2 for text in texts],
        "copies": [1] * len(texts),
    }
    segments = Segments(pa.record_batch({"text": texts, **counts}))
    actual = [
        (n, sorted(zip(*segments.locate(positions))))
        for n, positions in segments.repeats(3, 25)
    ]
    expected = [
        (length, occurrences)
        for length in range(3, 26)
        for occurrences in find_repeated_occurrences(texts, length)
        if not all_match_at_offset(texts, occurrences, -1)
        and not all_match_at_offset(texts, occurrences, length)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    "segments_per_anchor", [1000, 1], ids=["production", "all anchors split"]
)
def test_removal_matches_brute_force(scattered, segments_per_anchor):
    rows = build_edge_case_corpus()
    actual = collect_removal_results(
        create_documents_df(scattered, rows), segments_per_anchor=segments_per_anchor
    )
    assert actual == Counter(brute_force_repeat_removal(rows, 400))


@pytest.mark.parametrize(
    ("min_length", "segments_per_anchor"), [(1, 9), (30, 1000), (48, 2)]
)
def test_removal_in_periodic_text(spark, min_length, segments_per_anchor):
    rows = generate_two_letter_corpus(min_length)
    options = {"min_length": min_length, "segments_per_anchor": segments_per_anchor}
    assert collect_removal_results(
        create_documents_df(spark, rows), **options
    ) == Counter(brute_force_repeat_removal(rows, min_length))


def test_repeats_require_min_length_and_may_self_overlap(spark):
    rows = [(1, "a" * 400), (2, "b" * 401), (3, "<" + "c" * 399), (4, "c" * 399 + ">")]
    assert {
        key[0]
        for key in collect_removal_results(create_documents_df(spark, rows))
        if key[1]
    } == {2}


def test_kept_text_preserves_utf8_character_boundaries(spark):
    rows = [(1, "1é-shared-é1"), (2, "2©-shared-è2"), (3, None), (4, "")]
    result_df = remove_repeats(create_documents_df(spark, rows), min_length=8)
    assert collect_row_counts(
        result_df, "doc_id", "kept_bytes", "kept_text", "anchor"
    ).keys() == {
        (1, b"1\xc3\xa91", "1éé1", "extra"),
        (2, b"2\xc2\xa82", "2©è2", "extra"),
        (3, b"", None, "extra"),
        (4, b"", "", "extra"),
    }


@pytest.mark.parametrize(
    ("rows", "length"),
    [(build_edge_case_corpus(300), 400), (generate_two_letter_corpus(5), 24)],
    ids=["odd", "periodic"],
)
def test_repeat_groups_are_maximal_and_include_all_occurrences(spark, rows, length):
    texts = [(text or "").encode() for _, text in rows]
    groups = defaultdict(Counter)
    for repeat_id, *occurrence in maximal_repeats(
        create_documents_df(spark, rows), length, 3
    ).collect():
        groups[repeat_id][tuple(occurrence)] += 1

    repeats = []
    for repeat_id, occurrences in groups.items():
        doc_id, start, end = next(iter(occurrences))
        candidates = (
            text[start:end] for row, text in zip(rows, texts) if row[0] == doc_id
        )
        repeat = next(
            text for text in candidates if hashlib.sha256(text).hexdigest() == repeat_id
        )
        find_matches = re.compile(b"(?=%s)" % re.escape(repeat)).finditer
        expected_occurrences = [
            (row, match.start())
            for row, text in enumerate(texts)
            for match in find_matches(text)
        ]
        assert occurrences == Counter(
            (rows[row][0], offset, offset + len(repeat))
            for row, offset in expected_occurrences
        )
        assert len(repeat) >= length and len(expected_occurrences) > 1
        assert not all_match_at_offset(texts, expected_occurrences, -1)
        assert not all_match_at_offset(texts, expected_occurrences, len(repeat))
        repeats.append((repeat, len(expected_occurrences)))
    for occurrences in find_repeated_occurrences(texts, length):
        window = texts[occurrences[0][0]][occurrences[0][1] :][:length]
        assert any(window in repeat and n == len(occurrences) for repeat, n in repeats)


def test_handles_empty_input(spark):
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()
    assert maximal_repeats(create_documents_df(spark, [])).isEmpty()


def test_job_reports_digests_of_kept_bytes(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = Counter()
    for doc_id, spans, kept_bytes in brute_force_repeat_removal(
        read_stored_texts(data_dir), 400
    ):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes)
        expected[
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            digest.hexdigest(),
        ] += 1
    assert collect_row_counts(repeated_string_removal(spark, str(data_dir))) == expected
