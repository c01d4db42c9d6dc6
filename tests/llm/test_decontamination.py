"""Test greedy string tiling and benchmark leak detection against the naive cubic algorithm."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    build_edge_case_corpus,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)
from tillbook.llm import decontamination
from tillbook.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tillbook.llm.tiling import greedy_string_tiling


def reference_tiling(pattern, text, min_match: int) -> list[tuple[int, int, int]]:
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        lengths = {}
        for p in reversed(range(len(pattern))):
            for t in range(len(text)):
                if pattern[p] is not None and pattern[p] == text[t]:
                    lengths[p, t] = lengths.get((p + 1, t + 1), 0) + 1
        length = max(lengths.values(), default=0)
        if length < min_match:
            return tiles
        p, t = min(position for position, n in lengths.items() if n == length)
        pattern[p : p + length] = text[t : t + length] = [None] * length
        tiles.append((p, t, length))


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


TOKEN_LISTS = st.lists(st.sampled_from([0, 0, 0, 1, 1, 2, None]), max_size=80)


@settings(deadline=None, database=None)
@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 5))
def test_running_karp_rabin_matches_reference_tiling(pattern, text, min_match):
    text = text + pattern[20:] + text[:10] + pattern[:50]
    assert greedy_string_tiling(pattern, text, min_match) == reference_tiling(
        pattern, text, min_match
    )


def test_find_leaks_matches_all_pairs_tiling(scattered):
    def build_text(seed, n_words):
        return " ".join(
            random.Random(seed).choices(["A", "b,", "É", "é", "d"], k=n_words)
        )

    items = [
        *((n, build_text(n, 3 * n)) for n in range(8)),
        (7, build_text(9, 12)),
        (None, build_text(10, 9)),
    ]
    items += [items[5], (20, None), (21, generate_text(1, 90))]
    rows = [
        *((100 + n, build_text(100 + n, 2 * n)) for n in range(30)),
        *build_edge_case_corpus(3000),
    ]
    expected = Counter()
    for doc_id, doc in set(rows):
        for item_id, item in set(items):
            pattern, tokens = (
                re.findall(r"\w+", (s or "").lower()) for s in (item, doc)
            )
            tiles = tuple(reference_tiling(pattern, tokens, 3))
            if (
                tiles
                and (coverage := sum(tile[2] for tile in tiles) / len(pattern)) >= 0.4
            ):
                expected[doc_id, item_id, coverage, tiles] += 1
    leaks = find_leaks(
        create_documents_df(scattered, rows),
        create_benchmark_df(scattered, items),
        3,
        0.4,
    ).collect()
    assert (
        Counter((*row[:3], tuple(map(tuple, row.tiles))) for row in leaks) == expected
    )
    assert len(expected) > 50


def test_flags_reordered_passages_and_keeps_clean_documents(spark):
    words = generate_text(7, 40, ["ba", "dé", "go", "nu", "ti"]).split()
    parts = [" ".join(words[start : start + 8]) for start in range(0, 40, 8)]
    rows = [
        (1, f"{generate_text(1, 30)} “{' '.join(words)}”".title()),
        (2, " unrelated words ".join(reversed(parts))),
        (3, f"{generate_text(3, 40_000)} {parts[3]} {parts[0]} {parts[2]}"),
        (4, f"{parts[0]} {generate_text(4, 50)} " * 5),
        (5, generate_text(5, 500)),
        (6, None),
        (None, ""),
    ]
    docs = create_documents_df(spark, [*rows, rows[1]])
    benchmark_df = create_benchmark_df(
        spark, [(9, " ".join(words)), (8, " ".join(words))]
    )
    clean = [(doc_id, False, 0, 0.0, None, 0) for doc_id in (4, 5, 6, None)]
    contaminated = [
        (1, True, 2, 1.0, 8, 1),
        *[(2, True, 2, 1.0, 8, 5)] * 2,
        (3, True, 2, 0.6, 8, 3),
    ]
    assert collect_row_counts(flag_contaminated(docs, benchmark_df)) == Counter(
        clean + contaminated
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert collect_row_counts(clean_df, "doc_id", "text") == Counter(rows[3:])
    assert clean_df.columns == docs.columns


def test_common_phrase_does_not_explode_candidate_pairs(spark, monkeypatch):
    phrase = "which of the following best describes"
    items = [(n, f"{phrase} {generate_text(n, 15)}") for n in range(40)]
    rows = [
        *((n, f"{generate_text(n, 30)} {phrase} it") for n in range(100, 200)),
        (7, items[3][1]),
    ]
    original_with_computed = decontamination.with_computed
    pair_counts = []

    def spy_with_computed(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_with_computed(pairs_df, *args)

    monkeypatch.setattr(decontamination, "with_computed", spy_with_computed)
    leaks_df = find_leaks(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert [leak[:3] for leak in leaks_df.collect()] == [
        (7, 3, 1.0)
    ] and pair_counts == [1]


@pytest.mark.parametrize(("n_docs", "n_items"), [(0, 1), (1, 0)])
def test_empty_tables(spark, n_docs, n_items):
    rows = [(1, generate_text(1, 20))]
    flags_df = flag_contaminated(
        create_documents_df(spark, rows * n_docs),
        create_benchmark_df(spark, rows * n_items),
    )
    assert [flag.contaminated for flag in flags_df.collect()] == [False] * n_docs
