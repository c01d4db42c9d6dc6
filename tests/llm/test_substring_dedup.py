"""Tests for repeated word window removal against a brute-force index of all windows."""

from __future__ import annotations

from collections import Counter

import duckdb
import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    build_edge_case_corpus,
    generate_text,
    collect_row_counts,
    split_words,
)
from tillbook.llm import substring_dedup
from tillbook.llm.queries import repeated_window_removal
from tillbook.llm.queries_sql import REPEATED_WINDOW_REMOVAL
from tillbook.llm.substring_dedup import CountMinSketch, remove_repeated_windows

COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def brute_force_window_removal(rows, width) -> Counter:
    def sliding_windows(doc_id, words):
        n_windows = 0 if doc_id is None else len(words) - width + 1
        return [tuple(words[start : start + width]) for start in range(n_windows)]

    min_doc_ids, results = {}, Counter()
    for doc_id, text in rows:
        for window in sliding_windows(doc_id, split_words(text)):
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            n
            for n, window in enumerate(sliding_windows(doc_id, words))
            if min_doc_ids[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        kept_text = " ".join(
            word for n, word in enumerate(words) if n not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), kept_text] += 1
    return results


@pytest.mark.parametrize(
    "options",
    [{}, {"window_words": 2, "shard_bytes": 15_000}, {"sketch_width": 40}],
    ids=["production", "short windows in many shards", "overfull sketch"],
)
def test_removal_matches_brute_force(scattered, options):
    rows = build_edge_case_corpus()
    result_df = remove_repeated_windows(create_documents_df(scattered, rows), **options)
    assert collect_row_counts(result_df, *COLUMNS) == brute_force_window_removal(
        rows, options.get("window_words", 13)
    )


def test_removal_matches_brute_force_with_small_batches(scattered, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_RECEIVED_BYTES", 2000)
    rows = build_edge_case_corpus(300)[::-1]
    result_df = remove_repeated_windows(
        create_documents_df(scattered, rows).repartition(9)
    )
    assert collect_row_counts(result_df, *COLUMNS) == brute_force_window_removal(
        rows, 13
    )


def test_removes_duplicate_span_only_from_later_document(spark):
    rows = [(2, "x a b c d y a b c"), (1, "a  b\nc d a b c")]
    result_df = remove_repeated_windows(
        create_documents_df(spark, rows), window_words=3
    ).orderBy("doc_id")
    first, second = result_df.collect()
    assert (first.kept_text, first.removed_spans) == ("a b c d a b c", [])
    assert (second.kept_text, second.removed_spans) == ("x y", [(1, 5), (6, 9)])
    assert second["doc"] == second["a.b"] == "extra"


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, "")], [(1, generate_text(1, 50)), (2, generate_text(2, 50))]],
)
def test_handles_input_without_repeats(spark, rows):
    result_df = remove_repeated_windows(create_documents_df(spark, rows))
    assert collect_row_counts(result_df, *COLUMNS) == brute_force_window_removal(
        rows, 13
    )


def test_merged_sketch_never_underestimates_and_has_few_false_positives():
    keys = (
        np.random.default_rng(0).choice(2**32, 20_000, replace=False).astype(np.uint32)
    )
    sketch = CountMinSketch(4 * len(keys))
    for batch in (keys[:11_000], keys[10_000:]):
        sketch.merge(batch, np.ones(len(batch), np.uint8))
    estimates = sketch.estimate(keys)
    assert estimates.min() == 1 and (estimates[10_000:11_000] == 2).all()
    assert (estimates[:10_000] == 2).mean() < 0.01


def test_job_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    connection = duckdb.connect()
    connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
        "documents"
    )
    expected = Counter(connection.sql(REPEATED_WINDOW_REMOVAL).fetchall())
    assert collect_row_counts(repeated_window_removal(spark, str(data_dir))) == expected
    assert any(n_removed for _, _, n_removed, _ in expected)
