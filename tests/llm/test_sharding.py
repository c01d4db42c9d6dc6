"""Tests for rendezvous sharding: weight distribution, rebalancing and slot assignment."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest
import xxhash

from tests.llm.corpora import (
    create_documents_df,
    build_edge_case_corpus,
    collect_row_counts,
)
from tillbook.llm.queries import document_shards
from tillbook.llm.sharding import (
    assign_shards,
    equal_weights,
    find_moved_records,
    shard_for_key,
    write_shards,
)


def reference_shard(key: int | None, weights) -> int:
    def rendezvous_score(shard: int) -> float:
        seed = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
        hash_value = xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed)
        return -math.log(((hash_value >> 12) + 0.5) / 2**52) / weights[shard]

    return min(weights, key=rendezvous_score)


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_counts = (
        spark.range(40_000)
        .groupBy(shard_for_key("id", {0: 1, 3: 3, 5: 0, 9: 4}))
        .count()
    )
    assert dict(shard_counts.collect()) == pytest.approx(
        {0: 5000, 3: 15_000, 9: 20_000}, rel=0.04
    )


@pytest.mark.parametrize(
    ("after", "column", "shard", "share"),
    [
        (equal_weights(9), "shard", 8, 1 / 9),
        (equal_weights(7), "from_shard", 7, 1 / 8),
        ({**equal_weights(8), 2: 3.0}, "shard", 2, 3 / 10 - 1 / 8),
    ],
    ids=["added", "retired", "heavier"],
)
def test_rebalancing_only_moves_records_to_or_from_changed_shard(
    spark, after, column, shard, share
):
    moved_df = find_moved_records(
        spark.range(40_000), equal_weights(8), after, key="id"
    )
    assert dict(moved_df.groupBy(column).count().collect()) == pytest.approx(
        {shard: 40_000 * share}, rel=0.05
    )


def test_job_assigns_contiguous_slots_to_edge_case_rows(scattered, target):
    rows = [
        *build_edge_case_corpus(),
        *((n, "filler") for n in range(100, 400)),
        *[(7, "same")] * 150,
    ]
    create_documents_df(scattered, rows).write.parquet(f"{target}/documents.parquet")
    doc_metadata = [
        (n, zlib.crc32(data := (text or "").encode()), len(data) + 1)
        for n, text in rows
    ]
    next_slot, expected = Counter(), Counter()
    for doc_id, crc, size in sorted(
        doc_metadata, key=lambda r: (r[0] is not None, r[0] or 0, r[1:])
    ):
        shard, shard_after_resize = (
            reference_shard(doc_id, equal_weights(n)) for n in (8, 9)
        )
        expected[
            doc_id, size, crc, "key", shard, next_slot[shard], shard_after_resize
        ] += 1
        next_slot[shard] += 1
    assert collect_row_counts(document_shards(scattered, target)) == expected


def test_write_shards_preserves_rows_and_extra_columns(spark, target):
    docs_df = create_documents_df(spark, build_edge_case_corpus(50))
    write_shards(docs_df, equal_weights(3), target)
    written_df = spark.read.parquet(target)
    assert collect_row_counts(
        written_df, "doc_id", "text", "order"
    ) == collect_row_counts(docs_df, "doc_id", "text", "order")
    assert all(
        r.shard == reference_shard(r.doc_id, equal_weights(3))
        for r in written_df.collect()
    )


def test_handles_empty_input(spark):
    assert assign_shards(create_documents_df(spark, []), equal_weights(2)).isEmpty()


@pytest.mark.parametrize(
    "weights", [{}, {0: 0}, {0: 1, 1: -1}, {0: math.nan}, {0: math.inf}]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        shard_for_key("doc_id", weights)
