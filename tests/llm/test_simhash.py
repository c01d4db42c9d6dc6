"""Tests for SimHash grouping against a brute-force pairwise fingerprint comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpora import (
    create_documents_df,
    lower_ascii,
    build_edge_case_corpus,
    collect_row_counts,
    read_stored_texts,
    split_words,
)
from tillbook.llm.queries import near_duplicates
from tillbook.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def group_by_hamming_distance(fingerprints, max_distance: int) -> dict[int, frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return reference_connected_components(
        fingerprints, [(a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance]
    )


def brute_force_near_duplicates(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = group_by_hamming_distance([value for _, value in doc_fingerprints], 3)

    def min_doc_id(group):
        return min(
            (n for n, value in doc_fingerprints if value in group and n is not None),
            default=None,
        )

    return [
        (doc_id, value, min_doc_id(groups[value])) for doc_id, value in doc_fingerprints
    ]


def test_groups_match_brute_force(scattered):
    rows = build_edge_case_corpus()
    expected = Counter(
        (doc_id, to_signed_int64(value), group)
        for doc_id, value, group in brute_force_near_duplicates(rows)
    )
    assert (
        collect_row_counts(near_duplicate_groups(create_documents_df(scattered, rows)))
        == expected
    )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(0, 9), (1, 9), (3, 4096), (3, 12), (4, 40)]
)
def test_edges_yield_same_connected_components_as_brute_force(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        bits = rng.choice([range(64), range(14), range(32, 64)])
        flip_mask = sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 5)))
        fingerprints.append(
            rng.choice(fingerprints[:2] if rng.random() < 0.3 else fingerprints)
            ^ flip_mask
        )
    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in fingerprints], "fingerprint long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_near_duplicate_edges(
            fingerprints_df, distance, bucket_size
        ).collect()
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == group_by_hamming_distance(fingerprints, distance)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = build_edge_case_corpus(300)
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    groups = group_by_hamming_distance(
        [reference_fingerprint(text) for _, text in rows], 3
    )
    expected = Counter(
        {
            (min_id, groups[value])
            for _, value, min_id in brute_force_near_duplicates(rows)
        }
    )
    assert (
        Counter(
            (r.doc_id, groups[reference_fingerprint(r.text)])
            for r in deduplicated_df.collect()
        )
        == expected
    )
    assert deduplicated_df.columns == docs_df.columns


def test_handles_empty_input(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_job_outputs_hex_fingerprints(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = brute_force_near_duplicates(read_stored_texts(data_dir))
    actual = collect_row_counts(near_duplicates(spark, str(data_dir)))
    assert actual == Counter(
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected
    )
