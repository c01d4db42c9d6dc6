"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints differing in at most ``d`` bits are split into ``d // 2 + 1`` segments, at least
one pair of segments differs in at most one bit. Each segment is therefore indexed once per bit,
with that bit as a wildcard, so near-duplicates share a *signature* (Zhang et al., "HmSearch",
2013). At ``d = 3`` a signature retains 31 bits versus 16 for an exact segment match, so unrelated
documents rarely collide, even among billions.

Only distinct fingerprints are indexed. Fingerprints with the same signature are compared within a
task, which verifies their Hamming distance and emits a spanning forest instead of all pairs.
Skewed signature buckets are split by applying the same scheme to the remaining bits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, explode, expr, struct, when

from tillbook.llm.arrays import lengths_to_parent_indices, concat_ranges, run_bounds
from tillbook.llm.documents import select_keyed_texts, select_one_per_key
from tillbook.llm.tasks import (
    Batches,
    map_groups,
    materialize_and_release_shuffles,
    with_computed,
)
from tillbook.llm.words import LOWERCASE_ASCII_TABLE, TokenizedBlock
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join, union_all

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
MAX_BUCKET_SIZE = 4096

_HASH_SEED = 42
_ALL_BITS = -1
_BIT_MASKS = [1 << bit for bit in range(63)] + [-1 << 63]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and near-duplicate ``component_id``.

    A fingerprint bit is set if it is set in the XXH64 hash of more than half of the text's
    shingles, after ASCII lowercasing. Fingerprints within Hamming distance ``max_distance`` share
    an edge. Each group is a connected component, identified by its smallest ``doc_id``.

    A text shorter than a shingle counts as one shingle. Null and empty texts have fingerprint 0 and
    are matched normally. Rows with null or duplicate ids are grouped by their own text, and a group
    with only null ids has a null id. Texts are never truncated, other columns are ignored, and
    empty input produces an empty result.
    """
    members = _assign_components(docs, shingle_words, max_distance, bucket_size)
    component_ids = members.groupBy("component").agg(
        F.min("doc.id").alias("component_id")
    )
    return lookup_join(members, component_ids, "component").select(
        col("doc.id").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The retained row has the smallest id in its group, with nulls ordered last.
    """
    members = _assign_components(docs, shingle_words, max_distance, bucket_size)
    min_doc_key = F.min(struct(col("doc.id").isNull(), "doc"))["doc"]
    return select_one_per_key(
        docs, members.groupBy("component").agg(min_doc_key.alias("doc"))
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``a``-``b`` with the same connectivity as all near ``fingerprint`` pairs.

    A signature bucket is split further if more than ``bucket_size`` of its fingerprints share a
    segment value.
    """
    n_segments = max_distance // 2 + 1
    build_forest = partial(_spanning_forest, max_distance=max_distance)
    pending = materialize_and_release_shuffles(
        fingerprints.select("fingerprint").distinct()
    ).selectExpr(
        "fingerprint", "0L AS fixed", "0L AS differing", f"{_ALL_BITS}L AS free"
    )
    free_masks, edge_dfs = [_ALL_BITS], []
    while free_masks:
        segment_masks = {
            free_mask: _split_mask(free_mask, n_segments) for free_mask in free_masks
        }
        segments = _explode_segments(pending, segment_masks)
        signatures = _explode_signatures(segments, segment_masks)
        segment_counts = segments.groupBy("fixed", "free", "segment", "value").count()
        needs_split = (col("count") > bucket_size) & (bit_count("free") >= n_segments)
        skewed_keys = materialize_and_release_shuffles(
            _explode_signatures(
                segment_counts.filter(needs_split), segment_masks
            ).select("signature", "free")
        )
        free_masks = [
            row["free"] for row in skewed_keys.select("free").distinct().collect()
        ]
        # Identical segments share all their signatures. To avoid redundant edges, match them only
        # on the lowest-bit signature; the other signatures require the wildcard bit to differ.
        is_lowest_bit = expr(
            "wildcard = coalesce(segment & try_subtract(0, segment), segment)"
        )
        must_differ = when(is_lowest_bit, 0).otherwise(col("wildcard"))
        signatures = signatures.withColumn(
            "differing", col("differing").bitwiseOR(must_differ)
        )
        if free_masks:
            pending = materialize_and_release_shuffles(
                lookup_join(
                    signatures, skewed_keys.drop("free"), "signature", "left_semi"
                )
            )
            signatures = lookup_join(
                signatures, skewed_keys.drop("free"), "signature", "left_anti"
            )
        buckets = signatures.select("signature", "fingerprint", "differing")
        edge_dfs.append(
            materialize_and_release_shuffles(
                map_groups(buckets, "signature", build_forest, "a long, b long")
            )
        )
    return union_all(edge_dfs)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    simhash = partial(_compute_fingerprints, width=shingle_words)
    hashed = with_computed(
        select_keyed_texts(docs), "fingerprint", "long", simhash, "text"
    )
    fingerprints = materialize_and_release_shuffles(hashed.drop("text"))
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance, bucket_size)
    )
    components = components.withColumnRenamed("node", "fingerprint")
    members = lookup_join(fingerprints, components, "fingerprint", "left")
    return materialize_and_release_shuffles(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words = TokenizedBlock(texts, LOWERCASE_ASCII_TABLE)
    n_shingles = np.maximum(words.counts - width + 1, words.counts > 0)
    row_indices = lengths_to_parent_indices(n_shingles)
    widths = np.minimum(words.counts, width)[row_indices]
    shingles = words.phrases(concat_ranges(words.bounds[:-1], n_shingles), widths)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    # Building a histogram of byte values first takes an eighth of the work of counting each bit.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(row_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _get_set_bits(mask: int) -> list[int]:
    return [bit for bit in _BIT_MASKS if mask & bit]


def _split_mask(mask: int, n_parts: int) -> list[int]:
    return [sum(part.tolist()) for part in np.array_split(_get_set_bits(mask), n_parts)]


def _explode_lookup(lookup: Mapping[int, Sequence[int]], key_col: str) -> Column:
    """Explode the list of constants that ``lookup`` maps the value of ``key_col`` to."""
    cases = (
        f"WHEN {key}L THEN array({', '.join(f'{value}L' for value in values)})"
        for key, values in lookup.items()
    )
    return explode(expr(f"CASE {key_col} {' '.join(cases)} END"))


def _explode_segments(
    fingerprints: DataFrame, segment_masks: Mapping[int, Sequence[int]]
) -> DataFrame:
    """Return one row per segment of the ``free`` mask, moving that segment's bits to ``fixed``."""
    updated_masks = {"fixed": expr("fixed | segment"), "free": expr("free ^ segment")}
    segments = fingerprints.withColumn(
        "segment", _explode_lookup(segment_masks, "free")
    ).withColumns(updated_masks)
    return segments.withColumn("value", expr("fingerprint & fixed"))


def _explode_signatures(
    segments: DataFrame, segment_masks: Mapping[int, Sequence[int]]
) -> DataFrame:
    """Return one signature row per segment bit, clearing that wildcard bit from ``fixed``."""
    bits_by_segment = {
        segment: _get_set_bits(segment)
        for masks in segment_masks.values()
        for segment in masks
    }
    return (
        segments.withColumn("wildcard", _explode_lookup(bits_by_segment, "segment"))
        .withColumn("fixed", expr("fixed ^ wildcard"))
        .withColumn("signature", expr("xxhash64(fixed, value & fixed)"))
    )


def _spanning_forest(block: pa.RecordBatch, max_distance: int) -> Batches:
    bounds = run_bounds(block["signature"].to_numpy())
    sizes = np.diff(bounds)
    row_indices = concat_ranges(bounds[:-1][sizes > 1], sizes[sizes > 1])
    sizes = sizes[sizes > 1]
    fingerprints, must_differ = (
        block[name].to_numpy()[row_indices] for name in ("fingerprint", "differing")
    )
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(row_indices))
    for offset in range(1, sizes.max(initial=0)):
        left = left[left + offset < bucket_ends[left]]
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        is_near = np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
        matched = left[
            is_near & (must_differ[left] & must_differ[left + offset] & ~diff_bits == 0)
        ]
        roots = _union_components(
            roots, node_indices[matched], node_indices[matched + offset]
        )
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    yield pa.record_batch({"a": nodes[children], "b": nodes[roots[children]]})


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union each ``src``-``dst`` pair and return each node's root, the lowest node in its tree."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
