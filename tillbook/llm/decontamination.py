"""Detect benchmark contamination in a corpus, even when an item's passages are reordered.

A *seed* is an n-gram of ``min_match`` tokens. Every tile found by :mod:`.tiling` consists of seeds
shared by the document and the item, so a document can be reduced to an *excerpt* of those seeds
without changing its tiles. A fixed-size Bloom filter does this map-side and eliminates most
documents entirely. The excerpts are joined to the items on their seeds, and the resulting candidate
pairs are tiled. The benchmark is never collected to the driver, so it can be of any size.

Common phrases would generate a large number of candidate pairs. Prefix filtering therefore excludes
an item's most frequent seeds from the join, as long as they cannot reach the coverage threshold on
their own. This introduces no false negatives.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    desc,
    explode,
    make_valid_utf8,
    min_by,
    row_number,
    sequence,
    size,
    struct,
)

from tillbook.llm.arrays import (
    to_list_array,
    merge_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)
from tillbook.llm.documents import KEY_TYPE, document_key, anti_join_by_key
from tillbook.llm.tasks import (
    Batches,
    map_blocks,
    materialize_and_release_shuffles,
    broadcast_with_code,
    with_computed,
)
from tillbook.llm.tiling import greedy_string_tiling
from tillbook.llm.words import TokenizedBlock
from tillbook.operators.joins import lookup_join

MIN_MATCH = 4
MIN_COVERAGE = 0.5

_BLOOM_FILTER_WORDS = 1 << 20
_TILE_FIELDS = ("item_start", "doc_start", "length")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``(doc_id, item_id)`` pairs whose tiles cover at least ``min_coverage`` of the item.

    ``coverage`` is the fraction of the item's tokens covered. ``tiles`` lists the zero-based
    ``item_start`` and ``doc_start`` and the ``length`` of each tile, in tokens. Tokens are
    lowercased words, with punctuation treated as whitespace. ``benchmark`` must have ``item_id``
    and ``text`` columns.

    Texts that are null, empty or shorter than ``min_match`` tokens never match. Null and duplicate
    ids are reported as is, and duplicate rows count once. Texts are never truncated, and other
    columns are ignored. The result is empty if either input is empty.
    """
    return _compute_leaks(docs, benchmark, min_match, min_coverage).select(
        col("doc.id").alias("doc_id"), "item_id", "coverage", "tiles"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's ``doc_id`` with a ``contaminated`` flag based on :func:`find_leaks`.

    ``n_items`` is the number of leaked items. ``coverage``, ``item_id`` and ``n_tiles`` describe
    the item with the highest coverage, with ties broken by smallest id. For uncontaminated rows
    they are 0, null and 0.
    """
    best_match = struct("coverage", "item_id", size("tiles").alias("n_tiles"))
    sort_key = struct(-col("coverage"), "item_id", size("tiles"))
    leak_summary = (
        _compute_leaks(docs, benchmark, min_match, min_coverage)
        .groupBy("doc")
        .agg(count("*").alias("n_items"), min_by(best_match, sort_key).alias("best"))
    )
    return (
        lookup_join(
            docs.select(document_key().alias("doc")), leak_summary, "doc", "left"
        )
        .selectExpr(
            "doc.id AS doc_id", "best IS NOT NULL AS contaminated", "n_items", "best.*"
        )
        .fillna(0, ["n_items", "coverage", "n_tiles"])
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows reported by :func:`find_leaks`, preserving all columns."""
    leaks = _compute_leaks(docs, benchmark, min_match, min_coverage)
    return anti_join_by_key(
        docs, materialize_and_release_shuffles(leaks.select("doc").distinct())
    )


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    items = materialize_and_release_shuffles(
        _extract_excerpts(benchmark, "item_id", min_match, None).dropDuplicates(["key"])
    )
    excerpts = _extract_excerpts(
        docs, "doc_id", min_match, _build_seed_bloom_filter(items)
    )
    excerpts = materialize_and_release_shuffles(excerpts.dropDuplicates(["key"]))
    doc_seeds = excerpts.selectExpr(
        "key AS doc", "explode(array_distinct(seeds)) AS seed"
    )
    item_seeds = materialize_and_release_shuffles(
        _select_prefix_filter_seeds(items, doc_seeds, min_match, min_coverage)
    )
    candidates = (
        lookup_join(doc_seeds, item_seeds, "seed").select("doc", "item").distinct()
    )
    candidates = lookup_join(
        candidates, excerpts.selectExpr("key AS doc", "tokens", "places"), "doc"
    )
    candidates = lookup_join(
        candidates, items.selectExpr("key AS item", "tokens AS item_tokens"), "item"
    )
    tiles_type = f"array<struct<{', '.join(f'{name}: int' for name in _TILE_FIELDS)}>>"
    compute_tiles = partial(_tile_pairs, min_match=min_match)
    tiled = with_computed(
        candidates,
        "tiles",
        tiles_type,
        compute_tiles,
        "item_tokens",
        "tokens",
        "places",
    )
    coverage_expr = "aggregate(tiles.length, 0, (total, n) -> total + n) / size(item_tokens) AS coverage"
    leaks = tiled.selectExpr("doc", "item.id AS item_id", coverage_expr, "tiles")
    return leaks.filter(col("coverage") >= min_coverage)


def _select_prefix_filter_seeds(
    items: DataFrame, doc_seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Select each item's join seeds. Any document reaching ``min_coverage`` has at least one.

    Seeds are sorted in descending order of the number of candidate pairs they would generate, and
    are kept from the point where their cumulative coverage reaches the threshold.
    """
    seeds = items.selectExpr(
        "key AS item", "size(tokens) AS n", "posexplode(seeds) AS (at, seed)"
    )
    item_counts, doc_counts = (df.groupBy("seed").count() for df in (seeds, doc_seeds))
    pair_counts = item_counts.toDF("seed", "n_items").join(doc_counts, "seed")
    pair_counts = pair_counts.selectExpr("seed", "double(n_items) * count AS n_pairs")
    tokens = lookup_join(seeds, pair_counts, "seed").repartition("item")
    tokens = tokens.withColumn(
        "token", explode(sequence("at", col("at") + (min_match - 1)))
    )

    def frequency_window(*keys: str):
        return Window.partitionBy(*keys).orderBy(desc("n_pairs"), "seed")

    return (
        tokens.withColumn(
            "is_new", row_number().over(frequency_window("item", "token")) == 1
        )
        .withColumn(
            "coverage", count_if("is_new").over(frequency_window("item")) / col("n")
        )
        .filter(col("coverage") >= min_coverage)
        .select("item", "seed")
        .distinct()
    )


def _extract_excerpts(
    df: DataFrame, id_column: str, min_match: int, bloom_filter: Broadcast | None
) -> DataFrame:
    """Return each text's seeds that pass the Bloom filter, with their tokens and token positions.

    Texts with no such seeds are dropped.
    """

    def extract_block(block: pa.RecordBatch) -> Batches:
        tokenized = TokenizedBlock.normalised(block["text"])
        row_indices, seed_starts, seeds = tokenized.windows(min_match)
        if bloom_filter:
            slots, masks = _bloom_filter_bits(seeds)
            passed = bloom_filter.value[slots] & masks == masks
            row_indices = row_indices[passed]
            seed_starts = seed_starts[passed]
            seeds = seeds[passed]
        span_rows, starts, ends = merge_spans(
            row_indices, seed_starts, seed_starts + min_match
        )
        token_indices = concat_ranges(starts, ends - starts)
        positions = token_indices - np.repeat(
            tokenized.bounds[span_rows], ends - starts
        )
        seed_offsets = run_bounds(row_indices)
        token_offsets = lengths_to_offsets(ends - starts)[run_bounds(span_rows)]
        yield pa.record_batch(
            {
                "key": block["key"].take(row_indices[seed_offsets[:-1]]),
                "seeds": to_list_array(seed_offsets, seeds.view(np.int64)),
                "tokens": to_list_array(
                    token_offsets,
                    pa.array(tokenized.phrases(token_indices, 1), pa.binary()),
                ),
                "places": to_list_array(token_offsets, positions.astype(np.int32)),
            }
        )

    text = make_valid_utf8("text").alias("text")
    schema = (
        f"key {KEY_TYPE}, seeds array<long>, tokens array<binary>, places array<int>"
    )
    return map_blocks(
        df.select(document_key(id_column).alias("key"), text), extract_block, schema
    )


def _bloom_filter_bits(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's Bloom filter word index and the mask of its two bits in that word."""
    one, hashes = np.uint64(1), mix64(seeds)
    masks = one << (hashes >> np.uint64(58)) | one << (hashes & np.uint64(63))
    return (seeds % np.uint64(_BLOOM_FILTER_WORDS)).view(np.int64), masks.view(np.int64)


def _build_seed_bloom_filter(items: DataFrame) -> Broadcast:
    """Build and broadcast an 8 MB Bloom filter of the items' seeds.

    More seeds raise the false positive rate, but there are never false negatives.
    """

    def hash_seeds(block: pa.RecordBatch) -> Batches:
        seeds = block["seeds"].flatten().to_numpy().view(np.uint64)
        yield pa.record_batch(list(_bloom_filter_bits(seeds)), ["slot", "bits"])

    seed_masks = map_blocks(items.select("seeds"), hash_seeds, "slot long, bits long")
    slot_masks = seed_masks.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
    bitset = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bitset[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return broadcast_with_code(items.sparkSession, bitset)


def _tile_pairs(
    items: pa.Array, excerpts: pa.Array, places: pa.Array, min_match: int
) -> pa.Array:
    pairs = zip(items.to_pylist(), excerpts.to_pylist(), places.to_pylist())
    tile_type = pa.struct([(name, pa.int32()) for name in _TILE_FIELDS])
    return pa.array(
        [_tile_pair(*pair, min_match) for pair in pairs], pa.list_(tile_type)
    )


def _tile_pair(
    item_tokens: list[bytes],
    excerpt_tokens: list[bytes],
    places: list[int],
    min_match: int,
) -> list[tuple[int, int, int]]:
    token_ids = {token: token_id for token_id, token in enumerate(item_tokens)}
    text, text_positions = [], []
    for token, position in zip(excerpt_tokens, places):
        if text_positions and position > text_positions[-1] + 1:
            text.append(None)
            text_positions.append(position - 1)
        text.append(token_ids.get(token))
        text_positions.append(position)
    tiles = greedy_string_tiling(
        [token_ids[token] for token in item_tokens], text, min_match
    )
    return [
        (tile.pattern_start, text_positions[tile.text_start], tile.length)
        for tile in tiles
    ]
