"""Cross-document passage deduplication with a count-min sketch prefilter.

Most word windows are unique, and grouping them by text would shuffle about a dozen times the size
of the corpus. The first pass therefore counts them in a count-min sketch (Cormode and
Muthukrishnan, 2005), which never underestimates. The second pass groups only the candidate
duplicates, by their exact text. Hash collisions affect performance but never the result.

The sketch must grow with the corpus, so it is sharded by hash and never broadcast. Each block of
documents emits a sparse sketch of its keys and their counts. Each shard merges these and routes
the candidate windows back to their documents for verification. Both passes resolve duplicates
within a block before the shuffle, so a very frequent window reaches its shard once per block, and
the shard retains only one of those copies.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, nvl, octet_length

from tillbook.llm.arrays import (
    to_list_array,
    merge_spans,
    mix64,
    lengths_to_parent_indices,
    run_bounds,
)
from tillbook.llm.documents import KEY_TYPE, left_join_by_key, select_keyed_texts
from tillbook.llm.parcels import PACKED_BATCH_SCHEMA, ShardRouter
from tillbook.llm.tasks import (
    MEGABYTE,
    Batches,
    split_into_blocks,
    map_blocks,
    materialize_and_release_shuffles,
    with_computed,
)
from tillbook.llm.words import TokenizedBlock

WINDOW_WORDS = 13
SHARD_BYTES = 12 * MEGABYTE
SKETCH_DEPTH = 4
SKETCH_WIDTH = 1 << 23

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_REPEAT_THRESHOLD = 2
_RECEIVED_BYTES = 16 * MEGABYTE


class CountMinSketch:
    """Count-min sketch of 32-bit keys. Counters saturate at two, enough to detect duplicates."""

    def __init__(self, width: int, depth: int = SKETCH_DEPTH) -> None:
        self._counters = np.zeros((depth, width), np.uint8)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge in a sparse sketch given as keys and their counts."""
        for counters, cells in self._cells(keys):
            unique_cells, increments = np.unique(
                np.repeat(cells, counts), return_counts=True
            )
            counters[unique_cells] = np.minimum(
                counters[unique_cells] + increments, _REPEAT_THRESHOLD
            )

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's estimated count, the minimum of its counters."""
        return np.minimum.reduce(
            [counters[cells] for counters, cells in self._cells(keys)]
        )

    def _cells(self, keys: np.ndarray):
        hashes = keys.astype(np.uint64)
        for counters in self._counters:
            hashes = mix64(hashes)
            yield counters, hashes.astype(np.uint32) % np.uint32(len(counters))


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    sketch_width: int = SKETCH_WIDTH,
) -> DataFrame:
    """Remove all words covered by a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Every row is returned,
    with ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word offsets, end-exclusive) and
    ``kept_text`` (the remaining words, joined by single spaces). Existing columns with those names
    are overwritten.

    A null or empty text has no words. Duplicates within a document, or across rows with the same
    id, are kept. Rows with a null id are excluded from matching. Texts are never truncated, and
    empty input produces an empty result.

    ``shard_bytes`` is the amount of text whose windows are counted per task, and ``sketch_width``
    is the number of counters per sketch row. Neither affects the result.
    """
    texts = select_keyed_texts(docs.filter("doc_id IS NOT NULL AND text IS NOT NULL"))
    shards = _create_shard_router(texts, shard_bytes)

    def map_sorted_blocks(df: DataFrame, kernel, *sort_cols: str) -> DataFrame:
        # Sort so that a retried task builds the same blocks and resolves the same rows.
        emit = partial(kernel, width=window_words, shards=shards)
        return map_blocks(
            df.sortWithinPartitions(*sort_cols), emit, PACKED_BATCH_SCHEMA
        )

    def compute_spans(
        packed_batches: DataFrame, find_repeats, length: int, output_col: str
    ) -> DataFrame:
        positions = shards.deliver(
            packed_batches, partial(find_repeats, shards=shards), PACKED_BATCH_SCHEMA
        )
        aggregate = partial(_aggregate_spans, length=length)
        return materialize_and_release_shuffles(
            shards.deliver(
                positions, aggregate, f"doc {KEY_TYPE}, {output_col} {_SPANS_TYPE}"
            )
        )

    estimate = partial(_estimate_repeats, sketch_width=sketch_width)
    candidates = compute_spans(
        map_sorted_blocks(texts, _emit_sketch, "doc"), estimate, 1, "suspects"
    )
    extract_passages = partial(_extract_candidate_passages, width=window_words)
    passage_schema = f"doc {KEY_TYPE}, word int, text binary"
    passages = materialize_and_release_shuffles(
        map_blocks(texts.join(candidates, "doc"), extract_passages, passage_schema)
    )
    windows = map_sorted_blocks(passages, _emit_windows, "text", "doc", "word")
    duplicate_spans = compute_spans(
        windows, _confirm_repeats, window_words, "removed_spans"
    )

    docs_with_spans = left_join_by_key(docs, duplicate_spans).withColumn(
        "removed_spans", nvl("removed_spans", array())
    )
    result_type = "struct<n_words: bigint, n_removed: bigint, text: binary>"
    return with_computed(
        docs_with_spans,
        "kept_text",
        result_type,
        _remove_spans,
        "text",
        "removed_spans",
    ).withColumns(
        {
            "n_words": col("kept_text.n_words"),
            "n_removed": col("kept_text.n_removed"),
            "kept_text": col("kept_text.text").cast("string"),
        }
    )


def _create_shard_router(texts: DataFrame, shard_bytes: int) -> ShardRouter:
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    return ShardRouter(max(n_cores, math.ceil(n_bytes / shard_bytes)))


def _emit_sketch(block: pa.RecordBatch, width: int, shards: ShardRouter) -> Batches:
    """Emit a sparse sketch. Each hash's first window has the count; repeats have a count of 0."""
    words = TokenizedBlock(block["text"])
    row_indices, window_starts, hashes = words.windows(width)
    order = np.argsort(hashes)
    bounds = run_bounds(hashes[order])
    counts = np.zeros(len(hashes), np.uint8)
    counts[np.minimum.reduceat(order, bounds[:-1])] = np.minimum(
        np.diff(bounds), _REPEAT_THRESHOLD
    )
    records = {
        "doc": block["doc"].take(row_indices),
        "word": (window_starts - words.bounds[row_indices]).astype(np.int32),
        "key": np.where(counts, hashes, 0).astype(np.uint32),
        "count": counts,
    }
    yield shards.pack(
        pa.record_batch(records),
        np.where(counts, hashes, _document_partition_hashes(block)[row_indices]),
    )


def _estimate_repeats(
    sketches: Batches, shards: ShardRouter, sketch_width: int
) -> Batches:
    """Merge sketches and emit candidate duplicates.

    Only windows still estimated to be unique are buffered, and rechecked after the last merge.
    """
    merged, pending = CountMinSketch(sketch_width), []

    def is_candidate(sketch: pa.RecordBatch) -> np.ndarray:
        estimates = merged.estimate(sketch["key"].to_numpy())
        return (sketch["count"].to_numpy() == 0) | (estimates >= _REPEAT_THRESHOLD)

    for sketch in split_into_blocks(sketches, _RECEIVED_BYTES):
        merged.merge(sketch["key"].to_numpy(), sketch["count"].to_numpy())
        candidate_mask = is_candidate(sketch)
        pending.append(sketch.filter(~candidate_mask))
        yield _route_by_document(sketch.filter(candidate_mask), shards)
    for deferred_candidates in split_into_blocks(
        (sketch.filter(is_candidate(sketch)) for sketch in pending), _RECEIVED_BYTES
    ):
        yield _route_by_document(deferred_candidates, shards)


def _extract_candidate_passages(block: pa.RecordBatch, width: int) -> Batches:
    """Yield the passages covered by candidate windows, each with its starting word offset."""
    words = TokenizedBlock(block["text"])
    starts, ends = (field.to_numpy() for field in block["suspects"].flatten().flatten())
    row_indices = lengths_to_parent_indices(
        block["suspects"].value_lengths().to_numpy()
    )
    passages = words.phrases(
        words.bounds[row_indices] + starts, ends - starts + width - 1
    )
    yield pa.record_batch(
        {"doc": block["doc"].take(row_indices), "word": starts, "text": passages}
    )


def _emit_windows(block: pa.RecordBatch, width: int, shards: ShardRouter) -> Batches:
    """Emit each passage's windows, with null text for duplicates resolved within the block."""
    words = TokenizedBlock(block["text"])
    row_indices, window_starts, hashes = words.windows(width)
    windows = pa.array(words.phrases(window_starts, width), pa.large_binary())
    is_duplicate = _has_earlier_copy(
        windows, block["doc"].field("id").to_numpy()[row_indices]
    )
    records = {
        "doc": block["doc"].take(row_indices),
        "word": block["word"].to_numpy()[row_indices]
        + (window_starts - words.bounds[row_indices]).astype(np.int32),
        "window": windows.take(pa.array(np.arange(len(windows)), mask=is_duplicate)),
    }
    yield shards.pack(
        pa.record_batch(records),
        np.where(is_duplicate, _document_partition_hashes(block)[row_indices], hashes),
    )


def _confirm_repeats(parts: Batches, shards: ShardRouter) -> Batches:
    """Confirm duplicate windows by exact text, buffering only the earliest copies seen so far."""
    pending = []
    for block in split_into_blocks(parts, _RECEIVED_BYTES):
        rows = pa.concat_batches([*pending, block])
        is_duplicate = _has_earlier_copy(
            rows["window"], rows["doc"].field("id").to_numpy()
        )
        is_duplicate |= rows["window"].is_null().to_numpy(zero_copy_only=False)
        pending = [rows.filter(~is_duplicate)]
        yield _route_by_document(
            rows.drop_columns("window").filter(is_duplicate), shards
        )


def _has_earlier_copy(windows: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    group_ids = windows.dictionary_encode("encode").indices.to_numpy()
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _document_partition_hashes(batch: pa.RecordBatch) -> np.ndarray:
    """Hash the document key so that all rows of a document are routed to the same shard."""
    ids, revisions = (
        field.to_numpy().astype(np.uint64) for field in batch["doc"].flatten()
    )
    return mix64(mix64(ids) + revisions)


def _route_by_document(places: pa.RecordBatch, shards: ShardRouter) -> pa.RecordBatch:
    return shards.pack(
        places.select(["doc", "word"]), _document_partition_hashes(places)
    )


def _aggregate_spans(parts: Batches, length: int) -> Batches:
    """Yield one row per document, merging the ``length``-word spans starting at each position."""
    if not (parts := list(parts)):
        return
    positions = pa.concat_batches(parts)
    ids, revisions = (field.to_numpy() for field in positions["doc"].flatten())
    order = np.lexsort((positions["word"].to_numpy(), revisions, ids))
    window_starts = positions["word"].to_numpy()[order]
    bounds = run_bounds(ids[order], revisions[order])
    doc_indices, starts, ends = merge_spans(
        lengths_to_parent_indices(np.diff(bounds)),
        window_starts,
        window_starts + length,
    )
    spans = to_list_array(
        run_bounds(doc_indices),
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
    )
    yield pa.record_batch(
        {"doc": positions["doc"].take(order[bounds[:-1]]), "spans": spans}
    )


def _remove_spans(texts: pa.Array, removed_spans: pa.Array) -> pa.Array:
    words = TokenizedBlock(texts)
    results = []
    for first_word, n_words, spans in zip(
        words.bounds, words.counts, removed_spans.to_pylist()
    ):
        boundaries = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            n_words,
        ]
        kept_ranges = batched(words.starts[first_word:][boundaries].tolist(), 2)
        kept_bytes = b"".join(words.data[start:end] for start, end in kept_ranges)
        n_removed = sum(span["end"] - span["start"] for span in spans)
        results.append(
            {"n_words": n_words, "n_removed": n_removed, "text": kept_bytes[:-1]}
        )
    return pa.array(results)
