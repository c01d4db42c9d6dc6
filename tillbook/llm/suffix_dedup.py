"""Exact deduplication of long byte strings using partitioned suffix arrays.

A suffix array of the corpus does not fit in one task, so suffixes are partitioned by content. A
*window* is the first ``min_length`` bytes of a suffix, and its *anchor* is the minimum hash of its
short substrings (winnowing; Schleimer, Wilkerson and Aiken, 2003). Consecutive windows with the
same anchor form a *segment*. Identical windows have identical anchors, so:

1. A segment whose anchor occurs once contains no repeat. This filters out most of the corpus.
2. Identical segments are counted and indexed once, regardless of the number of copies.
3. All segments of an anchor are shuffled to one task, whose interval scan (:mod:`.suffix_array`)
   sees every occurrence of their windows.
4. A skewed anchor, one with too many distinct segments, is split by re-segmenting with longer
   anchors. This terminates because an anchor that covers the whole window has only one segment.

All matches are verified against the actual bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    format_string,
    greatest,
    inline,
    lit,
    nvl,
    octet_length,
    reverse,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tillbook.llm.arrays import (
    to_byte_strings,
    byte_window_hashes,
    merge_spans,
    lengths_to_parent_indices,
    concat_ranges,
    run_bounds,
    window_minima,
)
from tillbook.llm.documents import left_join_by_key, document_key, text_bytes
from tillbook.llm.suffix_array import Segments, common_prefix
from tillbook.llm.tasks import (
    MEGABYTE,
    Batches,
    map_blocks,
    map_groups,
    materialize_and_release_shuffles,
    with_computed,
)
from tillbook.operators.joins import lookup_join, union_all

MIN_LENGTH = 400
SEGMENTS_PER_ANCHOR = 1000

Repeats = Iterator[tuple[int, np.ndarray]]

_BLOCK_BYTES = MEGABYTE // 8
_ANCHORS_PER_WINDOW_LENGTH = 8
_REACH_DIVISOR = 20
_GROWTH_FACTOR = 8
_PIECES_PER_BATCH = 64


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
    only_if: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Remove every occurrence of each string of ``min_length`` bytes that occurs more than once.

    Occurrences may overlap or be in the same document, but never cross document boundaries. Every
    row is returned, with ``removed_spans`` (maximal runs of zero-based UTF-8 byte offsets,
    end-exclusive), ``kept_bytes`` and ``kept_text``. Unlike ``kept_bytes``, ``kept_text`` retains
    characters that a span only partly covers, so it is valid UTF-8. Existing columns with these
    three names are overwritten. ``only_if`` is an optional predicate on the bytes of each maximal
    run; runs that do not satisfy it are kept.

    A null text is treated as empty, and its ``kept_text`` stays null. Ids do not affect matching:
    null and duplicate ids get no special handling, and a duplicate row counts as a copy. Texts are
    never truncated, and empty input produces an empty result. ``segments_per_anchor`` bounds how
    much a task holds in memory at once and does not affect the result.
    """
    duplicate_spans = _search(
        docs, min_length, segments_per_anchor, _find_duplicate_spans, ""
    )
    docs_with_spans = left_join_by_key(
        docs, _merge_spans_per_document(duplicate_spans)
    ).withColumn("kept_bytes", text_bytes())
    spans = nvl("removed_spans", array())
    data = col("kept_bytes")
    if only_if:
        filtered_spans = F.filter(
            spans, lambda span: only_if(_slice(data, span["start"], span["end"]))
        )
        docs_with_spans = docs_with_spans.withColumn("removed_spans", filtered_spans)
    aligned_spans = transform(
        spans,
        lambda span: struct(
            _align_to_utf8_boundary(data, span["start"], 1).alias("start"),
            _align_to_utf8_boundary(data, span["end"], -1).alias("end"),
        ),
    )
    kept_text = _remove_spans(
        data, F.filter(aligned_spans, lambda span: span["start"] < span["end"])
    )
    # Set the columns one at a time. In a single projection, Spark would resolve a name inside a
    # lambda to the new sibling column (a lateral column alias) instead of the input column.
    return (
        docs_with_spans.withColumn(
            "kept_text", when(col("text").isNotNull(), kept_text)
        )
        .withColumn("kept_bytes", _remove_spans(data, spans).cast("binary"))
        .withColumn("removed_spans", spans)
    )


def maximal_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return the repeat groups underlying :func:`remove_repeats`, one row per occurrence.

    The columns are ``repeat_id``, ``doc_id``, ``start`` and ``end``. A group lists all occurrences
    of one string that cannot be extended on either side without losing an occurrence;
    ``repeat_id`` is the string's SHA-256. Every repeated string of ``min_length`` bytes is contained
    in a group with exactly the same occurrences. A longer repeat that is only a chain of more
    frequent ones may be omitted, since there can be quadratically many of those.

    The scan reports a long repeat as overlapping partial matches (the ``piece`` column), one per
    segment. The first match of each repeat is extended to the repeat's full span. Nulls, duplicates
    and other edge cases are handled as in :func:`remove_repeats`.
    """
    texts = docs.select(document_key().alias("id"), text_bytes().alias("text"))
    matches = _search(
        docs,
        min_length,
        segments_per_anchor,
        _find_duplicate_occurrences,
        ", piece binary",
    )
    pending = _deduplicate_overlapping_matches(
        materialize_and_release_shuffles(matches.distinct())
    )
    step = min_length
    completed_dfs = []
    while True:
        extended = materialize_and_release_shuffles(
            _extend_matches(pending, texts, step)
        )
        completed_dfs.append(extended.filter("NOT open"))
        pending = extended.filter("open")
        step = step * _GROWTH_FACTOR
        if pending.isEmpty():
            break
    occurrences = lookup_join(
        union_all(completed_dfs).select("id", "start", "end").distinct(), texts, "id"
    )
    repeat_id = sha2(_slice(col("text"), col("start"), col("end")), 256)
    return occurrences.select(
        repeat_id.alias("repeat_id"), col("id.id").alias("doc_id"), "start", "end"
    )


@dataclass(frozen=True)
class _SearchLevel:
    """One level of the recursive search, where each anchor is chosen from ``reach`` substrings."""

    min_length: int
    reach: int
    segments_per_anchor: int
    report: Callable[[pa.Array, Segments, Repeats], Batches]
    more_columns: str

    @property
    def max_length(self) -> int:
        """Maximum length of a string whose windows can all share one occurrence of an anchor."""
        return self.min_length + self.reach - 1

    def run(self, texts: DataFrame) -> DataFrame:
        """Return matches per id, given ``id``, ``text``, ``n_windows`` and ``copies`` columns."""
        segments = materialize_and_release_shuffles(self._shared_segments(texts))
        distinct_segments = materialize_and_release_shuffles(
            segments.groupBy(
                "anchor", col("segment").alias("id"), "text", "n_windows"
            ).agg(F.sum("copies").alias("copies"))
        )
        segment_counts = distinct_segments.groupBy("anchor").count()
        skewed_anchors = materialize_and_release_shuffles(
            segment_counts.filter(col("count") > self.segments_per_anchor).select(
                "anchor"
            )
        )
        if self.reach == 1 or skewed_anchors.isEmpty():
            matches = self._scanned(distinct_segments)
        else:
            next_level = replace(self, reach=max(1, self.reach // _REACH_DIVISOR))
            skewed_matches = materialize_and_release_shuffles(
                next_level.run(
                    lookup_join(
                        distinct_segments, skewed_anchors, "anchor", "left_semi"
                    )
                )
            )
            unskewed_matches = self._scanned(
                lookup_join(distinct_segments, skewed_anchors, "anchor", "left_anti")
            )
            matches = unskewed_matches.unionByName(skewed_matches)
        matches = matches.withColumnRenamed("id", "segment")
        matches_with_offsets = lookup_join(
            segments.select("id", "offset", "segment"), matches, "segment"
        )
        shifted_bounds = {name: col("offset") + col(name) for name in ("start", "end")}
        return matches_with_offsets.withColumns(shifted_bounds).drop(
            "offset", "segment"
        )

    def _shared_segments(self, texts: DataFrame) -> DataFrame:
        """Return the segments whose anchor occurs more than once, including their bytes."""
        texts = texts.select("id", "text", "n_windows", "copies")
        id_type = texts.schema["id"].dataType.simpleString()
        schema = f"id {id_type}, anchor long, offset int, length int, n_windows int, weight long"
        split_block = partial(
            _split_into_segments, min_length=self.min_length, reach=self.reach
        )
        segment_spans = materialize_and_release_shuffles(
            map_blocks(texts, split_block, schema, _BLOCK_BYTES)
        )
        repeated_anchors = (
            segment_spans.groupBy("anchor")
            .agg(F.sum("weight").alias("weight"))
            .filter("weight > 1")
        )
        candidate_spans = (
            lookup_join(
                segment_spans, repeated_anchors.select("anchor"), "anchor", "left_semi"
            )
            .groupBy("id")
            .agg(
                collect_set(struct("offset", "length", "n_windows", "anchor")).alias(
                    "cuts"
                )
            )
        )
        segment_text = substring("text", col("offset") + 1, "length")
        digest = sha2(
            concat(format_string("%d:", "n_windows").cast("binary"), "text"), 256
        )
        return (
            texts.join(candidate_spans, "id")
            .select("id", "text", "copies", inline(sort_array("cuts")))
            .select(
                "id",
                "offset",
                "anchor",
                "n_windows",
                "copies",
                segment_text.alias("text"),
            )
            .withColumn("segment", unhex(digest))
        )

    def _scanned(self, segments: DataFrame) -> DataFrame:
        report = self.report
        min_length = self.min_length
        max_length = self.max_length

        def scan_block(block: pa.RecordBatch) -> Batches:
            block_segments = Segments(block)
            return report(
                block["id"],
                block_segments,
                block_segments.repeats(min_length, max_length),
            )

        schema = f"id binary, start int, end int{self.more_columns}"
        return map_groups(segments, "anchor", scan_block, schema, _BLOCK_BYTES)


def _search(
    docs: DataFrame,
    min_length: int,
    segments_per_anchor: int,
    report,
    extra_schema: str,
) -> DataFrame:
    texts = docs.filter(octet_length("text") >= min_length).select(
        document_key().alias("id"),
        text_bytes().alias("text"),
        (octet_length("text") - min_length + 1).alias("n_windows"),
        lit(1).cast("long").alias("copies"),
    )
    reach = min_length - min_length // _ANCHORS_PER_WINDOW_LENGTH
    return _SearchLevel(
        min_length, reach, segments_per_anchor, report, extra_schema
    ).run(texts)


def _split_into_segments(block: pa.RecordBatch, min_length: int, reach: int) -> Batches:
    """Split each text into segments. ``weight`` is the anchor's known occurrence count."""
    texts = Segments(block)
    substring_hashes = byte_window_hashes(texts.data, min_length - reach + 1)
    anchors = window_minima(substring_hashes, reach)
    bounds = np.union1d(run_bounds(anchors), texts.bounds[:-1])
    row_indices = texts.locate(bounds[:-1])[0]
    run_ends = np.minimum(bounds[1:], texts.bounds[row_indices + 1] - min_length + 1)
    indexed_ends = np.minimum(
        run_ends, texts.bounds[row_indices] + texts.n_windows[row_indices]
    )

    # Periodic text can keep the same anchor indefinitely, so split runs every `reach` windows. Each
    # part includes enough trailing bytes for all its suffixes to be compared in full.
    n_parts = np.maximum(indexed_ends - bounds[:-1] + reach - 1, 0) // reach
    run_indices = lengths_to_parent_indices(n_parts)
    starts = bounds[run_indices] + concat_ranges(0, n_parts) * reach
    n_windows = np.minimum(indexed_ends[run_indices] - starts, reach)
    lengths = (
        np.minimum(run_ends[run_indices] - starts, n_windows + reach - 1)
        + min_length
        - 1
    )

    # A segment can only contain duplicate windows if a non-final window starts with the anchor.
    anchor_positions = np.flatnonzero(substring_hashes[: len(anchors)] == anchors)
    may_self_repeat = np.searchsorted(anchor_positions, starts) < np.searchsorted(
        anchor_positions, starts + n_windows - 1
    )
    row_indices, offsets = texts.locate(starts)
    yield pa.record_batch(
        {
            "id": block["id"].take(row_indices),
            "anchor": anchors[starts].view(np.int64),
            "offset": offsets,
            "length": lengths.astype(np.int32),
            "n_windows": n_windows.astype(np.int32),
            "weight": texts.copies[row_indices] + may_self_repeat,
        }
    )


def _find_duplicate_spans(
    ids: pa.Array, segments: Segments, repeats: Repeats
) -> Batches:
    """Yield the merged byte spans covered by repeats, far fewer rows than one per occurrence."""
    max_lengths = np.zeros(len(segments.data), np.int32)
    for length, positions in repeats:
        max_lengths[positions] = np.maximum(max_lengths[positions], length)
    positions = np.flatnonzero(max_lengths)
    segment_indices, offsets = segments.locate(positions)
    segment_indices, starts, ends = merge_spans(
        segment_indices, offsets, offsets + max_lengths[positions]
    )
    yield pa.record_batch(
        {"id": ids.take(segment_indices), "start": starts, "end": ends}
    )


def _find_duplicate_occurrences(
    ids: pa.Array, segments: Segments, repeats: Repeats
) -> Batches:
    """Yield every occurrence, with the SHA-256 digest of the repeated string."""
    for batch in batched(repeats, _PIECES_PER_BATCH):
        lengths, positions = zip(*batch)
        digests = [
            hashlib.sha256(segments.data[pos[0] : pos[0] + length]).digest()
            for length, pos in batch
        ]
        repeat_indices = lengths_to_parent_indices(
            np.array([len(pos) for pos in positions])
        )
        segment_indices, starts = segments.locate(np.concatenate(positions))
        spans = {
            "id": ids.take(segment_indices),
            "start": starts,
            "end": starts + np.int32(lengths)[repeat_indices],
        }
        yield pa.record_batch(
            {**spans, "piece": pa.array(digests).take(repeat_indices)}
        )


def _starts_new_span_group(*partition_cols: str) -> Column:
    """Return whether a span starts after the end of every earlier span in its partition."""
    window_spec = Window.partitionBy(*partition_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(col("start") > prev_max_end, lit(True))


def _merge_spans_per_document(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("id").orderBy("start", "end")
    return (
        spans.withColumn("anew", _starts_new_span_group("id"))
        .withColumn("run", count_if("anew").over(window_spec))
        .groupBy("id", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(col("id").alias("doc"))
        .agg(sort_array(collect_list("span")).alias("removed_spans"))
    )


def _deduplicate_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep only the first of overlapping matches whose occurrences have equal relative offsets."""
    first_occurrences = matches.groupBy("piece").agg(
        F.min(struct("id", "start", "end")).alias("earliest")
    )
    offset_hash = xxhash64("id", col("start") - col("earliest.start"))
    flagged_matches = (
        lookup_join(matches, first_occurrences, "piece")
        .groupBy("piece", "earliest")
        .agg(F.sum(offset_hash.cast("decimal(20)")).alias("layout"))
        .select("piece", "layout", "earliest.*")
        .withColumn("anew", _starts_new_span_group("id", "layout"))
    )
    return materialize_and_release_shuffles(
        lookup_join(
            matches,
            flagged_matches.filter("anew").select("piece"),
            "piece",
            "left_semi",
        )
    )


def _extend_matches(matches: DataFrame, texts: DataFrame, step: int) -> DataFrame:
    """Extend each match by the bytes common to all its occurrences, up to ``step`` per side.

    A group's common prefix equals that of its lexicographic minimum and maximum, so no group has to
    be collected in memory.
    """
    text = col("text")
    start = col("start")
    end = col("end")
    contexts = {
        "left": reverse(F.hex(_slice(text, greatest(start - step, lit(0)), start))),
        "right": F.hex(substring(text, end + 1, step)),
    }
    extensions = (
        lookup_join(matches, texts, "id")
        .select(
            "piece",
            *(context_hex.alias(side) for side, context_hex in contexts.items()),
        )
        .groupBy("piece")
        .agg(*(array(F.min(side), F.max(side)).alias(side) for side in contexts))
    )
    for side in contexts:
        extensions = with_computed(
            extensions, side, "int", _common_prefix_lengths, side
        )
    return lookup_join(matches, extensions, "piece").select(
        "piece",
        "id",
        (start - col("left")).alias("start"),
        (end + col("right")).alias("end"),
        (greatest("left", "right") == step).alias("open"),
    )


def _common_prefix_lengths(hex_pairs: pa.Array) -> pa.Array:
    pairs = batched(to_byte_strings(hex_pairs.flatten()), 2)
    return pa.array([common_prefix(*pair) // 2 for pair in pairs], pa.int32())


def _slice(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, end - start)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the sorted ``spans`` into one string."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(data))
    kept_slices = zip_with(
        starts, ends, lambda start, end: _slice(data, start, end).cast("string")
    )
    return array_join(kept_slices, "")


def _align_to_utf8_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary from ``offset`` in the given direction."""
    candidates = [offset + direction * distance for distance in range(4)]
    boundaries = [
        when(~substring(data, position + 1, 1).between(b"\x80", b"\xbf"), position)
        for position in candidates
    ]
    return coalesce(*boundaries, offset)
