"""Maximal repeat detection within a block of segments, using an enhanced suffix array.

In sorted order, suffixes with a common prefix form a longest common prefix (LCP) interval. These
intervals nest into a tree that a single stack-based scan traverses bottom-up (Abouelhoda, Kurtz
and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004). An interval's prefix is
right-maximal: it cannot be extended to the right without losing an occurrence. If its suffixes are
preceded by different bytes, it is also left-maximal, and the interval lists all occurrences of a
maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    to_byte_strings,
    byte_window_hashes,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)

# Sentinel for the byte before the start of a text, and for intervals whose preceding bytes differ.
LEFT_DIVERSE = -1


class Segments:
    """Concatenated byte strings, each with its occurrence count in ``copies``.

    Only suffixes that start in the first ``n_windows`` bytes of a segment are indexed.
    """

    def __init__(self, block: pa.RecordBatch) -> None:
        texts = to_byte_strings(block["text"])
        self.data = b"".join(texts)
        self.bounds = lengths_to_offsets([len(text) for text in texts])
        self.n_windows = block["n_windows"].to_numpy()
        self.copies = block["copies"].to_numpy()

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions in ``data`` to segment indices and offsets within those segments."""
        segment_indices = np.searchsorted(self.bounds, positions, "right") - 1
        return segment_indices, (positions - self.bounds[segment_indices]).astype(
            np.int32
        )

    def repeats(
        self, min_length: int, max_length: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each maximal repeat's length and positions, capping suffixes at ``max_length``."""
        for bucket in self._buckets(min_length, max_length):
            suffixes, preceding_bytes, positions = zip(*sorted(bucket))
            lcp = list(starmap(common_prefix, pairwise(suffixes)))
            suffix_array = np.array(positions)
            for length, start, end in maximal_intervals(lcp, preceding_bytes):
                if length >= min_length:
                    yield length, suffix_array[start:end]

    def _buckets(
        self, min_length: int, max_length: int
    ) -> Iterator[list[tuple[bytes, int, int]]]:
        """Yield lists of ``(suffix, preceding byte, position)``, bucketed by prefix hash.

        No relevant interval spans two buckets, so each bucket can be sorted independently. A bucket
        whose suffixes all have the same preceding byte contains no maximal repeat and is skipped.
        """
        starts = self.bounds[:-1]
        # Index the start of a duplicated segment twice, so the whole segment counts as a repeat.
        positions = np.concatenate(
            [concat_ranges(starts, self.n_windows), starts[self.copies > 1]]
        )
        preceding_bytes = np.roll(np.frombuffer(self.data, np.uint8), 1).astype(
            np.int16
        )
        preceding_bytes[starts] = LEFT_DIVERSE
        hashes = byte_window_hashes(self.data, min_length)[positions]
        order = np.argsort(hashes)
        positions = positions[order]
        bounds = run_bounds(hashes[order])
        bucket_starts = bounds[:-1]
        sizes = np.diff(bounds)
        min_preceding = np.minimum.reduceat(preceding_bytes[positions], bucket_starts)
        max_preceding = np.maximum.reduceat(preceding_bytes[positions], bucket_starts)
        is_left_diverse = (sizes > 1) & (
            (min_preceding != max_preceding) | (min_preceding == LEFT_DIVERSE)
        )

        positions = positions[
            concat_ranges(bucket_starts[is_left_diverse], sizes[is_left_diverse])
        ]
        ends = np.minimum(
            self.bounds[self.locate(positions)[0] + 1], positions + max_length
        )
        entries = np.column_stack([positions, ends, preceding_bytes[positions]])
        for lo, hi in pairwise(lengths_to_offsets(sizes[is_left_diverse]).tolist()):
            yield [
                (self.data[start:end], prev_byte, start)
                for start, end, prev_byte in entries[lo:hi].tolist()
            ]


def maximal_intervals(
    lcp: Sequence[int], preceding_bytes: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(prefix length, start rank, end rank)`` for each left-diverse LCP interval.

    ``lcp[i]`` is the common prefix length of the suffixes of rank ``i`` and ``i + 1``, and
    ``preceding_bytes[i]`` is the byte before suffix ``i``.
    """
    stack = [[0, 0, LEFT_DIVERSE]]
    for rank, length in enumerate([*lcp, 0]):
        start, prev_byte = rank, preceding_bytes[rank]
        while length < stack[-1][0]:
            interval_length, start, interval_prev_byte = stack.pop()
            if prev_byte != interval_prev_byte:
                prev_byte = LEFT_DIVERSE
            if prev_byte == LEFT_DIVERSE:
                yield interval_length, start, rank + 1
        if length > stack[-1][0]:
            stack.append([length, start, prev_byte])
        elif stack[-1][2] != prev_byte:
            stack[-1][2] = LEFT_DIVERSE


def common_prefix(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (diff_bits.bit_length() + 7) // 8
