"""Vectorized helpers for variable-length sequences concatenated into one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

LANE_BYTES = 8

# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LANE_MASKS = np.array([256**n - 1 for n in range(LANE_BYTES + 1)], np.uint64)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per group. Input must be sorted by group and start."""
    shift = group_ids.astype(np.int64) << 32
    max_ends = np.maximum.accumulate(ends + shift)
    is_boundary = np.ones(len(group_ids) + 1, bool)
    is_boundary[1:-1] = (starts + shift)[1:] > max_ends[:-1]
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    return (
        group_ids[is_first],
        starts[is_first].astype(np.int32),
        (max_ends - shift)[is_last].astype(np.int32),
    )


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Convert each text to bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def read_lanes(
    data: bytes, starts: np.ndarray | slice, n_bytes: np.ndarray | int
) -> np.ndarray:
    """Read ``n_bytes`` bytes (at most eight) at each start offset as a little-endian integer."""
    strided_view = np.ndarray(len(data), "<u8", data + bytes(LANE_BYTES), strides=1)
    return strided_view[starts] & _LANE_MASKS[np.minimum(n_bytes, LANE_BYTES)]


def window_hashes(hashes: np.ndarray, width: int, base_width: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` elements, given the hashes for ``base_width``.

    The hashes are fast and suit filtering and partitioning, but may collide, so equal hashes do
    not guarantee equal windows.
    """
    return mix64(
        _widen_windows(
            hashes, base_width, width, lambda left, right: mix64(left) + right
        )
    )


def byte_window_hashes(data: bytes, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` bytes. See :func:`window_hashes`."""
    base_width = min(width, LANE_BYTES)
    return window_hashes(
        read_lanes(data, slice(len(data) - base_width + 1), base_width),
        width,
        base_width,
    )


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` elements."""
    return _widen_windows(values, 1, width, np.minimum)


def _widen_windows(
    values: np.ndarray, current_width: int, width: int, combine
) -> np.ndarray:
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
