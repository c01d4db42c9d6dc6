"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    LANE_BYTES,
    to_byte_strings,
    read_lanes,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    window_hashes,
)

_SPACE = ord(" ")
# No-break space, guillemets and the Unicode block of typographic spaces, dashes and quotes.
_UNICODE_PUNCTUATION_REGEX = r"[\x{a0}\x{ab}\x{bb}\x{2000}-\x{206f}]"


def _make_translation_table(separators: str, uppercase: str = "") -> bytes:
    replacements = " " * len(separators) + uppercase.lower()
    return bytes.maketrans((separators + uppercase).encode(), replacements.encode())


PRESERVE_CASE_TABLE = _make_translation_table(string.whitespace)
LOWERCASE_ASCII_TABLE = _make_translation_table(
    string.whitespace, string.ascii_uppercase
)
_STRIP_PUNCTUATION_TABLE = _make_translation_table(
    string.whitespace + string.punctuation
)


class TokenizedBlock:
    """A block of texts split on ASCII whitespace, with words indexed across the whole block.

    ``data`` holds every word followed by one space. Word ``i`` starts at ``starts[i]``, and text
    ``t`` has ``counts[t]`` words starting at word index ``bounds[t]``. A null text has no words.
    """

    def __init__(
        self, texts: pa.Array, translation_table: bytes = PRESERVE_CASE_TABLE
    ) -> None:
        strings = to_byte_strings(texts)
        raw = np.frombuffer(
            b" ".join([*strings, b""]).translate(translation_table), np.uint8
        )
        in_word = raw != _SPACE
        is_word_end = np.zeros_like(in_word)
        is_word_end[1:] = in_word[:-1] & ~in_word[1:]
        compact = raw[in_word | is_word_end]
        text_starts = lengths_to_offsets([len(text) + 1 for text in strings])
        self.data = compact.tobytes()
        self.starts = np.concatenate([[0], np.flatnonzero(compact == _SPACE) + 1])
        self.bounds = np.searchsorted(np.flatnonzero(is_word_end), text_starts)
        self.counts = np.diff(self.bounds)

    @classmethod
    def normalised(cls, texts: pa.Array) -> TokenizedBlock:
        """Lowercase and tokenize, treating punctuation as whitespace. Texts must be valid UTF-8."""
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_REGEX, " "
        )
        return cls(cleaned, _STRIP_PUNCTUATION_TABLE)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def array(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        padded_words = pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
        return pc.binary_slice(padded_words, 0, -1).cast(pa.binary())

    def phrases(
        self, word_indices: np.ndarray, n_words: np.ndarray | int
    ) -> list[bytes]:
        """Return the space-separated phrase of ``n_words`` words starting at each word index."""
        data = self.data
        starts = self.starts[word_indices]
        ends = self.starts[word_indices + n_words] - 1
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        starts = self.starts[:-1]
        lengths = np.diff(self.starts) - 1
        hashes = mix64(
            mix64(read_lanes(self.data, starts, lengths)) + lengths.view(np.uint64)
        )
        long_words = np.flatnonzero(lengths > LANE_BYTES)
        n_extra_lanes = (lengths[long_words] - 1) // LANE_BYTES
        word_indices = np.repeat(long_words, n_extra_lanes)
        offsets = concat_ranges(1, n_extra_lanes) * LANE_BYTES
        extra_lanes = read_lanes(
            self.data, starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        np.add.at(
            hashes, word_indices, mix64(mix64(extra_lanes) - offsets.view(np.uint64))
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of each n-gram of ``width`` words.

        N-grams never cross text boundaries.
        """
        n_windows = np.maximum(self.counts - width + 1, 0)
        window_starts = concat_ranges(self.bounds[:-1], n_windows)
        return (
            lengths_to_parent_indices(n_windows),
            window_starts,
            window_hashes(self.hashes, width)[window_starts],
        )
