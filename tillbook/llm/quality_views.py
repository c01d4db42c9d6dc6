"""Feature extraction for the two co-training views of a document, each a set of hashed features.

``content`` covers the words, their stems and style statistics. ``metadata`` covers the page's
origin, size and layout. Numeric features are thermometer-encoded, with one binary feature for
every level reached, so a linear model can learn a threshold at any level.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, make_valid_utf8

from tillbook.llm.arrays import (
    to_byte_strings,
    read_lanes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_bounds,
)
from tillbook.llm.words import TokenizedBlock

VIEWS = ("content", "metadata")

_PROSE_PUNCTUATION = ".,'\"-:;()?"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PROSE_PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _PROSE_PUNCTUATION),
)
_N_LEVELS = 32
_PHRASE_WORDS = 3
_STEM_BYTES = (4, 6)
# A stem is frequent if it occurs at least twice, and on average at least once per this many words.
_STEM_SPACINGS = (128, 64)
# Smoothing terms added to the denominators, so that short texts do not get extreme ratios.
_PLAIN_BYTES = 100
_PLAIN_WORDS = 10


def view_inputs(metadata_columns: Sequence[str]) -> tuple[Column, Column]:
    """Return the inputs of :func:`extract_view_features`: the text and hashed metadata values."""
    tags = [F.hash(lit(name), col(name).cast("string")) for name in metadata_columns]
    return make_valid_utf8("text"), array(*tags).cast("array<int>")


def extract_view_features(
    texts: pa.Array, tags: pa.ListArray
) -> dict[str, pa.ListArray]:
    """Return the feature sets of a block of documents, keyed by view."""
    strings = to_byte_strings(texts)
    n_bytes = np.array([len(text) for text in strings])
    return dict(
        zip(
            VIEWS,
            (
                _extract_content_features(texts, strings, n_bytes),
                _extract_metadata_features(tags, strings, n_bytes),
            ),
        )
    )


def _extract_content_features(
    texts: pa.Array, strings: list[bytes], n_bytes: np.ndarray
) -> pa.ListArray:
    words = TokenizedBlock.normalised(texts)
    class_table = bytes(
        next(
            (n for n, chars in enumerate(_CHARACTER_CLASSES) if chr(byte) in chars), 255
        )
        for byte in range(256)
    )
    class_strings = [text.translate(class_table) for text in strings]
    ratios = [
        np.array([text.count(class_id) for text in class_strings])
        / (n_bytes + _PLAIN_BYTES)
        for class_id in range(len(_CHARACTER_CLASSES))
    ]
    doc_indices, _, ngram_hashes = words.windows(_PHRASE_WORDS)
    n_ngrams = np.bincount(doc_indices, minlength=len(texts))
    n_distinct = (
        _build_feature_sets(len(texts), (doc_indices, ngram_hashes))
        .value_lengths()
        .to_numpy()
    )
    ratios.append((n_ngrams - n_distinct) / (n_ngrams + _PLAIN_WORDS))
    mean_word_length = np.diff(words.starts[words.bounds]) / (words.counts + 1)
    style_features = _thermometer_encode(
        [*(np.sqrt(ratio) * _N_LEVELS for ratio in ratios), mean_word_length * 2]
    )
    word_features = lengths_to_parent_indices(words.counts), words.hashes
    return _build_feature_sets(
        len(texts), word_features, *_extract_stem_features(words), *style_features
    )


def _extract_stem_features(
    words: TokenizedBlock,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and features for the shortest word prefixes and for all frequent ones.

    In an inflected language, each form of an informative word is too rare to learn from few labels.
    The stem is more common, but can occur in a long text by chance, so its frequency is a feature
    too.
    """
    doc_indices = lengths_to_parent_indices(words.counts)
    lengths = np.diff(words.starts) - 1
    for n_bytes in _STEM_BYTES:
        long_words = np.flatnonzero(lengths > n_bytes)
        prefix_hashes = mix64(read_lanes(words.data, words.starts[long_words], n_bytes))
        rows, stems, counts = _count_row_features(
            (doc_indices[long_words], prefix_hashes)
        )
        if n_bytes == min(_STEM_BYTES):
            yield rows, stems
        for spacing in _STEM_SPACINGS:
            is_frequent = (counts > 1) & (counts * spacing >= words.counts[rows])
            yield rows[is_frequent], stems[is_frequent] ^ spacing


def _extract_metadata_features(
    tags: pa.ListArray, strings: list[bytes], n_bytes: np.ndarray
) -> pa.ListArray:
    n_lines = np.array([text.count(b"\n") + 1 for text in strings])
    size_features = _thermometer_encode(
        [2 * np.log2(size + 1) for size in (n_bytes, n_lines, n_bytes / n_lines)]
    )
    tag_features = (
        lengths_to_parent_indices(tags.value_lengths().to_numpy()),
        tags.flatten().to_numpy(),
    )
    return _build_feature_sets(len(strings), tag_features, *size_features)


def _thermometer_encode(
    metrics: list[np.ndarray],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Encode each metric as row indices and feature ids, with one feature per level reached."""
    levels = [np.minimum(metric, _N_LEVELS).astype(np.int64) for metric in metrics]
    return [
        (lengths_to_parent_indices(level), concat_ranges(n * _N_LEVELS, level))
        for n, level in enumerate(levels)
    ]


def _build_feature_sets(
    n_rows: int, *parts: tuple[np.ndarray, np.ndarray]
) -> pa.ListArray:
    """Collect each row's distinct features from pairs of row indices and features."""
    rows, features, _ = _count_row_features(*parts)
    return to_list_array(
        lengths_to_offsets(np.bincount(rows, minlength=n_rows)), features
    )


def _count_row_features(
    *parts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count distinct (row, feature) pairs, sorted by row, with features truncated to 32 bits."""
    pairs = np.concatenate(
        [rows << 32 | features.astype(np.uint32) for rows, features in parts]
    )
    pairs.sort()
    bounds = run_bounds(pairs)
    distinct = pairs[bounds[:-1]]
    return distinct >> 32, distinct.astype(np.int32), np.diff(bounds)
