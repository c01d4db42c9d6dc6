"""Score texts with a hidden Markov language model trained by Baum-Welch.

A text is tokenized into words, with ASCII letters lowercased, followed by an end token. Hidden
states emit *symbols*: the end token, one of the most frequent words, or a class that groups the
remaining words by suffix hash. Within its class, a word's probability is proportional to its
smoothed count, and each class reserves probability mass for unseen words. This bounds the size of
the HMM so it can be broadcast, while the full corpus vocabulary stays in a DataFrame.

Each training pass is a single Spark job that computes expected counts per partition and sums them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    length,
    log10,
    log2,
    struct,
)

from tillbook.llm.arrays import (
    to_byte_strings,
    read_lanes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from tillbook.llm.documents import KEY_TYPE, select_keyed_texts
from tillbook.llm.markov_chain import HiddenMarkovModel
from tillbook.llm.tasks import (
    MEGABYTE,
    Batches,
    split_into_blocks,
    map_blocks,
    map_partitions,
    materialize_and_release_shuffles,
    broadcast_with_code,
)
from tillbook.llm.words import LOWERCASE_ASCII_TABLE, TokenizedBlock
from tillbook.operators.joins import lookup_join

N_STATES = 8
N_PASSES = 5
SMOOTHING = 0.1
WORD_SYMBOLS = 16_384
SHARED_WORDS = 262_144
TRAINING_RUN_LENGTH = 256

_END_SYMBOL = 0
_N_CLASSES = 1024
_SUFFIX_BYTES = 2
_MIN_SYMBOL_COUNT = 10
_MAX_SHARED_BYTES = 64
_PRIOR_TOKENS = 1000
_TEXT_BLOCK_BYTES = 6 * MEGABYTE
_SYMBOL_BLOCK_BYTES = MEGABYTE // 4
_SYMBOL_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class _Lexicon:
    """The most frequent words and their counts. The first ``n_own`` have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    n_own: int

    @property
    def n_symbols(self) -> int:
        return 1 + self.n_own + _N_CLASSES

    def look_up(
        self, tokenized: TokenizedBlock, tokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens not in the lexicon."""
        ranks = pc.index_in(tokens, self.words).fill_null(len(self.words)).to_numpy()
        ends = tokenized.starts[1:] - 1
        suffix_starts = np.maximum(ends - _SUFFIX_BYTES, tokenized.starts[:-1])
        suffix_hashes = mix64(
            read_lanes(tokenized.data, suffix_starts, ends - suffix_starts)
        )
        classes = (suffix_hashes % np.uint64(_N_CLASSES)).astype(np.int32)
        symbols = 1 + np.where(ranks < self.n_own, ranks, self.n_own + classes)
        return symbols.astype(_SYMBOL_TYPE), np.append(self.counts, 0)[ranks]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model, as returned by :func:`train_language_model`.

    ``vocabulary`` holds the ``count`` of every ``word``, and ``masses`` the smoothed count of every
    symbol. ``n_tokens`` and ``n_distinct`` include the end token, which occurs once per text.
    """

    chain: HiddenMarkovModel
    vocabulary: DataFrame
    lexicon: _Lexicon
    masses: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each row.

        ``score`` is the exact log probability of the full text under the model, regardless of
        length. ``base_score`` is its log probability under a smoothed unigram model. A null or
        empty text consists of only the end token. Duplicate rows and rows with null or duplicate
        ids are each scored on their own text. Other columns are ignored, and empty input gives an
        empty result.
        """
        scored = materialize_and_release_shuffles(self._score_shared_words(docs))
        rare_words = (
            scored.filter("size(rare_words) > 0")
            .select("doc", "rare_words")
            .dropDuplicates(["doc"])
            .select("doc", explode("rare_words").alias("word"))
        )
        # Rare words were scored as unseen, so correct for their actual counts. Their class is the
        # same either way, so the HMM likelihood is unaffected.
        corrections = (
            lookup_join(rare_words, self.vocabulary, "word")
            .groupBy("doc.id", "doc.revision")
            .agg(
                count("*").alias("n_rare"),
                F.sum(log10(col("count") / SMOOTHING + 1)).alias("gain"),
            )
            .select(struct("id", "revision").alias("doc"), "n_rare", "gain")
        )
        return lookup_join(
            scored.drop("rare_words"), corrections, "doc", "left"
        ).selectExpr(
            "doc.id AS doc_id",
            "n_tokens",
            "n_known + coalesce(n_rare, 0) AS n_known",
            "base_score + coalesce(gain, 0) AS base_score",
            "score + coalesce(gain, 0) AS score",
        )

    def _score_shared_words(self, docs: DataFrame) -> DataFrame:
        """Score texts using only the broadcast lexicon, listing missing words in ``rare_words``."""
        broadcast_model = broadcast_with_code(
            docs.sparkSession, (self.chain, self.lexicon, np.log10(self.masses))
        )
        n_end_tokens = self.n_texts
        log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))

        def score_block(block: pa.RecordBatch) -> Batches:
            hmm, lexicon, log_masses = broadcast_model.value
            tokenized = TokenizedBlock(block["text"], LOWERCASE_ASCII_TABLE)
            tokens = tokenized.array()
            symbols, counts = lexicon.look_up(tokenized, tokens)
            rare_words = to_list_array(
                lengths_to_offsets(counts == 0)[tokenized.bounds],
                tokens.filter(counts == 0),
            )
            symbols = _insert_end_markers(tokenized, symbols, _END_SYMBOL)
            counts = _insert_end_markers(tokenized, counts, n_end_tokens)
            lengths = tokenized.counts + 1
            offsets = lengths_to_offsets(lengths)[:-1]
            log_counts = np.add.reduceat(np.log10(counts + SMOOTHING), offsets)
            log_probs_given_symbols = log_counts - np.add.reduceat(
                log_masses[symbols], offsets
            )
            yield pa.record_batch(
                {
                    "doc": block["doc"],
                    "n_tokens": lengths,
                    "n_known": np.add.reduceat(counts > 0, offsets, dtype=np.int64),
                    "base_score": log_counts - lengths * log_total,
                    "score": hmm.log10_likelihoods(symbols, lengths)
                    + log_probs_given_symbols,
                    "rare_words": rare_words,
                }
            )

        schema = (
            f"doc {KEY_TYPE}, n_tokens long, n_known long, base_score double, score double,"
            " rare_words array<binary>"
        )
        return map_blocks(
            select_keyed_texts(docs), score_block, schema, _TEXT_BLOCK_BYTES
        )


def train_language_model(
    docs: DataFrame,
    n_states: int = N_STATES,
    n_passes: int = N_PASSES,
    shared_words: int = SHARED_WORDS,
    run_length: int = TRAINING_RUN_LENGTH,
    seed: int = 0,
) -> LanguageModel:
    """Train a language model with ``n_passes`` Baum-Welch passes over every token of ``text``.

    For training only, texts are split into runs of at most ``run_length`` tokens so that each task
    can vectorize across many runs. The counts of the ``shared_words`` most frequent words (up to
    64 bytes each) are broadcast, which keeps frequent words out of the scoring join.

    Null texts are treated as empty, and duplicate rows are counted each time. No other column is
    read. Empty input produces a model that treats all tokens as unseen.
    """
    texts = docs.select("text")
    partial_counts = map_blocks(
        texts, _count_words, "word binary, count long", _TEXT_BLOCK_BYTES
    )
    vocabulary = materialize_and_release_shuffles(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_texts = texts.count()
    n_distinct, n_words = vocabulary.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    lexicon = _build_lexicon(vocabulary, shared_words)
    broadcast_lexicon = broadcast_with_code(docs.sparkSession, lexicon)

    def compute_symbol_masses(block: pa.RecordBatch) -> np.ndarray:
        symbols, _ = broadcast_lexicon.value.look_up(
            TokenizedBlock(block["word"]), block["word"]
        )
        smoothed_counts = block["count"].to_numpy() + SMOOTHING
        return np.bincount(symbols, smoothed_counts, broadcast_lexicon.value.n_symbols)[
            :, None
        ]

    def encode_block(block: pa.RecordBatch) -> Batches:
        tokenized = TokenizedBlock(block["text"], LOWERCASE_ASCII_TABLE)
        symbols = _insert_end_markers(
            tokenized,
            broadcast_lexicon.value.look_up(tokenized, tokenized.array())[0],
            _END_SYMBOL,
        )
        sequences = np.split(symbols, lengths_to_offsets(tokenized.counts + 1)[1:-1])
        yield pa.record_batch(
            {"symbols": [sequence.tobytes() for sequence in sequences]}
        )

    masses = _sum_block_matrices(
        vocabulary, compute_symbol_masses, (lexicon.n_symbols, 1), _TEXT_BLOCK_BYTES
    )[:, 0]
    masses[_END_SYMBOL] = n_texts + SMOOTHING
    masses[-_N_CLASSES:] += SMOOTHING
    sequences = materialize_and_release_shuffles(
        map_blocks(texts, encode_block, "symbols binary", _TEXT_BLOCK_BYTES)
    )
    frequencies = masses / masses.sum()
    hmm = HiddenMarkovModel.first_guess(frequencies, n_states, seed)
    for _ in range(n_passes):
        counts = _expected_counts(sequences, hmm, run_length)
        hmm = HiddenMarkovModel.from_counts(counts, _PRIOR_TOKENS * frequencies)
    n_distinct += n_texts > 0
    return LanguageModel(
        hmm, vocabulary, lexicon, masses, n_texts, n_words + n_texts, n_distinct
    )


def _count_words(block: pa.RecordBatch) -> Batches:
    word_counts = (
        TokenizedBlock(block["text"], LOWERCASE_ASCII_TABLE).array().value_counts()
    )
    yield pa.record_batch(word_counts.flatten(), ["word", "count"])


def _insert_end_markers(
    tokenized: TokenizedBlock, values: np.ndarray, end_marker: int
) -> np.ndarray:
    return np.insert(values, tokenized.bounds[1:], end_marker)


def _build_lexicon(vocabulary: DataFrame, max_words: int) -> _Lexicon:
    """Collect up to ``max_words`` frequent words, using a small histogram to set a count cutoff."""
    short_words = vocabulary.filter(length("word") <= _MAX_SHARED_BYTES)
    bucketed = short_words.withColumn("grade", floor(log2("count") * 16))
    cutoff, cumulative_size = -1, 0
    for bucket, bucket_size in sorted(
        bucketed.groupBy("grade").count().collect(), reverse=True
    ):
        if (cumulative_size := cumulative_size + bucket_size) > max_words:
            cutoff = bucket
            break
    top_words = bucketed.filter(col("grade") > cutoff).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    counts = top_words["count"].to_numpy()
    n_word_symbols = min(WORD_SYMBOLS, int((counts >= _MIN_SYMBOL_COUNT).sum()))
    return _Lexicon(top_words["word"].combine_chunks(), counts, n_word_symbols)


def _expected_counts(
    sequences: DataFrame, hmm: HiddenMarkovModel, run_length: int
) -> np.ndarray:
    broadcast_hmm = broadcast_with_code(sequences.sparkSession, hmm)

    def compute_block_counts(block: pa.RecordBatch) -> np.ndarray:
        symbols = np.frombuffer(
            b"".join(to_byte_strings(block["symbols"])), _SYMBOL_TYPE
        )
        lengths = pc.binary_length(block["symbols"]).to_numpy() // _SYMBOL_TYPE.itemsize
        n_runs = (lengths + run_length - 1) // run_length
        remaining = (
            lengths[lengths_to_parent_indices(n_runs)]
            - concat_ranges(0, n_runs) * run_length
        )
        return broadcast_hmm.value.expected_counts(
            symbols, np.minimum(remaining, run_length)
        )

    n_symbols, n_states = hmm.emissions.shape
    return _sum_block_matrices(
        sequences,
        compute_block_counts,
        (1 + n_states + n_symbols, n_states),
        _SYMBOL_BLOCK_BYTES,
    )


def _sum_block_matrices(
    df: DataFrame, compute_matrix, shape: Sequence[int], block_bytes: int
) -> np.ndarray:
    """Apply ``compute_matrix`` to every block and sum the results, aggregating by matrix row."""
    column_names = [f"column_{n}" for n in range(shape[1])]

    def sum_partition(batches: Batches) -> Batches:
        matrix = sum(
            map(compute_matrix, split_into_blocks(batches, block_bytes)),
            np.zeros(shape),
        )
        nonzero_rows = np.flatnonzero(matrix.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *matrix[nonzero_rows].T], ["row", *column_names]
        )

    schema = ", ".join(["row long", *(f"{name} double" for name in column_names)])
    summed = (
        map_partitions(df, sum_partition, schema)
        .groupBy("row")
        .sum(*column_names)
        .toArrow()
    )
    row_indices, *columns = (column.to_numpy() for column in summed.columns)
    total = np.zeros(shape)
    total[row_indices] = np.column_stack(columns)
    return total
