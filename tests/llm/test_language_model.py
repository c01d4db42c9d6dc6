"""Test the hidden Markov language model against brute-force path sums and unigram counts."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    lower_ascii,
    build_edge_case_corpus,
    generate_text,
    read_stored_texts,
    split_words,
)
from tillbook.llm.language_model import train_language_model
from tillbook.llm.markov_chain import HiddenMarkovModel
from tillbook.llm.queries import language_model_scores

SEQUENCES = [[0, 1, 3], [2], [3, 3, 1, 0, 2], [1, 0, 0]]
SYMBOLS = np.concatenate(SEQUENCES)
LENGTHS = np.array([len(s) for s in SEQUENCES])


@pytest.fixture
def chain():
    dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkovModel(
        dirichlet([1] * 3), dirichlet([1] * 3, size=3), dirichlet([1] * 4, size=3).T
    )


def path_probabilities(hmm, sequence) -> dict[tuple, float]:
    return {
        path: hmm.initial[path[0]]
        * math.prod(hmm.transitions[step] for step in pairwise(path))
        * math.prod(hmm.emissions[pair] for pair in zip(sequence, path))
        for path in product(range(3), repeat=len(sequence))
    }


def tokenize(text):
    return [*split_words(lower_ascii(text)), None]


def round_rows(rows) -> Counter:
    return Counter(
        tuple(round(v, 4) if isinstance(v, float) else v for v in row) for row in rows
    )


def test_forward_algorithm_matches_sum_over_all_paths(chain):
    expected = [
        math.log10(sum(path_probabilities(chain, s).values())) for s in SEQUENCES
    ]
    assert chain.log10_likelihoods(SYMBOLS, LENGTHS) == pytest.approx(expected)


def test_expected_counts_weight_paths_by_posterior_probability(chain):
    expected = np.zeros((1 + 3 + 4, 3))
    for sequence in SEQUENCES:
        paths = path_probabilities(chain, sequence)
        for path, probability in paths.items():
            rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(expected, (rows, path * 2), probability / sum(paths.values()))
    assert chain.expected_counts(SYMBOLS, LENGTHS) == pytest.approx(expected)


def test_em_steps_never_decrease_likelihood(chain):
    symbols = np.tile(SYMBOLS, 200)
    lengths = np.tile(LENGTHS, 200)
    log_likelihoods = []
    for _ in range(8):
        log_likelihoods.append(chain.log10_likelihoods(symbols, lengths).sum())
        chain = HiddenMarkovModel.from_counts(
            chain.expected_counts(symbols, lengths), np.full(4, 1e-3)
        )
    assert log_likelihoods == sorted(log_likelihoods)


def test_job_reports_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_root, target
):
    rows = [*read_stored_texts(data_root / "sf0.01"), *build_edge_case_corpus()]
    create_documents_df(spark, rows).write.parquet(f"{target}/documents.parquet")

    def is_held_out(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0

    counts = Counter(
        t for doc_id, text in rows if not is_held_out(doc_id) for t in tokenize(text)
    )
    n_tokens = counts.total()
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((n + 0.1) / (n_tokens + 0.1 * (len(counts) + 1)))
            for n in token_counts
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(token_counts),
                sum(map(bool, token_counts)),
                n_tokens,
                base_score,
            )
        )
    scores = language_model_scores(spark, target).collect()
    assert round_rows(score[:-1] for score in scores) == round_rows(expected)
    assert all(-math.inf < score.score < 0 for score in scores)
    held_out_scores = [score for score in scores if score.held_out]
    assert sum(s.score - s.base_score for s in held_out_scores) > 0.1 * sum(
        s.n_tokens for s in held_out_scores
    )


def test_training_does_not_depend_on_partitioning(spark, scattered):
    rows = [(n, generate_text(n, 300, "abc" if n % 2 else "xyz")) for n in range(30)]
    coalesced_df = create_documents_df(spark, rows).coalesce(1)
    repartitioned_df = create_documents_df(scattered, rows).repartition(5)
    first, second = (
        train_language_model(docs, n_passes=2).chain
        for docs in (coalesced_df, repartitioned_df)
    )
    assert first.transitions == pytest.approx(second.transitions)
    assert np.allclose(first.emissions, second.emissions)


def test_rare_words_score_the_same_whether_joined_or_broadcast(scattered):
    docs = create_documents_df(scattered, build_edge_case_corpus(300))
    train_df = docs.filter("doc_id < 30")
    models = [
        train_language_model(train_df, n_passes=1, shared_words=n)
        for n in (200, 10_000)
    ]
    assert len(models[0].lexicon.words) <= 200 < len(models[1].lexicon.words)
    assert round_rows(models[0].score(docs).collect()) == round_rows(
        models[1].score(docs).collect()
    )


def test_text_probabilities_sum_to_approximately_one(spark):
    train_df = create_documents_df(
        spark, [(n, ["", "a", "b", "", "a b"][n % 5]) for n in range(20_000)]
    )
    model = train_language_model(train_df, n_states=2, n_passes=2)
    texts = [" ".join(words) for n in range(9) for words in product("ab", repeat=n)]
    scores = model.score(create_documents_df(spark, list(enumerate(texts)))).collect()
    assert 0.98 < sum(10**score.score for score in scores) <= 1


def test_empty_tables(spark):
    model = train_language_model(create_documents_df(spark, []), n_passes=1)
    assert model.score(create_documents_df(spark, [])).isEmpty()
    score = model.score(create_documents_df(spark, [(1, "never seen")])).first()
    assert (score.n_tokens, score.n_known, round(score.base_score, 9)) == (3, 0, 0)
    assert -math.inf < score.score < 0
