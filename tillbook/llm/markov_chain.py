"""The forward-backward algorithm for a hidden Markov model, vectorized across sequences.

Forward probabilities are rescaled to sum to 1 at every step (Rabiner, 1989), which prevents
underflow at any sequence length. The product of the scale factors is the exact sequence likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets

_INITIAL_SELF_TRANSITION_PROB = 0.98
_TRANSITION_PRIOR = 0.1


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A hidden Markov model with discrete emissions.

    Probabilities are indexed as ``initial[state]``, ``transitions[from, to]`` and
    ``emissions[symbol, state]``. Sequences are passed concatenated in ``symbols``, along with their
    ``lengths``, which must all be positive.
    """

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def first_guess(
        cls, frequencies: np.ndarray, n_states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialize a model with high self-transition probabilities and random emissions.

        Each state's emission distribution is a random perturbation of the symbol ``frequencies``.
        """
        noise = np.random.default_rng(seed).lognormal(size=(len(frequencies), n_states))
        uniform = np.full(n_states, 1 / n_states)
        transitions = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) * uniform
        )
        return cls(
            uniform, transitions, _normalise(frequencies[:, None] * noise, axis=0)
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, emission_prior: np.ndarray
    ) -> HiddenMarkovModel:
        """Estimate a smoothed model from summed :meth:`expected_counts` (the M-step)."""
        transitions, emission_counts = np.split(counts, [1 + counts.shape[1]])
        transitions = _normalise(transitions + _TRANSITION_PRIOR, axis=1)
        return cls(
            transitions[0],
            transitions[1:],
            _normalise(emission_counts + emission_prior[:, None], axis=0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalized over all state paths."""
        order = np.argsort(-lengths, kind="stable")
        totals = np.zeros(len(lengths))
        for *_, scales in self._forward(symbols, lengths, order):
            totals[: len(scales)] += np.log10(scales[:, 0])
        return totals[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute the expected initial-state, transition and emission counts (the E-step).

        The counts are stacked vertically in that order, with one column per state.
        """
        n_symbols, n_states = self.emissions.shape
        steps = list(
            self._forward(symbols, lengths, np.argsort(-lengths, kind="stable"))
        )
        transition_weights = np.zeros((n_states, n_states))
        weighted_backward = np.zeros((0, n_states))
        observations, posteriors = [], []
        while steps:
            step_symbols, forward, scales = steps.pop()
            transition_weights += (
                forward[: len(weighted_backward)].T @ weighted_backward
            )
            backward = np.ones_like(forward)
            backward[: len(weighted_backward)] = weighted_backward @ self.transitions.T
            weighted_backward = (
                self.emissions.take(step_symbols, axis=0) * backward / scales
            )
            observations.append(step_symbols)
            posteriors.append((forward * backward).T.copy())
        observations = np.concatenate(observations, dtype=np.intp)
        emission_counts = [
            np.bincount(observations, weights, n_symbols)
            for weights in np.hstack(posteriors)
        ]
        initial_counts = posteriors[-1].sum(axis=1)
        return np.vstack(
            [
                initial_counts,
                transition_weights * self.transitions,
                np.column_stack(emission_counts),
            ]
        )

    def _forward(
        self, symbols: np.ndarray, lengths: np.ndarray, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the symbols, forward probabilities and scales of the active sequences at each step.

        ``order`` must sort the sequences by descending length.
        """
        starts = lengths_to_offsets(lengths)[order]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        predicted = self.initial[None, :]
        ones = np.ones((len(self.initial), 1))
        for step, n_active in enumerate(active_counts.tolist()):
            step_symbols = symbols[step:].take(starts[:n_active])
            forward = self.emissions.take(step_symbols, axis=0)
            forward *= predicted[:n_active]
            scales = forward.dot(ones)
            forward /= scales
            yield step_symbols, forward, scales
            predicted = forward.dot(self.transitions)


def _normalise(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
