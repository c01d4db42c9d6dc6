"""Calibrated logistic regression on sparse binary features, fitted to a bounded training set."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import lengths_to_parent_indices

MAX_FEATURES = 256

_N_FOLDS = 4
# G-test critical value: a feature independent of the label exceeds it with p of about 1/20,000.
_MIN_G_STATISTIC = 16.5
_L1_PENALTY = 0.5
_L2_PENALTY = 0.5
_CALIBRATION_L2_PENALTY = 0.1
_MAX_SWEEPS = 40
_SWEEPS_BETWEEN_RETRIES = 10
_TOLERANCE = 1e-3


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with the logistic (sigmoid) function."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class Classifier:
    """A linear classifier whose log-odds are the bias plus the weights of a row's features."""

    features: pa.Array
    weights: np.ndarray
    bias: float

    def log_odds(self, rows: pa.ListArray) -> np.ndarray:
        feature_indices = pc.index_in(rows.flatten(), self.features)
        row_indices = pc.filter(
            lengths_to_parent_indices(rows.value_lengths().to_numpy()),
            feature_indices.is_valid(),
        )
        weights = self.weights[feature_indices.drop_null().to_numpy()]
        return self.bias + np.bincount(row_indices.to_numpy(), weights, len(rows))


def fit_calibrated(
    rows: pa.ListArray, labels: np.ndarray, n_calibration: int
) -> tuple[Classifier, np.ndarray]:
    """Return a calibrated classifier and the out-of-fold log-odds of its calibration rows.

    All rows are used for training, but only the first ``n_calibration`` are used for calibration.
    """
    training_set = _TrainingSet(rows, labels)
    folds = np.full(len(rows), -1)
    folds[np.argsort(labels[:n_calibration], kind="stable")] = (
        np.arange(n_calibration) % _N_FOLDS
    )
    out_of_fold_scores = np.zeros(n_calibration)
    for fold in range(_N_FOLDS):
        held_out = np.flatnonzero(folds == fold)
        out_of_fold_scores[held_out] = training_set.fit(folds != fold).log_odds(
            rows.take(held_out)
        )
    (slope,), intercept = calibrate(out_of_fold_scores[:, None], labels[:n_calibration])
    uncalibrated = training_set.fit(np.ones(len(rows), bool))
    calibrated = Classifier(
        uncalibrated.features,
        slope * uncalibrated.weights,
        slope * uncalibrated.bias + intercept,
    )
    return calibrated, slope * out_of_fold_scores + intercept


def calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that map score columns to log-odds by Platt scaling (Platt, 1999).

    Weights are non-negative, so a score that is inversely related to the label is treated as noise
    and gets a weight of 0.
    """
    n_pos = labels.sum()
    smoothed_labels = np.where(
        labels, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
    )
    means = scores.sum(axis=0) / max(len(scores), 1)
    columns = [(slice(None), column) for column in (scores - means).T]
    weights, bias = _fit_logistic(columns, smoothed_labels, 0, _CALIBRATION_L2_PENALTY)
    return weights, bias - (weights * means).sum()


class _TrainingSet:
    def __init__(self, rows: pa.ListArray, labels: np.ndarray) -> None:
        encoded = rows.flatten().dictionary_encode()
        self._features = encoded.dictionary
        self._codes = encoded.indices.to_numpy()
        self._owners = lengths_to_parent_indices(rows.value_lengths().to_numpy())
        self._labels = labels

    def fit(self, train_mask: np.ndarray) -> Classifier:
        """Select the most informative features by G-test and fit a classifier on the masked rows.

        Features are scaled by their log-count ratio, so stronger predictors are regularized less.
        """
        pos_mask = train_mask & self._labels
        neg_mask = train_mask & ~self._labels
        pos_counts, neg_counts = (
            np.bincount(
                self._codes[class_mask[self._owners]], minlength=len(self._features)
            )
            for class_mask in (pos_mask, neg_mask)
        )
        candidates = np.flatnonzero(pos_counts + neg_counts > 1)
        g_scores = _g_statistic(
            pos_counts[candidates],
            neg_counts[candidates],
            pos_mask.sum(),
            neg_mask.sum(),
        )
        top_indices = np.argsort(-g_scores, kind="stable")[:MAX_FEATURES]
        selected = candidates[top_indices[g_scores[top_indices] >= _MIN_G_STATISTIC]]
        ratios = (pos_counts[selected] + 0.5) / (neg_counts[selected] + 0.5)
        scales = np.log(ratios * (neg_mask.sum() + 1) / (pos_mask.sum() + 1))

        feature_to_column = np.full(len(self._features), -1, np.int16)
        feature_to_column[selected] = np.arange(len(selected))
        entries = np.flatnonzero(
            (feature_to_column >= 0)[self._codes] & train_mask[self._owners]
        )
        column_indices = feature_to_column[self._codes[entries]]
        row_indices = (np.cumsum(train_mask) - 1)[self._owners[entries]][
            np.argsort(column_indices, kind="stable")
        ]
        rows_by_column = np.split(
            row_indices, np.cumsum(pos_counts[selected] + neg_counts[selected])
        )
        columns = list(zip(rows_by_column, scales))
        weights, bias = _fit_logistic(
            columns, self._labels[train_mask], _L1_PENALTY, _L2_PENALTY
        )
        nonzero = weights > 0
        return Classifier(
            self._features.take(selected[nonzero]), (weights * scales)[nonzero], bias
        )


def _g_statistic(
    pos_counts: np.ndarray, neg_counts: np.ndarray, n_pos: int, n_neg: int
):
    def log_likelihood(a, b):
        return sum(n * np.log(np.maximum(n, 1) / np.maximum(a + b, 1)) for n in (a, b))

    split_log_likelihood = log_likelihood(pos_counts, neg_counts) + log_likelihood(
        n_pos - pos_counts, n_neg - neg_counts
    )
    return 2 * (split_log_likelihood - log_likelihood(n_pos, n_neg))


def _fit_logistic(
    columns: list[tuple], targets: np.ndarray, l1_penalty: float, l2_penalty: float
):
    """Fit non-negative, elastic-net regularized weights and a bias by coordinate descent.

    Each column is a sparse ``(row_indices, values)`` pair of its nonzero entries. Columns with a
    weight of 0 are only revisited every ``_SWEEPS_BETWEEN_RETRIES`` sweeps.
    """
    weights, bias = np.zeros(len(columns)), 0.0
    log_odds = np.zeros(len(targets))

    def newton_step(row_indices, values, gradient: float, hessian: float) -> float:
        predicted = probability(log_odds[row_indices])
        gradient += (values * (predicted - targets[row_indices])).sum()
        hessian += (values**2 * predicted * (1 - predicted)).sum()
        # Clip the step: the quadratic approximation only holds for log-odds changes up to about 1.
        max_step = 1 / np.max(np.abs(values), initial=1)
        return min(max(-gradient / hessian, -max_step), max_step)

    for sweep in range(_MAX_SWEEPS):
        steps = [newton_step(slice(None), 1.0, _TOLERANCE * bias, _TOLERANCE)]
        bias, log_odds = bias + steps[0], log_odds + steps[0]
        for column_index in np.flatnonzero(
            (weights > 0) | (sweep % _SWEEPS_BETWEEN_RETRIES == 0)
        ):
            row_indices, values = columns[column_index]
            step = newton_step(
                row_indices,
                values,
                l1_penalty + l2_penalty * weights[column_index],
                l2_penalty,
            )
            if step := max(step, -weights[column_index]):
                weights[column_index] += step
                log_odds[row_indices] += step * values
                steps.append(step)
        if max(map(abs, steps)) < _TOLERANCE:
            break
    return weights, bias
