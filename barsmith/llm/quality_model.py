"""A calibrated logistic regression on hashed word and character n-grams."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from barsmith.llm.words import GOLDEN_RATIO_64, Words, extend_hashes, split_words

BUCKET_BITS = 18
MAX_CHAR_NGRAM = 4
L2_PENALTY = 0.01
# Number of distinct words per n-gram hashing batch, which keeps temporary arrays to a few MB.
WORD_BATCH_SIZE = 25_000
# Every nth row of each class is held out for probability calibration.
CALIBRATION_STRIDE = 5


class NgramFeatures:
    """Hashed word, word bigram and within-word character 2- to 4-gram counts per text, divided by its word count.

    The feature matrix is never materialized. Character n-grams depend only on the word, so they are hashed and
    summed once per distinct word.
    """

    def __init__(self, words: Words):
        self.words = words
        self.per_word = 1 / np.maximum(words.counts, 1)
        hashes = words.vocabulary_hashes()
        previous_hashes = np.roll(hashes[words.codes], 1)
        previous_hashes[words.offsets[:-1][words.counts > 0]] = 1
        self.pair_buckets = _bucket(extend_hashes(previous_hashes, hashes[words.codes]))

        self.by_entry = [(np.arange(len(hashes), dtype=np.int32), _bucket(hashes))]
        for start in range(0, len(hashes), WORD_BATCH_SIZE):
            indices, buckets = _hash_char_ngrams(
                words.vocabulary[start : start + WORD_BATCH_SIZE]
            )
            self.by_entry.append((start + indices, buckets))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the feature matrix by a vector with one weight per hash bucket."""
        vocab_size = len(self.words.vocabulary)
        vocab_scores = sum(
            np.bincount(indices, weights[buckets], vocab_size)
            for indices, buckets in self.by_entry
        )
        return (
            self.words.sum_by_text(
                vocab_scores[self.words.codes] + weights[self.pair_buckets]
            )
            * self.per_word
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """Multiply the transposed feature matrix by a vector with one value per text."""
        word_values = (values * self.per_word)[self.words.owners]
        vocab_sums = np.bincount(
            self.words.codes, word_values, len(self.words.vocabulary)
        )
        bucket_sums = (
            np.bincount(buckets, vocab_sums[indices], 1 << BUCKET_BITS)
            for indices, buckets in self.by_entry
        )
        return sum(
            bucket_sums, np.bincount(self.pair_buckets, word_values, 1 << BUCKET_BITS)
        )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights (one per hash bucket) and bias, with calibration already applied."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray) -> QualityModel:
        """Fit on a training split, then calibrate on the held-out rows with Platt scaling (Platt, 1999).

        Calibration is skipped if there are too few rows to hold out both classes. With no rows, the model predicts
        0.5 for every text.
        """
        held_out = (
            np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % CALIBRATION_STRIDE
            == 0
        )
        features = NgramFeatures(split_words(texts.filter(~held_out)))
        weights, bias = _fit_logistic_regression(
            features.times, features.transposed_times, labels[~held_out], L2_PENALTY
        )
        n_positive = labels[held_out].sum()
        n_negative = (~labels[held_out]).sum()
        if not (n_positive and n_negative):
            return cls(weights, bias)
        scores = (
            NgramFeatures(split_words(texts.filter(held_out))).times(weights)[:, None]
            + bias
        )
        smoothed_labels = np.where(
            labels[held_out], (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        (slope,), intercept = _fit_logistic_regression(
            scores.dot, scores.T.dot, smoothed_labels, 1e-6
        )
        return cls(slope * weights, slope * bias + intercept)

    def probabilities(self, words: Words) -> np.ndarray:
        """Predict the probability that each text is high quality."""
        return _sigmoid(NgramFeatures(words).times(self.weights) + self.bias)


def _hash_char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every character n-gram, with spaces marking word boundaries."""
    padded = " ".join(["", *words.to_numpy(zero_copy_only=False), ""])
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    is_space = code_points == ord(" ")
    char_to_word = np.cumsum(is_space, dtype=np.int32) - 1
    word_indices = []
    buckets = []
    ngram_hashes = code_points
    within_word = np.ones(len(code_points), bool)
    for offset in range(1, MAX_CHAR_NGRAM):
        ngram_hashes = extend_hashes(ngram_hashes[:-1], code_points[offset:])
        within_word = within_word[:-1]
        word_indices.append(char_to_word[: len(ngram_hashes)][within_word])
        buckets.append(_bucket(ngram_hashes[within_word]))
        within_word = within_word & ~is_space[offset:]
    return np.concatenate(word_indices), np.concatenate(buckets)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * GOLDEN_RATIO_64) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(scores / 2)


def _fit_logistic_regression(
    matvec: Callable, rmatvec: Callable, labels: np.ndarray, l2: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the L2-regularized log loss.

    The feature matrix ``X`` is given implicitly by ``matvec`` (``X @ v``) and ``rmatvec`` (``X.T @ v``).
    """

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        scores = matvec(params[:-1]) + params[-1]
        errors = _sigmoid(scores) - labels
        loss = (np.logaddexp(0, scores) - labels * scores).sum() + l2 / 2 * (
            weights @ weights
        )
        return loss, np.append(rmatvec(errors) + l2 * weights, errors.sum())

    solution = _minimize_lbfgs(
        loss_and_gradient, np.zeros(len(rmatvec(np.zeros(len(labels)))) + 1)
    )
    return solution[:-1], float(solution[-1])


def _minimize_lbfgs(
    loss_and_gradient: Callable, params: np.ndarray, max_steps: int = 40
) -> np.ndarray:
    """Minimize a convex loss using L-BFGS with a backtracking line search."""
    history: deque = deque(maxlen=6)
    loss, gradient = loss_and_gradient(params)
    for _ in range(max_steps):
        if (grad_norm := np.linalg.norm(gradient)) < 1e-4:
            break
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step *= (
            np.dot(*history[-1]) / (history[-1][1] @ history[-1][1])
            if history
            else 1 / grad_norm
        )
        for param_delta, grad_delta in history:
            step += (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta
        while (trial := loss_and_gradient(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if step @ (trial[1] - gradient) <= 0:
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params
