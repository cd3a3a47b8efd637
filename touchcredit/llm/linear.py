"""Hashed linear text models: feature hashing, logistic regression and calibration with numpy.

Features are words, word pairs and runs of four bytes, hashed into a fixed
number of weights. A text's feature values are its relative frequencies per
kind, so long and short texts score alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from touchcredit.llm.words import Texts, mix, ngrams

#: Weights of a model, a third each for the three kinds of features.
BITS = 16
KINDS = 3


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, weight number and value of every feature occurrence."""
    starts, ends, owner = texts.words()
    words = texts.hasher()(starts, ends)
    pairs, first = ngrams(words, owner, 2)
    data = texts.data.astype(np.uint32)
    runs = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24 if len(data) > 3 else np.zeros(0, np.uint32)
    runs = (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    runs_owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))[: len(runs)]
    found = [(owner, words >> np.uint64(64 - BITS)), (owner[first], pairs >> np.uint64(64 - BITS)), (runs_owner, runs)]
    values = []
    for who, _ in found:
        values.append((1.0 / np.maximum(1, np.bincount(who, minlength=len(texts))))[who].astype(np.float32))
    return (np.concatenate([who for who, _ in found]),
            np.concatenate([at.astype(np.int64) + (k << BITS) for k, (_, at) in enumerate(found)]), np.concatenate(values))


@dataclass
class LinearModel:
    """Weights with a calibrated logistic output."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def margin(self, texts: Texts) -> np.ndarray:
        who, at, value = features(texts)
        return np.bincount(who, self.weights[at] * value, len(texts))

    def probability(self, texts: Texts) -> np.ndarray:
        """Between 0 and 1 for every text, also for empty ones."""
        return logistic(self.slope * self.margin(texts) + self.intercept)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(batches: list[Texts], targets: np.ndarray, steps: int = 80, rate: float = 0.5, decay: float = 1e-5) -> LinearModel:
    """Fit to targets between 0 and 1 in the order of the texts.

    Every fourth text is left out of the weights and calibrates the output.
    """
    rows, columns, values, start = [], [], [], 0
    for texts in batches:
        who, at, value = features(texts)
        key, where = np.unique(who * (KINDS << BITS) + at, return_inverse=True)
        rows.append(key // (KINDS << BITS) + start)
        columns.append(key % (KINDS << BITS))
        values.append(np.bincount(where, value))
        start += len(texts)
    row, column, value = np.concatenate(rows), np.concatenate(columns), np.concatenate(values)
    held = np.arange(start) % 4 == 3
    learnt = ~held if start >= 8 else np.ones(start, bool)
    used = learnt[row]
    row, column, value, every = row[used], column[used], value[used], (row, column, value)
    weights, squares, bias = np.zeros(KINDS << BITS), np.full(KINDS << BITS, 1e-8), 0.0
    for _ in range(steps):
        error = np.where(learnt, logistic(np.bincount(row, weights[column] * value, start) + bias) - targets, 0) / learnt.sum()
        gradient = np.bincount(column, error[row] * value, KINDS << BITS) + decay * weights
        squares += gradient**2
        weights -= rate * gradient / np.sqrt(squares)
        bias -= rate * error.sum()
    margin = np.bincount(every[0], weights[every[1]] * every[2], start)
    judged = held if held.any() and start >= 8 else learnt
    slope, intercept = calibrate(margin[judged], targets[judged], 1.0, bias)
    return LinearModel(weights.astype(np.float32), slope, intercept)


def calibrate(margin: np.ndarray, targets: np.ndarray, slope: float = 1.0, intercept: float = 0.0) -> tuple[float, float]:
    """Slope and intercept of the logistic curve that fits best, by Newton's method with a weak prior."""
    x = np.stack([margin, np.ones(len(margin))], 1)
    at, prior = np.array([slope, intercept]), np.array([slope, intercept])
    for _ in range(50):
        p = logistic(x @ at)
        slopes = x.T @ (p - targets) + 1e-2 * (at - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slopes)
        at = at - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(at[0], 1e-6)), float(at[1])
