"""Linear classifiers over hashed text features, fitted on a bounded set of rows.

A row is a set of feature slots, each with a fixed value per slot. ``fit_hinge`` fits a linear
hinge-loss model by dual coordinate descent, and ``calibrate`` turns its margins into
probabilities with a two-parameter sigmoid.
"""

from __future__ import annotations

import numpy as np


def fit_hinge(
    bounds: np.ndarray, slots: np.ndarray, values: np.ndarray, target: np.ndarray, cost: np.ndarray, epochs: int = 12
) -> np.ndarray:
    """Weights (one per slot, the last one a constant's) of the linear model that minimises
    ``|w|^2 / 2 + sum(cost * max(0, 1 - target * margin))``.

    Row ``i`` has the slots ``slots[bounds[i]:bounds[i + 1]]``; slot ``s`` has value
    ``values[s]``. ``target`` is 1 or -1. Each step solves one row's dual variable exactly.
    """
    weights = np.zeros(len(values) + 1)
    rows = [slots[lo:hi] for lo, hi in zip(bounds[:-1], bounds[1:])]
    own = [values[row] for row in rows]
    square = np.array([row @ row for row in own]) + 1.0
    alpha = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            y, x, row = target[i], own[i], rows[i]
            slope = y * (weights[row] @ x + weights[-1]) - 1.0
            new = min(max(alpha[i] - slope / square[i], 0.0), cost[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y
                weights[row] += step * x
                weights[-1] += step
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return weights


def margins(bounds: np.ndarray, slots: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``weights`` summed over each row's slots, plus the constant."""
    running = np.concatenate([[0.0], np.cumsum(weights[slots])])
    return running[bounds[1:]] - running[bounds[:-1]] + weights[-1]


def calibrate(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """``(a, b)`` such that ``1 / (1 + exp(-(a * margin + b)))`` fits the 0/1 labels, by Newton
    steps on the log loss with a slight pull to ``a = 1``."""
    a, b = 1.0, 0.0
    x = np.stack([margin, np.ones(len(margin))])
    for _ in range(50):
        p = sigmoid(a * margin + b)
        gradient = x @ (p - label) + np.array([1e-2 * (a - 1.0), 1e-3 * b])
        curve = (x * (p * (1 - p))) @ x.T + np.diag([1e-2, 1e-3])
        step = np.clip(np.linalg.solve(curve, gradient), -2.0, 2.0)
        a, b = a - step[0], b - step[1]
        if np.abs(step).max() < 1e-6:
            break
    return float(a), float(b)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -500.0, 500.0)))
