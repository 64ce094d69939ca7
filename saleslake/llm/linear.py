"""Small linear models, fitted on bounded samples in the driver."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_logistic(
    x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 300, balanced: bool = False
) -> np.ndarray:
    """Weights, the intercept last, that minimise mean logistic loss plus a squared penalty.

    With ``balanced`` both classes count alike however many rows they have.

    Accelerated gradient descent; the step follows from the largest singular
    value of the inputs, so it needs no tuning.
    """
    x = np.column_stack((x, np.ones(len(x), x.dtype)))
    weight = np.full(len(x), 1 / len(x), x.dtype)
    if balanced and 0 < y.mean() < 1:
        weight = np.where(y > 0.5, 0.5 / y.sum(), 0.5 / (1 - y).sum()).astype(x.dtype)
    v = np.ones(x.shape[1], x.dtype)
    for _ in range(20):
        v = x.T @ (weight * (x @ v))
        v /= max(float(np.linalg.norm(v)), 1e-30)
    largest = float(weight @ (x @ v) ** 2)
    rate = 1 / (0.25 * 1.1 * largest + penalty)
    shrink = np.full(x.shape[1], penalty, x.dtype)
    shrink[-1] = 0
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for k in range(steps):
        new = (ahead - rate * (x.T @ (weight * (sigmoid(x @ ahead) - y)) + shrink * ahead)).astype(x.dtype)
        ahead = new + (k / (k + 3)) * (new - w)
        w = new
    return w
