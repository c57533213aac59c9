"""Small logistic models fitted on bounded samples, as plain arrays."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12,
                 times: np.ndarray | float = 1.0) -> np.ndarray:
    """Weights that minimise the logistic loss plus half ``penalty`` times their squares, by
    Newton steps. Each row counts ``times`` times. Without rows all weights are 0."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps if len(x) else 0):
        p = sigmoid(x @ weights)
        slope = x.T @ (times * (p - y)) + penalty * weights
        curve = (x * (times * p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1])
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights
