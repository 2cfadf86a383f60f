"""Small models that are fitted where a job starts, on bounded tables."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray | float = 1.0, steps: int = 50) -> np.ndarray:
    """Ridge logistic regression by Newton's method; ``y`` may be probabilities. The last coefficient is the intercept."""
    a, weights = np.column_stack([x, np.ones(len(x))]), np.ones(len(x)) * weights
    beta = np.zeros(a.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ beta, -30, 30)))
        gradient = a.T @ (weights * (p - y)) + 1e-2 * beta
        step = np.linalg.solve((a * (weights * p * (1 - p))[:, None]).T @ a + 1e-2 * np.eye(len(beta)), gradient)
        beta = beta - np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-8:
            break
    return beta
