"""Logistic regression on a few features, fitted exactly by Newton's method."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, positive: np.ndarray, ridge: float = 0.001, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last one is the intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.full(design.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(design.shape[1])
    for _ in range(rounds):
        chance = logistic(design @ weights)
        slope = design.T @ (chance - positive) + penalty * weights
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-3:
            break
    return weights


def logistic(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -40, 40)))
