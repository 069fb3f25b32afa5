"""Logistic regression for mapping a few features per text to a probability."""

import numpy as np

NEWTON_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(np.asarray(logits, float) / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1e-4
) -> np.ndarray:
    """Fit logistic regression weights by Newton's method. Platt's target smoothing handles separable classes."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + l2_penalty * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        hessian = features.T * (
            predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (predicted - targets) + l2_penalty * weights
        )
        weights = min(
            (weights - step * step_size for step_size in (1, 0.3, 0.1, 0)), key=loss
        )
    return weights
