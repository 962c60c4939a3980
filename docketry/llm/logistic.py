"""Logistic regression on a small table of examples or weighted feature patterns."""

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that avoids overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray | float = 0.0,
    ridge: float = 0.1,
) -> np.ndarray:
    """Fit coefficients to targets in [0, 1] using Newton's method. Include a column of ones for an intercept.

    L2 regularisation shrinks the coefficients towards ``prior``. A feature absent from all examples keeps its prior.
    """

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        deviation = coefficients - prior
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + ridge / 2 * deviation @ deviation
        )

    coef = np.zeros(features.shape[1])
    for _ in range(100):
        predicted = sigmoid(features @ coef)
        gradient = features.T @ (weights * (predicted - targets)) + ridge * (
            coef - prior
        )
        hessian = (
            features.T * (weights * predicted * (1 - predicted))
        ) @ features + ridge * np.eye(len(coef))
        step = np.linalg.solve(hessian, gradient)
        while loss(coef - step) > loss(coef):
            step /= 2
        coef -= step
        if np.abs(step).max() < 1e-8:
            break
    return coef
