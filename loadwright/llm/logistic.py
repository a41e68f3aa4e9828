"""Logistic regression on a sample of bounded size, giving plain arrays that a task can apply."""

import numpy as np

SPARSE_STEPS = 1_000


def logistic(odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(odds / 2)


def fit_dense(features: np.ndarray, outcomes: np.ndarray, ridge: float) -> np.ndarray:
    """For a few columns, by damped Newton steps."""
    coefficients = np.zeros(features.shape[1])
    penalty = ridge * np.eye(features.shape[1])
    for _ in range(100):
        chances = logistic(features @ coefficients)
        gradient = features.T @ (outcomes - chances) - penalty @ coefficients
        curvature = (features.T * chances * (1 - chances)) @ features + penalty
        step = np.linalg.solve(curvature, gradient)
        coefficients += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return coefficients


def fit_sparse(
    entries: tuple[np.ndarray, np.ndarray, np.ndarray],
    outcomes: np.ndarray,
    lowest: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """For `entries` of row, column and value, with each coefficient at least its `lowest`.

    Takes accelerated projected gradient steps, each column's as long as its curvature allows.
    """
    rows, columns, values = entries

    def by_row(terms: np.ndarray) -> np.ndarray:
        return np.bincount(rows, terms, len(outcomes))

    def by_column(terms: np.ndarray) -> np.ndarray:
        return np.bincount(columns, terms, len(lowest))

    curvature = by_column(np.abs(values) * by_row(np.abs(values))[rows]) / 4 + ridge
    coefficients = ahead = np.zeros(len(lowest))
    for step in range(SPARSE_STEPS):
        errors = logistic(by_row(values * ahead[columns])) - outcomes
        gradient = by_column(values * errors[rows]) + ridge * ahead
        before = coefficients
        coefficients = np.maximum(ahead - gradient / curvature, lowest)
        ahead = coefficients + step / (step + 3) * (coefficients - before)
    return coefficients
