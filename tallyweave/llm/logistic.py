"""In-memory logistic regression for the small training sets used by this package's models."""

import numpy as np

_MAX_STEPS, _TOLERANCE = 50, 1e-4


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression with Newton's method and return the coefficients and intercept.

    ``targets`` may be probabilities. The intercept is lightly regularized so it stays finite if all targets are equal.
    """
    features = np.column_stack([features, np.ones(len(features))])
    penalties = np.append(np.full(features.shape[1] - 1, l2_penalty), 0.01)

    def compute_loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        return (
            sample_weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + penalties @ coefficients**2 / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        probabilities = sigmoid(features @ coefficients)
        gradient = (
            sample_weights * (probabilities - targets)
        ) @ features + penalties * coefficients
        weighted_features = (
            features
            * np.sqrt(sample_weights * probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            weighted_features.T @ weighted_features + np.diag(penalties), gradient
        )
        if step @ gradient < _TOLERANCE:
            break
        current_loss = compute_loss(coefficients)
        while compute_loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step
    return coefficients[:-1], float(coefficients[-1])
