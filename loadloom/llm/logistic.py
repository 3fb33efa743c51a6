"""In-memory logistic regression for small training sets that Spark has already aggregated or sampled."""

import numpy as np

_MAX_NEWTON_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(
    weights: np.ndarray, features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> float:
    """Return the negative log-likelihood of the labels. `weights[0]` is the intercept."""
    logits = weights[0] + features @ weights[1:]
    return counts @ (np.logaddexp(0, logits) - labels * logits)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit by Newton's method and return the intercept, then one weight per feature. `counts` are sample weights.

    The L2 `penalty` also applies to the intercept, so all weights stay finite for separable, single-class or empty data.
    """
    design_matrix = np.column_stack([np.ones(len(features)), features])

    def regularized_loss(weights: np.ndarray) -> float:
        return (
            log_loss(weights, features, labels, counts)
            + penalty * weights @ weights / 2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * (counts * probs * (1 - probs))
        ) @ design_matrix + penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (counts * (labels - probs)) - penalty * weights
        )
        while regularized_loss(weights + step) > regularized_loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights
