"""Independent dense reference implementations for validating fitted models."""

import numpy as np
import pandas as pd


def design_matrix(df: pd.DataFrame, feature_cols) -> np.ndarray:
    return np.column_stack([df[list(feature_cols)].to_numpy(float), np.ones(len(df))])


def log_probabilities(x: np.ndarray, coefs: np.ndarray) -> np.ndarray:
    """Return the log probability of each class.

    ``coefs`` has one row per class, or a single row for class 1 with the class 0 logit fixed at zero.
    """
    logits = x @ coefs.T
    if len(coefs) == 1:
        logits = np.column_stack([np.zeros(len(x)), logits])
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def objective(x, y, coefs, weights=1.0) -> float:
    losses = -log_probabilities(x, coefs)[np.arange(len(y)), y]
    return (weights * losses).sum() + (coefs[:, :-1] ** 2).sum() / 2


def fit_reference_model(x, y, weights=1.0, n_logits=1) -> np.ndarray:
    weights = np.broadcast_to(weights, len(y))
    targets = np.eye(max(n_logits, 2))[y][:, -n_logits:]
    coefs = np.zeros((n_logits, x.shape[1]))
    l2_mask = np.ones_like(coefs)
    l2_mask[:, -1] = 0
    for _ in range(80):
        p = np.exp(log_probabilities(x, coefs))[:, -n_logits:]
        gradient = ((p - targets).T * weights) @ x + l2_mask * coefs
        covariance = (
            weights[:, None, None] * p[:, :, None] * (np.eye(n_logits) - p[:, None, :])
        )
        hessian = np.block(
            [[(x.T * pair_cov) @ x for pair_cov in row] for row in covariance.T]
        )
        step = np.linalg.lstsq(hessian + np.diag(l2_mask.ravel()), gradient.ravel())[0]
        candidates = (
            coefs - step.reshape(coefs.shape) / 4**backtrack for backtrack in range(6)
        )
        coefs = min(
            candidates, key=lambda candidate: objective(x, y, candidate, weights)
        )
    return coefs


def balanced_sample_weights(y: np.ndarray) -> np.ndarray:
    class_counts = np.bincount(y)
    return len(y) / (np.count_nonzero(class_counts) * class_counts[y])


def auc(scores: pd.Series, labels: pd.Series) -> float:
    differences = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2
