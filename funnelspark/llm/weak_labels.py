"""Weak supervision from labeling functions that vote positive (1), negative (-1) or abstain (0).

Spark counts the occurrences of each vote pattern. The size of that table is bounded by the number
of labeling functions, and the counts are sufficient statistics for expectation-maximization (EM).
"""

from dataclasses import dataclass

import numpy as np

from funnelspark.llm.arrays import row_sums

# Labeling functions are assumed to be better than chance, but never perfect.
ACCURACY_RANGE = (0.55, 0.99)
# Weight of a labeling function's prior accuracy, as a pseudocount of votes.
PRIOR_VOTES = 20
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 1000


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeling function's accuracy from vote patterns and their counts using EM.

    Assumes independent errors and a uniform class prior, so only patterns with multiple votes
    carry information about accuracy.
    """
    overlapping = np.abs(votes).sum(axis=1) > 1
    votes = votes[overlapping]
    counts = counts[overlapping]
    total_votes = counts @ np.abs(votes)
    accuracies = np.asarray(priors, float)
    for _ in range(_MAX_ITERATIONS):
        probs = posteriors(votes, accuracies)
        correct_votes = (counts * probs) @ (votes > 0) + (counts * (1 - probs)) @ (
            votes < 0
        )
        estimated = (correct_votes + PRIOR_VOTES * priors) / (total_votes + PRIOR_VOTES)
        previous = accuracies
        accuracies = estimated.clip(*ACCURACY_RANGE)
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            break
    return accuracies


def posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the posterior probability of the positive class for each vote pattern."""
    return sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class SparseFeatures:
    """A CSR sparse matrix: the `columns` and `values` of row `i` start at `offsets[i]`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        return row_sums(weights[self.columns] * self.values, self.offsets)

    def column_sums(self, row_weights: np.ndarray, num_features: int) -> np.ndarray:
        """Return the column sums, weighted by `row_weights`."""
        scaled = np.repeat(row_weights, np.diff(self.offsets)) * self.values
        return np.bincount(self.columns, scaled, num_features)


def fit_linear_scorer(
    features: SparseFeatures,
    num_features: int,
    targets: np.ndarray,
    counts: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit logistic regression to soft `targets` using Newton's method with an L2 `penalty`."""

    def compute_loss(weights: np.ndarray) -> float:
        margins = features.margins(weights)
        log_loss = counts @ (np.logaddexp(0, margins) - targets * margins)
        return log_loss + penalty / 2 * (weights @ weights)

    weights = np.zeros(num_features)
    loss = compute_loss(weights)
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features.margins(weights))
        gradient = (
            features.column_sums(counts * (probs - targets), num_features)
            + penalty * weights
        )
        step = _newton_step(features, counts * probs * (1 - probs), gradient, penalty)
        # Twice the predicted loss reduction, in units of one example's log-likelihood.
        if step @ gradient < 0.01:
            break
        while (new_loss := compute_loss(weights - step)) > loss:
            step /= 2
        weights, loss = weights - step, new_loss
    return weights


def _newton_step(
    features: SparseFeatures,
    curvatures: np.ndarray,
    gradient: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Approximately solve `Hessian @ step = gradient` with the conjugate gradient method."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    while (residual_norm_sq := residual @ residual) > 1e-3 * (gradient @ gradient):
        hessian_product = features.column_sums(
            curvatures * features.margins(direction), len(gradient)
        )
        hessian_product = hessian_product + penalty * direction
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step
