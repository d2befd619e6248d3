"""Train a classifier from labeling function votes, with few or no true labels (Ratner et al. 2016).

All functions operate on patterns: distinct combinations of votes and features, each weighted by its
candidate count. The number of patterns is independent of corpus size.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.network import sigmoid

# Prior accuracy of a labeling function, and the weight of that prior as a pseudo-count.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 10
MAX_ACCURACY = 0.99
EM_STEPS = 200
NEWTON_STEPS = 200
RIDGE = 0.01


def estimate_accuracies(
    votes: np.ndarray, true_labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate each labeling function's accuracy when it votes, by expectation-maximisation.

    Votes are 1, -1, or 0 to abstain. `true_labels` is 1 or 0 where known, and NaN elsewhere.
    Accuracies are clipped to at least 0.5 to rule out the symmetric solution with flipped labels.
    """
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    total_votes = counts @ np.abs(votes) + PRIOR_VOTES
    for _ in range(EM_STEPS):
        posterior = _compute_soft_labels(votes, true_labels, accuracies)
        correct_votes = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        accuracies = (
            (correct_votes + PRIOR_ACCURACY * PRIOR_VOTES) / total_votes
        ).clip(0.5, MAX_ACCURACY)
    return accuracies


def fit_classifier(
    inputs: np.ndarray,
    true_labels: np.ndarray,
    counts: np.ndarray,
    accuracies: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression weights to soft labels. `inputs` holds the votes, then any features.

    A soft label is the true label where known, otherwise the posterior given the votes. Weights are
    regularized toward the accuracies' log-odds, so low-coverage labeling functions keep their weight.
    """
    soft_labels = _compute_soft_labels(
        inputs[:, : len(accuracies)], true_labels, accuracies
    )
    sample_weights = counts / (counts.sum() + PRIOR_VOTES)
    weights = prior = np.pad(
        _log_odds(accuracies), (0, inputs.shape[1] - len(accuracies))
    )
    # Use an upper bound on the Hessian so that Newton steps cannot overshoot.
    hessian_bound = (inputs.T * sample_weights) @ inputs / 4 + RIDGE * np.eye(
        len(prior)
    )
    for _ in range(NEWTON_STEPS):
        gradient = (
            sample_weights * (sigmoid(inputs @ weights) - soft_labels)
        ) @ inputs + RIDGE * (weights - prior)
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return weights


def _compute_soft_labels(
    votes: np.ndarray, true_labels: np.ndarray, accuracies: np.ndarray
) -> np.ndarray:
    return np.where(
        np.isnan(true_labels), sigmoid(votes @ _log_odds(accuracies)), true_labels
    )


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
