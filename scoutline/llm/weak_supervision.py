"""Weak supervision: train a classifier from labeler votes, without ground-truth labels.

The inputs are distinct vote vectors and their counts, pre-aggregated in Spark.
"""

from __future__ import annotations

import numpy as np

# Prior labeler accuracy, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTE_COUNT = 10

# Labeler errors are correlated, so agreement overestimates accuracy. These bounds keep any single
# vote, or any kind's base rate, from dominating the prediction.
RELIABILITY_RANGE = (0.6, 0.97)
BASE_RATE_RANGE = (0.25, 0.75)

_MAX_STEPS = 500
_TOLERANCE = 1e-10


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(score: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(score / 2)) / 2


def estimate_reliabilities(
    votes: np.ndarray, kinds: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it does not abstain, and each kind's positive rate.

    Fits the Dawid-Skene (1979) model by expectation-maximisation. ``votes`` has one column per
    labeler, and ``kinds`` has one 0/1 indicator column per kind.
    """
    reliability = np.full(votes.shape[1], PRIOR_RELIABILITY)
    base_rate = np.full(kinds.shape[1], 0.5)
    for _ in range(_MAX_STEPS):
        posterior = _sigmoid(votes @ _logit(reliability) + kinds @ _logit(base_rate))
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        n_votes = counts @ (votes != 0)
        prev_params = np.append(reliability, base_rate)
        reliability = (n_correct + PRIOR_VOTE_COUNT * PRIOR_RELIABILITY) / (
            n_votes + PRIOR_VOTE_COUNT
        )
        reliability = reliability.clip(*RELIABILITY_RANGE)
        n_positive = (counts * posterior) @ kinds + PRIOR_VOTE_COUNT / 2
        base_rate = (n_positive / (counts @ kinds + PRIOR_VOTE_COUNT)).clip(
            *BASE_RATE_RANGE
        )
        if np.abs(np.append(reliability, base_rate) - prev_params).max() < _TOLERANCE:
            break
    return reliability, base_rate


def train_on_soft_labels(
    votes: np.ndarray,
    kinds: np.ndarray,
    features: np.ndarray,
    counts: np.ndarray,
    reliability: np.ndarray,
    base_rate: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression on soft labels and return the vote, kind and feature weights.

    The data is augmented with copies of each row that mask one vote at a time. This forces the
    classifier to learn from the features, so it can predict when a labeler abstains. The weights
    are regularised towards the plain weighted vote, and equal it if the corpus has no candidates.
    """
    prior_weights = np.concatenate(
        (_logit(reliability), _logit(base_rate), np.zeros(features.shape[1]))
    )
    inputs = np.hstack((votes, kinds, features))
    n_labelers = votes.shape[1]
    masked = [
        inputs * (np.arange(len(prior_weights)) != labeler)
        for labeler in range(n_labelers)
    ]
    augmented = np.vstack((inputs, *masked))
    labels = np.tile(_sigmoid(inputs @ prior_weights), n_labelers + 1)
    sample_weights = np.concatenate((counts, np.tile(counts / n_labelers, n_labelers)))
    sample_weights = sample_weights / (counts.sum() + PRIOR_VOTE_COUNT)

    # Using a fixed upper bound on the Hessian guarantees that every step decreases the loss.
    l2_penalty = 0.01
    hessian_bound = (
        augmented.T * sample_weights
    ) @ augmented / 4 + l2_penalty * np.eye(len(prior_weights))
    weights = prior_weights
    for _ in range(_MAX_STEPS):
        errors = sample_weights * (_sigmoid(augmented @ weights) - labels)
        step = np.linalg.solve(
            hessian_bound, errors @ augmented + l2_penalty * (weights - prior_weights)
        )
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
