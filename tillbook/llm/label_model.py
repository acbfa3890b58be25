"""Weak supervision: estimate labeler reliabilities by expectation-maximisation, then train a classifier.

Candidates with identical votes and features are aggregated into one row with a count. The number of rows
is therefore bounded by the labelers and features, regardless of corpus size.
"""

import numpy as np

# Prior on labeler accuracy, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY = 0.85
_PRIOR_VOTES = 20
# Assume labelers are better than chance but never perfect. The lower bound also makes the classes identifiable.
_RELIABILITY_RANGE = (0.55, 0.995)
_MASKED_VOTE_WEIGHT = 0.1
_L2_PENALTY = 5.0
_TOLERANCE = 1e-9


def log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def compute_posteriors(
    votes: np.ndarray, reliabilities: np.ndarray, prior: float
) -> np.ndarray:
    """Return the probability that each row is positive, given independent votes of 1, -1 or 0 (abstain)."""
    return sigmoid(log_odds(prior) + votes @ log_odds(reliabilities))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: float, max_iter: int = 1000
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, using only agreement between labelers."""
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    # Ignore rows with a single vote, since they carry no information about agreement.
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    for _ in range(max_iter):
        posteriors = compute_posteriors(votes, reliabilities, prior)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        estimate = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ np.abs(votes) + _PRIOR_VOTES
        )
        reliabilities, previous = np.clip(estimate, *_RELIABILITY_RANGE), reliabilities
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def train_classifier(
    votes: np.ndarray,
    features: np.ndarray,
    counts: np.ndarray,
    reliabilities: np.ndarray,
    prior: float,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit a logistic regression to the posteriors and return its intercept, vote weights and feature weights.

    Each row is augmented with copies that mask one vote, so the features learn to compensate when a labeler
    misses a span. Weights are regularised towards the label model's weights, and equal them if there is no data.
    """
    labels = compute_posteriors(votes, reliabilities, prior)
    labelers = np.arange(votes.shape[1])
    views = [(votes, counts)]
    views += [
        (
            votes * (labelers != labeler),
            counts * _MASKED_VOTE_WEIGHT * np.abs(votes[:, labeler]),
        )
        for labeler in labelers
    ]
    inputs = np.vstack(
        [
            np.column_stack([np.ones(len(view_votes)), view_votes, features])
            for view_votes, _ in views
        ]
    )
    sample_weights = np.concatenate([weight for _, weight in views])
    labels = np.tile(labels, len(views))

    weights = initial_weights = np.concatenate(
        [[log_odds(prior)], log_odds(reliabilities), np.zeros(features.shape[1])]
    )
    # Using an upper bound on the Hessian guarantees descent at every step (Böhning and Lindsay, 1988).
    inv_hessian_bound = np.linalg.inv(
        inputs.T @ (inputs * sample_weights[:, None]) / 4
        + _L2_PENALTY * np.eye(len(initial_weights))
    )
    for _ in range(500):
        gradient = inputs.T @ (
            sample_weights * (sigmoid(inputs @ weights) - labels)
        ) + _L2_PENALTY * (weights - initial_weights)
        weights = weights - inv_hessian_bound @ gradient
    return (
        float(weights[0]),
        weights[1 : 1 + len(labelers)],
        weights[1 + len(labelers) :],
    )
