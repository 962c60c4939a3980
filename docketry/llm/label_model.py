"""Estimate the reliability of noisy labelers from their agreement alone, using expectation-maximisation.

This is the one-coin model of Dawid and Skene (1979): each labeler has its own probability of voting correctly.
"""

import numpy as np

from docketry.llm.logistic import sigmoid

# Prior pseudo-counts: every labeler starts with 8 correct votes out of 10.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
PRIOR_RELIABILITY = _PRIOR_RIGHT / _PRIOR_VOTES

# Reliability bounds: a labeler is assumed to be no worse than chance and never perfect.
_LEAST, _MOST = 0.5, 0.995


def compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that the true label is 1 for each row of votes (1, -1, or 0 to abstain)."""
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, max_iter: int = 1000
) -> np.ndarray:
    """Estimate each labeler's reliability from the distinct rows of votes and their counts."""
    # Rows with a single vote carry no information about agreement.
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(max_iter):
        posteriors = compute_posteriors(votes, reliabilities)
        n_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        previous = reliabilities
        reliabilities = np.clip(
            (n_correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES),
            _LEAST,
            _MOST,
        )
        if np.abs(reliabilities - previous).max() < 1e-9:
            break
    return reliabilities
