"""Estimate the accuracy of noisy labellers from their agreement, without ground truth.

Implements two-class Dawid-Skene (1979) expectation-maximisation. The input is a count per vote
pattern, so there are at most ``3 ** n`` rows for ``n`` labellers.
"""

from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Priors and their pseudo-count in documents. They assume that a rule rarely rejects good text
# and detects only some kinds of junk. They prevent label switching, and keep a corpus without
# junk from being split into two classes.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_JUNK = 0.4
_PRIOR_DOCUMENTS = 10.0
_TOLERANCE = 1e-7
_MAX_STEPS = 100_000


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents and each labeller's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row of votes, ignoring abstentions."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_junk))
        junk_vote_weights = np.log(self.accuracy_on_junk / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_weights
            - (votes == JUNK) @ junk_vote_weights
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit a label model to the patterns in ``votes``, weighted by their document ``counts``."""
    voted_good = votes == GOOD
    voted_junk = votes == JUNK
    voted = voted_good | voted_junk

    def smoothed_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + prior * _PRIOR_DOCUMENTS) / (trials + _PRIOR_DOCUMENTS)

    good_counts = junk_counts = np.zeros(len(votes))
    posterior = np.full(len(votes), np.inf)
    for _ in range(_MAX_STEPS):
        accuracy_on_good = smoothed_rate(
            good_counts @ voted_good, good_counts @ voted, _PRIOR_ON_GOOD
        )
        accuracy_on_junk = smoothed_rate(
            junk_counts @ voted_junk, junk_counts @ voted, _PRIOR_ON_JUNK
        )
        good_share = smoothed_rate(
            good_counts.sum(), good_counts.sum() + junk_counts.sum(), _PRIOR_GOOD_SHARE
        )
        # Clamp accuracy so a labeller can be uninformative but its votes are never inverted.
        model = LabelModel(
            float(good_share),
            accuracy_on_good,
            np.maximum(accuracy_on_junk, 1 - accuracy_on_good),
        )
        prev_posterior = posterior
        posterior = model.posterior(votes)
        if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
            return model
        good_counts = counts * posterior
        junk_counts = counts * (1 - posterior)
    raise RuntimeError(f"the label model did not settle in {_MAX_STEPS} steps")
