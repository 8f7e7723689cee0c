"""A generative label model that combines votes from noisy, correlated voters into one probability.

Each document has a latent class, given which every voter (labelling function) fires or abstains.
Each voter's firing rate per class, which determines its accuracy, is estimated by expectation
maximisation (EM). So is the tree of the strongest within-class dependencies (Chow and Liu, 1968),
which avoids double-counting correlated voters (Ratner et al., "Data Programming", 2016).

Each iteration needs only per-class co-occurrence counts for pairs of voters. These counts are
additive across partitions of the corpus, so they can be computed locally or on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

# Fitting stops when all counts converge within this tolerance, or at the iteration limit.
_TOLERANCE, _ITERATIONS = 1e-5, 1000

# Prior firing rates of a voter in the class it votes for and in the other class.
# The prior has the weight of one document.
_PRIOR_RATES = 0.3, 0.01

# Maps rows of votes to the probability of class 1.
Belief = Callable[[np.ndarray], np.ndarray]


class LabelModel(NamedTuple):
    """``rates[c, v, p]`` is voter v's firing rate in class c when its parent fires (p = 1) or not.

    A voter that depends on no other has parent -1, which is treated as never firing.
    """

    balance: np.ndarray
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of votes."""
        voters = np.arange(len(self.parents))
        rates = self.rates[
            :, voters, (votes[:, self.parents] & (self.parents >= 0)).astype(int)
        ]
        log_joint = (
            np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
            + np.log(self.balance)[:, None]
        )
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, voter_classes: np.ndarray
) -> LabelModel:
    """Fit the model to rows of boolean ``votes``, weighted by their document ``counts``.

    ``labels`` holds the known class of each row, or NaN. ``voter_classes`` is the class, 0 or 1,
    that each voter predicts when it fires. A voter's accuracy is how often that is correct.
    """
    return fit_to_pair_counts(
        partial(pair_counts, votes, counts, labels), voter_classes
    )


def pair_counts(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, belief: Belief
) -> np.ndarray:
    """Count documents by class, first voter, second voter, and whether each of the two fires.

    Unlabelled rows are soft-assigned to the classes according to ``belief``.
    """
    positive_probs = np.where(np.isnan(labels), belief(votes), labels)
    class_weights = counts * np.array([1 - positive_probs, positive_probs])
    one_hot_votes = np.stack([~votes, votes], axis=2).astype(float)
    weighted_votes = class_weights[:, :, None, None] * one_hot_votes
    return np.tensordot(weighted_votes, one_hot_votes, axes=(1, 0)).swapaxes(2, 3)


def fit_to_pair_counts(
    count_pairs: Callable[[Belief], np.ndarray], voter_classes: np.ndarray
) -> LabelModel:
    """Fit the model by EM, calling ``count_pairs`` to get the corpus's :func:`pair_counts`."""
    prior_rates = np.where(np.arange(2)[:, None] == voter_classes, *_PRIOR_RATES)
    counts = count_pairs(
        lambda votes: 1 / (1 + np.exp(2 - 3 * (votes @ (2 * voter_classes - 1))))
    )
    for _ in range(_ITERATIONS):
        model = _best_fit(counts, prior_rates, voter_classes)
        previous_counts = counts
        counts = count_pairs(model.posterior)
        if np.allclose(previous_counts, counts, rtol=_TOLERANCE, atol=_TOLERANCE):
            break
    return model


def _best_fit(
    expected_counts: np.ndarray, prior_rates: np.ndarray, voter_classes: np.ndarray
) -> LabelModel:
    """Return the most likely model for the given :func:`pair_counts` (the M-step)."""
    voters = np.arange(len(voter_classes))
    prior = np.stack([1 - prior_rates, prior_rates], axis=2)
    joint = expected_counts + np.einsum("cva,cwb->cvwab", prior, prior)
    marginals = joint[:, :, 0].sum(axis=3)
    class_sizes = marginals[:, 0].sum(axis=1)
    independent = np.einsum("cva,cwb,c->cvwab", marginals, marginals, 1 / class_sizes)

    # A dependency adds two parameters, so its log-likelihood gain must exceed their BIC penalty.
    gain = (joint * np.log(joint / independent)).sum(axis=(0, 3, 4)) - np.log(
        class_sizes.sum()
    )
    parents = _maximum_spanning_forest(gain)
    conditional_counts = np.where(
        (parents >= 0)[:, None, None], joint[:, voters, parents], marginals[..., None]
    )
    covariance = (joint - independent)[..., 1, 1].sum(axis=0)
    stddev = np.sqrt((marginals.prod(axis=2) / class_sizes[:, None]).sum(axis=0))
    np.fill_diagonal(covariance, stddev**2)
    return LabelModel(
        balance=class_sizes / class_sizes.sum(),
        parents=parents,
        rates=conditional_counts[:, :, 1] / conditional_counts.sum(axis=2),
        accuracies=marginals[voter_classes, voters, 1] / marginals[:, :, 1].sum(axis=0),
        correlations=covariance / np.outer(stddev, stddev),
    )


def _maximum_spanning_forest(gain: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum-gain spanning forest, using Prim's algorithm."""
    parents = np.full(len(gain), -1)
    best_gain = np.zeros(len(gain))
    unvisited = np.ones(len(gain), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gain, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (gain[node] > best_gain)
        parents[improved], best_gain[improved] = node, gain[node, improved]
    return parents
