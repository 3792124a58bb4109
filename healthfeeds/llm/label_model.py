"""A generative label model that combines noisy votes into a label probability.

The label is latent. Each voter (labelling function) has its own vote rate, conditional on the label
and at most one other voter. The dependencies form a forest, selected by conditional mutual
information (Friedman, Geiger and Goldszmidt, "Bayesian network classifiers", 1997), so correlated
voters are not double-counted. The rates and the forest are fitted by expectation maximisation (EM).
For background on weak supervision, see Ratner et al., "Data programming", 2016.

The model only needs the count of each vote pattern, so its input size is bounded by the number
of voters rather than the corpus size.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from healthfeeds.errors import FeedError

UNKNOWN = -1

# Pseudocount that shrinks each conditional rate toward the voter's rate across both labels.
_SMOOTHING = 1.0
_MOST_ROUNDS, _SETTLED = 10_000, 1e-7
_EPSILON = 1e-12


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of label 1, and each voter's parent and conditional vote rates.

    ``rates`` is indexed by voter, label and parent vote. ``parents`` is -1 for root voters.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log-probability of each label (0 and 1) and each row of ``votes``."""
        log_probs = np.repeat(
            np.log([[1 - self.prior], [self.prior]]), len(votes), axis=1
        )
        for voter, parent in enumerate(self.parents):
            vote_probs = np.stack([1 - self.rates[voter], self.rates[voter]], axis=-1)
            log_probs += np.log(vote_probs)[
                :, votes[:, parent] * (parent >= 0), votes[:, voter]
            ]
        return log_probs

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of ``votes``."""
        log_neg, log_pos = self.log_joint(votes)
        return np.exp(log_pos - np.logaddexp(log_neg, log_pos))


def unpack_votes(bitmasks: np.ndarray, num_voters: int) -> np.ndarray:
    """Unpack bitmasks into a binary matrix with one column per voter."""
    return (bitmasks[:, None] >> np.arange(num_voters) & 1).astype(np.int8)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit a model to the rows of ``votes``, weighted by ``counts``. Any label may be `UNKNOWN`.

    Initialisation treats each vote as evidence for label 1 and adds edges between voters whose
    correlation this does not explain. Edges that do not improve the BIC score are then pruned.
    """
    initial_probs = np.where(labels == UNKNOWN, 1 - 0.5 ** votes.sum(axis=1), labels)
    parents = _learn_dependencies(
        votes, counts * np.stack([1 - initial_probs, initial_probs])
    )
    best_fit = _run_em(votes, counts, labels, initial_probs, parents)
    for child in np.flatnonzero(parents >= 0):
        pruned_parents = np.where(
            np.arange(len(parents)) == child, -1, best_fit.model.parents
        )
        pruned_fit = _run_em(votes, counts, labels, best_fit.beliefs, pruned_parents)
        if pruned_fit.likelihood + _bic_penalty(counts) >= best_fit.likelihood:
            best_fit = pruned_fit
    return best_fit.model


class _FitResult(NamedTuple):
    model: LabelModel
    beliefs: np.ndarray
    likelihood: float


def _run_em(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    posteriors: np.ndarray,
    parents: np.ndarray,
) -> _FitResult:
    prev_log_likelihood = -np.inf
    for _ in range(_MOST_ROUNDS):
        model = _estimate_parameters(
            votes, counts * np.stack([1 - posteriors, posteriors]), parents
        )
        log_neg, log_pos = model.log_joint(votes)
        log_marginal = np.logaddexp(log_neg, log_pos)
        posteriors = np.where(labels == UNKNOWN, np.exp(log_pos - log_marginal), labels)
        log_likelihood = counts @ np.select(
            [labels == 0, labels == 1], [log_neg, log_pos], log_marginal
        )
        if abs(log_likelihood - prev_log_likelihood) <= _SETTLED * counts.sum():
            return _FitResult(model, posteriors, log_likelihood)
        prev_log_likelihood = log_likelihood
    raise FeedError(f"the label model has not settled in {_MOST_ROUNDS} rounds")


def _estimate_parameters(
    votes: np.ndarray, label_counts: np.ndarray, parents: np.ndarray
) -> LabelModel:
    """Run the M-step. ``label_counts`` holds expected document counts by label and vote pattern."""
    rates = np.empty((len(parents), 2, 2))
    for voter, parent in enumerate(parents):
        cells = 2 * votes[:, parent] * (parent >= 0) + votes[:, voter]
        table = np.reshape(
            [np.bincount(cells, counts, 4) for counts in label_counts], (2, 2, 2)
        )
        pooled_rates = (table[..., 1].sum(axis=0) + 0.5) / (table.sum(axis=(0, 2)) + 1)
        rates[voter] = (table[..., 1] + _SMOOTHING * pooled_rates) / (
            table.sum(axis=2) + _SMOOTHING
        )
    return LabelModel(
        (label_counts[1].sum() + 0.5) / (label_counts.sum() + 1), parents, rates
    )


def _learn_dependencies(votes: np.ndarray, label_counts: np.ndarray) -> np.ndarray:
    """Find the maximum spanning forest of edges whose likelihood gain exceeds the BIC penalty."""
    num_voters = votes.shape[1]
    gains = np.full((num_voters, num_voters), -_bic_penalty(label_counts))
    indicators = np.c_[1 - votes, votes]
    for counts in label_counts:
        joint = (indicators.T * counts) @ indicators + _EPSILON
        marginal = counts @ indicators + _EPSILON
        terms = joint * np.log(
            joint * (counts.sum() + _EPSILON) / np.outer(marginal, marginal)
        )
        gains += terms.reshape(2, num_voters, 2, num_voters).sum(axis=(0, 2))

    parents = np.full(num_voters, -1)
    visited = np.zeros(num_voters, bool)
    while not visited.all():
        frontier_gains = gains * np.outer(visited, ~visited)
        parent, child = np.unravel_index(frontier_gains.argmax(), frontier_gains.shape)
        if frontier_gains[parent, child] > 0:
            parents[child] = parent
        else:
            child = visited.argmin()
        visited[child] = True
    return parents


def _bic_penalty(counts: np.ndarray) -> float:
    """Return the Bayesian information criterion (BIC) penalty for two extra parameters."""
    return np.log(counts.sum() + 2)
