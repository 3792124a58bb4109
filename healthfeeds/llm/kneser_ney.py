"""Interpolated Kneser-Ney character language models, stored as sorted arrays of n-gram hashes.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1998.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from healthfeeds.llm.arrays import GOLDEN_RATIO_64

# Every model backs off to the same uniform distribution over Unicode for unseen characters.
_CODE_POINTS = 0x110000


@dataclass(frozen=True)
class NgramLevel:
    """The distinct n-grams of one order, sorted by hash.

    ``of_longer`` maps each n-gram of the next higher order to the index of its suffix in this
    level. At the highest order, it maps each input row to its distinct n-gram.
    """

    grams: np.ndarray
    hashes: np.ndarray
    contexts: np.ndarray
    of_longer: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray) -> Self:
        """Build a level from a matrix of code points with one n-gram per row."""
        context_hashes = np.zeros(len(ngrams), np.uint64)
        for column in ngrams.T[:-1]:
            context_hashes += column
            context_hashes *= GOLDEN_RATIO_64
        encoded = pa.array(context_hashes + ngrams[:, -1]).dictionary_encode()
        hashes, rank = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        inverse_indices = rank.take(encoded.indices.to_numpy())
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[inverse_indices] = np.arange(len(ngrams))
        return cls(
            ngrams[unique_indices],
            hashes,
            context_hashes[unique_indices],
            inverse_indices,
        )


def build_levels(ngrams: np.ndarray) -> list[NgramLevel]:
    """Build one level per order, from the full rows of ``ngrams`` down to unigram suffixes."""
    levels = [NgramLevel.of(ngrams)]
    while levels[-1].grams.shape[1] > 1:
        levels.append(NgramLevel.of(levels[-1].grams[:, 1:]))
    return levels


@dataclass(frozen=True)
class HashArray:
    """A lookup table that uses binary search over sorted hashes."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for each order."""

    discounted: tuple[HashArray, ...]
    passed_down: tuple[HashArray, ...]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> Self:
        """Estimate a model from n-grams and their counts. Requires at least one n-gram.

        Lower orders use continuation counts: the number of distinct preceding characters.
        """
        discounted = []
        backoff_weights = []
        weights = counts
        for level in build_levels(ngrams):
            level_counts = np.bincount(level.of_longer, weights)
            weights = None
            n1 = np.count_nonzero(level_counts == 1)
            n2 = np.count_nonzero(level_counts == 2)
            discount = (n1 + 1) / (n1 + 2 * n2 + 2)
            contexts, context_ids = np.unique(level.contexts, return_inverse=True)
            totals = np.bincount(context_ids, level_counts)
            probs = (level_counts - discount) / totals[context_ids]
            backoff_mass = discount * np.bincount(context_ids)
            discounted.append(HashArray(level.hashes, probs.astype(np.float32)))
            backoff_weights.append(
                HashArray(contexts, (backoff_mass / totals).astype(np.float32))
            )
        return cls(tuple(discounted), tuple(backoff_weights))

    @property
    def alphabet_size(self) -> int:
        return len(self.discounted[-1].hashes)

    def surprisal(self, levels: list[NgramLevel]) -> np.ndarray:
        """Return -log2 P(last character | context) for each n-gram used to build ``levels``."""
        probability = np.float64(1 / _CODE_POINTS)
        for level, discounted, backoff_weights in reversed(
            list(zip(levels, self.discounted, self.passed_down, strict=True))
        ):
            backoff = backoff_weights.get(level.contexts, 1) * probability
            probability = (discounted.get(level.hashes, 0) + backoff).take(
                level.of_longer
            )
        return -np.log2(probability.astype(np.float32).clip(np.finfo(np.float32).tiny))
