"""Suffix arrays, longest common prefixes (LCP) and longest previous factors for a batch of text.

See Crochemore and Ilie, "Computing longest previous factor in linear time and applications", 2008.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

_COMPARISON_BATCH_SIZE = 1024


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array for ``starts``, comparing the first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    sort_keys = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(prefixes)]
    )
    order = pc.sort_indices(sort_keys).to_numpy().view(np.int64)
    lcp = np.zeros(len(starts), np.int64)
    for offset in range(1, len(starts), _COMPARISON_BATCH_SIZE):
        batch = prefixes[order[offset - 1 : offset + _COMPARISON_BATCH_SIZE]]
        differs = batch[1:] != batch[:-1]
        first_diff = differs.argmax(axis=1)
        lcp[offset : offset + len(first_diff)] = np.where(
            differs[:, 0] | (first_diff > 0), first_diff, depth
        )
    return starts[order], lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and rank of each suffix's longest match at an earlier position.

    Both arrays must be in suffix order. The best earlier match is the nearest suffix on either
    side with a smaller position. Matches shorter than ``min_length`` are reported as length 0.
    """
    left_lengths, left_ranks = _previous_smaller(positions, lcp, min_length)
    right_lengths, right_ranks = _previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), min_length
    )
    right_lengths = right_lengths[::-1]
    right_ranks = len(positions) - 1 - right_ranks[::-1]
    return np.maximum(left_lengths, right_lengths), np.where(
        left_lengths >= right_lengths, left_ranks, right_ranks
    )


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each previous smaller position by pointer jumping, tracking the minimum LCP."""
    lengths = lcp.copy()
    pointers = np.arange(len(positions)) - 1
    active = np.flatnonzero(lengths >= min_length)
    while len(active := active[positions[pointers[active]] > positions[active]]):
        skipped = pointers[active]
        lengths[active] = np.minimum(lengths[active], lengths[skipped])
        pointers[active] = pointers[skipped]
        active = active[lengths[active] >= min_length]
    return np.where(lengths >= min_length, lengths, 0), pointers
