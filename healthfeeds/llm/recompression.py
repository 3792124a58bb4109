"""Recompression of word sequences, tracked per window.

Recompression (Jeż, "Recompression: a simple and powerful technique for word equations", 2016)
alternates two steps: block compression replaces each run of one symbol with a new symbol, and pair
compression does the same for each left symbol followed by a right symbol. A new symbol's hash and
side depend only on its children, so they are consistent across tasks. Symbols at a window's
boundaries may merge with symbols outside it. The rest, its *interior*, are the same wherever the
window's words occur.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np

from healthfeeds.llm.arrays import GOLDEN_RATIO_64, changes, mix64, lengths_to_offsets

SIGNATURE_DTYPE = np.dtype("S16")


@dataclass(frozen=True)
class ParseLevel:
    """The symbols at one parse level, and each window's interior, ``names[begin:end]``.

    ``fresh`` holds the indices of the symbols created by the most recent step.
    """

    names: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    fresh: np.ndarray

    @classmethod
    def of(cls, word_hashes: np.ndarray, starts: np.ndarray, window_size: int) -> Self:
        """Build the base level from word hashes, with windows of ``window_size`` at ``starts``."""
        return cls(word_hashes, starts, starts + window_size, np.empty(0, np.int64))

    def merge_runs(self) -> Self:
        """Compress each run of identical symbols into one symbol.

        A window's first and last runs may extend beyond it, so they are dropped from its interior.
        """
        is_start = changes(self.names)
        run_starts = np.flatnonzero(is_start)
        symbols = self.names[run_starts]
        lengths = np.diff(run_starts, append=len(is_start))
        merged_idx = np.flatnonzero(lengths > 1)
        symbols[merged_idx] = mix64(
            symbols[merged_idx] + mix64(lengths[merged_idx].view(np.uint64))
        )

        offsets = lengths_to_offsets(is_start)
        begins = offsets[np.minimum(self.begins + 1, self.ends)]
        return type(self)(
            symbols, begins, np.maximum(offsets[self.ends] - 1, begins), merged_idx
        )

    def merge_pairs(self, level: int) -> Self:
        """Compress each adjacent left-right pair into one symbol.

        A leading right symbol or trailing left symbol may pair across the window boundary, so it
        is dropped from the interior.
        """
        is_right = (self.names >> (level % 64)) & 1 == 1
        is_start = np.ones(len(is_right), bool)
        is_start[1:] = is_right[:-1] | ~is_right[1:]
        right_idx = np.flatnonzero(~is_start)
        merged_idx = right_idx - np.arange(1, len(right_idx) + 1)
        symbols = self.names[np.flatnonzero(is_start)]
        symbols[merged_idx] = mix64(mix64(symbols[merged_idx]) + self.names[right_idx])

        offsets = lengths_to_offsets(is_start)
        is_right = np.append(is_right, False)
        begins = np.minimum(self.begins + is_right[self.begins], self.ends)
        ends = np.maximum(self.ends - ~is_right[self.ends - 1], begins)
        return type(self)(symbols, offsets[begins], offsets[ends], merged_idx)

    def steps(self) -> Iterator[Self]:
        """Yield this parse and its successors indefinitely, alternating run and pair merges."""
        parse = self
        yield parse
        for level in count():
            yield (parse := parse.merge_runs())
            yield (parse := parse.merge_pairs(level))

    def signatures(self) -> np.ndarray:
        """Return a 128-bit digest of the symbols dropped from each window's interior at each level.

        These symbols fully determine the window's content and are independent of its context.
        """
        digests = np.zeros((2, len(self.begins)), np.uint64)
        for parse in self.steps():
            active = np.flatnonzero(parse.begins < parse.ends)
            if not len(active):
                break
            begins = parse.begins[active]
            ends = parse.ends[active]
            run_bounds = np.append(
                np.flatnonzero(changes(parse.names)), len(parse.names)
            )
            first_run_end = np.minimum(
                np.repeat(run_bounds[1:], np.diff(run_bounds))[begins], ends
            )
            packed_lengths = (((ends - begins) << 32) | (first_run_end - begins)).view(
                np.uint64
            )
            first = parse.names[begins]
            last = parse.names[ends - 1]
            digests[0, active] = mix64(
                digests[0, active] + first + (last + packed_lengths) * GOLDEN_RATIO_64
            )
            digests[1, active] = mix64(
                digests[1, active] ^ last ^ ((first + packed_lengths) * GOLDEN_RATIO_64)
            )
        return np.ascontiguousarray(digests.T).view(SIGNATURE_DTYPE).ravel()
