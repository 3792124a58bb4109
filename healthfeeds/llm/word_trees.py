"""Depth-limited, word-level suffix trees, stored as flat arrays within a task."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from healthfeeds.llm.arrays import RaggedArray, hash_spans, mix64


@dataclass(frozen=True)
class Level:
    """The nodes at one depth, stored as each node's parent index and incoming edge's word ID."""

    parents: np.ndarray
    words: np.ndarray


@dataclass(frozen=True)
class WordTree:
    """One suffix tree per language, where each root-to-leaf path is a truncated suffix.

    Suffixes shorter than the tree depth are padded with the empty word, so all leaves are on the
    last level. Word IDs are assigned by exact byte value, never by hash.
    """

    languages: pa.Array
    vocabulary: pa.Array
    levels: list[Level]
    leaf_totals: np.ndarray

    @classmethod
    def of(
        cls,
        languages: pa.DictionaryArray,
        vocabulary: pa.Array,
        word_ids_by_depth: list[np.ndarray],
        counts: np.ndarray,
    ) -> Self:
        """Build the tree from each suffix's language, word ID at each depth and count."""
        nodes, levels = languages.indices.to_numpy(), []
        for word_ids in word_ids_by_depth:
            edges = pa.array(
                nodes.astype(np.int64) * len(vocabulary) + word_ids
            ).dictionary_encode()
            levels.append(
                Level(*np.divmod(edges.dictionary.to_numpy(), len(vocabulary)))
            )
            nodes = edges.indices.to_numpy()
        return cls(
            languages.dictionary, vocabulary, levels, _sum_by_group(nodes, counts)
        )

    def totals(self) -> list[np.ndarray]:
        """Return each node's phrase frequency (the sum of its leaf counts), per level."""
        totals = [self.leaf_totals]
        for level in self.levels[:0:-1]:
            totals.insert(0, _sum_by_group(level.parents, totals[0]))
        return totals

    def hashes(self) -> list[np.ndarray]:
        """Hash each node's language and phrase, per level. Hashes are stable across tasks."""
        word_hashes = _hash_cells(self.vocabulary)
        hashes = [_hash_cells(self.languages)]
        for level in self.levels:
            hashes.append(
                mix64(mix64(hashes[-1])[level.parents] + word_hashes[level.words])
            )
        return hashes[1:]

    def is_phrase(self, depth: int) -> np.ndarray:
        """Return a mask of the nodes at ``depth`` whose last word is not padding."""
        return RaggedArray.of(self.vocabulary).lengths[self.levels[depth - 1].words] > 0

    def paths(self, depth: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the language index and a row of word IDs for each given node at ``depth``."""
        word_ids = np.empty((len(nodes), depth), np.int32)
        for i in reversed(range(depth)):
            word_ids[:, i], nodes = (
                self.levels[i].words[nodes],
                self.levels[i].parents[nodes],
            )
        return nodes, word_ids

    def spell(self, word_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode rows from `paths` into one space-separated string per offset range."""
        word_offsets = pa.array(offsets * word_ids.shape[1], pa.int32())
        word_lists = pa.ListArray.from_arrays(
            word_offsets, self.vocabulary.take(word_ids.ravel())
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", self.vocabulary.type))


def _sum_by_group(group_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    totals = np.zeros(group_ids.max(initial=-1) + 1, np.int64)
    np.add.at(totals, group_ids, counts)
    return totals


def _hash_cells(column: pa.Array) -> np.ndarray:
    cells = RaggedArray.of(column.cast(pa.binary()))
    hashes = np.zeros(len(column), np.uint64)
    non_empty = np.flatnonzero(cells.lengths)
    hashes[non_empty] = hash_spans(
        cells.values, cells.offsets[non_empty], cells.offsets[non_empty + 1]
    )
    return hashes
