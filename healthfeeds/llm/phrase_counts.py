"""Exact phrase counts using a distributed suffix tree.

The tree is partitioned vertically (Mansour, Allam, Skiadopoulos and Kalnis, "ERA: efficient serial
and parallel suffix tree construction for very long strings", 2011). One pass over the corpus
measures the subtree under each one-word prefix. Prefixes whose subtrees would not fit in memory are
extended by one word and measured again. The prefixes are then packed into groups sized to the task
budget, and each group builds its own subtrees and aggregates counts from their leaves.

Subtree sizes are tracked in a fixed number of hash slots, so the plan does not grow with the corpus.
Hashes are only used for partitioning: suffixes are shuffled and counted by their actual words, so
collisions do not affect the counts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from healthfeeds.llm.arrays import (
    RaggedArray,
    changes,
    from_varints,
    lengths_to_offsets,
    to_varints,
)
from healthfeeds.llm.corpus import encode_documents, deduplicate_by_id
from healthfeeds.llm.language import UNDETERMINED
from healthfeeds.llm.slabs import Columns, rebatch, map_slabs
from healthfeeds.llm.storage import store
from healthfeeds.llm.texts import WordSpans
from healthfeeds.llm.word_trees import WordTree

# Phrases never span a PIECE_ENDS character. WORD_GAPS characters delimit words within a phrase.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORD_GAPS = b" \t"

_SLOT_BITS = 16
_SLOTS = 1 << _SLOT_BITS
_NORMALISATION_TABLE = bytes(
    ord("\n") if byte in PIECE_ENDS else ord(" ") if byte in WORD_GAPS else byte
    for byte in range(256)
).lower()
_SUBTREE_SCHEMA = "target bigint, lang string, words binary, counts binary"
_NODE_SCHEMA = "lang string, phrase binary, words int, count bigint"


@dataclass(frozen=True)
class TaskBudget:
    """Per-task resource limits. These do not affect the resulting counts.

    Attributes:
        leaves: Approximate maximum leaves per group. Each takes about 200 bytes to build.
        block_bytes: Size of the text batch whose suffixes are pre-aggregated before the shuffle.
        fan_out: Maximum number of shuffle targets per batch. With more groups than this, subtrees
            are merged and repartitioned in stages, so shuffle records stay large at any scale.
    """

    leaves: int = 600_000
    block_bytes: int = 2 << 20
    fan_out: int = 1024


def count_phrases(
    documents: DataFrame,
    max_words: int,
    min_count: int = 1,
    budget: TaskBudget = TaskBudget(),
) -> DataFrame:
    """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    Returns ``lang``, ``phrase``, ``words`` and ``count``. ASCII letters are lower-cased, and
    overlapping occurrences are counted. A null ``lang`` becomes `UNDETERMINED`. The empty phrase
    (zero words) holds the total word count for its language.
    """
    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED)).alias("lang")
    texts_df = encode_documents(deduplicate_by_id(documents), lang).drop("doc_id")
    plan = plan_groups(texts_df, max_words, budget)

    stride = 1
    while stride * budget.fan_out < plan.groups:
        stride *= budget.fan_out
    subtrees_df = map_slabs(
        texts_df, partial(plan.deal_texts, stride), _SUBTREE_SCHEMA, budget.block_bytes
    )
    while stride > 1:
        stride //= budget.fan_out
        subtrees_df = _route_subtrees(subtrees_df, plan, stride, budget)
    extract_frequent_nodes = partial(plan.frequent_nodes, min_count)
    nodes_df = map_slabs(
        subtrees_df,
        extract_frequent_nodes,
        _NODE_SCHEMA,
        1,
        together=["target"],
        tasks=plan.groups,
    )
    totals_df = nodes_df.groupBy(
        "lang", col("phrase").cast("string").alias("phrase"), "words"
    ).agg(F.sum("count").alias("count"))
    return store(totals_df.filter(col("count") >= min_count), "phrases")


@dataclass(frozen=True)
class PartitionPlan:
    """An assignment of subtrees to groups.

    ``sizes`` holds the leaf count per hash slot for each measured prefix length. Slots that are
    not extended are concatenated and range-partitioned into groups of equal size.
    """

    depth: int
    budget: int
    sizes: tuple[np.ndarray, ...] = ()

    def extended(self, level: int) -> np.ndarray:
        """Return a mask of oversized slots to extend. Full-depth prefixes cannot be extended."""
        return (self.sizes[level] > self.budget // 4) & (level + 1 < self.depth)

    @property
    def groups(self) -> int:
        return int(self._starts()[-1]) // self._group_size + 1

    def with_level(self, sizes: np.ndarray) -> Self:
        return type(self)(self.depth, self.budget, (*self.sizes, sizes))

    def size_next_level(self, batch: pa.RecordBatch) -> np.ndarray:
        """Count a batch's unassigned leaves per hash slot at the next prefix length."""
        tree = _build_tree_from_texts(batch, self.depth)
        level = len(self.sizes)
        hashes = tree.hashes()
        nodes = np.flatnonzero(self.place(tree, hashes)[-1] < 0)
        for child_level in tree.levels[:level:-1]:
            nodes = child_level.parents[nodes]
        return np.bincount(_hashes_to_slots(hashes[level])[nodes], minlength=_SLOTS)

    def place(self, tree: WordTree, hashes: list[np.ndarray]) -> list[np.ndarray]:
        """Return each node's group ID by level, or -1 if no single group owns its subtree."""
        slot_offsets = self._starts()
        groups = [np.full(len(tree.languages), -1)]
        for level, nodes in enumerate(tree.levels):
            groups.append(groups[-1][nodes.parents])
            if level < len(self.sizes):
                slots = _hashes_to_slots(hashes[level])
                assignable = np.flatnonzero(
                    (groups[-1] < 0) & ~self.extended(level)[slots]
                )
                positions = slot_offsets[level * _SLOTS + slots[assignable]]
                if level + 1 == self.depth:
                    # Leaves have no children, so a slot's leaves can be split across groups.
                    hash_bits = (hashes[level][assignable] >> _SLOT_BITS).view(np.int64)
                    positions += hash_bits % np.maximum(
                        self.sizes[level][slots[assignable]], 1
                    )
                groups[-1][assignable] = positions // self._group_size
        return groups[1:]

    def deal_texts(self, stride: int, batch: pa.RecordBatch) -> Columns:
        """Count a batch's distinct suffixes and partition them, ``stride`` groups per target."""
        return self._deal(_build_tree_from_texts(batch, self.depth), stride)

    def deal_parcels(self, stride: int, subtrees: pa.RecordBatch) -> Columns:
        """Merge serialised subtrees and repartition them at a smaller ``stride``."""
        return self._deal(_merge_subtrees(subtrees, self.depth), stride)

    def frequent_nodes(self, min_count: int, subtrees: pa.RecordBatch) -> Columns:
        """Return a group's frequent phrases, plus partial counts for prefixes that span groups."""
        tree = _merge_subtrees(subtrees, self.depth)
        groups = self.place(tree, tree.hashes())
        totals = tree.totals()
        roots = np.arange(len(tree.languages))
        root_totals = np.zeros(len(roots), np.int64)
        np.add.at(root_totals, tree.levels[0].parents, totals[0])
        results = [
            (roots, pa.array([b""] * len(roots), tree.vocabulary.type), root_totals)
        ]
        for depth, (group, total) in enumerate(zip(groups, totals, strict=True), 1):
            nodes = np.flatnonzero(
                tree.is_phrase(depth) & ((total >= min_count) | (group < 0))
            )
            languages, words = tree.paths(depth, nodes)
            results.append(
                (languages, tree.spell(words, np.arange(len(nodes) + 1)), total[nodes])
            )
        languages, phrases, counts = zip(*results, strict=True)
        return {
            "lang": tree.languages.take(np.concatenate(languages)),
            "phrase": pa.concat_arrays(phrases),
            "words": np.repeat(np.arange(len(results)), [len(part) for part in counts]),
            "count": np.concatenate(counts),
        }

    @property
    def _group_size(self) -> int:
        return self.budget - self.budget // 4

    def _starts(self) -> np.ndarray:
        packed_sizes = [
            sizes * ~self.extended(level) for level, sizes in enumerate(self.sizes)
        ]
        return lengths_to_offsets(np.ravel(packed_sizes))

    def _deal(self, tree: WordTree, stride: int) -> Columns:
        targets = self.place(tree, tree.hashes())[-1] // stride
        languages, words = tree.paths(self.depth, np.arange(len(targets)))
        subtree_keys = targets * len(tree.languages) + languages
        # Sort each subtree's suffixes by their first word to improve compression.
        order = np.argsort(subtree_keys * len(tree.vocabulary) + words[:, 0])
        starts = np.flatnonzero(changes(subtree_keys[order]))
        offsets = np.append(starts, len(order))
        counts = to_varints(tree.leaf_totals[order])
        return {
            "target": targets[order[starts]],
            "lang": tree.languages.take(languages[order[starts]]),
            "words": tree.spell(words[order], offsets),
            "counts": RaggedArray(counts.values, counts.offsets[offsets]).to_arrow(),
        }


def plan_groups(texts_df: DataFrame, depth: int, budget: TaskBudget) -> PartitionPlan:
    """Build a partition plan by extending prefixes until each subtree fits the budget.

    ``texts_df`` must have a ``lang`` column and a binary ``text`` column.
    """
    plan = PartitionPlan(depth, budget.leaves)
    while not plan.sizes or plan.extended(len(plan.sizes) - 1).any():
        partial_counts_df = texts_df.mapInArrow(
            partial(_count_leaves_per_slot, plan, budget), "slot int, leaves bigint"
        )
        totals = (
            partial_counts_df.groupBy("slot")
            .agg(F.sum("leaves").alias("leaves"))
            .toArrow()
        )
        sizes = np.zeros(_SLOTS, np.int64)
        sizes[totals["slot"].to_numpy()] = totals["leaves"].to_numpy()
        plan = plan.with_level(sizes)
    return plan


def _count_leaves_per_slot(
    plan: PartitionPlan, budget: TaskBudget, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = rebatch(rows, budget.block_bytes)
    sizes = sum(map(plan.size_next_level, batches), np.zeros(_SLOTS, np.int64))
    used_slots = np.flatnonzero(sizes)
    yield pa.record_batch(
        {"slot": used_slots.astype(np.int32), "leaves": sizes[used_slots]}
    )


def _route_subtrees(
    subtrees_df: DataFrame, plan: PartitionPlan, stride: int, budget: TaskBudget
) -> DataFrame:
    """Run an intermediate shuffle. Aggregation is partial, so a target may span multiple tasks."""
    rebalanced_df = subtrees_df.hint("rebalance", "target").sortWithinPartitions(
        "target"
    )
    return map_slabs(
        rebalanced_df,
        partial(plan.deal_parcels, stride),
        _SUBTREE_SCHEMA,
        4 * budget.block_bytes,
    )


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (_SLOTS - 1)).view(np.int64)


def _build_tree_from_texts(batch: pa.RecordBatch, depth: int) -> WordTree:
    texts = RaggedArray.of(batch["text"])
    data = np.frombuffer(
        texts.values.tobytes().translate(_NORMALISATION_TABLE), np.uint8
    )
    is_segment_end = data == ord("\n")
    in_word = ~is_segment_end & (data != ord(" "))
    words = WordSpans.marked(RaggedArray(data, texts.offsets), in_word)
    num_words = len(words.begins)

    # Pad with empty words so that every suffix can be read to full depth.
    lengths = np.append(words.ends - words.begins, np.zeros(depth, np.int64))
    encoded = (
        RaggedArray(data[in_word], lengths_to_offsets(lengths))
        .to_arrow()
        .dictionary_encode()
    )
    word_ids = encoded.indices.to_numpy()
    is_segment_start = np.zeros(len(word_ids), bool)
    is_segment_start[np.searchsorted(words.begins, np.flatnonzero(is_segment_end))] = (
        True
    )
    is_segment_start[words.offsets] = True

    paths = [word_ids[:num_words]]
    past_boundary = np.zeros(num_words, bool)
    for step in range(1, depth):
        past_boundary |= is_segment_start[step : step + num_words]
        paths.append(
            np.where(past_boundary, word_ids[-1], word_ids[step : step + num_words])
        )
    languages = _repeat_as_dictionary(batch["lang"], words.counts)
    return WordTree.of(
        languages, encoded.dictionary, paths, np.ones(num_words, np.int64)
    )


def _merge_subtrees(subtrees: pa.RecordBatch, depth: int) -> WordTree:
    words = pc.split_pattern(subtrees["words"], " ")
    encoded = words.flatten().dictionary_encode()
    paths = list(encoded.indices.to_numpy().reshape(-1, depth).T)
    languages = _repeat_as_dictionary(
        subtrees["lang"], words.value_lengths().to_numpy() // depth
    )
    counts = from_varints(RaggedArray.of(subtrees["counts"]).values)
    return WordTree.of(languages, encoded.dictionary, paths, counts)


def _repeat_as_dictionary(column: pa.Array, repeats: np.ndarray) -> pa.DictionaryArray:
    encoded = column.dictionary_encode()
    return pa.DictionaryArray.from_arrays(
        np.repeat(encoded.indices, repeats), encoded.dictionary
    )
