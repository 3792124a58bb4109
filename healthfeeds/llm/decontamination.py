"""Detect benchmark contamination by finding benchmark items inside documents.

Every item-sized window of a document is fingerprinted with the SimHash of its word bigrams.
Multi-index hashing (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
hashing", 2012) finds all items whose fingerprint is within a Hamming radius of it. The candidate
windows are then verified against the whole item by exact shingle comparison.

A few edited copies fall outside any practical radius. If no radius is set, candidates come from an
inverted index of the items' shingles instead. By the Cauchy-Schwarz inequality, a window's squared
cosine similarity to an item is at most the fraction of the item's squared weight on shared
shingles. Only windows that this bound rules out are pruned, so that search has no false negatives.

Tasks read the benchmark from the shared folder. The documents are scanned once, and never shuffled.
"""

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, struct, xxhash64

from healthfeeds import filesystem, task_files
from healthfeeds.llm.arrays import (
    RaggedArray,
    changes,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from healthfeeds.llm.corpus import encode_documents, deduplicate_by_id, text_or_empty
from healthfeeds.llm.slabs import Columns, rebatch, map_slabs
from healthfeeds.llm.storage import store
from healthfeeds.llm.texts import WordSpans, tokenise_words
from healthfeeds.scratch import new_scratch_folder

# Approximate limit on the benchmark text that a task indexes at a time. A larger benchmark is split
# into shards, which are searched sequentially for each batch of documents.
INDEX_BYTES = 1 << 18
_STRETCH_BYTES = 16 << 20

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_ITEM_BYTES = 64
_SLAB_BYTES = 1 << 17
_WINDOWS_IN_CACHE = 2048

# Tolerance added to every upper bound, so that rounding error never prunes a window.
_SLACK = 1e-6

_log = logging.getLogger(__name__)

_FIELDS = {
    "doc_id": "bigint",
    "item_id": "bigint",
    "start": "bigint",
    "end": "bigint",
    "similarity": "double",
}
_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in _FIELDS.items())

# (document row, item index, candidate start positions in words, similarity upper bound for each)
_Candidates = tuple[int, int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document window to a benchmark item.

    A window has as many words as the item, or fewer at either end of its document. It matches if
    the cosine similarity of their shingles is at least ``min_similarity``. A shingle's weight is
    its character length times its count, so runs of short, common words count for less. An item
    that is no longer than a shingle must therefore occur verbatim.

    If ``radius`` is set, the fingerprints must also differ in at most that many bits. Each window
    size then costs a pass over the words, so sizes are rounded down to ``size_bits`` leading bits,
    and an item is indexed under each of its own windows of that size. Verbatim copies are found
    regardless of these settings.
    """

    radius: int | None = 11
    shingle_words: int = 5
    min_similarity: float = 0.8
    size_bits: int = 3

    def window_size(self, item_size: int) -> int:
        """Return the window size, in words, used to search for an item of the given size."""
        dropped_bits = max(item_size.bit_length() - self.size_bits, 0)
        return item_size >> dropped_bits << dropped_bits


def find_benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return a row per ``doc_id`` and ``item_id`` where the document contains the item's ``text``.

    Texts are split by `healthfeeds.llm.texts.tokenise_words`. Each row describes the most similar
    window, with ties going to the earliest: its ``start`` and ``end`` in words, and its
    ``similarity``. Items are deduplicated and may have a null id. Only `wordless_items` cannot be
    searched for, and a warning is logged if there are any.
    """
    if wordless_count := wordless_items(benchmark).count():
        _log.warning(
            "%d benchmark items have no word to seek; see wordless_items",
            wordless_count,
        )
    shards = [
        _ItemIndex(folder, config)
        for folder in _write_benchmark_shards(benchmark, index_bytes)
    ]
    texts = encode_documents(deduplicate_by_id(documents))
    search = partial(_search_shards, shards)
    matches = store(map_slabs(texts, search, _SCHEMA, _STRETCH_BYTES), "leaks")
    detail_columns = [name for name in _FIELDS if name not in ("doc_id", "item_id")]
    best_match = F.min(struct(-col("similarity"), *detail_columns)).alias("best")
    leaks = matches.groupBy("doc_id", "item_id").agg(best_match)
    return leaks.select(
        "doc_id", "item_id", *(f"best.{name}" for name in detail_columns)
    )


def wordless_items(benchmark: DataFrame) -> DataFrame:
    """Return the benchmark rows whose text is null or has no letter, mark or digit."""
    return benchmark.filter(~text_or_empty().rlike(r"[\p{L}\p{M}\p{N}]"))


def _search_shards(
    portions: Sequence["_ItemIndex"], stretch: pa.RecordBatch
) -> Columns:
    rows = []
    for shard in portions:
        # Lookup tables stay cached for the whole task only when there is a single shard.
        index = shard if len(portions) == 1 else replace(shard)
        for batch in rebatch([stretch], _SLAB_BYTES):
            rows += index.matches(
                batch["doc_id"].to_pylist(), tokenise_words(batch["text"])
            )
    return {name: [row[i] for row in rows] for i, name in enumerate(_FIELDS)}


def _write_benchmark_shards(benchmark: DataFrame, index_bytes: int) -> list[str]:
    """Write distinct items to shared folders of about ``index_bytes`` each and return the paths."""
    spark = benchmark.sparkSession
    text = text_or_empty().cast("binary").alias("text")
    items = benchmark.select(
        col("item_id").cast("bigint").alias("item_id"), text
    ).distinct()
    total_bytes = items.agg(F.sum(length("text") + _ITEM_BYTES)).first()[0] or 0
    shard_id = pmod(xxhash64("item_id", "text"), lit(total_bytes // index_bytes + 1))
    folder = new_scratch_folder(spark, "benchmark")
    sharded = items.withColumn("portion", shard_id)
    sharded.repartition("portion").write.partitionBy("portion").parquet(folder)
    return [
        filesystem.join(folder, name) for name in filesystem.list_folders(spark, folder)
    ]


class WindowFingerprints:
    """Computes the SimHash of every sliding window of hashes from per-bit prefix sums."""

    def __init__(self, hashes: np.ndarray):
        self._bits = np.unpackbits(
            np.append(np.uint64(0), hashes).view(np.uint8)
        ).reshape(-1, 64)
        self._running = {}

    def of_size(self, size: int) -> np.ndarray:
        """Return the fingerprint of every window of ``size`` hashes.

        Several counters are packed into each uint64. Carries between them cancel on subtraction,
        since no single window overflows a counter.
        """
        counter_dtype = np.min_scalar_type(size)
        if counter_dtype not in self._running:
            self._running[counter_dtype] = (
                self._bits.astype(counter_dtype).view(np.uint64).cumsum(axis=0)
            )
        prefix_sums = self._running[counter_dtype]
        end_sums = prefix_sums[size:]
        start_sums = prefix_sums[:-size]
        fingerprints = np.empty(len(end_sums), np.uint64)
        for offset in range(0, len(end_sums), _WINDOWS_IN_CACHE):
            chunk = slice(offset, offset + _WINDOWS_IN_CACHE)
            bit_counts = (end_sums[chunk] - start_sums[chunk]).view(counter_dtype)
            fingerprints[chunk] = np.packbits(bit_counts > size // 2).view(np.uint64)
        return fingerprints


class HammingMultiIndex:
    """A multi-index hash table that stores each fingerprint under all values near its blocks."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        keys = (self._block_keys(fingerprints)[:, None] ^ flip_masks).ravel()
        self._listed = (np.argsort(keys) // (_BLOCKS * len(flip_masks))).astype(
            np.int32
        )
        bucket_sizes = np.bincount(keys, minlength=_BLOCKS * _BLOCK_VALUES)
        self._firsts = lengths_to_offsets(bucket_sizes).astype(np.int32)
        self._is_listed = (bucket_sizes > 0).reshape(_BLOCKS, -1)
        self._in_order = fingerprints[self._listed]

    def within_radius(self, queries: np.ndarray) -> np.ndarray:
        """Return the sorted (query index, fingerprint index) pairs within the Hamming radius.

        By the pigeonhole principle, every such pair has a block that differs in at most
        ``radius // _BLOCKS`` bits.
        """
        pairs = [np.empty(0, np.int64)]
        for block, values in enumerate(queries.view(np.uint16).reshape(-1, _BLOCKS).T):
            query_ids = np.flatnonzero(self._is_listed[block].take(values, mode="wrap"))
            keys = values[query_ids] + np.int64(block * _BLOCK_VALUES)
            cursors = self._firsts.take(keys)
            ends = self._firsts.take(keys + 1)
            while len(query_ids):
                distances = np.bitwise_count(
                    queries.take(query_ids) ^ self._in_order.take(cursors)
                )
                hits = np.flatnonzero(distances <= self._radius)
                pairs.append(
                    query_ids[hits] * len(self._fingerprints)
                    + self._listed[cursors[hits]]
                )
                pending = np.flatnonzero(cursors + 1 < ends)
                query_ids = query_ids[pending]
                cursors = cursors[pending] + 1
                ends = ends[pending]
        return np.column_stack(
            np.divmod(np.unique(np.concatenate(pairs)), len(self._fingerprints))
        )

    @staticmethod
    def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
        blocks = fingerprints.view(np.uint16).reshape(-1, _BLOCKS)
        return (blocks + np.arange(_BLOCKS, dtype=np.int32) * _BLOCK_VALUES).ravel()


class _WordWindows:
    """Computes each word window's SimHash from its bigrams, or from its word if it has only one."""

    def __init__(self, words: np.ndarray):
        self._alone = mix64(words)
        self._pairs = WindowFingerprints(mix64(self._alone[:-1] + words[1:]))

    def of_size(self, size: int) -> np.ndarray:
        return self._pairs.of_size(size - 1) if size > 1 else self._alone


def _shingle_hashes(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    hashes = words[starts]
    for offset in range(1, width):
        hashes = mix64(hashes) + words[starts + offset]
    return hashes


class _ShingleTable:
    """An inverted index of distinct shingles, each with its share of its item's squared weight."""

    def __init__(self, words: WordSpans, items: np.ndarray, width: int):
        self._sizes, self._width = words.counts, width
        counts = words.counts[items] - width + 1
        starts = concat_ranges(words.offsets[items], counts)
        item_indices = np.repeat(items, counts)
        # Lookup keys hash only a code point's low byte, but weights must distinguish all words.
        code_points = words.texts.values
        spans = words.begins * code_points.itemsize, words.ends * code_points.itemsize
        shingle_ids = _shingle_hashes(
            hash_spans(code_points.view(np.uint8), *spans), starts, width
        )
        shingle_ids = mix64(shingle_ids) + item_indices.view(np.uint64)
        _, first_indices, frequencies = np.unique(
            shingle_ids, return_index=True, return_counts=True
        )
        starts = starts[first_indices]
        item_indices = item_indices[first_indices]
        char_offsets = lengths_to_offsets(words.ends - words.begins)
        squared_weights = (
            frequencies * (char_offsets[starts + width] - char_offsets[starts])
        ) ** 2.0
        shares = (
            squared_weights / np.bincount(item_indices, squared_weights)[item_indices]
        )
        keys = _shingle_hashes(words.hashes().values, starts, width)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = item_indices[order]
        self._shares = shares[order]

    def candidates(
        self, hashes: RaggedArray, min_similarity: float
    ) -> Iterator[_Candidates]:
        """Yield the windows whose similarity upper bound for an item reaches ``min_similarity``."""
        items, positions, shares = self._hits(hashes)
        rows = hashes.owner_of(positions)
        pairs = RaggedArray(
            shares, np.append(np.flatnonzero(changes(items, rows)), len(shares))
        )
        for pair in np.flatnonzero(pairs.sums(shares) + _SLACK >= min_similarity**2):
            first, last = pairs.offsets[pair : pair + 2]
            hits = positions[first:last]
            max_offset = self._sizes[items[first]] - self._width
            starts = np.arange(hits[0] - max_offset, hits[-1] + 1)
            padded_shares = np.append(0, shares[first:last])
            low, high = padded_shares.cumsum()[
                np.searchsorted(hits, [starts, starts + max_offset + 1])
            ]
            bounds = np.sqrt(np.minimum(high - low + _SLACK, 1))
            is_candidate = bounds >= min_similarity
            yield rows[first], items[first], starts[is_candidate], bounds[is_candidate]

    def _hits(self, hashes: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each shingle hit's item, position and weight share, sorted by item and position."""
        starts = hashes.window_starts(self._width)
        keys = _shingle_hashes(hashes.values, starts, self._width)
        first_entries = np.searchsorted(self._keys, keys)
        hits = np.flatnonzero(self._keys.take(first_entries, mode="clip") == keys)
        counts = (
            np.searchsorted(self._keys, keys[hits], side="right") - first_entries[hits]
        )
        entries = concat_ranges(first_entries[hits], counts)
        positions = np.repeat(starts[hits], counts)
        order = np.argsort(self._items[entries], kind="stable")
        return (
            self._items[entries[order]],
            positions[order],
            self._shares[entries[order]],
        )


@dataclass
class _ItemIndex:
    """A lazy index of one benchmark shard. Tasks receive only its path and build the tables."""

    folder: str
    matching: MatchConfig

    @cached_property
    def items(self) -> pa.Table:
        fs, path = task_files.resolve_filesystem(self.folder)
        return pq.read_table(path, filesystem=fs, partitioning=None, use_threads=False)

    @cached_property
    def ids(self) -> list[int | None]:
        return self.items["item_id"].to_pylist()

    @cached_property
    def words(self) -> WordSpans:
        return tokenise_words(self.items["text"].combine_chunks())

    @cached_property
    def shingles(self) -> list[_ShingleTable]:
        """One table per shingle width. An item shorter than ``shingle_words`` is one shingle."""
        widths = np.minimum(self.words.counts, self.matching.shingle_words)
        return [
            _ShingleTable(self.words, np.flatnonzero(widths == width), width)
            for width in np.unique(widths[widths > 0]).tolist()
        ]

    @cached_property
    def by_size(self) -> dict[int, tuple[np.ndarray, np.ndarray, HammingMultiIndex]]:
        """A map from window size to (each window's item, its offset in that item, the index)."""
        sizes = np.array(
            [self.matching.window_size(size) for size in self.words.counts.tolist()]
        )
        hashes, tables = self.words.hashes(), {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            items = np.flatnonzero(sizes == size)
            lengths = hashes.lengths[items]
            windows = _WordWindows(
                hashes.values[concat_ranges(hashes.offsets[items], lengths)]
            )
            counts = lengths - size + 1
            fingerprints = windows.of_size(size)[
                concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
            ]
            allow_fuzzy = lengths.max() > self.matching.shingle_words
            index = HammingMultiIndex(
                fingerprints, self.matching.radius if allow_fuzzy else 0
            )
            tables[size] = np.repeat(items, counts), concat_ranges(0, counts), index
        return tables

    def _candidates(self, words: WordSpans) -> Iterator[_Candidates]:
        if self.matching.radius is None:
            hashes = words.hashes()
            for table in self.shingles:
                yield from table.candidates(hashes, self.matching.min_similarity)
        else:
            starts_by_pair = defaultdict(set)
            for row, item, start in self._within_radius(words):
                starts_by_pair[row, item].add(start)
            for (row, item), starts in starts_by_pair.items():
                yield row, item, np.array(sorted(starts)), np.ones(len(starts))

    def _within_radius(self, words: WordSpans) -> Iterator[tuple[int, int, int]]:
        """Yield (document row, item index, implied start position) for each fingerprint match."""
        hashes = words.hashes()
        windows = _WordWindows(hashes.values)
        for size, (items, offsets, index) in self.by_size.items():
            if size <= words.counts.max():
                positions, entries = index.within_radius(windows.of_size(size)).T
                starts = positions - offsets[entries]
                yield from zip(
                    hashes.owner_of(positions), items[entries], starts, strict=True
                )

    def matches(self, doc_ids: list[int], words: WordSpans) -> Iterator[tuple]:
        """Yield the best window for each document and item, if it reaches ``min_similarity``.

        Candidates are checked in descending order of upper bound until none can improve on it.
        """
        for row, item, candidate_starts, bounds in self._candidates(words):
            size, (doc_start, doc_end) = (
                self.words.counts[item],
                words.offsets[row : row + 2],
            )
            starts = np.maximum(candidate_starts, doc_start)
            ends = np.minimum(candidate_starts + size, doc_end)
            item_words = self.words.spelled(self.words.offsets[item], size)
            distinct = np.flatnonzero(changes(starts, ends))
            best_index = 0
            best_similarity = -math.inf
            for i in distinct[np.argsort(-bounds[distinct], kind="stable")]:
                if bounds[i] <= best_similarity:
                    break
                window = words.spelled(starts[i], ends[i] - starts[i])
                similarity = self._similarity(window, item_words)
                if (similarity, -i) > (best_similarity, -best_index):
                    best_index, best_similarity = i, similarity
            if best_similarity >= self.matching.min_similarity:
                yield doc_ids[row], self.ids[item], starts[
                    best_index
                ] - doc_start, ends[best_index] - doc_start, best_similarity

    def _similarity(self, window: list[bytes], item: list[bytes]) -> float:
        left = self._shingle_weights(window)
        right = self._shingle_weights(item)
        dot_product = sum(
            weight * right.get(shingle, 0) for shingle, weight in left.items()
        )
        squared_norms = (
            sum(weight**2 for weight in vector.values()) for vector in (left, right)
        )
        return min(dot_product / math.sqrt(math.prod(squared_norms)), 1.0)

    def _shingle_weights(self, words: list[bytes]) -> dict[tuple[bytes, ...], int]:
        shifted = (
            words[i:] for i in range(min(self.matching.shingle_words, len(words)))
        )
        counts = Counter(zip(*shifted, strict=False))
        return {
            shingle: count * sum(map(len, shingle)) for shingle, count in counts.items()
        }
