"""Deduplicate long repeated word sequences using recompression.

Each distributed pass parses two more levels: it assigns symbols to the runs and pairs up to that
level and counts them across all passages. A window with a unique interior symbol cannot be a
duplicate, so only the passages covering the remaining windows go to the next pass. The final pass
finds each window's first occurrence by its signature, the symbols from all levels that encode it.

Symbols are hashes, so these passes can produce false positives but no false negatives. Each
candidate is compared word for word with its first occurrence before it is removed.
"""

from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    struct,
)

from healthfeeds.llm.arrays import changes, merge_windows, lengths_to_offsets
from healthfeeds.llm.census import BLOCK_BYTES, KeyAggregation, Lookup, take_census
from healthfeeds.llm.corpus import encode_documents, deduplicate_by_id
from healthfeeds.llm.recompression import SIGNATURE_DTYPE, ParseLevel
from healthfeeds.llm.slabs import Columns, map_slabs, to_numpy_columns
from healthfeeds.llm.spans import SPANS_TYPE, cut_out, with_spans
from healthfeeds.llm.storage import store, store_and_clean_up
from healthfeeds.llm.texts import WordSpans
from healthfeeds.operators.joins import lookup_join

_LEVELS_PER_PASS = 2
_PASSAGE_SCHEMA = "doc_id bigint, start bigint, text binary"
_CANDIDATE_SCHEMA = (
    "doc_id bigint, start bigint, end bigint, source bigint, origin bigint, text binary"
)

# Verify against source chunks of this many windows to avoid reading a long text once per duplicate.
_CHUNK_SIZE = 1024


def remove_repeated_words(
    documents: DataFrame,
    length: int = 20,
    filter_passes: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``length`` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start position. They may overlap but never
    cross document boundaries. ``filter_passes`` is the number of passes that prune candidates;
    like ``block_bytes``, it does not affect the result.

    Returns one row per document with ``n_words``, the ``removed`` word spans, and the ``kept``
    words joined by single spaces. A text with fewer than ``length`` words keeps all of them.
    """
    spark = documents.sparkSession
    texts = encode_documents(deduplicate_by_id(documents))
    passages = texts.withColumn("start", lit(0).cast("bigint"))
    for pass_number in range(1, filter_passes + 1):
        filter_pass = _FilterPass(length, pass_number * _LEVELS_PER_PASS)
        aggregation = KeyAggregation(
            filter_pass.tally,
            _sum_capped_at_two,
            np.dtype(np.uint64),
            np.dtype(np.uint8),
        )
        filter_passages = partial(
            take_census,
            aggregation,
            passages,
            filter_pass.survivors,
            _PASSAGE_SCHEMA,
            block_bytes,
        )
        passages = store_and_clean_up(spark, filter_passages, "passages")

    final_pass = _VerificationPass(length)
    aggregation = KeyAggregation(
        final_pass.tally, _min_position, SIGNATURE_DTYPE, np.dtype((np.int64, 2))
    )
    find_candidates = partial(
        take_census,
        aggregation,
        passages,
        final_pass.later_copies,
        _CANDIDATE_SCHEMA,
        block_bytes,
    )
    duplicates = _verify_candidates(
        store_and_clean_up(spark, find_candidates, "claims"), passages, length
    )
    schema = f"doc_id bigint, n_words bigint, removed {SPANS_TYPE}, kept binary"
    cleaned = map_slabs(with_spans(texts, duplicates), _remove_spans, schema)
    return cleaned.withColumn("kept", col("kept").cast("string"))


def _verify_candidates(
    candidates: DataFrame, passages: DataFrame, length: int
) -> DataFrame:
    """Return the spans confirmed as duplicates. Identical candidates are compared only once.

    After a hash collision, a window differs from the first occurrence of its signature and can
    only match other windows that also differ. These rare cases are grouped by their exact text.
    """
    candidate_keys = ["source", "origin", "text"]
    size = (col("end") - col("start")).alias("size")
    chunks = map_slabs(
        passages,
        partial(_chunk_passages, length),
        "source long, first long, words binary",
    )
    distinct_candidates = candidates.select(*candidate_keys, size).distinct()
    chunk_parts = chunks.groupBy(
        "source", expr(f"first div {_CHUNK_SIZE} AS piece")
    ).agg(collect_list(struct("first", "words")).alias("parts"))
    keyed_candidates = distinct_candidates.withColumn(
        "piece", expr(f"origin div {_CHUNK_SIZE}")
    )
    joined = lookup_join(
        keyed_candidates, chunk_parts.hint("merge"), ["source", "piece"]
    )
    source_part = array_max(
        F.filter("parts", lambda part: part["first"] <= col("origin"))
    )
    original = _slice_words(
        col("part.words"), col("origin") - col("part.first"), col("size")
    )
    with_original = joined.withColumn("part", source_part).select(
        *candidate_keys, original.alias("original")
    )
    mismatches = store(with_original.filter(col("original") != col("text")), "refuted")
    span_columns = ["doc_id", "start", "end"]
    if mismatches.isEmpty():
        return candidates.select(*span_columns)

    offset = col("at")
    window_text, source_text = (
        _slice_words(col(name), offset, lit(length)) for name in ("text", "original")
    )
    windows_to_recheck = (
        lookup_join(candidates, mismatches, candidate_keys, "inner")
        .withColumn("at", explode(sequence(lit(0), col("end") - col("start") - length)))
        .withColumns(
            {"start": col("start") + offset, "end": col("start") + offset + length}
        )
        .select(
            struct(*span_columns).alias("span"),
            window_text.alias("own"),
            (window_text == source_text).alias("agrees"),
        )
    )
    first_occurrences = windows_to_recheck.groupBy("own").agg(
        F.min("span").alias("first")
    )
    duplicates = (
        lookup_join(windows_to_recheck, first_occurrences, ["own"])
        .filter("agrees OR span > first")
        .select("span.*")
    )
    return (
        lookup_join(candidates, mismatches, candidate_keys, "left_anti")
        .select(*span_columns)
        .union(duplicates)
    )


def _slice_words(text: Column, offset: Column, count: Column) -> Column:
    """Return ``count`` words starting at word ``offset`` of a single-space-delimited binary text."""
    space = lit(" ")
    end = (offset + count).cast("int")
    prefix = call_function("substring_index", text.cast("string"), space, end)
    return call_function("substring_index", prefix, space, -count.cast("int")).cast(
        "binary"
    )


def _chunk_passages(length: int, slab: pa.RecordBatch) -> Columns:
    """Split passages into overlapping chunks so each window fits in the chunk where it starts."""
    chunks = []
    for passage in slab.to_pylist():
        words = passage["text"].split()
        start = passage["start"]
        for chunk_start in range(
            start - start % _CHUNK_SIZE, start + len(words) - length + 1, _CHUNK_SIZE
        ):
            chunk_words = words[
                max(chunk_start - start, 0) : chunk_start
                - start
                + _CHUNK_SIZE
                + length
                - 1
            ]
            chunks.append(
                (passage["doc_id"], max(chunk_start, start), b" ".join(chunk_words))
            )
    return {
        name: [chunk[i] for chunk in chunks]
        for i, name in enumerate(("source", "first", "words"))
    }


class _Windows:
    """All sliding windows of ``length`` words in a block of passages."""

    def __init__(self, block: pa.RecordBatch, length: int):
        self.block, self.length = block, length
        self.words = WordSpans.of(block["text"])
        self.hashes = self.words.hashes()
        self.starts = self.hashes.window_starts(length)
        self.parse = ParseLevel.of(self.hashes.values, self.starts, length)

    def places(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map word ``positions`` in the block to document ids and offsets within each document."""
        rows = self.hashes.owner_of(positions)
        doc_ids, starts = (
            column[rows] for column in to_numpy_columns(self.block, "doc_id", "start")
        )
        return doc_ids, starts + positions - self.hashes.offsets[rows]


@dataclass(frozen=True)
class _FilterPass:
    """A pass that drops windows containing a unique interior symbol at or below ``level``."""

    length: int
    level: int

    def tally(self, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        word_hashes = WordSpans.of(block["text"]).hashes().values
        no_windows = np.empty(0, np.int64)
        symbols = _new_symbols(
            self._parses(ParseLevel.of(word_hashes, no_windows, self.length))
        )
        return symbols, np.ones(len(symbols), np.uint8)

    def survivors(self, block: pa.RecordBatch, lookup: Lookup) -> Columns:
        windows = _Windows(block, self.length)
        parses = self._parses(windows.parse)
        counts = lookup(_new_symbols(parses))
        is_candidate = np.ones(len(windows.starts), bool)
        for parse in parses:
            symbol_counts, counts = np.split(counts, [len(parse.fresh)])
            is_unique = np.zeros(len(parse.names), bool)
            is_unique[parse.fresh] = symbol_counts == 1
            unique_prefix_sum = lengths_to_offsets(is_unique)
            is_candidate &= (
                unique_prefix_sum[parse.begins] == unique_prefix_sum[parse.ends]
            )

        begins, ends = merge_windows(windows.starts[is_candidate], self.length)
        doc_ids, starts = windows.places(begins)
        words = windows.words
        data = windows.words.texts.values.tobytes()
        bounds = zip(
            words.begins[begins].tolist(), words.ends[ends - 1].tolist(), strict=True
        )
        return {
            "doc_id": doc_ids,
            "start": starts,
            "text": [data[a:b] for a, b in bounds],
        }

    def _parses(self, base_level: ParseLevel) -> list[ParseLevel]:
        """Return the parses after run compression and pair compression at each level."""
        return list(islice(base_level.steps(), 1, 2 * self.level + 1))


@dataclass(frozen=True)
class _VerificationPass:
    """A pass that compares each window's position with the first occurrence of its signature."""

    length: int

    def tally(self, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        windows = _Windows(block, self.length)
        return windows.parse.signatures(), np.column_stack(
            windows.places(windows.starts)
        )

    def later_copies(self, block: pa.RecordBatch, lookup: Lookup) -> Columns:
        windows = _Windows(block, self.length)
        first_occurrences = lookup(windows.parse.signatures())
        doc_ids, starts = windows.places(windows.starts)
        duplicates = np.flatnonzero(
            (first_occurrences[:, 0] != doc_ids) | (first_occurrences[:, 1] != starts)
        )

        # Merge consecutive windows into one candidate if their first occurrences are consecutive too.
        (source_ids, source_starts), indices = first_occurrences[
            duplicates
        ].T, np.arange(len(duplicates))
        is_run_start = changes(
            windows.starts[duplicates] - indices,
            source_ids,
            source_starts - indices,
            source_starts // _CHUNK_SIZE,
        )
        first_windows = duplicates[is_run_start]
        last_windows = duplicates[np.roll(is_run_start, -1)]
        words = windows.words
        data = windows.words.texts.values.tobytes()
        begins = words.begins[windows.starts[first_windows]].tolist()
        ends = words.ends[windows.starts[last_windows] + self.length - 1].tolist()
        return {
            "doc_id": doc_ids[first_windows],
            "start": starts[first_windows],
            "end": starts[last_windows] + self.length,
            "source": source_ids[is_run_start],
            "origin": source_starts[is_run_start],
            "text": [
                b" ".join(data[a:b].split()) for a, b in zip(begins, ends, strict=True)
            ],
        }


def _new_symbols(parses: list[ParseLevel]) -> np.ndarray:
    return np.concatenate([parse.names[parse.fresh] for parse in parses])


def _sum_capped_at_two(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.where(np.diff(starts, append=len(counts)) > 1, 2, counts[starts])


def _min_position(places: np.ndarray, starts: np.ndarray) -> np.ndarray:
    doc_ids, positions = places.T
    min_doc_ids = np.minimum.reduceat(doc_ids, starts)
    in_first_doc = doc_ids == np.repeat(
        min_doc_ids, np.diff(starts, append=len(places))
    )
    positions = np.where(in_first_doc, positions, np.iinfo(np.int64).max)
    return np.column_stack([min_doc_ids, np.minimum.reduceat(positions, starts)])


def _remove_spans(slab: pa.RecordBatch) -> Columns:
    word_lists = [text.split() for text in slab["text"].to_pylist()]
    removed, kept_segments = zip(
        *map(cut_out, word_lists, slab["spans"].to_pylist()), strict=True
    )
    return {
        "doc_id": slab["doc_id"],
        "n_words": [len(words) for words in word_lists],
        "removed": removed,
        "kept": [
            b" ".join(chain.from_iterable(segments)) for segments in kept_segments
        ],
    }
