"""Byte-level substring deduplication using suffix arrays and longest previous factors.

A single suffix array would be many times the size of the corpus, so suffixes are partitioned into
buckets. The bucket key is the suffix's *anchor* (minimizer): the smallest n-gram hash within its
leading bytes. Suffixes with a long enough common prefix share an anchor. So do runs of consecutive
suffixes, which are shuffled together as one *excerpt* of text. Text is never fetched for buckets
with a single occurrence. The remaining buckets are sorted, and their longest previous factors
distinguish later occurrences from the first.

Hashes are only used for partitioning. Matches are found by comparing bytes, so they are exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, struct

from healthfeeds.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    changes,
    merge_windows,
    mix64,
    rank_in_run,
)
from healthfeeds.llm.corpus import encode_documents, deduplicate_by_id
from healthfeeds.llm.slabs import Columns, map_slabs, to_numpy_columns
from healthfeeds.llm.spans import SPANS_TYPE, cut_out, with_spans
from healthfeeds.llm.storage import store, store_and_clean_up
from healthfeeds.llm.suffix_array import longest_previous_factors, sort_suffixes
from healthfeeds.operators.joins import lookup_join, union_by_name

# Buckets with more suffixes than this are split using longer n-grams, to bound task memory.
BUCKET_SUFFIXES = 100_000

_EXCERPT_SUFFIXES = 512
_BATCH_BYTES = 1 << 16
_POSITION_KEYS = ("doc_id", "start")
_CHUNK_SCHEMA = "doc_id bigint, start bigint, text binary"
_ANY, _LATER, _SHORTER = range(3)


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = 400,
    keep_first: bool = True,
    bucket_suffixes: int = BUCKET_SUFFIXES,
    flag_length: int | None = None,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then start offset. They may overlap, but never cross
    document boundaries. If ``keep_first`` is false, the first occurrence is removed too.

    Returns ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for each document. The kept
    bytes may end mid-character. Texts shorter than ``length`` are always left intact. ``later``
    holds the spans of all occurrences after the first, regardless of ``keep_first``.

    ``flagged`` is like ``later``, but for substrings of at least ``flag_length`` bytes, and is only
    reported. A substring inside a later occurrence is always a duplicate and never a first
    occurrence, so the search for shorter substrings skips those spans.
    """
    spark = documents.sparkSession
    texts = encode_documents(deduplicate_by_id(documents))

    def find_spans(pieces: DataFrame, min_length: int) -> DataFrame:
        return store_and_clean_up(
            spark,
            partial(_find_merged_spans, pieces, min_length, bucket_suffixes),
            "repeats",
        )

    spans = find_spans(texts.withColumn("start", lit(0).cast("bigint")), length)
    if flag_length and flag_length < length:
        extract_chunks = partial(_chunks_outside_spans, flag_length)
        remaining = map_slabs(
            with_spans(texts, spans.filter(col("kind") == _LATER)),
            extract_chunks,
            _CHUNK_SCHEMA,
        )
        short_spans = find_spans(store(remaining, "rest"), flag_length).filter(
            col("kind") == _LATER
        )
        spans = spans.union(short_spans.withColumn("kind", lit(_SHORTER)))
    span_fields = ", ".join(
        f"{name} {SPANS_TYPE}" for name in ("removed", "later", "flagged")
    )
    schema = f"doc_id bigint, n_bytes bigint, {span_fields}, kept binary"
    return map_slabs(
        with_spans(texts, spans), partial(_remove_spans, keep_first), schema
    )


def _find_merged_spans(
    pieces: DataFrame, length: int, bucket_suffixes: int
) -> DataFrame:
    """Merge the output of `_find_repeated_spans` per ``kind``: all occurrences, and later ones."""
    spans = union_by_name(_find_repeated_spans(pieces, length, bucket_suffixes))
    schema = "doc_id bigint, start bigint, end bigint, kind int"
    return map_slabs(spans, _merge_spans, schema, together=["doc_id"])


def _find_repeated_spans(
    pieces: DataFrame, length: int, bucket_suffixes: int
) -> Iterator[DataFrame]:
    """Yield spans of repeated substrings, with ``later`` set for all but the first occurrence.

    Identical excerpts are deduplicated before sorting, so heavily duplicated texts cause no skew.
    A passage that appears in many different contexts does, so oversized buckets are repartitioned
    using longer n-grams. The final n-gram is the whole substring, so a bucket's entries all match.
    """
    for ngram_size in sorted({max(length // 4, 1), length - length // 25, length}):
        shared_runs = _find_shared_anchor_runs(pieces, length, ngram_size)
        excerpts = _deduplicate_excerpts(pieces, shared_runs, length)
        yield _runs_to_spans(
            shared_runs.join(excerpts, list(_POSITION_KEYS), "left_anti"),
            length,
            later=True,
        )
        yield _runs_to_spans(excerpts.filter(col("copies") > 1), length, later=False)

        bucket_sizes = excerpts.groupBy("anchor").agg(F.sum("suffixes").alias("size"))
        skewed_anchors = store(
            bucket_sizes.filter(col("size") > bucket_suffixes).select("anchor"),
            "crowded",
        )
        if ngram_size == length or skewed_anchors.isEmpty():
            yield _find_repeats_by_suffix_sort(excerpts, length)
            return
        yield _find_repeats_by_suffix_sort(
            lookup_join(excerpts, skewed_anchors, ["anchor"], "left_anti"), length
        )
        pieces = lookup_join(excerpts, skewed_anchors, ["anchor"], "left_semi").select(
            *_POSITION_KEYS, "text"
        )


def _find_shared_anchor_runs(
    pieces: DataFrame, length: int, ngram_size: int
) -> DataFrame:
    """Return the suffix runs whose anchor occurs more than once, without their text."""
    schema = "doc_id bigint, piece bigint, start bigint, suffixes int, anchor bigint, seen int"
    runs = map_slabs(
        pieces,
        lambda slab: _find_anchor_runs(slab, length, ngram_size),
        schema,
        _BATCH_BYTES,
    )
    runs = store(runs, "anchors")
    shared_anchors = (
        runs.groupBy("anchor").agg(F.sum("seen").alias("seen")).filter(col("seen") > 1)
    )
    return store(
        lookup_join(runs, shared_anchors, ["anchor"], "left_semi"), "shared-anchors"
    )


def _deduplicate_excerpts(pieces: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Return the runs' distinct excerpts, each with its first position and occurrence count."""
    runs_by_piece = runs.groupBy("doc_id", "piece").agg(
        collect_list(struct("start", "suffixes", "anchor")).alias("runs")
    )
    pieces_with_runs = pieces.withColumnRenamed("start", "piece").join(
        runs_by_piece, ["doc_id", "piece"]
    )
    schema = "doc_id bigint, start bigint, suffixes int, anchor bigint, text binary"
    distinct = (
        map_slabs(
            pieces_with_runs, lambda slab: _extract_excerpts(slab, length), schema
        )
        .groupBy("anchor", "suffixes", "text")
        .agg(F.min(struct(*_POSITION_KEYS)).alias("first"), count("*").alias("copies"))
    )
    return store(
        distinct.select("first.*", "anchor", "suffixes", "copies", "text"), "excerpts"
    )


def _runs_to_spans(runs: DataFrame, length: int, later: bool) -> DataFrame:
    end = col("start") + col("suffixes") + (length - 1)
    return runs.select(*_POSITION_KEYS, end.alias("end"), lit(later).alias("later"))


def _find_repeats_by_suffix_sort(excerpts: DataFrame, length: int) -> DataFrame:
    return map_slabs(
        excerpts.select(*_POSITION_KEYS, "anchor", "text"),
        lambda slab: _previous_factor_spans(slab, length),
        "doc_id bigint, start bigint, end bigint, later boolean",
        _BATCH_BYTES,
        together=["anchor"],
    )


def _find_anchor_runs(slab: pa.RecordBatch, length: int, ngram_size: int) -> Columns:
    texts = RaggedArray.of(slab["text"])
    hashes = texts.values.astype(np.uint64)
    for shift in _doubling_shifts(ngram_size):
        head = hashes[:-shift] * GOLDEN_RATIO_64
        head ^= head >> 32
        hashes = np.add(head, hashes[shift:], out=head)
    hashes = min_hashes = mix64(hashes)
    for shift in _doubling_shifts(length - ngram_size + 1):
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])

    starts = texts.window_starts(length)
    anchors = min_hashes[starts]
    suffix_rows = np.repeat(
        np.arange(len(texts)), np.maximum(texts.lengths - length + 1, 0)
    )
    is_run_start = rank_in_run(changes(anchors, suffix_rows)) % _EXCERPT_SUFFIXES == 0
    run_starts = np.flatnonzero(is_run_start)

    # If a run continues after its anchor leaves the window, the anchor occurs again in that run.
    anchor_recurs = (hashes[starts] == anchors) & ~np.roll(is_run_start, -1)
    rows = suffix_rows[run_starts]
    doc_ids, piece_starts = (
        column[rows] for column in to_numpy_columns(slab, *_POSITION_KEYS)
    )
    return {
        "doc_id": doc_ids,
        "piece": piece_starts,
        "start": piece_starts + starts[run_starts] - texts.offsets[rows],
        "suffixes": np.diff(run_starts, append=len(starts)),
        "anchor": anchors[run_starts].view(np.int64),
        "seen": 1 + np.logical_or.reduceat(anchor_recurs, run_starts),
    }


def _doubling_shifts(size: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``size`` by merging it with a shifted copy."""
    width = 1
    while width < size:
        yield (shift := min(width, size - width))
        width += shift


def _extract_excerpts(slab: pa.RecordBatch, length: int) -> Columns:
    texts = RaggedArray.of(slab["text"])
    rows = slab["runs"].value_parent_indices().to_numpy()
    runs = pa.RecordBatch.from_struct_array(slab["runs"].flatten())
    doc_ids, piece_starts = (
        column[rows] for column in to_numpy_columns(slab, "doc_id", "piece")
    )
    starts, suffixes, anchors = to_numpy_columns(runs, "start", "suffixes", "anchor")
    begins = texts.offsets[rows] + starts - piece_starts
    data = texts.values.tobytes()
    bounds = zip(
        begins.tolist(), (begins + suffixes + length - 1).tolist(), strict=True
    )
    return {
        "doc_id": doc_ids,
        "start": starts,
        "suffixes": suffixes,
        "anchor": anchors,
        "text": [data[begin:end] for begin, end in bounds],
    }


def _previous_factor_spans(slab: pa.RecordBatch, length: int) -> Columns:
    """Return the spans of duplicates and their earlier matches, including first occurrences."""
    slab = slab.sort_by([(name, "ascending") for name in _POSITION_KEYS])
    texts = RaggedArray.of(slab["text"])
    positions, lcp = sort_suffixes(texts.values, texts.window_starts(length), length)
    factors, sources = longest_previous_factors(positions, lcp, length)
    later_ranks = np.flatnonzero(factors)

    spans = [
        merge_windows(np.sort(positions[ranks]), length)
        for ranks in (later_ranks, sources[later_ranks])
    ]
    begins, ends = np.concatenate(spans, axis=1)
    rows = texts.owner_of(begins)
    doc_ids, starts = (
        column[rows] for column in to_numpy_columns(slab, *_POSITION_KEYS)
    )
    return {
        "doc_id": doc_ids,
        "start": starts + begins - texts.offsets[rows],
        "end": starts + ends - texts.offsets[rows],
        "later": np.arange(len(begins)) < len(spans[0][0]),
    }


def _merge_spans(slab: pa.RecordBatch) -> Columns:
    slab = slab.sort_by([(name, "ascending") for name in _POSITION_KEYS])
    later_spans = slab.filter(slab["later"])
    doc_ids, starts, ends = to_numpy_columns(
        pa.concat_batches([slab, later_spans]), *_POSITION_KEYS, "end"
    )
    kinds = np.repeat([_ANY, _LATER], [len(slab), len(later_spans)])
    # Offset each (doc_id, kind) group past the previous one so a single running maximum suffices.
    group_offsets = np.cumsum(changes(doc_ids, kinds)) << 32
    max_ends = np.maximum.accumulate(ends + group_offsets)
    is_span_start = np.append(True, starts[1:] + group_offsets[1:] > max_ends[:-1])
    return {
        "doc_id": doc_ids[is_span_start],
        "start": starts[is_span_start],
        "end": (max_ends - group_offsets)[np.roll(is_span_start, -1)],
        "kind": kinds[is_span_start],
    }


def _chunks_outside_spans(length: int, slab: pa.RecordBatch) -> Columns:
    """Return chunks covering, exactly once, each ``length``-byte window not contained in a span."""
    chunks = []
    for row in slab.to_pylist():
        text, spans = row["text"], row["spans"] or ()
        begins = [0, *(span["end"] - length + 1 for span in spans)]
        ends = [*(span["start"] + length - 1 for span in spans), len(text)]
        bounds = zip(begins, ends, strict=True)
        chunks += [
            (row["doc_id"], begin, text[begin:end])
            for begin, end in bounds
            if end - begin >= length
        ]
    return {
        name: [chunk[i] for chunk in chunks]
        for i, name in enumerate((*_POSITION_KEYS, "text"))
    }


def _remove_spans(keep_first: bool, slab: pa.RecordBatch) -> Columns:
    texts = slab["text"].to_pylist()
    spans = slab["spans"].to_pylist()

    def get_merged_spans(*kinds: int) -> list[list[dict[str, int]]]:
        selected = (
            [span for span in doc_spans or () if span["kind"] in kinds]
            for doc_spans in spans
        )
        return [doc_spans and cut_out(b"", doc_spans)[0] for doc_spans in selected]

    removed = get_merged_spans(_LATER if keep_first else _ANY)
    texts_with_spans = zip(texts, removed, strict=True)
    return {
        "doc_id": slab["doc_id"],
        "n_bytes": [len(text) for text in texts],
        "removed": removed,
        "later": get_merged_spans(_LATER),
        "flagged": get_merged_spans(_LATER, _SHORTER),
        "kept": [
            b"".join(cut_out(text, doc_spans)[1]) if doc_spans else text
            for text, doc_spans in texts_with_spans
        ],
    }
