"""Resample sources to target mixture weights using pivotal sampling.

All documents in a source share a sampling rate: their expected number of copies. The pivotal method
(Deville and Tillé, "Unequal probability sampling without replacement through a splitting method",
1998) rounds the fractional parts. It pairs two undecided documents and randomly transfers
probability mass, weighted by word count, until one reaches 0 or 1. This preserves both the total
word count and each document's expectation. Small groups are rounded in parallel and pass their
remaining undecided document up a reduction tree, so no task has to hold an entire source.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from healthfeeds.llm.arrays import changes, mix64, rank_in_run
from healthfeeds.llm.corpus import encode_documents, deduplicate_by_id
from healthfeeds.llm.slabs import Columns, map_slabs, to_numpy_columns
from healthfeeds.llm.storage import store
from healthfeeds.llm.texts import WordSpans
from healthfeeds.operators.joins import lookup_join, union_by_name
from healthfeeds.operators.ordering import with_row_numbers

# Approximate number of documents per node of the reduction tree.
FANOUT = 4096

# A mapping from source to weight (0 if unlisted), or a sequence cycled over the sorted sources.
Weights = Mapping[str | None, float] | Sequence[float]

_NODE_KEYS = ("rank", "node")
_CANDIDATE_SCHEMA = (
    "doc_id bigint, rank bigint, node bigint, draw bigint, size bigint, share double"
)
_ROUNDING_TOLERANCE = 1e-12


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fanout: int = FANOUT,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``size``, ``taken`` and ``copies`` per document, along with its source's ``source_size``
    and ``target``. Sizes are word counts. A total of ``budget`` times the corpus size is allocated
    to sources by weight. Each source is capped at ``max_copies`` times its size, and the excess is
    redistributed to the others. A null ``source`` is treated as a separate source and sorts last.
    Documents without words get no copies.

    The last undecided document in each source is rounded to the nearest integer, so the sampled
    word count is within half a document of the target. The result is deterministic for a given
    ``seed``, regardless of partitioning.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    texts_df = encode_documents(
        deduplicate_by_id(documents), _source_key(col("source")).alias("source")
    )
    sizes_df = store(
        map_slabs(texts_df, _count_words, "doc_id bigint, source string, size bigint"),
        "sizes",
    )
    sources_df = _compute_source_targets(sizes_df, weights, budget, max_copies)

    rate = when(col("size") > 0, try_divide("target", "source_size")).otherwise(0.0)
    rates_df = store(
        lookup_join(sizes_df, sources_df, ["source"], "inner").withColumn("rate", rate),
        "due",
    )
    random_bits = xxhash64("doc_id", lit(seed))
    candidates_df = rates_df.select(
        "doc_id",
        "rank",
        pmod(random_bits, ceil(col("documents") / fanout)).alias("node"),
        random_bits.alias("draw"),
        "size",
        (col("rate") - floor("rate")).alias("share"),
    )
    max_source_docs = sources_df.agg(F.max("documents")).first()[0] or 1
    rounded_up_df = _select_rounded_up_ids(
        candidates_df, max_source_docs, fanout
    ).withColumn("extra", lit(1))

    copies = floor("rate") + zeroifnull(col("extra"))
    sampled_words = (copies * col("size")).alias("taken")
    plan_df = rates_df.join(rounded_up_df, "doc_id", "left")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, copies.alias("copies")
    )


def apply_mix(documents: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Replicate each document by its copy count from `plan_mix`, preserving the input columns.

    The counts are materialised first so that Spark knows their size and can broadcast them when
    they are small enough, which avoids shuffling the texts.
    """
    rows_df = deduplicate_by_id(documents).select("doc_id", struct("*").alias("row"))
    counts_df = store(
        plan_df.filter(col("copies") > 0).select("doc_id", "copies"), "copies"
    )
    sampled_df = rows_df.join(counts_df, "doc_id")
    return sampled_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _source_key(source: Column) -> Column:
    """Build a non-null string key that sorts by source, with nulls last."""
    return coalesce(concat(lit("+"), source.cast("string")), lit("-"))


def _count_words(slab: pa.RecordBatch) -> Columns:
    word_counts = WordSpans.of(slab["text"]).counts
    return {"doc_id": slab["doc_id"], "source": slab["source"], "size": word_counts}


def _compute_source_targets(
    sizes_df: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Allocate target word counts by water-filling, until no further source reaches its cap."""
    totals_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources_df = with_row_numbers(totals_df, ["source"], "rank").withColumn(
        "weight", _source_weight(weights)
    )
    sources_df = store(sources_df, "sources")
    weight = col("weight")
    cap = col("source_size") * float(max_copies)

    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_words, uncapped_weight = sources_df.agg(
            F.sum("source_size") * budget - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", least(cap, weight * words_per_weight)
            )
        words_per_weight = remaining_words / uncapped_weight


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(col("source") == _source_key(lit(source)), float(weight))
            for source, weight in weights.items()
        )
        return coalesce(*weight_exprs, lit(0.0))
    weight_array = lit([float(weight) for weight in weights])
    return get(weight_array, (col("rank") % len(weights)).cast("int"))


def _select_rounded_up_ids(
    candidates_df: DataFrame, max_source_docs: int, fanout: int
) -> DataFrame:
    """Return the IDs of documents whose fractional copy count is rounded up."""
    is_undecided = (col("share") > 0) & (col("share") < 1)
    selected_dfs, subtree_size = [], 1
    while subtree_size < max_source_docs:
        rounded_df = map_slabs(
            candidates_df.filter(is_undecided),
            _round_batch_shares,
            _CANDIDATE_SCHEMA,
            together=_NODE_KEYS,
        )
        rounded_df = store(rounded_df, "pivots")
        selected_dfs.append(rounded_df.filter(col("share") == 1))
        candidates_df = rounded_df.filter(is_undecided).withColumn(
            "node", expr(f"node div {fanout:d}")
        )
        subtree_size *= fanout
    return union_by_name(
        [*selected_dfs, candidates_df.filter(col("share") >= 0.5)]
    ).select("doc_id")


def _round_batch_shares(slab: pa.RecordBatch) -> Columns:
    slab = slab.sort_by(
        [(name, "ascending") for name in (*_NODE_KEYS, "draw", "doc_id")]
    )
    random_bits, sizes, probs = to_numpy_columns(slab, "draw", "size", "share")
    node_ids = np.cumsum(changes(*to_numpy_columns(slab, *_NODE_KEYS)))
    rounded_probs = pivotal_sample(node_ids, sizes, probs, random_bits.view(np.uint64))
    return {name: slab[name] for name in slab.column_names} | {"share": rounded_probs}


def pivotal_sample(
    group_ids: np.ndarray, sizes: np.ndarray, probs: np.ndarray, random_bits: np.ndarray
) -> np.ndarray:
    """Round inclusion probabilities to 0 or 1, leaving at most one undecided per contiguous group.

    Preserves the sum of ``probs * sizes``. ``random_bits`` supplies the randomness for each row.
    """
    probs, undecided = probs.copy(), np.arange(len(probs))
    while True:
        undecided = undecided[(probs[undecided] > 0) & (probs[undecided] < 1)]
        pair_ends = np.flatnonzero(rank_in_run(changes(group_ids[undecided])) % 2)
        if not len(pair_ends):
            return probs
        a = undecided[pair_ends - 1]
        b = undecided[pair_ends]
        gain = np.minimum((1 - probs[a]) * sizes[a], probs[b] * sizes[b])
        loss = np.minimum(probs[a] * sizes[a], (1 - probs[b]) * sizes[b])
        uniform = mix64(mix64(random_bits[a]) + random_bits[b]) / 2.0**64
        transfer = np.where(uniform * (gain + loss) < loss, gain, -loss)
        for indices, delta in ((a, transfer), (b, -transfer)):
            updated = probs[indices] + delta / sizes[indices]
            rounded = np.rint(updated)
            probs[indices] = np.where(
                np.abs(updated - rounded) < _ROUNDING_TOLERANCE, rounded, updated
            )
