"""Audit what a set of filters removes at each step, for every permutation of the filters.

Each document is evaluated once and reduced to a bitmask of the filters that it fails. Documents
with the same part and mask behave identically in every order, so only their counts are kept. Each
such group is folded over all orders with higher-order SQL functions, and a part's groups are then
summed element-wise. The corpus is read once, regardless of the number of orders.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_count,
    bit_get,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    flatten,
    from_json,
    get,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from healthfeeds.llm.corpus import deduplicate_by_id, text_or_empty
from healthfeeds.llm.storage import store
from healthfeeds.sources.tables import ensure_parallelism

# Every task is sent all permutations of the filters, which total 4,320 steps at this limit.
MAX_FILTERS = 6

COUNT_COLUMNS = (
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "good_lost",
    "toxic_lost",
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Filter:
    """A document filter, identified by a single letter.

    ``fails`` is a predicate on a text and its array of words; a null result counts as a pass. A
    filter without one deduplicates: it fails any text identical to that of a smaller ``doc_id``.
    """

    letter: str
    fails: Callable[[Column, Column], Column] | None = None


def too_short(letter: str, min_words: int) -> Filter:
    """Build a filter that rejects texts with fewer than ``min_words`` words."""
    return Filter(letter, lambda _, words: size(words) < min_words)


def too_repetitive(letter: str, min_distinct_percent: int) -> Filter:
    """Build a filter that rejects texts below ``min_distinct_percent`` percent distinct words."""

    def is_repetitive(_: Column, words: Column) -> Column:
        distinct, total = (
            size(arr).cast("bigint") for arr in (array_distinct(words), words)
        )
        return 100 * distinct < min_distinct_percent * total

    return Filter(letter, is_repetitive)


def too_many_capitals(letter: str, max_percent: int) -> Filter:
    """Build a filter that rejects texts where over ``max_percent`` percent of characters are A-Z."""

    def has_too_many_capitals(text: Column, _: Column) -> Column:
        capitals = regexp_count(text, lit("[A-Z]")).cast("bigint")
        return 100 * capitals > max_percent * length(text).cast("bigint")

    return Filter(letter, has_too_many_capitals)


def matches(letter: str, pattern: str) -> Filter:
    """Build a filter that rejects texts containing a match for the regular expression."""
    return Filter(letter, lambda text, _: text.rlike(pattern))


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    filters: Sequence[Filter],
    by: str = "source",
) -> DataFrame:
    """Return document counts for each ``part``, ``filter_order`` and 1-based ``step``.

    A part is a value of the column ``by``, with null as the empty string. The counts are documents
    ``kept`` after the step, ``removed`` by it, failing it but already removed (``redundant``), and
    failing only that filter (``unique_fails``). ``good_lost`` and ``toxic_lost`` count removed
    documents with any row in ``labels`` where ``quality`` or ``toxic``, respectively, is 1.
    ``shapley`` is the total that the step's filter removes across all orders, which is its Shapley
    value times the number of orders.

    Duplicates are detected by the SHA-256 of the full text, across all parts and including
    documents that other filters remove.
    """
    letters = [doc_filter.letter for doc_filter in filters]
    if not 0 < len(letters) == len(set(letters)) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters with different letters"
        )
    orders_json = json.dumps(list(permutations(range(len(filters)))))
    orders = from_json(lit(orders_json), "array<array<int>>")

    mask_counts = count_by_failure_mask(documents, labels, filters, by)
    step_counts = mask_counts.select(
        "part", flatten(transform(orders, _step_counts)).alias("steps")
    )
    # A part has at most one group per mask, which bounds the size of the collected list.
    parts = step_counts.groupBy("part").agg(collect_list("steps").alias("cells"))
    remaining = F.slice("cells", 2, 1 << len(filters))
    totals = aggregate(
        remaining, col("cells")[0], lambda acc, x: zip_with(acc, x, _add_counts)
    )
    parts = parts.select("part", totals.alias("steps"))

    shapley = array(*map(_removed_in_all_orders, range(len(filters))))
    rows = parts.withColumn("shapley", shapley).select(
        "part", "shapley", posexplode("steps")
    )
    order = get(orders, (col("pos") / len(filters)).cast("int"))
    order_letters = array_join(transform(order, lambda i: get(lit(letters), i)), "")
    return rows.select(
        "part",
        order_letters.alias("filter_order"),
        (col("pos") % len(filters) + 1).alias("step"),
        *(f"col.{name}" for name in COUNT_COLUMNS),
        get("shapley", col("col.filter")).alias("shapley"),
    )


def count_by_failure_mask(
    documents: DataFrame,
    labels: DataFrame,
    filters: Sequence[Filter],
    by: str = "source",
) -> DataFrame:
    """Count ``docs``, ``good`` and ``toxic`` by ``part`` and ``mask`` (a bit per failed filter)."""
    part = coalesce(col(by).cast("string"), lit("")).alias("part")
    texts = ensure_parallelism(
        deduplicate_by_id(documents).select(
            "doc_id", part, text_or_empty().alias("text")
        )
    )
    texts = texts.withColumn("words", regexp_extract_all("text", lit(_WORD_PATTERN), 0))
    failure_bits = (
        when(doc_filter.fails(col("text"), col("words")), 1 << i).otherwise(0)
        for i, doc_filter in enumerate(filters)
        if doc_filter.fails
    )
    mask = sum(failure_bits, lit(0))
    digest = unhex(sha2("text", 256))
    doc_masks = texts.select(
        "doc_id", "part", mask.alias("mask"), digest.alias("digest")
    )
    doc_masks = store(doc_masks, "masks")

    # The join key is the id, not the digest, so a heavily duplicated text cannot skew the join.
    canonical_ids = doc_masks.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    canonical_ids = canonical_ids.select("doc_id", lit(0).alias("copy_bits"))
    label_flags = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    duplicate_bits = sum(
        1 << i for i, doc_filter in enumerate(filters) if not doc_filter.fails
    )
    return (
        doc_masks.join(canonical_ids.hint("merge"), "doc_id", "left")
        .join(label_flags.hint("merge"), "doc_id", "left")
        .groupBy(
            "part",
            (col("mask") + coalesce("copy_bits", lit(duplicate_bits))).alias("mask"),
        )
        .agg(
            count("*").alias("docs"),
            count_if("good").alias("good"),
            count_if("toxic").alias("toxic"),
        )
    )


def _step_counts(order: Column) -> Column:
    """Return the counts that a (part, mask) group contributes to each step of one filter order."""
    count_fields = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    empty_steps = array().cast(f"array<struct<filter int, {count_fields}>>")

    def apply_filter(state: Column, filter_index: Column) -> Column:
        retained = state["alive"]
        fails = bit_get("mask", filter_index) == 1
        cases = {
            "kept": (retained & ~fails, "docs"),
            "removed": (retained & fails, "docs"),
            "redundant": (~retained & fails, "docs"),
            "unique_fails": (fails & (bit_count("mask") == 1), "docs"),
            "good_lost": (retained & fails, "good"),
            "toxic_lost": (retained & fails, "toxic"),
        }
        counts = (
            when(condition, col(count_column)).otherwise(0).alias(name)
            for name, (condition, count_column) in cases.items()
        )
        steps = concat(
            state["steps"], array(struct(filter_index.alias("filter"), *counts))
        )
        return struct((retained & ~fails).alias("alive"), steps.alias("steps"))

    initial_state = struct(lit(True).alias("alive"), empty_steps.alias("steps"))
    return aggregate(order, initial_state, apply_filter, lambda state: state["steps"])


def _add_counts(one: Column, other: Column) -> Column:
    sums = ((one[name] + other[name]).alias(name) for name in COUNT_COLUMNS)
    return struct(one["filter"].alias("filter"), *sums)


def _removed_in_all_orders(number: int) -> Column:
    filter_steps = F.filter("steps", lambda step: step["filter"] == number)
    return aggregate(
        filter_steps, lit(0).cast("bigint"), lambda total, step: total + step["removed"]
    )
