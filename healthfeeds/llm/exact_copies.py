"""Find exact duplicates by deterministic block labelling, using only DataFrame functions.

Texts are split into blocks, and a sort assigns equal blocks the same integer label (the ``name``
column). Adjacent labels are then paired and relabelled until each text has a single label (Karp,
Miller and Rosenberg, 1972). Labels come from comparing contents, never from a hash, so two texts
share a label if and only if they are equal. The text is shuffled once; later levels halve in size.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from healthfeeds.llm.corpus import deduplicate_by_id, text_or_empty
from healthfeeds.llm.storage import store
from healthfeeds.llm.texts import WHITESPACE
from healthfeeds.operators.joins import lookup_join, union_by_name

BLOCK_CHARACTERS = 1024

# Hot keys are detected by sampling one in `_PROBE_STRIDE` documents, and up to `_MAX_HOT_KEYS` are
# labelled before the sort. This only affects which task labels a key, and never changes the result.
_PROBE_STRIDE = 64
_HOT_IN_PROBE = 4
_MAX_HOT_KEYS = 4096

# Sentinel that pads an unpaired trailing label. It is never assigned to a key.
_NO_LABEL = -_MAX_HOT_KEYS - 1


def without_whitespace() -> Column:
    """Return the text with all whitespace removed, as used to compare documents."""
    return regexp_replace(text_or_empty(), f"{WHITESPACE}+", "")


def find_exact_duplicates(
    documents: DataFrame,
    block_characters: int = BLOCK_CHARACTERS,
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept`` and the ``also`` expressions for each document.

    Texts that differ only in whitespace are duplicates, so null, empty and blank texts form one
    group. Each group keeps its longest original text, with ties broken by the smallest id.
    """
    documents = deduplicate_by_id(documents)
    extra_columns = [value.alias(name) for name, value in (also or {}).items()]
    metadata = documents.select(
        "doc_id", length(text_or_empty()).alias("length"), *extra_columns
    )
    identities = store(
        compute_text_identities(documents, block_characters).join(metadata, "doc_id"),
        "identities",
    )
    groups = identities.groupBy("level", "name").agg(
        F.min(struct(-col("length"), "doc_id"))["doc_id"].alias("keep_id"),
        count("*").alias("group_size"),
    )
    is_kept = (col("doc_id") == col("keep_id")).alias("kept")
    members = lookup_join(identities, groups, ["level", "name"], "inner")
    return members.select("doc_id", "keep_id", "group_size", is_kept, *(also or ()))


def compute_text_identities(documents: DataFrame, block_characters: int) -> DataFrame:
    """Return the ``level`` and ``name`` that identify each text. ``doc_id`` must be unique."""
    blocks = regexp_extract_all(
        without_whitespace(), lit(f"(?s).{{1,{block_characters}}}"), 0
    )
    keys = (
        documents.select("doc_id", blocks.alias("blocks"))
        .withColumn("width", size("blocks"))
        .select("doc_id", "width", posexplode_outer("blocks").alias("position", "key"))
        .fillna({"position": 0, "key": ""})
    )
    levels = [_name(keys)]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        levels.append(_name(_pair_adjacent_blocks(levels[-1].filter(col("width") > 1))))
    return union_by_name(
        labels.filter(col("width") <= 1).select(
            "doc_id", lit(level).alias("level"), "name"
        )
        for level, labels in enumerate(levels)
    )


def _pair_adjacent_blocks(labels: DataFrame) -> DataFrame:
    left, right = (F.max(when(col("side") == side, col("name"))) for side in (0, 1))
    key = struct(left.alias("left"), coalesce(right, lit(_NO_LABEL)).alias("right"))
    pair_columns = {
        "side": col("position") % 2,
        "position": shiftright("position", 1),
        "width": shiftright(col("width") + 1, 1),
    }
    return (
        labels.withColumns(pair_columns)
        .groupBy("doc_id", "width", "position")
        .agg(key.alias("key"))
    )


def _name(keys: DataFrame) -> DataFrame:
    """Replace ``key`` with the label ``name``: the row id of its first occurrence after sorting.

    To avoid skew, hot keys get negative labels from a small broadcast table instead, and are salted
    and shuffled without their content. Labels are materialised so task retries cannot change them.
    """
    hot_keys = (
        keys.filter(pmod(xxhash64("doc_id"), lit(_PROBE_STRIDE)) == 0)
        .groupBy("key")
        .count()
        .filter(col("count") >= _HOT_IN_PROBE)
        .orderBy(desc("count"), "key")
        .limit(_MAX_HOT_KEYS)
        .select("key", (-1 - monotonically_increasing_id()).alias("name"))
    )
    partition_keys = {
        "key": when(isnull("name"), col("key")),
        "salt": when(isnotnull("name"), xxhash64("doc_id", "position")),
    }
    first_row_id = F.min("place").over(Window.partitionBy(*partition_keys))
    labels = (
        keys.join(broadcast(hot_keys), "key", "left")
        .withColumns(partition_keys)
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys)
        .withColumn("place", monotonically_increasing_id())
        .select(
            "doc_id", "width", "position", coalesce("name", first_row_id).alias("name")
        )
    )
    return store(labels, "names")
