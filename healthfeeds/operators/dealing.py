"""Repartition wide rows to keep partition sizes bounded at any data volume.

Spark sizes tasks by compressed bytes, but sparse rows and JSON documents need many times that space
when sorted, as in a join or a partitioned write. Here ``size`` is the row count, multiplied by a
weight for rows of several kilobytes. Data that fits in one task is not repartitioned.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from healthfeeds.operators.joins import lookup_join

TASK_SIZE = 200_000


def hash_partition(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Hash-partition by ``keys``. Each key must have only a few rows."""
    return (
        rows.repartition(_get_task_count(rows, size), *keys)
        if size > TASK_SIZE
        else rows
    )


def range_partition(rows: DataFrame, size: int, *order: str) -> DataFrame:
    """Range-partition by ``order`` so that each task writes to only a few directories."""
    return (
        rows.repartitionByRange(_get_task_count(rows, size), *order)
        if size > TASK_SIZE
        else rows
    )


def partitioned_join(
    rows: DataFrame,
    size: int,
    narrow_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join wide ``rows`` to their attributes in ``narrow_df`` without sorting the wide side."""
    if size > TASK_SIZE:
        rows = hash_partition(rows, size, *keys)
        narrow_df = hash_partition(narrow_df, size, *keys).hint("shuffle_hash")
    return rows.join(narrow_df, list(keys), how)


def partitioned_lookup(
    rows: DataFrame, size: int, lookup: DataFrame, keys: Sequence[str], row_key: str
) -> DataFrame:
    """Left-join wide ``rows`` to a ``lookup`` with one row per key, without sorting the wide side.

    Only the key columns go through the lookup. The matches are then joined back with ``row_key``
    as a salt, so rows with skewed or null keys are distributed evenly.
    """
    if size <= TASK_SIZE:
        return lookup_join(rows, lookup, keys)
    rows = rows.withColumn("_row", xxhash64(row_key))
    join_keys = ["_row", *keys]
    matches_df = hash_partition(
        lookup_join(rows.select(*join_keys), lookup, keys, "inner"), size, *join_keys
    ).distinct()
    return (
        hash_partition(rows, size, *join_keys)
        .join(matches_df.hint("shuffle_hash"), join_keys, "left")
        .drop("_row")
    )


def _get_task_count(rows: DataFrame, size: int) -> int:
    """Return the task count needed for ``size``, rounded up to a multiple of the core count."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * math.ceil(size / (cores * TASK_SIZE))
