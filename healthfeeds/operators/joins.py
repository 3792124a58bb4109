"""Many-to-one joins: lookups, updates and splits."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

_KEY_HASH = "_key_hash"


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join potentially skewed ``rows`` to a ``lookup`` with few rows per key.

    Spark broadcasts the lookup if its runtime size allows, and otherwise splits skewed partitions
    of ``rows`` across tasks. Splitting requires both sides to come directly from a shuffle, which
    a lookup just grouped by ``keys`` does not. Adding a hash of the keys to the join condition
    forces that shuffle, and keeps downstream steps from relying on the output partitioning.
    """
    key_hash = expr(f"xxhash64({', '.join(f'string(`{key}`)' for key in keys)})")
    left_df, right_df = (df.withColumn(_KEY_HASH, key_hash) for df in (rows, lookup))
    return left_df.join(right_df, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def can_broadcast(rows: DataFrame) -> bool:
    """Check whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    query_execution = rows._jdf.queryExecution()
    return query_execution.optimizedPlan().stats().sizeInBytes() <= threshold


def find_skewed_keys(
    df: DataFrame, weights_df: DataFrame, keys: Sequence[str], max_load: int
) -> DataFrame:
    """Return the keys whose load is too high for one task, with their salt count in ``_copies``.

    A key's load is its row count in ``df`` times its maximum ``weight``. The salt count is capped
    at the row count, so the replicated data is never larger than the join output.
    """
    combined_df = union_by_name(
        [df.select(*keys, lit(1).alias("use")), weights_df.select(*keys, "weight")]
    )
    load = F.sum("use").cast("double") * F.max("weight")
    salt_count = when(load > max_load, least(ceil(load / max_load), F.sum("use")))
    return (
        combined_df.groupBy(*keys)
        .agg(salt_count.alias("_copies"))
        .filter(col("_copies") > 1)
    )


def fan_out_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    heavy: DataFrame,
    row_key: Sequence[str],
) -> DataFrame:
    """Left-join narrow ``rows`` to a ``lookup`` with one potentially very large row per key.

    Spark detects skewed partitions by input size, so it misses keys that are skewed only in the
    output. The keys in ``heavy`` (see `find_skewed_keys`) are therefore salted: their lookup rows
    are replicated, and ``rows`` are distributed across the replicas by a hash of ``row_key``.
    """
    if heavy.isLocal() and not heavy.collect():
        return lookup_join(rows, lookup, keys)
    salt_count = coalesce("_copies", lit(1))
    salted_df = lookup_join(rows, heavy, keys).withColumn(
        "_copy", pmod(xxhash64(*row_key), salt_count)
    )
    salt_values = explode(sequence(lit(0), salt_count - 1))
    replicated_df = lookup_join(lookup, heavy, keys).withColumn("_copy", salt_values)
    joined_df = lookup_join(
        salted_df.drop("_copies"), replicated_df.drop("_copies"), [*keys, "_copy"]
    )
    return joined_df.drop("_copy")


def flag_matches(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``other_df``."""
    keys_df = other_df.select(*keys).distinct().withColumn(flag_col, lit(True))
    return lookup_join(rows, keys_df, keys).withColumn(flag_col, isnotnull(flag_col))


def update_from(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Overwrite matched rows with all update columns, even nulls, like SQL's ``UPDATE ... FROM``.

    ``updates_df`` must have one row per key, and no rows are inserted. ``where`` restricts which
    target rows can be updated. The added ``updated`` column flags those that were.
    """
    update_cols = [name for name in updates_df.columns if name not in keys]
    packed_df = updates_df.select(*keys, struct(*update_cols).alias("_update"))
    should_update = isnotnull("_update")
    if where is not None:
        should_update &= coalesce(where, lit(False))
    columns = {name: col(name) for name in target_df.columns}
    for name in update_cols:
        columns[name] = when(should_update, col("_update")[name]).otherwise(
            columns.get(name)
        )
    return lookup_join(target_df, packed_df, keys).select(
        *(value.alias(name) for name, value in columns.items()),
        should_update.alias("updated"),
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
