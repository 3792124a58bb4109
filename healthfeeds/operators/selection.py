"""Deduplicate rows by key, or filter them to the most recent files."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnull, lit, max_by, min_by, row_number, struct

from healthfeeds.functions.text import ColumnOrName
from healthfeeds.operators.joins import lookup_join
from healthfeeds.scratch import materialize_summary

# Up to this many file names are pushed down as a scan filter; longer lists rely on a join.
MAX_FILTER_FILES = 1000


def nulls_last(col: ColumnOrName) -> list[ColumnOrName]:
    """Return ascending sort keys that place nulls last."""
    return [isnull(col), col]


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key by ascending ``order_by``. Null keys form their own group.

    Partial aggregation runs before the shuffle, so skewed keys add no extra cost.
    """
    return _deduplicate_by_key(df, keys, order_by, min_by)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the last row per key by ascending ``order_by``; see `keep_first`."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def get_latest_file_name(df: DataFrame) -> str | None:
    """Return the ``file_name`` that sorts last, or None if the DataFrame is empty."""
    return df.agg(F.max("file_name")).first()[0]


def filter_latest_file(df: DataFrame) -> DataFrame:
    """Filter to the ``file_name`` that sorts last, using a predicate pushed down to the scan.

    The column is replaced with a literal, so expressions derived from it are constant-folded.
    """
    latest_name = lit(get_latest_file_name(df)).cast("string")
    return df.filter(F.col("file_name") == latest_name).withColumn(
        "file_name", latest_name
    )


def get_recent_files(
    df: DataFrame, per: Sequence[str] = (), count: int = 1
) -> DataFrame:
    """Return the last ``count`` file names in each group, with ``file_age`` 0 for the newest."""
    window = Window.partitionBy(*per).orderBy(desc("file_name"))
    files_df = (
        df.select(*per, "file_name")
        .distinct()
        .withColumn("file_age", row_number().over(window))
        .filter(F.col("file_age") <= count)
        .withColumn("file_age", F.col("file_age") - 1)
    )
    return materialize_summary(files_df, MAX_FILTER_FILES)


def filter_by_files(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Filter to the files returned by `get_recent_files` and add their ``file_age``."""
    if files_df.isLocal():
        df = df.filter(
            F.col("file_name").isin([row.file_name for row in files_df.collect()])
        )
    return lookup_join(df, files_df, files_df.drop("file_age").columns, "inner")


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in keys))
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(payload, struct(*order_by)).alias("_chosen")
    )
    return deduplicated_df.select(*keys, "_chosen.*")
