"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, percentile_approx

from healthfeeds.operators.joins import lookup_join

# The sketch's relative rank error is at most 1 / accuracy; the median bounds allow ten times that.
_ACCURACY = 10_000
_MEDIAN_QUANTILE_BOUNDS = (0.499, 0.501)


def compute_lower_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``value_count`` and the lower ``median`` (rank ceil(n/2) of n values) for each key.

    Keys and values must be non-null. A mergeable quantile sketch bounds each median, and values
    are clamped to those bounds. Only the distinct values within them, a few thousandths of a
    group, are then ranked exactly, so no task holds or sorts a whole group.
    """
    df = df.select(*keys, value_col)
    bounds_df = df.groupBy(*keys).agg(
        count("*").alias("value_count"),
        percentile_approx(value_col, list(_MEDIAN_QUANTILE_BOUNDS), _ACCURACY).alias(
            "bracket"
        ),
    )
    clamped = least(greatest(value_col, col("bracket")[0]), col("bracket")[1])
    window = Window.partitionBy(*keys).orderBy("median")
    return (
        lookup_join(df, bounds_df, keys, "inner")
        .groupBy(*keys, "value_count", clamped.alias("median"))
        .count()
        .withColumn("reached", F.sum("count").over(window))
        .filter(col("reached") * 2 >= col("value_count"))
        .groupBy(*keys, "value_count")
        .agg(F.min("median").alias("median"))
    )
