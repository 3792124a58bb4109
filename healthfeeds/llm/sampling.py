"""Fixed-size stratified sampling from arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, row_number, xxhash64

from healthfeeds.llm.storage import store
from healthfeeds.operators.joins import lookup_join

_SIGN_BIT = -(1 << 63)


def sample_per_group(df: DataFrame, group_keys: Sequence[str], size: int) -> DataFrame:
    """Return up to ``size`` rows per group, choosing those with the lowest ``doc_id`` hash.

    Rows with a null group key are dropped. The result does not depend on partitioning.
    """
    window = Window.partitionBy(*group_keys).orderBy(xxhash64("doc_id"), "doc_id")
    ranked = prefilter_sample(df, group_keys, size).withColumn(
        "_rank", row_number().over(window)
    )
    return ranked.filter(col("_rank") <= size).drop("_rank")


def prefilter_sample(df: DataFrame, group_keys: Sequence[str], size: int) -> DataFrame:
    """Return a superset of the sample, up to about twice its size, to avoid ranking whole groups.

    Hashes are counted in bands that double in width. Each group keeps its lowest bands, up to and
    including the one where the cumulative count reaches ``size``.
    """
    band = length(F.bin(xxhash64("doc_id").bitwiseXOR(_SIGN_BIT)))
    preceding_count = F.sum("count").over(
        Window.partitionBy(*group_keys).orderBy("_band")
    ) - col("count")
    required_bands = (
        df.groupBy(*group_keys, band.alias("_band"))
        .count()
        .withColumn("_lower", preceding_count)
        .filter(col("_lower") < size)
        .select(*group_keys, "_band")
    )
    banded = df.withColumn("_band", band)
    candidates = lookup_join(
        banded,
        store(required_bands, "sample-bands"),
        [*group_keys, "_band"],
        "left_semi",
    )
    return candidates.drop("_band")
