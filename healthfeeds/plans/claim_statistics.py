"""Price statistics from claims: allowed-amount percentiles per service, and provider segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    hypot,
    isnotnull,
    lit,
    ln,
    percentile_approx,
    stddev_pop,
)

from healthfeeds.functions.text import as_id, as_money
from healthfeeds.operators.columns import with_computed
from healthfeeds.operators.joins import lookup_join
from healthfeeds.plans.claims import billing_code
from healthfeeds.scratch import materialize

PERCENTILES = {"p50": 0.5, "p80": 0.8, "p95": 0.95}

# The percentile sketch's rank error is at most the service's line count divided by this value.
PERCENTILE_ACCURACY = 1000

# K-means converges once the centroids move by less than this fraction of the providers' spread.
SEGMENT_TOLERANCE = 0.005


def filter_paid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a ``billing_code`` and positive billed and allowed amounts."""
    amounts = {
        "billed_amount": as_money("rev_billed_amt"),
        "allowed_amount": as_money("rev_allowed_amt"),
    }
    is_paid = (col("billed_amount") > 0) & (col("allowed_amount") > 0)
    return with_computed(_filter_coded_lines(lines), amounts).filter(is_paid)


def compute_amount_percentiles(lines: DataFrame) -> DataFrame:
    """Compute exact count, min and max, and approximate percentiles of allowed amounts per service."""
    amounts = with_computed(
        _filter_coded_lines(lines), {"amount": as_money("rev_allowed_amt")}
    )
    amounts = amounts.filter(col("amount") >= 0)
    # The percentile sketch uses doubles, which represent whole cents exactly.
    cents = (col("amount") * 100).cast("bigint")
    summary = amounts.groupBy("billing_code").agg(
        count("*").alias("line_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        percentile_approx(cents, list(PERCENTILES.values()), PERCENTILE_ACCURACY).alias(
            "cents"
        ),
    )
    return summary.withColumns(
        {
            name: (col("cents")[index].cast("decimal(18,0)") / 100).cast(
                "decimal(18,2)"
            )
            for index, name in enumerate(PERCENTILES)
        }
    ).drop("cents")


def compute_provider_price_levels(lines: DataFrame) -> DataFrame:
    """Compute each NPI's price relative to service averages, and its markup, as geometric means."""
    totals = (
        with_computed(filter_paid_lines(lines), {"npi": as_id("prv_npi")})
        .filter(isnotnull("npi"))
        .groupBy("npi", "billing_code")
        .agg(
            count("*").alias("lines"),
            F.sum(ln("allowed_amount")).alias("log_allowed"),
            F.sum(ln("billed_amount")).alias("log_billed"),
        )
    )
    totals = materialize(totals, "provider-services")
    service_means = totals.groupBy("billing_code").agg(
        (F.sum("log_allowed") / F.sum("lines")).alias("log_norm")
    )
    log_price_ratio = col("log_allowed") - col("lines") * col("log_norm")
    log_markup = col("log_billed") - col("log_allowed")
    return (
        lookup_join(totals, service_means, ["billing_code"], "inner")
        .groupBy("npi")
        .agg(
            F.sum("lines").alias("line_count"),
            exp(F.sum(log_price_ratio) / F.sum("lines")).alias("price_index"),
            exp(F.sum(log_markup) / F.sum("lines")).alias("markup"),
        )
    )


def segment_providers_by_price(
    lines: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Add a k-means ``segment`` to `compute_provider_price_levels`, fit on the logs of both metrics."""
    providers = materialize(compute_provider_price_levels(lines), "providers")
    log_features = [ln("price_index"), ln("markup")]
    spread = providers.agg(hypot(*map(stddev_pop, log_features))).first()[0]
    if not spread:
        return providers.withColumn("segment", lit(0))
    features = providers.withColumn("features", array_to_vector(array(*log_features)))
    # The default solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=spread * SEGMENT_TOLERANCE,
        solver="row",
    )
    return (
        kmeans.setPredictionCol("segment")
        .fit(features)
        .transform(features)
        .drop("features")
    )


def _filter_coded_lines(lines: DataFrame) -> DataFrame:
    return lines.select("*", billing_code()).filter(isnotnull("billing_code"))
