"""Negotiated rate analytics: provider prices, price comparisons and changes over time.

These plans use the same input as the rate documents, but denormalize only the fields they need.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_remove,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from healthfeeds.functions.arrays import distinct_non_null
from healthfeeds.functions.elements import record
from healthfeeds.functions.text import ColumnOrName, first_matching_reason, to_column
from healthfeeds.operators.columns import with_computed
from healthfeeds.operators.joins import lookup_join, union_by_name
from healthfeeds.operators.medians import compute_lower_medians
from healthfeeds.operators.selection import keep_last, get_recent_files, filter_by_files
from healthfeeds.plans.claims import billing_code
from healthfeeds.plans.rates import (
    FILE_KEY,
    GROUP,
    PriceFiles,
    filter_accepted_rates,
    validate_rates,
    get_provider_groups,
    explode_rates,
    resolve_rates,
)

SERVICE_KEY = ("network", "billing_code")

# Price types that are monetary amounts, as opposed to percentages or per diem rates.
AMOUNT_TYPES = ("negotiated", "fee schedule")

# The subset of the rate item schema that these plans need.
ITEM_AMOUNTS_SCHEMA = """
    item_id bigint, network string, file_name string, billing_code string,
    negotiated_rates array<struct<
        provider_references: array<string>,
        negotiated_prices: array<struct<negotiated_rate: double, negotiated_type: string>>>>"""

# Provider groups with more NPIs than this are never exploded per rate.
LARGE_GROUP_THRESHOLD = 64

# HyperLogLog sketches with 2**14 buckets count distinct providers with a standard error of 0.8%.
SKETCH_BITS = 14


def rate_amounts() -> Column:
    """Return the finite, positive monetary amounts among the prices of a ``rate``."""

    def is_valid_amount(price: Column) -> Column:
        rate = price["negotiated_rate"]
        return (
            price["negotiated_type"].isin(*AMOUNT_TYPES)
            & (rate > 0)
            & (rate < float("inf"))
        )

    return F.filter("rate.negotiated_prices", is_valid_amount)["negotiated_rate"]


def group_npis(groups: ColumnOrName) -> Column:
    """Return the distinct non-blank NPIs in an array of provider groups."""
    npis = flatten(array_compact(to_column(groups)["npi"]))
    return array_remove(distinct_non_null(npis), "")


def compute_provider_prices(
    files: PriceFiles, size_threshold: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Compute the minimum amount, maximum amount and rate count per network, service and provider.

    A provider in one of a rate's large groups is already counted for every rate with the same set
    of large groups, so matches through small groups are not double counted.
    """
    ranges = compute_partial_price_ranges(files, size_threshold)
    rate_count = coalesce(F.max("shared_rates"), count("*"))
    per_set = ranges.groupBy(*SERVICE_KEY, "large_set", "npi").agg(
        *_price_range_aggregates(), rate_count.alias("rates")
    )
    prices = per_set.groupBy(*SERVICE_KEY, "npi").agg(
        *_price_range_aggregates(), F.sum("rates")
    )
    return prices.toDF(*SERVICE_KEY, "npi", "min_rate", "max_rate", "document_count")


def compute_partial_price_ranges(
    files: PriceFiles, size_threshold: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Compute partial ``low`` and ``high`` amounts for each ``npi``, by service and ``large_set``.

    Rates are pre-aggregated by service and set of large groups before the join to those groups'
    providers, so each set is exploded once, with its rate count in ``shared_rates``. Only small
    groups are exploded per rate.
    """
    groups = get_provider_groups(files.references)
    groups = with_computed(groups, {"npis": group_npis("provider_groups")})
    is_large = size("npis") > size_threshold
    id_or_npis = record(
        id=when(is_large, col("provider_group_id")), npi=when(~is_large, col("npis"))
    )
    group_lookup = groups.select(*GROUP, array(id_or_npis).alias("members"))
    resolved = resolve_rates(
        files.items, group_lookup, *FILE_KEY, "billing_code", amounts=rate_amounts()
    )
    rates = (
        filter_accepted_rates(resolved)
        .filter(array_size("amounts") > 0)
        .withColumns({"low": array_min("amounts"), "high": array_max("amounts")})
        .withColumn("large", sort_array(distinct_non_null("members.id")))
        .withColumn("large_set", struct("file_name", "large"))
    )
    set_ranges = (
        rates.groupBy(*SERVICE_KEY, "large_set")
        .agg(*_price_range_aggregates(), count("*").alias("shared_rates"))
        .select(
            "*",
            "large_set.file_name",
            explode("large_set.large").alias("provider_group_id"),
        )
    )
    columns = [*SERVICE_KEY, "large_set", "low", "high"]
    large_ranges = lookup_join(set_ranges, groups.filter(is_large), GROUP, "inner")
    small_ranges = rates.select(*columns, explode(group_npis("members")).alias("npi"))
    return union_by_name(
        [
            large_ranges.select(*columns, "shared_rates", explode("npis").alias("npi")),
            small_ranges,
        ]
    )


def estimate_provider_counts(files: PriceFiles) -> DataFrame:
    """Compute the rate count and approximate distinct provider count per network and service.

    One HyperLogLog sketch is built per provider group and the sketches are merged per service,
    which avoids materializing the much larger set of rate-provider pairs.
    """
    group_usage = (
        filter_accepted_rates(validate_rates(files, *FILE_KEY, "billing_code"))
        .select("*", posexplode_outer("members").alias("position", "provider_group_id"))
        .groupBy(*GROUP, "billing_code")
        .agg(count_if(zeroifnull("position") == 0).alias("documents"))
    )
    sketches = (
        get_provider_groups(files.references)
        .select(*GROUP, explode(group_npis("provider_groups")).alias("npi"))
        .groupBy(*GROUP)
        .agg(hll_sketch_agg("npi", SKETCH_BITS).alias("sketch"))
    )
    estimate = hll_sketch_estimate(
        hll_union_agg("sketch", allowDifferentLgConfigK=True)
    )
    return (
        lookup_join(group_usage, sketches, GROUP)
        .groupBy(*SERVICE_KEY)
        .agg(
            F.sum("documents").alias("document_count"),
            estimate.alias("provider_estimate"),
        )
    )


def compute_median_rates(files: PriceFiles) -> DataFrame:
    """Compute the ``median_rate`` of accepted rate amounts per network and service."""
    rates = filter_accepted_rates(
        validate_rates(files, *SERVICE_KEY, amounts=rate_amounts())
    )
    medians = compute_lower_medians(
        rates.withColumn("amount", explode("amounts")), SERVICE_KEY, "amount"
    )
    return medians.select(*SERVICE_KEY, col("median").alias("median_rate"))


def compute_rate_changes(items: DataFrame) -> DataFrame:
    """Compare each service's median amount between its network's two latest files."""
    recent_items = filter_by_files(
        items, get_recent_files(items, per=["network"], count=2)
    )
    rates = explode_rates(recent_items.filter(col("billing_code") != ""))
    prices = rates.withColumn("amount", explode(rate_amounts()))

    def get_file_value(file_age: int, column: str) -> Column:
        return F.max(when(col("file_age") == file_age, col(column)))

    old = col("old_median")
    new = col("new_median")
    movements = {
        "added": old.isNull(),
        "removed": new.isNull(),
        "up": new > old,
        "down": new < old,
    }
    return (
        compute_lower_medians(prices, [*SERVICE_KEY, "file_age"], "amount")
        .groupBy(*SERVICE_KEY)
        .agg(
            zeroifnull(get_file_value(1, "value_count")).alias("old_prices"),
            zeroifnull(get_file_value(0, "value_count")).alias("new_prices"),
            get_file_value(1, "median").alias("old_median"),
            get_file_value(0, "median").alias("new_median"),
        )
        .withColumn("movement", first_matching_reason(movements, "same"))
    )


def compare_with_allowed(prices: DataFrame, allowed_amounts: DataFrame) -> DataFrame:
    """Compare allowed amounts with the same provider's price range, by network and service.

    ``prices`` is the output of `compute_provider_prices`; ``allowed_amounts`` holds allowed-amount
    price rows.
    """
    amount = col("allowed_amount").cast("double")
    is_below = amount < col("min_rate")
    is_above = amount > col("max_rate")
    return (
        lookup_join(allowed_amounts, prices, ["billing_code", "npi"], "inner")
        .groupBy(*SERVICE_KEY)
        .agg(
            count("*").alias("pair_count"),
            count_distinct("npi").alias("provider_count"),
            count_if(is_below).alias("below_count"),
            count_if(~is_below & ~is_above).alias("within_count"),
            count_if(is_above).alias("above_count"),
            avg(amount / col("max_rate")).alias("mean_ratio"),
        )
    )


def estimate_member_costs(
    members: DataFrame, lines: DataFrame, medians: DataFrame
) -> DataFrame:
    """Estimate what each member would pay toward the deductible to repeat each service they used.

    ``members`` must have ``network`` and ``deductible_value`` columns and is deduplicated to the
    last enrollment record per subscriber. ``medians`` is the output of `compute_median_rates`.
    """
    enrollments = members.filter(col("subscriber_id") != "").select(
        "subscriber_id", "start_line_id", "network", "deductible_value"
    )
    latest_enrollments = keep_last(enrollments, ["subscriber_id"], ["start_line_id"])
    used_services = lines.select(
        col("mem_id").alias("subscriber_id"), billing_code()
    ).distinct()
    member_services = lookup_join(
        used_services, latest_enrollments, ["subscriber_id"], "inner"
    )
    return lookup_join(member_services, medians, SERVICE_KEY, "inner").select(
        "subscriber_id",
        "billing_code",
        "network",
        "median_rate",
        "deductible_value",
        least(col("deductible_value").cast("double"), "median_rate").alias(
            "deductible_share"
        ),
    )


def _price_range_aggregates() -> tuple[Column, Column]:
    return F.min("low").alias("low"), F.max("high").alias("high")
