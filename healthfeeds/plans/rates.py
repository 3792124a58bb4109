"""Price files: one document per negotiated rate, with its provider groups inlined.

A price file lists billing items, each with rates, and each rate points to provider groups that
are defined elsewhere in the same file.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from enum import Enum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    first,
    flatten,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    transform,
    when,
    zeroifnull,
)

from healthfeeds.functions.arrays import length, or_empty, sorted_field, total
from healthfeeds.functions.elements import record
from healthfeeds.functions.text import (
    ColumnOrName,
    first_matching_reason,
    non_blank,
    null_string,
    switch,
)
from healthfeeds.operators.joins import (
    fan_out_join,
    can_broadcast,
    flag_matches,
    find_skewed_keys,
    lookup_join,
    union_by_name,
)
from healthfeeds.operators.selection import keep_last, get_recent_files, filter_by_files
from healthfeeds.schemas import ITEMS_ARRAY, REFERENCES_ARRAY
from healthfeeds.scratch import materialize_summary

FILE_KEY = ("network", "file_name")
GROUP = (*FILE_KEY, "provider_group_id")
RATE_KEY = ("item_id", "rate_index")

# About the most providers that one task writes out for any one provider group.
MAX_PROVIDERS_PER_TASK = 2_000_000


class ModifierPolicy(Enum):
    """What a network's documents show as the modifier of a price."""

    FILL_MISSING = "fill-missing"
    BLANK_ALL = "blank-all"

    def apply(self, modifier: Column) -> Column:
        """The modifier under this policy."""
        if self is ModifierPolicy.BLANK_ALL:
            return lit("")
        return coalesce(modifier, lit("na"))


@dataclass(frozen=True)
class PlanStamp:
    """The plan for which a network's rates are published; every document repeats it."""

    plan_id: str
    plan_name: str
    plan_id_type: str
    entity_name: str
    entity_type: str
    affiliate_id: str
    last_updated_on: str


@dataclass(frozen=True)
class PriceFiles:
    """The two arrays of any number of price files, a row per element."""

    items: DataFrame
    references: DataFrame

    def newest(self) -> "PriceFiles":
        """Only the last-named file with items of each network."""
        files = get_recent_files(self.items, per=["network"])
        return PriceFiles(
            filter_by_files(self.items, files), filter_by_files(self.references, files)
        )

    def listed(self, codes: DataFrame) -> "PriceFiles":
        """Only the items whose billing code is on the allow-list."""
        items = lookup_join(self.items, codes, ["billing_code"], "left_semi")
        return PriceFiles(items, self.references)


def explode_rates(items: DataFrame) -> DataFrame:
    """One row per ``rate`` of each item, numbered by ``rate_index``."""
    rates = items.select(
        "*", posexplode("negotiated_rates").alias("rate_index", "rate")
    )
    return rates.drop("negotiated_rates")


def get_provider_groups(references: DataFrame) -> DataFrame:
    """The ``provider_groups`` of each group id. In a file, the last definition counts."""
    definitions = references.filter(isnotnull("provider_group_id")).select(
        *GROUP, "ref_id", or_empty("provider_groups").alias("provider_groups")
    )
    return keep_last(definitions, GROUP, ["ref_id"]).drop("ref_id")


def resolve_rates(
    items: DataFrame,
    groups: DataFrame,
    *columns: str,
    join: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame] = lookup_join,
    **computed: ColumnOrName,
) -> DataFrame:
    """Follow the provider references of every rate.

    ``groups`` has a list ``members`` per defined group. The result has one row per rate, with the
    ``members`` of its groups in reference order, a ``reason`` if it is rejected, and the given
    columns of its item and ``rate``. Those travel only with a rate's first reference, so they
    cross the network once and need no join to be put back.
    """
    fields = {name: name for name in columns} | computed
    references = explode_rates(items).select(
        *FILE_KEY,
        *RATE_KEY,
        record(is_null=isnull("rate"), **fields).alias("fields"),
        posexplode_outer("rate.provider_references").alias(
            "position", "provider_group_id"
        ),
    )
    once = when(zeroifnull("position") == 0, col("fields"))
    resolved = (
        join(references.withColumn("fields", once), groups, GROUP)
        .groupBy(*RATE_KEY)
        .agg(
            first("fields", ignorenulls=True).alias("fields"),
            collect_list(
                record(position="position", members=or_empty("members"))
            ).alias("parts"),
            bool_or(isnotnull("position") & isnull("members")).alias("unresolved"),
        )
    )
    reasons = {
        "null_rate": col("fields.is_null"),
        "unknown_reference": col("unresolved"),
    }
    return resolved.select(
        *RATE_KEY,
        *(f"fields.{name}" for name in fields),
        flatten(sorted_field("parts", "members")).alias("members"),
        first_matching_reason(reasons).alias("reason"),
    )


def validate_rates(
    files: PriceFiles, *columns: str, **computed: ColumnOrName
) -> DataFrame:
    """`resolve_rates` with group ids as ``members``, for work that needs no provider lists."""
    ids = files.references.select(*GROUP).distinct()
    groups = ids.withColumn("members", array("provider_group_id"))
    return resolve_rates(files.items, groups, *columns, **computed)


def filter_accepted_rates(rates: DataFrame) -> DataFrame:
    """The resolved rates that have no reason for rejection."""
    return rates.filter(isnull("reason")).drop("reason")


def find_skewed_groups(files: PriceFiles, task_providers: int) -> DataFrame:
    """The `heavy_keys` among provider groups, by references times providers. No price is read."""
    cited = flatten(array_compact("negotiated_rates.provider_references"))
    uses = files.items.select(*FILE_KEY, explode(cited).alias("provider_group_id"))
    providers = total(transform("provider_groups.npi", lambda npis: length(npis) + 1))
    weights = files.references.withColumn("weight", providers)
    return materialize_summary(find_skewed_keys(uses, weights, GROUP, task_providers))


def build_rate_documents(
    files: PriceFiles,
    policies: Mapping[str, ModifierPolicy],
    task_providers: int = MAX_PROVIDERS_PER_TASK,
) -> DataFrame:
    """One document per rate, unless the rate is null or has a null or unknown reference.

    ``policies`` is by network; other networks fill missing modifiers. Files that were read with
    further fields pass them on: their ``item_fields``, and their ``declared_groups``.

    Groups that together fit a broadcast are inlined where the rates are read. Beyond that, a large
    and much-cited group is inlined by as many tasks as keep each near ``task_providers``.
    """

    def normalized(price: Column) -> Column:
        by_network = {
            name: policy.apply(price["modifier"]) for name, policy in policies.items()
        }
        default = ModifierPolicy.FILL_MISSING.apply(price["modifier"])
        return price.withField("modifier", switch("network", by_network, default))

    item = {
        "network": "network",
        "billing_code": "billing_code",
        "service_name": "name",
        "coding_system": "billing_code_type",
        "coding_system_version": "billing_code_type_version",
        "negotiated_arrangement": "negotiation_arrangement",
    }
    if "item_fields" in files.items.columns:
        item["item_fields"] = "item_fields"
    references = files.references
    if "declared_groups" in references.columns:
        references = references.withColumn("provider_groups", col("declared_groups"))
    groups = get_provider_groups(references).withColumnRenamed(
        "provider_groups", "members"
    )
    if can_broadcast(groups):
        groups, join = broadcast(groups), lookup_join
    else:
        join = partial(
            fan_out_join,
            heavy=find_skewed_groups(files, task_providers),
            row_key=RATE_KEY,
        )
    rates = resolve_rates(
        files.items, groups, join=join, **item, prices="rate.negotiated_prices"
    )
    return filter_accepted_rates(rates).select(
        *RATE_KEY,
        *item,
        col("members").alias("provider_groups"),
        transform(or_empty("prices"), normalized).alias("negotiated_prices"),
    )


def get_rejected_rates(files: PriceFiles) -> DataFrame:
    """The rates that give no document, unchanged, with their item and ``reason``."""
    rates = validate_rates(files, *FILE_KEY, "billing_code", "rate")
    return rates.filter(isnotnull("reason")).drop("members")


def with_plan_metadata(documents: DataFrame, plan: PlanStamp) -> DataFrame:
    """The documents with the plan's constants in front."""
    constants = (lit(value).alias(name) for name, value in asdict(plan).items())
    return documents.select(*constants, "*")


def build_file_audit(files: PriceFiles, codes: DataFrame) -> DataFrame:
    """Per file: its items, codes, rates and group definitions, and what the allow-list keeps."""
    # Counting one field of the rates leaves their prices unread.
    rate_count = length("negotiated_rates.provider_references")
    per_code = files.items.groupBy(*FILE_KEY, "billing_code").agg(
        count("*").alias("item_count"), F.sum(rate_count).alias("rate_count")
    )
    of_items = flag_matches(per_code, codes, ["billing_code"], "listed").select(
        *FILE_KEY,
        "item_count",
        non_blank("billing_code").isNotNull().cast("bigint").alias("code_count"),
        "rate_count",
        when(col("listed"), col("item_count")).alias("listed_items"),
        when(col("listed"), col("rate_count")).alias("listed_rates"),
    )
    overwritten = when(isnotnull("provider_group_id"), count("*") - 1)
    of_references = (
        files.references.groupBy(*GROUP)
        .agg(
            count("*").alias("reference_count"),
            overwritten.alias("overwritten_references"),
        )
        .drop("provider_group_id")
    )
    counts = union_by_name([of_items, of_references])
    return counts.groupBy(*FILE_KEY).agg(
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in counts.drop(*FILE_KEY).columns
        )
    )


def compute_element_sizes(items: DataFrame, references: DataFrame) -> DataFrame:
    """One row per element of either landed array: its key, its children and their leaves.

    An item's children are its rates and their leaves are prices. A reference's children are its
    groups and their leaves are NPIs. Elements keep the ``position`` that they were landed with.
    """

    def sizes(
        rows: DataFrame,
        array_name: str,
        key: str,
        name: Column,
        children: str,
        leaves: str,
    ) -> DataFrame:
        return rows.select(
            *FILE_KEY,
            lit(array_name).alias("array_name"),
            "position",
            col(key).alias("element_key"),
            name.alias("name"),
            length(children).alias("children"),
            total(transform(col(children)[leaves], length)).alias("leaves"),
        )

    of_items = sizes(
        items,
        ITEMS_ARRAY,
        "billing_code",
        col("name"),
        "negotiated_rates",
        "negotiated_prices",
    )
    of_references = sizes(
        references,
        REFERENCES_ARRAY,
        "provider_group_id",
        null_string(),
        "provider_groups",
        "npi",
    )
    return of_items.unionByName(of_references)


def find_unresolved_references(files: PriceFiles) -> DataFrame:
    """The group ids that rates use but their file never defines. A null id is shown as ''."""
    mentions = explode_rates(files.items).select(
        *FILE_KEY,
        *RATE_KEY,
        explode("rate.provider_references").alias("provider_group_id"),
    )
    per_rate = (
        lookup_join(
            mentions, files.references.select(*GROUP).distinct(), GROUP, "left_anti"
        )
        .fillna({"provider_group_id": ""})
        .groupBy(*GROUP, *RATE_KEY)
        .count()
    )
    return per_rate.groupBy(*GROUP).agg(
        F.sum("count").alias("mentions"),
        count("*").alias("rate_count"),
        count_distinct("item_id").alias("item_count"),
        F.min("item_id").alias("first_item_id"),
    )
