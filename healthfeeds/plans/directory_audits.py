"""Data quality audits for roster merges: duplicates, office changes and missing providers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from healthfeeds.functions.elements import given, record
from healthfeeds.functions.text import as_id
from healthfeeds.operators.columns import pinned, with_computed
from healthfeeds.operators.joins import flag_matches, lookup_join
from healthfeeds.operators.selection import get_recent_files, filter_by_files
from healthfeeds.plans.directory import Directory, get_stored_match_keys
from healthfeeds.plans.pricing import group_npis
from healthfeeds.plans.rates import get_provider_groups
from healthfeeds.plans.stored import distinct_ids, identifier_ids


def compute_dedupe_counts(offices: DataFrame) -> DataFrame:
    """Count rows before and after deduplication, per roster file and merge stage."""
    stages = array(
        record(stage=lit("practitioner"), key="npi", phone=None),
        record(stage=lit("organization"), key="organization", phone=None),
        record(stage=lit("location"), key="address_key", phone=None),
        record(
            stage=lit("phone"),
            key=given("phone", col("address_key")),
            phone=given("address_key", col("phone")),
        ),
    )
    keyed_row_count = when(isnotnull("key"), col("count")).otherwise(0)
    return (
        offices.select("file_name", inline(stages))
        .groupBy("file_name", "stage", "key", "phone")
        .count()
        .groupBy("file_name", "stage")
        .agg(
            F.sum("count").alias("rows_before"),
            count("*").alias("rows_after"),
            F.sum(col("count") - keyed_row_count).alias("null_key_rows"),
            F.max(keyed_row_count).alias("largest_group"),
        )
    )


def tagged_duplicates(stored: DataFrame, directory: Directory) -> DataFrame:
    """Return the match keys shared by multiple tagged resources, with their resource ids."""
    return (
        get_stored_match_keys(stored.filter(directory.is_tagged()), directory)
        .groupBy("resource_type", "match_key")
        .agg(
            count("*").alias("resource_count"),
            sort_array(collect_list("resource_id")).alias("resource_ids"),
        )
        .filter(col("resource_count") > 1)
    )


def find_tagged_duplicate_resources(
    stored: DataFrame, directory: Directory
) -> DataFrame:
    """Return `tagged_duplicates` as one row per key and resource, avoiding unbounded arrays."""
    join_keys = ["resource_type", "match_key"]
    tagged = get_stored_match_keys(
        stored.filter(directory.is_tagged()), directory
    ).select(*join_keys, "resource_id")
    key_counts = tagged.groupBy(*join_keys).agg(count("*").alias("resource_count"))
    return lookup_join(
        tagged, key_counts.filter(col("resource_count") > 1), join_keys, "inner"
    )


def find_office_changes(offices: DataFrame) -> DataFrame:
    """Find the (NPI, address) pairs added or dropped between the two latest rosters."""
    office_presence = (
        filter_by_files(offices, get_recent_files(offices, count=2))
        .transform(pinned, "npi", "address_key")
        .filter(isnotnull("npi") & isnotnull("address_key"))
        .groupBy("npi", col("address_key").alias("address"))
        .agg(
            bool_or(col("file_age") == 0).alias("in_new"),
            bool_or(col("file_age") == 1).alias("in_old"),
            F.min("row_id").alias("row_id"),
        )
    )
    providers = office_presence.groupBy("npi").agg(
        (bool_or("in_new") != bool_or("in_old")).alias("whole_provider")
    )
    changed_offices = office_presence.filter(col("in_new") != col("in_old"))
    return lookup_join(changed_offices, providers, ["npi"], "inner").select(
        "npi",
        "address",
        when(col("in_new"), "added").otherwise("dropped").alias("movement"),
        "whole_provider",
        "row_id",
    )


def find_missing_providers(
    references: DataFrame, practitioners: DataFrame, claim_lines: DataFrame
) -> DataFrame:
    """Find providers in a network's latest price file that the directory does not list for it."""
    latest_references = filter_by_files(
        references, get_recent_files(references, per=["network"])
    )
    priced_npis = (
        get_provider_groups(latest_references)
        .select(
            "network", explode(distinct_ids(group_npis("provider_groups"))).alias("npi")
        )
        .groupBy("network", "npi")
        .agg(count("*").alias("group_count"))
    )
    known_npis = practitioners.withColumn("npi", explode(identifier_ids()))
    tagged_npis = known_npis.select(
        "npi", explode("identifiers.value").alias("network")
    ).distinct()
    # Pre-aggregate on the raw NPI so that only its distinct values need to be parsed.
    claim_counts = (
        with_computed(claim_lines.groupBy("prv_npi").count(), {"npi": as_id("prv_npi")})
        .groupBy("npi")
        .agg(F.sum("count").alias("claim_count"))
    )
    missing = flag_matches(
        priced_npis.join(tagged_npis, ["network", "npi"], "left_anti"),
        known_npis,
        ["npi"],
        "is_known",
    )
    return lookup_join(missing, claim_counts, ["npi"]).select(
        "network",
        "npi",
        when(col("is_known"), "untagged").otherwise("absent").alias("gap"),
        "group_count",
        zeroifnull("claim_count").alias("claim_count"),
    )
