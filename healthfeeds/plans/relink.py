"""Repair stored broker Coverages that reference the placeholder patient or a missing patient."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from healthfeeds.functions.elements import link
from healthfeeds.functions.text import as_id, first_matching_reason
from healthfeeds.operators.columns import with_computed
from healthfeeds.operators.joins import lookup_join
from healthfeeds.operators.selection import keep_last
from healthfeeds.plans.broker import Broker, is_placeholder
from healthfeeds.plans.settlement import transaction_id
from healthfeeds.plans.stored import cited_id, filter_by_type

VALID_LINK = "sound"


def repair_coverage_links(
    stored: DataFrame,
    broker_rows: DataFrame,
    matches: DataFrame,
    broker: Broker = Broker(),
) -> DataFrame:
    """Return the broker's Coverages with ``beneficiary`` repaired where possible.

    ``old_link`` is the status of the link before the repair. ``matches`` maps ``broker_rows`` to a
    ``patient_id``. An invalid link is replaced using the last row of the coverage's transaction
    that matches a non-placeholder patient; ``source_row_id`` identifies that row.

    The same text id may also exist in the shared tenant. A link resolves to that tenant if the
    coverage's ``cited_tenant`` specifies it, or if the broker's own tenant has no such Patient.
    """
    patients = (
        filter_by_type(stored, "Patient")
        .filter(col("tenant").isin(broker.tenant, broker.person_tenant))
        .select(
            col("resource_id").alias("patient_id"),
            col("tenant").alias("home"),
            link("Patient", cited_id(stored)).alias("beneficiary"),
            first_matching_reason(
                {"placeholder": is_placeholder(broker)}, VALID_LINK
            ).alias("old_link"),
        )
    )
    valid_patients = patients.filter(col("old_link") == VALID_LINK)
    candidates = (
        lookup_join(
            matches.select("row_id", "patient_id"),
            valid_patients,
            ["patient_id"],
            "inner",
        )
        .join(
            broker_rows.select("row_id", as_id("transaction_id").alias("transaction")),
            "row_id",
        )
        .selectExpr(
            "transaction", "row_id AS source_row_id", "beneficiary AS repaired", "home"
        )
    )
    repairs = keep_last(candidates, ["transaction"], ["source_row_id"])

    coverages = filter_by_type(stored, "Coverage", broker.tenant)
    status_by_tenant = map_from_entries(collect_list(struct("home", "old_link"))).alias(
        "links"
    )
    tenants = coalesce("cited_tenant", "tenant"), lit(broker.person_tenant)
    link_status = coalesce(
        *(try_element_at("links", tenant) for tenant in tenants), lit("dangling")
    )
    classified = lookup_join(
        coverages,
        patients.groupBy("beneficiary").agg(status_by_tenant),
        ["beneficiary"],
    )
    classified = classified.withColumn("old_link", link_status)
    repair_key = {"transaction": when(col("old_link") != VALID_LINK, transaction_id())}
    return (
        lookup_join(with_computed(classified, repair_key), repairs, ["transaction"])
        .withColumn("beneficiary", coalesce("repaired", "beneficiary"))
        .withColumn("cited_tenant", coalesce("home", "cited_tenant"))
        .select(*stored.columns, "old_link", "source_row_id")
    )
