"""Entity resolution for patients, health systems and organizations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lower,
    max_by,
    regexp_replace,
    struct,
    when,
)

from healthfeeds.functions.dates import as_iso_date
from healthfeeds.functions.text import ColumnOrName, folded, non_blank, trim_whitespace
from healthfeeds.operators.columns import with_computed
from healthfeeds.operators.components import connected_components
from healthfeeds.operators.joins import lookup_join
from healthfeeds.operators.similarity import build_similarity_edges, find_similar_pairs
from healthfeeds.plans.directory import clean_organization_name
from healthfeeds.plans.stored import personal_details
from healthfeeds.scratch import materialize

# Minimum trigram similarity for two names to count as near-duplicates.
NAME_SIMILARITY_THRESHOLD = 0.8


def cluster_patients(patients: DataFrame) -> DataFrame:
    """Cluster a tenant's Patients that are transitively linked by a shared birth date and contact.

    Each patient is linked only to the smallest patient id sharing each contact. This gives the same
    connected components as linking all pairs, with one edge per contact. Placeholder contacts are
    ignored.
    """
    join_keys = ["tenant", "born", "contact"]
    telecoms = patients.select(
        "tenant", col("resource_id").alias("source"), "birth_date", inline("telecoms")
    )
    contacts = with_computed(
        telecoms, {"born": as_iso_date("birth_date"), "contact": folded("value")}
    ).filter(isnotnull("born") & ~col("contact").rlike(r"^(?:nan|0++)\z"))
    representatives = contacts.groupBy(*join_keys).agg(F.min("source").alias("target"))
    return _assign_clusters(
        patients, lookup_join(contacts, representatives, join_keys, "inner")
    )


def member_crosswalk(patients: DataFrame) -> DataFrame:
    """Map each ``patient_id`` to its ``tenant`` and ``member_id`` (its cluster id)."""
    clusters = cluster_patients(patients)
    return clusters.selectExpr(
        "resource_id AS patient_id", "tenant", "cluster_id AS member_id"
    )


def master_members(patients: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Build one golden record per member, taking each field from the latest Patient that has it."""
    details = personal_details()
    recency_key = struct("last_updated", "patient_id")
    flattened = patients.withColumns({"patient_id": col("resource_id"), **details})
    latest_values = (
        max_by(name, when(col(name).cast("string") != "", recency_key)).alias(name)
        for name in details
    )
    return (
        flattened.join(crosswalk.drop("tenant"), "patient_id")
        .groupBy("member_id", "tenant")
        .agg(
            count("*").alias("patient_count"),
            F.max(recency_key)["patient_id"].alias("latest_patient_id"),
            *latest_values,
        )
    )


def cluster_providers(references: DataFrame) -> DataFrame:
    """Cluster the NPIs that are transitively linked by shared tax ids (TINs) in the price files."""
    edges = (
        references.select(inline("provider_groups"))
        .select(explode("npi").alias("npi"), non_blank("tin").alias("tin"))
        .filter(col("npi") != "")
        .distinct()
    )
    # Each TIN is represented by its smallest NPI, both in the graph and when counting TINs.
    representatives = edges.groupBy("tin").agg(F.min("npi").alias("target"))
    edges = materialize(lookup_join(edges, representatives, ["tin"]), "ties")
    providers = edges.groupBy("npi").agg(
        count_if(col("npi") == col("target")).alias("tins")
    )

    labelled = _with_component(
        providers, "npi", edges.withColumnRenamed("npi", "source")
    )
    clusters = labelled.groupBy("component").agg(
        F.min("npi").alias("cluster_npi"),
        count("*").alias("npi_count"),
        F.sum("tins").alias("tin_count"),
    )
    return lookup_join(labelled, clusters, ["component"], "inner").drop(
        "component", "tins"
    )


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase an organization name, apply `clean_organization_name`, and collapse and trim spaces."""
    return trim_whitespace(
        regexp_replace(clean_organization_name(lower(name)), " +", " ")
    )


def find_near_duplicate_organizations(
    organizations: DataFrame, threshold: float = NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find pairs of Organizations within a tenant whose normalized names are near-duplicates."""
    return find_similar_pairs(_names(organizations), ["tenant"], threshold)


def cluster_organizations(
    organizations: DataFrame, threshold: float = NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Cluster a tenant's Organizations that are transitively linked by near-duplicate names."""
    return _assign_clusters(
        organizations,
        build_similarity_edges(_names(organizations), ["tenant"], threshold),
    )


def _names(organizations: DataFrame) -> DataFrame:
    normalized = with_computed(organizations, {"text": normalize_name("name")})
    return normalized.select("tenant", col("resource_id").alias("id"), "text")


def _assign_clusters(resources: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each resource with the smallest resource id and the size of its connected component."""
    labelled = _with_component(
        resources.select("resource_id", "tenant"), "resource_id", edges
    )
    clusters = labelled.groupBy("component").agg(
        F.min("resource_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup_join(labelled, clusters, ["component"], "inner").drop("component")


def _with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    return df.join(labels, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )
