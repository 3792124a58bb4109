"""Queries over the resource store: member tables, document exports and duplicate detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import json_object_keys, sort_array

from healthfeeds.jobs.exchange import write_documents
from healthfeeds.jobs.members import rebuild_master_index, register_patients
from healthfeeds.plans import identity
from healthfeeds.plans.stored import filter_by_type, with_document
from healthfeeds.queries.defaults import RUN_DATE, run_for_date, get_workspace
from healthfeeds.scratch import materialize
from healthfeeds.sources.tables import read_table, ensure_parallelism
from healthfeeds.workspace import files_of, load_name


def member_registry_append(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Append stored Patients to the member registry as flat, dated rows and return the registry.

    The global and per-tenant tables are in the workspace ``folder``; no patient is added twice.
    """
    patients = _read_resources(spark, data_dir, "Patient")
    load_control = read_table(spark, data_dir, "load_control")
    workspace = get_workspace(spark, folder)
    run = run_for_date(run_date)
    register_patients(
        workspace, patients, run, run.load_name(files_of(patients)), load_control
    )
    return workspace.member_registry.read()


def master_member_index(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build one golden record per person from the latest values of their Patient resources.

    The index and a crosswalk from every Patient are overwritten in the workspace ``folder``.
    """
    return rebuild_master_index(get_workspace(spark, folder), run_for_date(), data_dir)


def resource_json_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export each stored resource as a JSON document, omitting missing fields.

    Documents are written as JSON Lines, by tenant and type, to the workspace output in ``folder``.
    """
    resources = read_table(spark, data_dir, "stored_resources")
    export_columns = [
        "resource_id",
        "tenant",
        "resource_type",
        "document",
        "leaf_count",
    ]
    documents = materialize(
        with_document(ensure_parallelism(resources)).select(*export_columns),
        "documents",
    )
    load_id = load_name("export", files_of(resources))
    write_documents(
        documents,
        get_workspace(spark, folder).path("output", "resources", load=load_id),
    )
    top_level_keys = sort_array(json_object_keys("document")).alias("top_keys")
    return documents.select(
        "resource_id", "tenant", "document", top_level_keys, "leaf_count"
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored Patients by person, matching transitively on birth date and contact info."""
    return identity.cluster_patients(_read_resources(spark, data_dir, "Patient"))


def near_duplicate_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of Organizations with near-duplicate names that the exact-name merge misses."""
    return identity.find_near_duplicate_organizations(
        _read_resources(spark, data_dir, "Organization")
    )


def organization_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster Organizations by similar name, with one row each regardless of duplicate count."""
    return identity.cluster_organizations(
        _read_resources(spark, data_dir, "Organization")
    )


def _read_resources(
    spark: SparkSession, data_dir: str, resource_type: str
) -> DataFrame:
    return filter_by_type(
        read_table(spark, data_dir, "stored_resources"), resource_type
    )
