"""Queries over the provider rosters and the directory that they are merged into.

Each merge query returns every resource of its type with the ``action`` taken on it.
`healthfeeds.jobs.directory.sync_directory` runs any or all of the merges from a zipped roster and
writes the changes to the store.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get

from healthfeeds import filesystem
from healthfeeds.functions.arrays import field_values
from healthfeeds.functions.text import ColumnOrName
from healthfeeds.operators.selection import filter_latest_file
from healthfeeds.plans import directory_audits
from healthfeeds.plans import directory as plans
from healthfeeds.plans.directory import Directory
from healthfeeds.plans.stored import first_name_entry, filter_by_type
from healthfeeds.queries.defaults import DIRECTORY
from healthfeeds.scratch import new_scratch_folder
from healthfeeds.sinks.folder_transports import FolderResourceStore
from healthfeeds.sinks.remote_store import StoreTransport, deliver_changes
from healthfeeds.sources.tables import read_table, read_tables

# The file-backed fake store rejects a Location that is missing any of these address fields.
REQUIRED_ADDRESS_PARTS = ("city", "postalCode")


def directory_practitioner_sync(
    spark: SparkSession, data_dir: str, directory: Directory = DIRECTORY
) -> DataFrame:
    """Merge the latest roster into Practitioners by NPI: insert, tag or backfill the given name."""
    merged_df = plans.merge_all(
        *_read_offices_and_resources(spark, data_dir), directory, ["Practitioner"]
    )
    name = first_name_entry()
    return merged_df.select(
        *_origin_columns(),
        _identifier_values(),
        name["family"].alias("family"),
        get(name["given"], 0).alias("given"),
    )


def directory_organization_sync(
    spark: SparkSession, data_dir: str, directory: Directory = DIRECTORY
) -> DataFrame:
    """Merge the latest roster into Organizations by cleaned name: insert or tag."""
    merged_df = plans.merge_all(
        *_read_offices_and_resources(spark, data_dir), directory, ["Organization"]
    )
    return merged_df.select(*_origin_columns(), "name", "active", _identifier_values())


def directory_location_sync(
    spark: SparkSession, data_dir: str, directory: Directory = DIRECTORY
) -> DataFrame:
    """Merge the latest roster into Locations by address: insert, tag or delete."""
    merged_df = plans.merge_all(
        *_read_offices_and_resources(spark, data_dir), directory, ["Location"]
    )
    return merged_df.select(
        *_origin_columns(), "address.*", _identifier_values(), _telecom_values()
    )


def directory_phone_merge(
    spark: SparkSession, data_dir: str, directory: Directory = DIRECTORY
) -> DataFrame:
    """Return each Location's phone numbers after appending new ones from the latest roster."""
    offices_df, stored_df = _read_offices_and_resources(spark, data_dir)
    merged_df = plans.merge_phones(
        offices_df, plans.build_noop_merge(stored_df, "Location", directory), directory
    )
    return merged_df.select(
        "resource_id", _telecom_values(), col("phones_added").alias("added")
    )


def directory_phone_additions(
    spark: SparkSession, data_dir: str, directory: Directory = DIRECTORY
) -> DataFrame:
    """Return one row per phone number added by the latest roster, with no per-address limit."""
    offices_df, stored_df = _read_offices_and_resources(spark, data_dir)
    new_phones_df = plans.find_new_phones(
        offices_df, plans.build_noop_merge(stored_df, "Location", directory), directory
    )
    return new_phones_df.select("resource_id", "phone")


def directory_full_sync(
    spark: SparkSession, data_dir: str, directory: Directory = DIRECTORY
) -> DataFrame:
    """Return the full directory after merging all three resource types and then phone numbers."""
    merged_df = plans.merge_all(
        *_read_offices_and_resources(spark, data_dir), directory
    )
    return merged_df.filter(col("action") != "delete").select(
        "resource_type",
        *_origin_columns(),
        _identifier_values(),
        _telecom_values(),
        "phones_added",
    )


def resource_store_delivery(
    spark: SparkSession,
    data_dir: str,
    directory: Directory = DIRECTORY,
    folder: str | None = None,
    remote: StoreTransport | None = None,
) -> DataFrame:
    """Send the changed Locations to a remote store, and report the outcome of each change.

    If no ``remote`` transport is given, a file-backed fake store under ``folder`` is used.
    """
    folder = filesystem.qualify_path(
        spark, folder or new_scratch_folder(spark, "delivery")
    )
    remote = remote or FolderResourceStore(
        filesystem.join(folder, "store"), REQUIRED_ADDRESS_PARTS
    )
    merged_df = plans.merge_all(
        *_read_offices_and_resources(spark, data_dir), directory, ["Location"]
    )
    changes_df = plans.build_remote_changes(merged_df)
    outcomes_df = deliver_changes(
        changes_df, remote, filesystem.join(folder, "outcomes")
    )
    return outcomes_df.select("origin", "origin_id", "method", "outcome", "reply_id")


def roster_dedupe_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster's row counts before and after deduplicating on each merge key."""
    return directory_audits.compute_dedupe_counts(
        plans.map_roster_offices(read_table(spark, data_dir, "roster_rows"))
    )


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offices added to or dropped from the latest roster. Merges never remove them."""
    offices_df = plans.map_roster_offices(read_table(spark, data_dir, "roster_rows"))
    return directory_audits.find_office_changes(offices_df)


def duplicate_tagged_resources(
    spark: SparkSession, data_dir: str, directory: Directory = DIRECTORY
) -> DataFrame:
    """Return the NPIs, names and addresses shared by multiple tagged resources."""
    stored_df = read_table(spark, data_dir, "stored_resources")
    return directory_audits.tagged_duplicates(stored_df, directory)


def duplicate_tagged_holders(
    spark: SparkSession, data_dir: str, directory: Directory = DIRECTORY
) -> DataFrame:
    """Return tagged resources that share an NPI, name or address, one row per resource and key."""
    stored_df = read_table(spark, data_dir, "stored_resources")
    return directory_audits.find_tagged_duplicate_resources(stored_df, directory)


def directory_gaps(
    spark: SparkSession, data_dir: str, directory: Directory = DIRECTORY
) -> DataFrame:
    """Return providers with rates but no directory listing in a network, and their claim counts."""
    provider_refs_df, stored_df, claim_lines_df = read_tables(
        spark, data_dir, "provider_refs", "stored_resources", "claim_lines"
    )
    practitioners_df = filter_by_type(stored_df, "Practitioner", directory.tenant)
    return directory_audits.find_missing_providers(
        provider_refs_df, practitioners_df, claim_lines_df
    )


def _read_offices_and_resources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    roster_df, stored_df = read_tables(
        spark, data_dir, "roster_rows", "stored_resources"
    )
    return plans.map_roster_offices(filter_latest_file(roster_df)), stored_df


def _origin_columns() -> list[ColumnOrName]:
    return ["origin", col("resource_id").alias("origin_id"), "action"]


def _identifier_values() -> Column:
    return field_values("identifiers").alias("identifier_values")


def _telecom_values() -> Column:
    return field_values("telecoms").alias("telecom_values")
