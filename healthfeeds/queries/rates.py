"""Queries over the networks' price files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from healthfeeds import filesystem
from healthfeeds.jobs.rates import index_rates
from healthfeeds.operators.sheets import get_allowed_billing_codes
from healthfeeds.plans import identity, pricing, rates
from healthfeeds.plans.rates import ModifierPolicy, PriceFiles
from healthfeeds.queries.claims import allowed_amounts
from healthfeeds.queries.defaults import MODIFIER_POLICIES
from healthfeeds.scratch import new_scratch_folder
from healthfeeds.sinks.folder_transports import FolderSearchIndex
from healthfeeds.sinks.search import SearchTransport
from healthfeeds.sources.tables import read_table

# Maximum number of nested objects per document accepted by the fake search service.
MAX_NESTED_OBJECTS = 12


def negotiated_rate_documents(
    spark: SparkSession,
    data_dir: str,
    policies: Mapping[str, ModifierPolicy] = MODIFIER_POLICIES,
) -> DataFrame:
    """Build one document per rate for allowlisted codes in each network's latest file.

    Provider groups are inlined in each document.
    `healthfeeds.jobs.rates.publish_rates` publishes the documents from a network's JSON price file.
    """
    return rates.build_rate_documents(read_current_prices(spark, data_dir), policies)


def rejected_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rates rejected because they are null or reference an unknown provider group."""
    return rates.get_rejected_rates(read_current_prices(spark, data_dir))


def search_bulk_load(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    search: SearchTransport | None = None,
) -> DataFrame:
    """Bulk load rate documents into their network's search index and return each one's outcome.

    If no ``search`` transport is given, a file-backed fake in ``folder`` is used.
    """
    folder = filesystem.qualify_path(
        spark, folder or new_scratch_folder(spark, "search")
    )
    search = search or FolderSearchIndex(
        filesystem.join(folder, "indexes"), MAX_NESTED_OBJECTS
    )
    documents = negotiated_rate_documents(spark, data_dir)
    return index_rates(documents, search, filesystem.join(folder, "outcomes")).drop(
        "document"
    )


def price_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the codes, rates, provider groups and allowlist matches in each price file."""
    allowed_codes = get_allowed_billing_codes(
        read_table(spark, data_dir, "control_sheets")
    )
    return rates.build_file_audit(_read_price_files(spark, data_dir), allowed_codes)


def unresolved_provider_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider group IDs that are referenced by rates but not defined in their price file."""
    return rates.find_unresolved_references(_read_price_files(spark, data_dir))


def provider_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price-shopping table of min and max prices by provider, network and service."""
    return pricing.compute_provider_prices(
        read_current_prices(spark, data_dir, pricing.ITEM_AMOUNTS_SCHEMA)
    )


def allowed_versus_negotiated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare allowed amounts with each provider's negotiated range, by network and service."""
    provider_prices = provider_price_lookup(spark, data_dir)
    return pricing.compare_with_allowed(
        provider_prices, allowed_amounts(spark, data_dir)
    )


def negotiated_rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each service's median price between its network's two latest price files."""
    return pricing.compute_rate_changes(
        read_table(spark, data_dir, "rate_items", pricing.ITEM_AMOUNTS_SCHEMA)
    )


def network_provider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate network breadth: the number of providers with a negotiated rate for each service."""
    return pricing.estimate_provider_counts(
        read_current_prices(spark, data_dir, pricing.ITEM_AMOUNTS_SCHEMA)
    )


def provider_affiliation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers into health systems by transitively matching on shared tax IDs."""
    return identity.cluster_providers(read_table(spark, data_dir, "provider_refs"))


def read_current_prices(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> PriceFiles:
    """Read allowlisted codes from each network's latest price file, using ``schema`` for items."""
    allowed_codes = get_allowed_billing_codes(
        read_table(spark, data_dir, "control_sheets")
    )
    return _read_price_files(spark, data_dir, schema).newest().listed(allowed_codes)


def _read_price_files(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> PriceFiles:
    rate_items = read_table(spark, data_dir, "rate_items", schema)
    return PriceFiles(rate_items, read_table(spark, data_dir, "provider_refs"))
