"""Queries over the load control tables and the event log."""

from pyspark.sql import DataFrame, SparkSession

from healthfeeds.plans import amounts, onboarding
from healthfeeds.plans.onboarding import Partner
from healthfeeds.sources.tables import read_table


def partner_onboarding_manifest(
    spark: SparkSession, data_dir: str, partner: Partner = Partner()
) -> DataFrame:
    """Return each load batch's manifest, listing its feeds in load order and their settings.

    `healthfeeds.jobs.onboarding.onboard_partners` writes them as JSON and updates batch statuses.
    """
    return onboarding.manifests(read_table(spark, data_dir, "load_control"), partner)


def partner_onboarding_feeds(
    spark: SparkSession, data_dir: str, partner: Partner = Partner()
) -> DataFrame:
    """Return the manifests as one row per feed, for batches too large to fit in a single row."""
    return onboarding.manifest_feeds(
        read_table(spark, data_dir, "load_control"), partner
    )


def load_batch_status_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's old and new status: 'completed' if all its feeds ran, else 'pending'.

    `healthfeeds.jobs.onboarding.refresh_batch_status` applies these updates to the stored table.
    """
    control_df = read_table(spark, data_dir, "load_control")
    updated_df = onboarding.set_status(
        onboarding.batches(control_df), onboarding.progress(control_df)
    )
    return updated_df.select("batch_id", "old_status", "status", "changed")


def json_amount_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum the amounts in the events' JSON objects, regardless of key."""
    return amounts.sum_json_amounts(read_table(spark, data_dir, "events"), "props")
