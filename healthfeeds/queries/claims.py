"""Queries over the claim extracts."""

from pyspark.sql import DataFrame, SparkSession

from healthfeeds.jobs.claims import publish_history, score_latest_extract
from healthfeeds.operators.selection import filter_latest_file
from healthfeeds.operators.sheets import get_allowed_billing_codes
from healthfeeds.plans import claim_statistics, claims
from healthfeeds.scratch import new_scratch_folder
from healthfeeds.sinks.tables import Table
from healthfeeds.sinks.versions import Publication
from healthfeeds.sources.tables import read_table, read_tables


def allowed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct allowed amounts for allowlisted billing codes in the latest extract.

    Includes only in-network lines with a service date 90 to 180 days old, as those have settled.
    `healthfeeds.jobs.claims.publish_allowed_amounts` publishes the amounts from the extract file.
    """
    lines_df, sheets_df = read_tables(spark, data_dir, "claim_lines", "control_sheets")
    return claims.price_rows(
        filter_latest_file(lines_df), get_allowed_billing_codes(sheets_df)
    ).drop("file_date")


def claim_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and total amount excluded by each allowed-amount rule, per extract."""
    lines_df, sheets_df = read_tables(spark, data_dir, "claim_lines", "control_sheets")
    return claims.build_filter_audit(lines_df, get_allowed_billing_codes(sheets_df))


def rejected_claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim lines rejected for an unparseable NPI, service date or allowed amount."""
    return claims.find_malformed_lines(read_table(spark, data_dir, "claim_lines"))


def publish_allowed_amount_versions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish each extract as an immutable dated version and return the outcome for each file."""
    lines_df, sheets_df = read_tables(spark, data_dir, "claim_lines", "control_sheets")
    publication = Publication(
        spark, folder or new_scratch_folder(spark, "allowed-amounts")
    )
    return publish_history(lines_df, get_allowed_billing_codes(sheets_df), publication)


def allowed_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50th, 80th and 95th percentile allowed amounts for each service."""
    return claim_statistics.compute_amount_percentiles(
        read_table(spark, data_dir, "claim_lines")
    )


def allowed_amount_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict allowed amounts for the latest extract using a model trained on earlier extracts.

    The model is saved in ``folder``. Later calls with the same folder reuse it without retraining.
    """
    model_table = Table(spark, folder or new_scratch_folder(spark, "amount-model"))
    return score_latest_extract(
        read_table(spark, data_dir, "claim_lines"), model_table, "model"
    )


def provider_price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers into up to four segments by relative price and markup."""
    return claim_statistics.segment_providers_by_price(
        read_table(spark, data_dir, "claim_lines")
    )
