"""Streaming queries that read a landing table and return the target table they maintain.

Each query processes the available data and stops. When rerun with the same ``folder``, it resumes
from its checkpoint and processes only the files added to the landing table since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from healthfeeds.operators.mapping import parse_mapping_rules
from healthfeeds.operators.sheets import get_allowed_billing_codes, get_network_codes
from healthfeeds.scratch import new_scratch_folder
from healthfeeds.sources.tables import read_table, stream_table
from healthfeeds.streaming import broker, claims, clinical, links, members

_BROKER_INPUTS = ("broker_rows", "stored_resources")


def stream_allowed_amounts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain the distinct allowed-amount price rows per extract date as claim lines arrive."""
    claim_lines = stream_table(spark, data_dir, "claim_lines")
    allowed_codes = get_allowed_billing_codes(
        read_table(spark, data_dir, "control_sheets")
    )
    return claims.maintain_price_rows(
        claim_lines, allowed_codes, _resolve_folder(spark, folder)
    )


def stream_broker_inbox(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load each coverage row once as a Coverage when its file arrives, and return its outcome.

    `healthfeeds.streaming.broker.watch_coverage_inbox` does the same from the broker's CSV inbox.
    """
    broker_rows, resources = (
        stream_table(spark, data_dir, name) for name in _BROKER_INPUTS
    )
    rules = parse_mapping_rules(read_table(spark, data_dir, "control_sheets"))
    coverages = broker.maintain_coverages(
        broker_rows, rules, resources, _resolve_folder(spark, folder)
    )
    return coverages.select(
        "row_id", "file_name", "outcome", "status", "class_value", "beneficiary"
    )


def stream_enrollment_updates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain enrollments, settling each pending row with its earliest-arriving coverage."""
    resource_changes = stream_table(spark, data_dir, "stored_resources")
    enrollments = read_table(spark, data_dir, "enrollments")
    return broker.maintain_enrollments(
        resource_changes, enrollments, _resolve_folder(spark, folder)
    )


def stream_broker_links(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Link coverage rows to their patient and plan; rows and resources may arrive in any order."""
    broker_rows, resources = (
        stream_table(spark, data_dir, name) for name in _BROKER_INPUTS
    )
    rules = parse_mapping_rules(read_table(spark, data_dir, "control_sheets"))
    return links.maintain_broker_links(
        broker_rows, resources, rules, _resolve_folder(spark, folder)
    )


def stream_enrollment_transactions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse members from a stream of X12 lines; a transaction may span several micro-batches."""
    edi_lines = stream_table(spark, data_dir, "edi_lines")
    network_codes = get_network_codes(read_table(spark, data_dir, "control_sheets"))
    return members.maintain_members(
        edi_lines, network_codes, _resolve_folder(spark, folder)
    )


def stream_deductible_updates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain each subscriber's remaining deductible as accumulator files arrive in any order."""
    accumulators = stream_table(spark, data_dir, "accumulators")
    return members.maintain_balances(accumulators, _resolve_folder(spark, folder))


def stream_clinical_links(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Link clinical rows to patients. Unmatched rows stay pending until their patient arrives."""
    clinical_rows = stream_table(spark, data_dir, "clinical_rows")
    resources = stream_table(spark, data_dir, "stored_resources")
    return clinical.maintain_links(
        clinical_rows, resources, _resolve_folder(spark, folder)
    )


def stream_hourly_arrivals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count the files and rows arriving in the clinical inboxes by tenant, feed and UTC hour."""
    clinical_rows = stream_table(spark, data_dir, "clinical_rows")
    return clinical.maintain_hourly_counts(
        clinical_rows, _resolve_folder(spark, folder)
    )


def _resolve_folder(spark: SparkSession, folder: str | None) -> str:
    return folder or new_scratch_folder(spark, "stream")
