"""Queries over the enrollment files and the benefit accumulators."""

from pyspark.sql import DataFrame, SparkSession

from healthfeeds.operators.selection import filter_latest_file, get_latest_file_name
from healthfeeds.operators.sheets import get_network_codes
from healthfeeds.plans import deductibles, enrollment, onboarding, pricing
from healthfeeds.queries.defaults import ORGANIZATION
from healthfeeds.queries.rates import read_current_prices
from healthfeeds.sources.tables import read_table, read_tables


def member_enrollment(
    spark: SparkSession, data_dir: str, organization: str = ORGANIZATION
) -> DataFrame:
    """Build the member table from the latest X12 834 file, excluding members of unknown networks.

    `healthfeeds.jobs.members.rebuild_members` overwrites the stored table from the raw file.
    """
    org_id = onboarding.organization_id(
        read_table(spark, data_dir, "load_control"), organization
    )
    return enrollment.build_member_table(_read_latest_members(spark, data_dir), org_id)


def member_deductibles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's remaining deductible from the latest accumulator file.

    `healthfeeds.jobs.members.update_deductibles` updates the stored table from the raw file.
    """
    members = deductibles.apply_balances(
        _read_latest_members(spark, data_dir), _read_latest_balances(spark, data_dir)
    )
    return members.select(
        "start_line_id", "subscriber_id", "deductible_value", "updated"
    )


def rejected_accumulator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accumulator rows rejected for having no IDs or an invalid member or dependent ID."""
    return deductibles.get_rejected_rows(read_table(spark, data_dir, "accumulators"))


def edi_segment_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each enrollment line into a segment with its position and transaction number."""
    return enrollment.parse_segments(read_table(spark, data_dir, "edi_lines"))


def enrollment_transaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each enrollment transaction, including those that load no member."""
    edi_lines, control_sheets = read_tables(
        spark, data_dir, "edi_lines", "control_sheets"
    )
    return enrollment.with_outcome(
        enrollment.transactions(edi_lines), get_network_codes(control_sheets)
    ).select(
        "start_line_id",
        "file_name",
        "segment_count",
        "member_count",
        "subscriber_id",
        "network_code",
        "outcome",
    )


def unmatched_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deductible balances that match no member ID, which the member update would drop."""
    edi_lines, control_sheets = read_tables(
        spark, data_dir, "edi_lines", "control_sheets"
    )
    transactions = enrollment.transactions(enrollment.filter_member_lines(edi_lines))
    outcomes = enrollment.with_outcome(transactions, get_network_codes(control_sheets))
    return deductibles.unmatched(
        _read_latest_balances(spark, data_dir),
        outcomes,
        get_latest_file_name(edi_lines),
    )


def member_network_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members who joined, left or changed network between consecutive enrollment files."""
    edi_lines, control_sheets = read_tables(
        spark, data_dir, "edi_lines", "control_sheets"
    )
    return enrollment.find_network_changes(edi_lines, get_network_codes(control_sheets))


def member_cost_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each member's deductible payment for repeating a service at the median price."""
    members = deductibles.apply_balances(
        _read_latest_members(spark, data_dir), _read_latest_balances(spark, data_dir)
    )
    median_rates = pricing.compute_median_rates(
        read_current_prices(spark, data_dir, pricing.ITEM_AMOUNTS_SCHEMA)
    )
    return pricing.estimate_member_costs(
        members, read_table(spark, data_dir, "claim_lines"), median_rates
    )


def _read_latest_members(spark: SparkSession, data_dir: str) -> DataFrame:
    edi_lines, control_sheets = read_tables(
        spark, data_dir, "edi_lines", "control_sheets"
    )
    return enrollment.members(
        filter_latest_file(edi_lines), get_network_codes(control_sheets)
    )


def _read_latest_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return deductibles.balances(
        filter_latest_file(read_table(spark, data_dir, "accumulators"))
    )
