"""Queries that combine all claim extracts and join them to the enrollment files."""

from pyspark.sql import DataFrame, SparkSession

from healthfeeds.jobs.claims import rebuild_ledger
from healthfeeds.operators.sheets import get_network_codes
from healthfeeds.plans import ledger
from healthfeeds.queries.defaults import run_for_date, get_workspace
from healthfeeds.scratch import materialize
from healthfeeds.sources.tables import read_tables


def claim_ledger(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate resent claim lines and check each line's eligibility on its service date.

    The ledger and any lines with missing keys are written to the workspace ``folder``.
    """
    return rebuild_ledger(get_workspace(spark, folder), run_for_date(), data_dir)


def network_member_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the allowed cost per enrolled member by network and enrollment period."""
    claim_lines, edi_lines, control_sheets = read_tables(
        spark, data_dir, "claim_lines", "edi_lines", "control_sheets"
    )
    periods = ledger.get_enrollment_periods(edi_lines)
    members = materialize(
        ledger.get_enrolled_members(edi_lines, get_network_codes(control_sheets)),
        "members",
    )
    return ledger.compute_member_costs(
        ledger.check_line_eligibility(claim_lines, periods, members), periods, members
    )
