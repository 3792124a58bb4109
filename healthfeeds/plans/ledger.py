"""Build a ledger from all claim extracts and check eligibility as of each service date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    last,
    zeroifnull,
)

from healthfeeds.functions.dates import as_us_date, date_from_file_name
from healthfeeds.functions.text import as_money, first_matching_reason, non_blank
from healthfeeds.operators.joins import lookup_join, union_by_name
from healthfeeds.operators.selection import keep_last
from healthfeeds.plans import enrollment
from healthfeeds.plans.claims import billing_code
from healthfeeds.scratch import materialize, materialize_summary

LINE_KEY = ("clm_id", "clm_line_no")
PERIOD_KEY = ("enrollment_file", "network")

# 1-based position of the date in an enrollment file name split on ``_``.
_DATE_TOKEN_INDEX = 3


def find_lines_missing_keys(lines: DataFrame) -> DataFrame:
    """Return claim lines that are missing a claim id or line number, with a ``reason`` column."""
    return lines.withColumn("reason", _missing_key_reason()).filter(isnotnull("reason"))


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return each claim line's distinct rows from the latest extract (by file name) containing it."""
    typed_lines = lines.filter(_missing_key_reason().isNull()).select(
        *LINE_KEY,
        "file_name",
        non_blank("mem_id").alias("mem_id"),
        billing_code(),
        as_us_date("svc_service_frm_date").alias("service_date"),
        as_money("rev_allowed_amt").alias("allowed_amount"),
    )
    latest_files = typed_lines.groupBy(*LINE_KEY).agg(
        F.max("file_name").alias("file_name")
    )
    return lookup_join(
        typed_lines, latest_files, [*LINE_KEY, "file_name"], "left_semi"
    ).distinct()


def get_enrollment_periods(edi_lines: DataFrame) -> DataFrame:
    """Return the latest ``enrollment_file`` (by file name) for each ``period_start``."""
    period_start = date_from_file_name("file_name", _DATE_TOKEN_INDEX).alias(
        "period_start"
    )
    by_date = edi_lines.select("file_name").distinct().groupBy(period_start)
    return materialize_summary(
        by_date.agg(F.max("file_name").alias("enrollment_file")).dropna()
    )


def get_enrolled_members(edi_lines: DataFrame, networks: DataFrame) -> DataFrame:
    """Return the ``network`` per ``enrollment_file`` and ``mem_id``, keeping the last record."""
    members = enrollment.members(edi_lines, networks).filter(col("subscriber_id") != "")
    enrollments = members.selectExpr(
        "file_name AS enrollment_file",
        "subscriber_id AS mem_id",
        "network",
        "start_line_id",
    )
    return keep_last(
        enrollments, ["enrollment_file", "mem_id"], ["start_line_id"]
    ).drop("start_line_id")


def check_line_eligibility(
    lines: DataFrame, periods: DataFrame, members: DataFrame
) -> DataFrame:
    """Add ``enrollment_file``, ``network`` and ``eligibility`` to the output of `get_latest_lines`."""
    latest = materialize(get_latest_lines(lines), "ledger")
    with_file = lookup_join(
        latest, _get_effective_enrollment_files(latest, periods), ["service_date"]
    )
    statuses = {
        "unknown": isnull("mem_id") | isnull("enrollment_file"),
        "enrolled": isnotnull("network"),
    }
    return lookup_join(with_file, members, ["enrollment_file", "mem_id"]).select(
        *latest.columns,
        *PERIOD_KEY,
        first_matching_reason(statuses, "not_enrolled").alias("eligibility"),
    )


def compute_member_costs(
    ledger: DataFrame, periods: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute member counts, claim totals and allowed cost per member by period and network."""
    claim_totals = ledger.groupBy(*PERIOD_KEY).agg(
        count_distinct("mem_id").alias("claimant_count"),
        count("*").alias("line_count"),
        F.sum("allowed_amount").alias("allowed_total"),
    )
    zero_filled_totals = {
        name: zeroifnull(name) for name in claim_totals.drop(*PERIOD_KEY).columns
    }
    return (
        members.groupBy(*PERIOD_KEY)
        .agg(count("*").alias("member_count"))
        .join(periods, "enrollment_file")
        .select(*PERIOD_KEY, "period_start", "member_count")
        .join(claim_totals, list(PERIOD_KEY), "left")
        .withColumns(zero_filled_totals)
        .withColumn("cost_per_member", expr("double(allowed_total) / member_count"))
    )


def _missing_key_reason() -> Column:
    missing_claim_id, missing_line_no = (non_blank(name).isNull() for name in LINE_KEY)
    return first_matching_reason(
        {"no_claim_id": missing_claim_id, "no_line_number": missing_line_no}
    )


def _get_effective_enrollment_files(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the enrollment file in effect on each ``service_date``.

    The unpartitioned window stays small because it sorts only one row per date.
    """
    period_starts = periods.withColumnRenamed("period_start", "service_date")
    by_date = union_by_name([lines.select("service_date"), period_starts]).groupBy(
        "service_date"
    )
    latest_file = last(F.max("enrollment_file"), ignorenulls=True).over(
        Window.orderBy("service_date")
    )
    return materialize_summary(by_date.agg(latest_file.alias("enrollment_file")))
