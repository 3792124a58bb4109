"""Filter claim extracts to eligible lines and build allowed-amount price rows from them."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
    year,
    zeroifnull,
)

from healthfeeds.functions.arrays import compact
from healthfeeds.functions.dates import as_us_date, date_from_file_name
from healthfeeds.functions.text import (
    as_id,
    as_money,
    blank_to_default,
    first_matching_reason,
    non_blank,
    recode,
)
from healthfeeds.operators.columns import with_computed
from healthfeeds.operators.joins import flag_matches

# Maps claim type flags to billing classes; every other flag is dental.
BILLING_CLASSES = {"0": "Professional", "1": "Institutional"}
OTHER_BILLING_CLASS = "Dental"
NO_DESCRIPTION = "Not Available"
MODIFIER_COLUMNS = ("svc_modifier_code", "svc_modifier_2_code", "svc_modifier_3_code")


@dataclass(frozen=True)
class EligibilityCriteria:
    """The network flag and service age range, as of the file date, that make a line eligible."""

    network_flag: str = "1"
    min_age_days: int = 90
    max_age_days: int = 180


def billing_code() -> Column:
    """Return the line's CPT code, falling back to its HCPCS code."""
    return _service_field("code").alias("billing_code")


def price_rows(
    lines: DataFrame,
    codes: DataFrame,
    eligibility: EligibilityCriteria = EligibilityCriteria(),
) -> DataFrame:
    """Return the distinct allowed-amount price rows for each ``file_date``.

    Each line is checked against the date in its own file's name. ``codes`` is the allow-list.
    """
    eligible = _read(lines, codes).filter(
        reduce(and_, _eligibility_checks(eligibility).values())
    )
    billing_class = recode(
        "rev_claim_type_flag", BILLING_CLASSES, lit(OTHER_BILLING_CLASS)
    )
    return eligible.select(
        "file_date",
        _service_field("desc").alias("service_name"),
        _by_code_system(lit("CPT"), lit("HCPCS")).alias("coding_system"),
        billing_code(),
        year("service_date").alias("coding_system_version"),
        blank_to_default(_service_field("long_desc"), NO_DESCRIPTION).alias(
            "description"
        ),
        non_blank("prv_tin").alias("tin"),
        non_blank("svc_pos_code").alias("service_code"),
        non_blank("svc_pos_desc").alias("place_of_service_name"),
        billing_class.alias("billing_class"),
        "allowed_amount",
        as_money("rev_billed_amt").alias("billed_charge"),
        "npi",
        compact(*map(non_blank, MODIFIER_COLUMNS)).alias("modifier"),
    ).distinct()


def build_filter_audit(
    lines: DataFrame,
    codes: DataFrame,
    eligibility: EligibilityCriteria = EligibilityCriteria(),
) -> DataFrame:
    """Count lines and sum allowed amounts by file and first failed eligibility check."""
    failures = {
        reason: ~check.eqNullSafe(True)
        for reason, check in _eligibility_checks(eligibility).items()
    }
    return (
        _read(lines, codes)
        .groupBy("file_name", first_matching_reason(failures, "kept").alias("reason"))
        .agg(
            count("*").alias("line_count"),
            zeroifnull(F.sum("allowed_amount"))
            .cast("decimal(28,2)")
            .alias("allowed_total"),
        )
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return lines whose NPI, service date or allowed amount fails to parse, with a ``reason``."""
    reason = first_matching_reason(
        {
            "no_npi": as_id("prv_npi").isNull(),
            "bad_date": as_us_date("svc_service_frm_date").isNull(),
            "bad_amount": as_money("rev_allowed_amt").isNull(),
        }
    )
    return with_computed(lines, {"reason": reason}).filter(isnotnull("reason"))


def assign_extract_versions(lines: DataFrame) -> DataFrame:
    """Assign each file a ``version`` and ``outcome``. Only the first file per date is published."""
    files = lines.select("file_name").distinct()
    is_duplicate = (
        row_number().over(Window.partitionBy("version").orderBy("file_name")) > 1
    )
    outcome = first_matching_reason(
        {"undated": isnull("version"), "refused": is_duplicate}, "published"
    )
    versioned_files = with_computed(
        files, {"version": date_from_file_name("file_name")}
    )
    return versioned_files.withColumn("outcome", outcome)


def _by_code_system(cpt: Column, hcpcs: Column) -> Column:
    return when(col("svc_cpt_code") != "", cpt).otherwise(hcpcs)


def _service_field(field: str) -> Column:
    """Return the ``code``, ``desc`` or ``long_desc`` of the line's service, or null if blank."""
    return non_blank(
        _by_code_system(col(f"svc_cpt_{field}"), col(f"svc_hcpcs_{field}"))
    )


def _read(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the allow-list flags and typed columns used by the eligibility checks.

    Columns are added cheapest first, so lines filtered out early skip the more expensive parsing.
    """
    for system in ("cpt", "hcpcs"):
        code_column = f"svc_{system}_code"
        lines = flag_matches(
            lines, codes.toDF(code_column), [code_column], f"{system}_listed"
        )
    date_columns = {
        "file_date": date_from_file_name("file_name"),
        "service_date": as_us_date("svc_service_frm_date"),
    }
    numeric_columns = {
        "npi": as_id("prv_npi"),
        "allowed_amount": as_money("rev_allowed_amt"),
    }
    return with_computed(with_computed(lines, date_columns), numeric_columns)


def _eligibility_checks(eligibility: EligibilityCriteria) -> dict[str, Column]:
    """Return the checks a line must pass, in order, keyed by failure reason."""
    age_days = datediff("file_date", "service_date")
    return {
        "undated_file": isnotnull("file_date"),
        "network_flag": col("prv_in_network_flag") == eligibility.network_flag,
        "no_npi": isnotnull("npi"),
        "unlisted_code": col("cpt_listed") | col("hcpcs_listed"),
        "bad_date": isnotnull("service_date"),
        "too_recent": age_days >= eligibility.min_age_days,
        "too_old": age_days <= eligibility.max_age_days,
        "bad_amount": isnotnull("allowed_amount"),
        "negative_amount": col("allowed_amount") >= 0,
    }
