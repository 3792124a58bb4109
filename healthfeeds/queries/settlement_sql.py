"""DuckDB SQL equivalents of the queries in `healthfeeds.queries.settlement`."""

from healthfeeds.queries.broker_sql import (
    BROKER_COVERAGE_LOAD,
    BROKER_PLAN_LOAD,
    VALIDATION_GATE,
)
from healthfeeds.queries.forms_sql import RUN_DAY_START, as_id, as_iso_date, format_each

# Offset new resources' row IDs beyond the 64-bit range so they sort after all stored resources.
_NEW_ID_OFFSET = 2**65


def _null_if_empty_or_nan(text: str) -> str:
    return f"nullif(nullif({text}, ''), 'nan')"


def _identifier(type_text: str) -> str:
    return _null_if_empty_or_nan(
        f"([e.value FOR e IN identifiers IF e.type_text = '{type_text}'])[-1]"
    )


def _extension(url: str) -> str:
    return _null_if_empty_or_nan(
        f"([e.value FOR e IN extensions IF e.url = '{url}'])[-1]"
    )


def _zero_pad(pad_function: str, text: str, width: int) -> str:
    return f"{pad_function}({text}, CAST(greatest({width}, length({text})) AS INTEGER), '0')"


def matched_coverages(resource_table: str) -> str:
    """Build SQL that joins each Coverage in ``resource_table`` to its plan."""
    return f"""
WITH coverages AS (
    SELECT * REPLACE ({_null_if_empty_or_nan("class_value")} AS class_value),
        resource_id AS coverage_id,
        {_identifier("cms_contract_id/carrier_id")} AS contract_id
    FROM {resource_table}
    WHERE resource_type = 'Coverage'
), plans AS (
    SELECT tenant, resource_id AS plan_id,
        [entry.value FOR entry IN identifiers] AS carried,
        {_null_if_empty_or_nan("extensions[1].value")} AS segment_id
    FROM {resource_table}
    WHERE resource_type = 'InsurancePlan'
), matches AS (
    SELECT coverage_id,
        CAST(count(plan_id) AS INTEGER) AS plan_count,
        min(plan_id) AS plan_id,
        first(segment_id ORDER BY plan_id) AS segment_id
    FROM coverages LEFT JOIN plans ON coverages.tenant = plans.tenant
        AND list_contains(carried, class_value) AND list_contains(carried, contract_id)
    GROUP BY ALL
)
FROM coverages JOIN matches USING (coverage_id)"""


def quoted_coverages(resource_table: str) -> str:
    """Build SQL for the term and quote link of `matched_coverages` with a plan and start date."""
    return f"""
SELECT *,
    {as_iso_date("period_start")} AS start_date,
    CAST(year(start_date) AS INTEGER) AS plan_year,
    start_date + 364 AS expiry_date,
    CASE WHEN type_code = 'MA' THEN concat(
        'https://quotes.example/ma?allid=', {_extension("Alliance ID")},
        '&zip=', {_zero_pad("lpad", _extension("zip"), 5)},
        '&county=', {_extension("county")},
        '&planYear=', plan_year,
        '&plans=', contract_id,
        ':', {_zero_pad("lpad", "class_value", 3)},
        ':', {_zero_pad("rpad", "segment_id", 3)}
    ) WHEN type_code = 'IFP' AND {_extension("Csr Tier")} = '0' THEN concat(
        'https://quotes.example/?type=IFP&allid=', {_extension("Alliance ID")},
        '&showPlanDetails=true&zip=', {_extension("zip")},
        '&county=', {_extension("county")},
        '&gd1=', {_extension("gender")},
        '&bdate1=', {_extension("birth_date")},
        '&carrierid=', contract_id,
        '&planid=', class_value
    ) ELSE '' END AS hot_link
FROM ({matched_coverages(resource_table)})
WHERE plan_id IS NOT NULL AND start_date IS NOT NULL"""


def settled_enrollments(resource_table: str, condition: str, order_by: str) -> str:
    """Build SQL to settle pending enrollments with the first eligible coverage by ``order_by``."""
    column_template = (
        "if(coverage_id IS NULL, enrollments.{name}, offers.{name}) AS {name}"
    )
    return f"""
WITH offers AS (
    SELECT *,
        {as_id(_identifier("transaction_id"))} AS application,
        {_identifier("policy_number")} AS policy_number,
        'broker' AS insurer
    FROM ({quoted_coverages(resource_table)})
    WHERE tenant = 'broker' AND list_contains([entry.value FOR entry IN identifiers], 'BROKER')
        AND {condition}
    QUALIFY row_number() OVER (PARTITION BY application ORDER BY {order_by}) = 1
)
SELECT sid,
    {format_each(column_template, "status start_date expiry_date policy_number hot_link insurer".split())},
    coverage_id
FROM enrollments
LEFT JOIN offers ON application = if(enrollments.status = 'Pending', CAST(sid AS VARCHAR), NULL)"""


COVERAGE_PLAN_MATCH = f"""
SELECT coverage_id, class_value, contract_id, plan_count, plan_id, segment_id
FROM ({matched_coverages("stored_resources")})"""

COVERAGE_QUOTE_LINKS = f"""
SELECT coverage_id, plan_year, expiry_date, hot_link
FROM ({quoted_coverages("stored_resources")})"""

CHANGED_COVERAGE_PAGES = f"""
SELECT resource_id AS coverage_id,
    place // 50 AS page,
    CAST(place - 50 * page AS INTEGER) AS page_position,
    status, period_start
FROM (
    SELECT *, row_number() OVER (ORDER BY period_start NULLS LAST, resource_id) - 1 AS place
    FROM stored_resources
    WHERE resource_type = 'Coverage' AND tenant = 'broker' AND last_updated >= {RUN_DAY_START}
        AND list_contains([entry.value FOR entry IN identifiers], 'BROKER')
)"""

RECONCILE_ENROLLMENTS = settled_enrollments(
    "stored_resources", f"last_updated >= {RUN_DAY_START}", "coverage_id"
)

BROKER_DAILY_RUN = f"""
WITH loaded AS (
    SELECT row_id, 'InsurancePlan' AS resource_type, identifiers, extensions
    FROM ({BROKER_PLAN_LOAD})
    UNION ALL BY NAME
    SELECT row_id, 'Coverage' AS resource_type, identifiers, extensions, status, class_value,
        period_start, type_coding_code AS type_code
    FROM ({BROKER_COVERAGE_LOAD})
), grown AS MATERIALIZED (
    FROM stored_resources
    UNION ALL BY NAME
    SELECT *, row_id + {_NEW_ID_OFFSET} AS resource_id, 'broker' AS tenant, {RUN_DAY_START} AS last_updated
    FROM loaded
    WHERE row_id IN (SELECT row_id FROM ({VALIDATION_GATE}) WHERE route = 'validation_success')
)
SELECT * EXCLUDE (coverage_id, is_new),
    CASE WHEN is_new THEN 'new' WHEN NOT is_new THEN 'stored' END AS settled_by,
    CAST(if(is_new, coverage_id - {_NEW_ID_OFFSET}, coverage_id) AS BIGINT) AS source_id
FROM (
    SELECT *, coverage_id > {_NEW_ID_OFFSET // 2} AS is_new
    FROM ({settled_enrollments("grown", f"last_updated >= {RUN_DAY_START}", "coverage_id")})
)"""

ENROLLMENT_DATABASE_SCAN = "SELECT * FROM enrollments WHERE status = 'Pending'"
