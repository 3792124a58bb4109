"""DuckDB SQL equivalents of the queries in `healthfeeds.queries.ledger`."""

from healthfeeds.queries.claims_sql import BILLING_CODE
from healthfeeds.queries.forms_sql import as_money, as_us_date, date_from_file_name
from healthfeeds.queries.members_sql import MEMBERS_BY_FILE

ENROLLMENT_PERIODS = f"""
SELECT {date_from_file_name("file_name", 3)} AS period_start, max(file_name) AS enrollment_file
FROM edi_lines
WHERE period_start IS NOT NULL
GROUP BY ALL"""

ENROLLED_MEMBERS = f"""
SELECT file_name AS enrollment_file, subscriber_id AS mem_id,
    arg_max(network, start_line_id) AS network
FROM ({MEMBERS_BY_FILE})
WHERE subscriber_id <> ''
GROUP BY ALL"""

CLAIM_LEDGER = f"""
WITH lines AS (
    SELECT DISTINCT clm_id, clm_line_no, file_name,
        nullif(mem_id, '') AS mem_id,
        {BILLING_CODE} AS billing_code,
        {as_us_date("svc_service_frm_date")} AS service_date,
        {as_money("rev_allowed_amt")} AS allowed_amount
    FROM claim_lines
    WHERE clm_id <> '' AND clm_line_no <> ''
    QUALIFY file_name = max(file_name) OVER (PARTITION BY clm_id, clm_line_no)
), dated AS (
    SELECT *, (
        SELECT arg_max(enrollment_file, period_start) FROM ({ENROLLMENT_PERIODS})
        WHERE period_start <= service_date
    ) AS enrollment_file
    FROM lines
)
SELECT dated.*, network, CASE
    WHEN mem_id IS NULL OR enrollment_file IS NULL THEN 'unknown'
    WHEN network IS NULL THEN 'not_enrolled'
    ELSE 'enrolled' END AS eligibility
FROM dated LEFT JOIN ({ENROLLED_MEMBERS}) USING (enrollment_file, mem_id)"""

NETWORK_MEMBER_COSTS = f"""
SELECT *, CAST(allowed_total AS DOUBLE) / member_count AS cost_per_member
FROM (
    SELECT enrollment_file, network, period_start,
        count(DISTINCT mem_id) AS member_count,
        count(DISTINCT mem_id) FILTER (clm_id IS NOT NULL) AS claimant_count,
        count(clm_id) AS line_count,
        CAST(coalesce(sum(allowed_amount), 0) AS DECIMAL(28, 2)) AS allowed_total
    FROM ({ENROLLED_MEMBERS})
    JOIN ({ENROLLMENT_PERIODS}) USING (enrollment_file)
    LEFT JOIN ({CLAIM_LEDGER}) USING (enrollment_file, network, mem_id)
    GROUP BY ALL
)"""
