"""DuckDB SQL equivalents of the queries in `healthfeeds.queries.claims`."""

from healthfeeds.queries.forms_sql import (
    as_id,
    as_money,
    as_us_date,
    date_from_file_name,
)

ALLOWED_BILLING_CODES = (
    "SELECT code FROM control_sheets WHERE sheet = 'billing_codes' AND code <> ''"
)
BILLING_CODE = "coalesce(nullif(svc_cpt_code, ''), nullif(svc_hcpcs_code, ''))"

VALIDATED_LINES = f"""
SELECT *, CASE
    WHEN file_date IS NULL THEN 'undated_file'
    WHEN prv_in_network_flag IS DISTINCT FROM '1' THEN 'network_flag'
    WHEN npi IS NULL THEN 'no_npi'
    WHEN is_listed IS NOT TRUE THEN 'unlisted_code'
    WHEN served_on IS NULL THEN 'bad_date'
    WHEN file_date - served_on < 90 THEN 'too_recent'
    WHEN file_date - served_on > 180 THEN 'too_old'
    WHEN allowed_amount IS NULL THEN 'bad_amount'
    WHEN allowed_amount < 0 THEN 'negative_amount'
    ELSE 'kept' END AS reason
FROM (
    SELECT *,
        {date_from_file_name("file_name")} AS file_date,
        {as_id("prv_npi")} AS npi,
        {as_us_date("svc_service_frm_date")} AS served_on,
        {as_money("rev_allowed_amt")} AS allowed_amount,
        svc_cpt_code IN ({ALLOWED_BILLING_CODES}) OR svc_hcpcs_code IN ({ALLOWED_BILLING_CODES}) AS is_listed
    FROM claim_lines
)"""

PRICE_ROWS_BY_FILE = f"""
SELECT DISTINCT
    file_name,
    file_date,
    nullif(if(svc_cpt_code <> '', svc_cpt_desc, svc_hcpcs_desc), '') AS service_name,
    if(svc_cpt_code <> '', 'CPT', 'HCPCS') AS coding_system,
    {BILLING_CODE} AS billing_code,
    CAST(year(served_on) AS INTEGER) AS coding_system_version,
    coalesce(
        nullif(if(svc_cpt_code <> '', svc_cpt_long_desc, svc_hcpcs_long_desc), ''), 'Not Available'
    ) AS description,
    nullif(prv_tin, '') AS tin,
    nullif(svc_pos_code, '') AS service_code,
    nullif(svc_pos_desc, '') AS place_of_service_name,
    CASE rev_claim_type_flag WHEN '0' THEN 'Professional' WHEN '1' THEN 'Institutional'
        ELSE 'Dental' END AS billing_class,
    allowed_amount,
    {as_money("rev_billed_amt")} AS billed_charge,
    npi,
    [cell FOR cell IN [svc_modifier_code, svc_modifier_2_code, svc_modifier_3_code] IF cell <> '']
        AS modifier
FROM ({VALIDATED_LINES})
WHERE reason = 'kept'"""

ALLOWED_AMOUNTS = f"""
SELECT * EXCLUDE (file_name, file_date)
FROM ({PRICE_ROWS_BY_FILE})
WHERE file_name = (SELECT max(file_name) FROM claim_lines)"""

CLAIM_FILTER_AUDIT = f"""
SELECT file_name, reason, count(*) AS line_count,
    CAST(coalesce(sum(allowed_amount), 0) AS DECIMAL(28, 2)) AS allowed_total
FROM ({VALIDATED_LINES})
GROUP BY ALL"""

REJECTED_CLAIM_LINES = f"""
SELECT *, CASE
    WHEN {as_id("prv_npi")} IS NULL THEN 'no_npi'
    WHEN {as_us_date("svc_service_frm_date")} IS NULL THEN 'bad_date'
    WHEN {as_money("rev_allowed_amt")} IS NULL THEN 'bad_amount' END AS reason
FROM claim_lines
WHERE reason IS NOT NULL"""

PUBLISH_ALLOWED_AMOUNT_VERSIONS = f"""
WITH files AS (
    SELECT DISTINCT file_name, {date_from_file_name("file_name")} AS version FROM claim_lines
), handled AS (
    SELECT *, CASE
        WHEN version IS NULL THEN 'undated'
        WHEN row_number() OVER (PARTITION BY version ORDER BY file_name) > 1 THEN 'refused'
        ELSE 'published' END AS outcome
    FROM files
), counted AS (
    SELECT handled.*, count(file_date) FILTER (outcome = 'published') AS price_rows
    FROM handled LEFT JOIN ({PRICE_ROWS_BY_FILE}) USING (file_name)
    GROUP BY ALL
)
SELECT *, CAST(sum(price_rows) OVER (ORDER BY file_name) AS BIGINT) AS alias_rows FROM counted"""
