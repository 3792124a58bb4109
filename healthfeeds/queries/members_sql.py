"""DuckDB SQL equivalents of the queries in `healthfeeds.queries.members`."""

from healthfeeds.queries.claims_sql import BILLING_CODE
from healthfeeds.queries.forms_sql import as_id, as_money, trimmed
from healthfeeds.queries.rates_sql import DOCUMENT_AMOUNTS, LOWER_MEDIAN

NETWORKS = """
SELECT src AS network_code, arg_max(tgt, row_id) AS network
FROM control_sheets
WHERE sheet = 'networks' AND src <> '' AND tgt <> ''
GROUP BY ALL"""

SEGMENTS = f"""
WITH numbered AS (
    SELECT line_id, file_name,
        row_number() OVER in_file - 1 AS position,
        elements[1] AS tag,
        elements,
        count(*) FILTER (elements[1] = 'ST') OVER in_file AS transaction_no
    FROM (SELECT *, string_split(left({trimmed("line")}, -1), '*') AS elements FROM edi_lines)
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_id)
)
SELECT *,
    min(line_id) FILTER (tag = 'SE') OVER (PARTITION BY file_name, transaction_no) AS end_line_id
FROM numbered"""

EDI_SEGMENT_SCAN = f"""
SELECT * EXCLUDE (end_line_id),
    transaction_no > 0 AND coalesce(line_id <= end_line_id, false) AS in_transaction
FROM ({SEGMENTS})"""

TRANSACTIONS = f"""
WITH spans AS (
    SELECT min(line_id) AS start_line_id, end_line_id, file_name,
        count(*) AS segment_count,
        count(*) FILTER (elements[1:2] = ['NM1', 'IL']) AS member_count,
        arg_max(elements[-1], line_id) FILTER (elements[1:2] = ['NM1', 'IL']) AS subscriber_id,
        arg_max(elements[-1], line_id) FILTER (elements[1:2] = ['REF', 'ZZ']) AS network_code
    FROM ({SEGMENTS})
    WHERE transaction_no > 0 AND line_id <= coalesce(end_line_id, line_id)
    GROUP BY file_name, transaction_no, end_line_id
)
SELECT *, CASE
    WHEN end_line_id IS NULL THEN 'unclosed'
    WHEN network_code IS NULL THEN 'no_network'
    WHEN network IS NULL THEN 'unknown_network'
    ELSE 'loaded' END AS outcome
FROM spans LEFT JOIN ({NETWORKS}) USING (network_code)"""

ENROLLMENT_TRANSACTION_AUDIT = (
    f"SELECT * EXCLUDE (end_line_id, network) FROM ({TRANSACTIONS})"
)

MEMBERS_BY_FILE = f"""
SELECT start_line_id, end_line_id, file_name, coalesce(subscriber_id, '') AS subscriber_id, network
FROM ({TRANSACTIONS})
WHERE outcome = 'loaded'"""

MEMBERS = (
    f"FROM ({MEMBERS_BY_FILE}) WHERE file_name = (SELECT max(file_name) FROM edi_lines)"
)

MEMBER_ENROLLMENT = f"""
SELECT start_line_id, subscriber_id,
    (
        SELECT min(record_id) FROM load_control
        WHERE kind = 'organization' AND organization_name = 'Home Plan'
    ) AS org_id,
    CAST(json_object('network', network) AS VARCHAR) AS additional_info,
    CAST(0 AS DECIMAL(18, 2)) AS deductible_value
FROM ({MEMBERS})"""

BALANCES_BY_FILE = f"""
WITH typed AS (
    SELECT file_name, row_id, member_id, dep_member_id,
        {as_id("member_id")} AS member,
        {as_id("dep_member_id")} AS dependent,
        nullif(date_range, '') AS dates,
        {as_money("maximum_amount")} AS maximum,
        {as_money("current_amount")} AS met
    FROM accumulators
), kept AS (
    SELECT *, coalesce(dependent, {as_id("member || '01'")}) AS subscriber_id
    FROM typed
    WHERE coalesce(member, dependent) IS NOT NULL
        AND (member IS NOT NULL OR coalesce(member_id, '') = '')
        AND (dependent IS NOT NULL OR coalesce(dep_member_id, '') = '')
    QUALIFY row_number() OVER (
        PARTITION BY file_name, member, dependent ORDER BY dates NULLS LAST, row_id
    ) = 1
)
SELECT subscriber_id, file_name, row_id,
    CAST(greatest(coalesce(maximum - met, maximum, 0), 0) AS DECIMAL(18, 2)) AS deductible_value
FROM kept
QUALIFY row_number() OVER (
    PARTITION BY file_name, subscriber_id ORDER BY dates DESC NULLS FIRST, row_id DESC
) = 1"""

BALANCES = f"FROM ({BALANCES_BY_FILE}) WHERE file_name = (SELECT max(file_name) FROM accumulators)"

REJECTED_ACCUMULATOR_ROWS = f"""
SELECT *, CASE
    WHEN concat(member_id, dep_member_id) = '' THEN 'no_member'
    WHEN member_id <> '' AND {as_id("member_id")} IS NULL THEN 'bad_member_id'
    WHEN dep_member_id <> '' AND {as_id("dep_member_id")} IS NULL THEN 'bad_dependent_id'
    END AS reason
FROM accumulators
WHERE reason IS NOT NULL"""

MEMBER_DEDUCTIBLES = f"""
SELECT start_line_id, subscriber_id,
    coalesce(deductible_value, 0) AS deductible_value,
    row_id IS NOT NULL AS updated
FROM ({MEMBERS}) LEFT JOIN ({BALANCES}) USING (subscriber_id)"""

UNMATCHED_BALANCES = f"""
SELECT subscriber_id, row_id, deductible_value,
    CASE WHEN subscriber_id IN (SELECT subscriber_id FROM ({TRANSACTIONS})) THEN 'not_loaded'
        ELSE 'never_enrolled' END AS cause
FROM ({BALANCES}) ANTI JOIN ({MEMBERS}) USING (subscriber_id)"""

MEMBER_NETWORK_CHANGES = f"""
WITH files AS (
    SELECT file_name, lag(file_name) OVER (ORDER BY file_name) AS previous
    FROM (SELECT DISTINCT file_name FROM edi_lines)
    QUALIFY previous IS NOT NULL
), enrolled AS (
    SELECT file_name AS listed_in, subscriber_id, arg_max(network, start_line_id) AS network
    FROM ({MEMBERS_BY_FILE})
    WHERE subscriber_id <> ''
    GROUP BY ALL
)
SELECT file_name, subscriber_id,
    earlier.network AS old_network,
    later.network AS new_network,
    CASE WHEN old_network IS NULL THEN 'joined' WHEN new_network IS NULL THEN 'left'
        ELSE 'moved' END AS movement
FROM (FROM files JOIN enrolled ON listed_in = previous) earlier
FULL JOIN (FROM files JOIN enrolled ON listed_in = file_name) later USING (file_name, subscriber_id)
WHERE earlier.network IS DISTINCT FROM later.network"""

MEMBER_COST_ESTIMATES = f"""
WITH enrolled AS (
    SELECT subscriber_id, network, deductible_value
    FROM ({MEMBERS}) JOIN ({MEMBER_DEDUCTIBLES}) USING (start_line_id, subscriber_id)
    WHERE subscriber_id <> ''
    QUALIFY start_line_id = max(start_line_id) OVER (PARTITION BY subscriber_id)
), used AS (
    SELECT DISTINCT mem_id AS subscriber_id, {BILLING_CODE} AS billing_code FROM claim_lines
), medians AS (
    SELECT network, billing_code, {LOWER_MEDIAN} AS median_rate
    FROM ({DOCUMENT_AMOUNTS})
    GROUP BY ALL
)
SELECT subscriber_id, billing_code, network, median_rate, deductible_value,
    least(CAST(deductible_value AS DOUBLE), median_rate) AS deductible_share
FROM enrolled JOIN used USING (subscriber_id) JOIN medians USING (network, billing_code)"""
