"""DuckDB SQL equivalents of the final tables produced by `healthfeeds.queries.streams`."""

from healthfeeds.queries.broker_sql import (
    BROKER_COVERAGE_LOAD,
    BROKER_PLAN_LOAD,
    DATED_COVERAGES,
    MATCH_BROKER_PATIENTS,
)
from healthfeeds.queries.claims_sql import PRICE_ROWS_BY_FILE
from healthfeeds.queries.clinical_sql import DEPENDENT_ROWS, NEW_PATIENTS, PATIENT_INDEX
from healthfeeds.queries.forms_sql import to_utc
from healthfeeds.queries.members_sql import BALANCES_BY_FILE, MEMBERS_BY_FILE
from healthfeeds.queries.settlement_sql import settled_enrollments

STREAM_ALLOWED_AMOUNTS = (
    f"SELECT DISTINCT * EXCLUDE (file_name) FROM ({PRICE_ROWS_BY_FILE})"
)

STREAM_BROKER_INBOX = f"""
SELECT row_id, file_name, if(id IS NULL, 'unprocessed', 'processed') AS outcome,
    loaded.status, class_value, beneficiary
FROM broker_rows LEFT JOIN ({BROKER_COVERAGE_LOAD}) loaded USING (row_id)
WHERE feed = 'coverage'"""

STREAM_ENROLLMENT_UPDATES = settled_enrollments(
    "stored_resources", "true", "last_updated, coverage_id"
)

STREAM_BROKER_LINKS = f"""
WITH plans AS (
    SELECT plan_origin, plan_id, [one.value FOR one IN identifiers] AS carried FROM (
        SELECT 'stored' AS plan_origin, resource_id AS plan_id, identifiers FROM stored_resources
        WHERE resource_type = 'InsurancePlan' AND tenant = 'broker'
        UNION ALL SELECT 'feed', row_id, identifiers FROM ({BROKER_PLAN_LOAD})
    )
), coverages AS (
    SELECT row_id, class_value,
        ([one.value FOR one IN identifiers IF one.type_text = 'cms_contract_id/carrier_id'])[-1]
            AS contract_id
    FROM ({DATED_COVERAGES})
), matched AS (
    SELECT row_id, patient_id, match_method, plan_origin, plan_id
    FROM coverages
    JOIN ({MATCH_BROKER_PATIENTS}) USING (row_id)
    LEFT JOIN plans ON list_contains(carried, class_value) AND list_contains(carried, contract_id)
        AND class_value NOT IN ('', 'nan') AND contract_id NOT IN ('', 'nan')
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY plan_origin DESC, plan_id) = 1
)
SELECT row_id,
    CASE WHEN match_method IS NULL THEN 'rejected'
        WHEN match_method <> 'placeholder' AND plan_origin IS NOT NULL THEN 'linked'
        ELSE 'waiting' END AS state,
    matched.* EXCLUDE (row_id)
FROM broker_rows LEFT JOIN matched USING (row_id)
WHERE feed = 'coverage'"""

STREAM_ENROLLMENT_TRANSACTIONS = MEMBERS_BY_FILE

STREAM_DEDUCTIBLE_UPDATES = f"""
SELECT * FROM ({BALANCES_BY_FILE})
QUALIFY file_name = max(file_name) OVER (PARTITION BY subscriber_id)"""

STREAM_CLINICAL_LINKS = f"""
SELECT row_id, tenant, feed,
    CASE WHEN number IS NULL THEN 'rejected' WHEN resource_id IS NOT NULL THEN 'stored'
        WHEN first_row_id IS NOT NULL THEN 'feed' ELSE 'waiting' END AS link,
    coalesce(resource_id, first_row_id) AS patient_ref
FROM ({DEPENDENT_ROWS})
LEFT JOIN ({PATIENT_INDEX}) USING (tenant, number)
LEFT JOIN ({NEW_PATIENTS}) USING (tenant, number)"""

STREAM_HOURLY_ARRIVALS = f"""
SELECT tenant, feed,
    CAST({to_utc("modified_at")} AS DATE) AS arrival_day,
    CAST(hour({to_utc("modified_at")}) AS INTEGER) AS arrival_hour,
    count(*) AS row_count,
    count(DISTINCT file_name) AS file_count
FROM clinical_rows
GROUP BY ALL"""
