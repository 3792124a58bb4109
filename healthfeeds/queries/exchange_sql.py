"""DuckDB SQL equivalents of the queries in `healthfeeds.queries.exchange`, where SQL allows."""

from healthfeeds.queries.clinical_sql import (
    INVOICE_LOAD,
    VALIDATED_ROWS,
    PATIENT_INDEX,
    PATIENT_LOAD,
    PRACTITIONER_LOAD,
)
from healthfeeds.queries.forms_sql import as_id

# Resource types created from each row of a feed, with the main resource first.
_RESOURCE_TYPES_BY_FEED = {
    "patient": "Patient",
    "practitioner": "Practitioner",
    "practitioner_role": "PractitionerRole",
    "allergy": "AllergyIntolerance",
    "condition": "Condition",
    "procedure": "Procedure Location",
    "immunization": "Immunization Location",
    "medication": "MedicationRequest",
    "encounter": "Encounter PractitionerRole",
    "diagnostic_report": "DiagnosticReport Observation",
    "vitals": "Observation",
    "social_history": "Observation Practitioner",
    "coverage": "Coverage",
    "explanation_of_benefit": "ExplanationOfBenefit Practitioner",
    "invoice": "Invoice",
    "prior_authorization": "ServiceRequest",
    "care_plan": "CarePlan CareTeam Goal Condition",
    "care_team": "CareTeam CarePlan",
}

_LOADED_RESOURCE_CTES = f"""
people AS (
    SELECT tenant, needs, {as_id("identifier[1].value")} AS number, min(row_id) AS person_row_id
    FROM (
        SELECT 'patient' AS needs, row_id, tenant, identifier FROM ({PATIENT_LOAD})
        UNION ALL SELECT 'practitioner', row_id, tenant, identifier FROM ({PRACTITIONER_LOAD})
    )
    GROUP BY ALL
), invoices AS (
    SELECT row_id, stored_issuer_id IS NULL AS has_new_issuer,
        issuer.reference = 'Organization/organization-' || row_id AS creates_issuer
    FROM ({INVOICE_LOAD})
), accepted AS (
    SELECT *, string_split((MAP {_RESOURCE_TYPES_BY_FEED})[feed], ' ') AS types
    FROM ({VALIDATED_ROWS})
    LEFT JOIN people USING (tenant, needs, number)
    LEFT JOIN invoices USING (row_id)
    WHERE accepted
), loaded AS (
    SELECT *, unnest(types || if(creates_issuer, ['Organization'], [])) AS resource_type
    FROM accepted
)"""

# Equivalent to `clinical_ordered_delivery`, excluding the server-assigned IDs.
ORDERED_DELIVERY_OUTCOMES = f"""
WITH {_LOADED_RESOURCE_CTES}, undated AS (
    SELECT row_id FROM ({PATIENT_LOAD}) WHERE birth_date IS NULL
)
SELECT row_id, resource_type, tenant,
    CASE WHEN resource_type = types[1] THEN 'main' WHEN feed = 'invoice' THEN 'issuer'
        ELSE 'child' END AS role,
    CASE WHEN row_id IN (FROM undated) THEN 'failed'
        WHEN resource_type = 'Goal' AND coalesce(goal, '') = '' THEN 'failed'
        WHEN resource_type <> types[1] THEN 'created'
        WHEN feed = 'care_plan' AND coalesce(goal, '') = '' THEN 'held'
        WHEN is_new AND person_row_id IN (FROM undated) THEN 'held'
        ELSE 'created' END AS outcome,
    CAST(CASE WHEN feed = 'care_team' THEN CAST(resource_type = 'CarePlan' AS INTEGER)
        WHEN resource_type <> types[1] THEN 0
        ELSE len(types) - 1 + if(is_new OR has_new_issuer, 1, 0) END AS INTEGER) AS new_links
FROM loaded"""

# Equivalent to `patient_record_bundles`, excluding the serialized bundles.
PATIENT_RECORD_PAGES = f"""
WITH {_LOADED_RESOURCE_CTES}, patients AS (
    SELECT tenant, resource_id AS patient_id FROM stored_resources WHERE resource_type = 'Patient'
), members AS (
    SELECT 'stored' AS patient_origin, patient_id, tenant,
        'stored' AS origin, patient_id AS origin_id, 'Patient' AS resource_type
    FROM patients
    UNION ALL
    SELECT 'stored', patient_id, tenant, 'stored', resource_id, resource_type
    FROM patients JOIN stored_resources USING (tenant)
    WHERE resource_type = 'Coverage' AND beneficiary = 'Patient/' || patient_id
    UNION ALL
    SELECT 'feed', row_id, tenant, 'feed', row_id, resource_type FROM loaded WHERE feed = 'patient'
    UNION ALL
    SELECT if(is_new, 'feed', 'stored'), coalesce(resource_id, person_row_id), tenant,
        'feed', row_id, resource_type
    FROM loaded LEFT JOIN ({PATIENT_INDEX}) USING (tenant, number)
    WHERE needs = 'patient'
), ranked AS (
    SELECT *, count(*) OVER record AS total, row_number() OVER (
        record ORDER BY resource_type <> 'Patient', origin DESC, origin_id, resource_type
    ) AS place
    FROM members
    WINDOW record AS (PARTITION BY patient_origin, patient_id)
)
SELECT patient_origin, patient_id, CAST((place - 1) // 50 + 1 AS INTEGER) AS page, tenant, total,
    list(struct_pack(origin, origin_id, resource_type) ORDER BY place) AS entries
FROM ranked
GROUP BY ALL"""

DANGLING_STORE_REFERENCES = """
SELECT tenant, resource_type, CAST(resource_id AS VARCHAR) AS id, beneficiary AS target
FROM stored_resources citing
WHERE resource_type = 'Coverage' AND beneficiary IS NOT NULL AND NOT EXISTS (
    FROM stored_resources cited
    WHERE cited.tenant IN (citing.tenant, 'DEFAULT')
        AND cited.resource_type || '/' || cited.resource_id = citing.beneficiary
)"""
