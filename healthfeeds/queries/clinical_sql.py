"""DuckDB SQL equivalents of the queries in `healthfeeds.queries.clinical`."""

from healthfeeds.queries.forms_sql import (
    UNSIGNED_DECIMAL_PATTERN,
    as_id,
    as_integer,
    as_iso_date,
    as_money,
    as_number,
    as_us_date,
    normalize_text,
    trimmed,
)

_NULL_VARCHAR = "NULL::VARCHAR"
_DATA_SOURCE_IDENTIFIER = "struct_pack(system := 'data_source', value := 'clinic')"


def _if_not_null(required: str, value: str) -> str:
    return f"CASE WHEN {required} IS NOT NULL THEN {value} END"


def _entry(**fields: str) -> str:
    """Return SQL for a struct that is null when all of its fields are null."""
    any_not_null = " OR ".join(f"{value} IS NOT NULL" for value in fields.values())
    struct_args = ", ".join(f'"{name}" := {value}' for name, value in fields.items())
    return f"CASE WHEN {any_not_null} THEN struct_pack({struct_args}) END"


def _list(*entries: str) -> str:
    """Return SQL for a list of the non-null entries. An empty list becomes null."""
    return (
        f"nullif([entry FOR entry IN [{', '.join(entries)}] IF entry IS NOT NULL], [])"
    )


def _concept(expr: str, **overrides: str) -> str:
    """Return SQL for a CodeableConcept with ``expr`` as its text and default code and display."""
    coding_fields = dict.fromkeys(("code", "display"), expr) | overrides
    return _entry(text=expr, coding=_list(_entry(**coding_fields)))


def _key_value_struct(key_field: str, key: str, expr: str) -> str:
    return _if_not_null(expr, f"struct_pack({key_field} := '{key}', value := {expr})")


def _quantity(column: str) -> str:
    value = as_number(f"split_part({column}, ' ', 1)")
    return _if_not_null(
        value, _entry(value=value, unit=f"nullif(split_part({column}, ' ', 2), '')")
    )


def _resource_index(resource_type: str) -> str:
    """Return SQL for the lowest stored resource ID of a type per tenant and numeric identifier."""
    return f"""
SELECT tenant, {as_id("identifier.value")} AS number, min(resource_id) AS resource_id
FROM (
    SELECT *, unnest(identifiers) AS identifier FROM stored_resources
    WHERE resource_type = '{resource_type}'
)
GROUP BY ALL"""


def _feed_rows(feed: str) -> str:
    """Return SQL for a feed's rows, with empty strings converted to null."""
    return f"""(
    SELECT row_id, tenant, nullif(COLUMNS(* EXCLUDE (row_id, tenant, modified_at)), '')
    FROM clinical_rows WHERE feed = '{feed}'
)"""


def _linked_feed_rows(
    feed: str, resource_type: str = "Patient", id_col: str = "patient_id"
) -> str:
    """Return SQL that inner joins `_feed_rows` to stored resources, adding a ``link`` reference."""
    return f"""(
    SELECT *, struct_pack(reference := '{resource_type}/' || resource_id) AS link
    FROM (SELECT *, {as_id(id_col)} AS number FROM {_feed_rows(feed)})
    JOIN ({_resource_index(resource_type)}) USING (tenant, number)
)"""


_NAMED_CODE = _if_not_null("code", _concept("name", code="code"))
_PERIOD = _entry(start="start_date", end="end_date")
_PERIOD_WITH_START = _if_not_null("start_date", _PERIOD)
_NOTE = _list(_entry(text="note"))
_NOTE_OR_DEFAULT = _list(_entry(text="coalesce(note, 'NA')"))
_DIAGNOSIS = _if_not_null(
    "diagnosis", _list(_concept("diagnosis", code="diagnosis_code"))
)

PATIENT_INDEX = _resource_index("Patient")

DEPENDENT_FEEDS = """('allergy', 'condition', 'procedure', 'immunization', 'medication',
    'encounter', 'diagnostic_report', 'vitals', 'social_history', 'coverage',
    'explanation_of_benefit')"""

DEPENDENT_ROWS = f"""
SELECT *, {as_id("patient_id")} AS number FROM clinical_rows WHERE feed IN {DEPENDENT_FEEDS}"""

PATIENT_LOAD = f"""
SELECT row_id, tenant, 'patient-' || row_id AS id,
    [{_key_value_struct("system", "source-patient-id", "patient_id")}, {_DATA_SOURCE_IDENTIFIER}] AS identifier,
    {_list(_entry(family="last_name", given=_list("first_name")))} AS name,
    {_list(
        _if_not_null("email", "struct_pack(system := 'email', value := email, rank := 1)"),
        _if_not_null("phone", "struct_pack(system := 'phone', value := phone, rank := 1)"),
    )} AS telecom,
    strftime({as_us_date("dob")}, '%Y-%m-%d') AS birth_date,
    CASE WHEN gender IN ('Male', 'Female') THEN lower(gender) END AS gender,
    {_list(_entry(line=_list("address_line"), postal_code="postal_code"))} AS address
FROM {_feed_rows("patient")}
WHERE patient_id IS NOT NULL AND (dob IS NULL OR {as_us_date("dob")} IS NOT NULL)"""

PRACTITIONER_LOAD = f"""
SELECT row_id, tenant, 'practitioner-' || row_id AS id,
    [{_key_value_struct("system", "npi", as_id("npi"))}, {_DATA_SOURCE_IDENTIFIER}] AS identifier,
    CASE lower(active) WHEN 'true' THEN true WHEN 'false' THEN false END AS active,
    gender,
    {_list(_entry(code=_entry(text="qualification")))} AS qualification,
    {_list(_entry(text="language"))} AS communication
FROM {_feed_rows("practitioner")}
WHERE {as_id("npi")} IS NOT NULL"""

PRACTITIONER_ROLE_LOAD = f"""
SELECT row_id, tenant, 'practitionerrole-' || row_id AS id,
    link AS practitioner,
    {_list(_key_value_struct("system", "npi", "number"), _key_value_struct("system", "Plan-Id", "plan_id"), _DATA_SOURCE_IDENTIFIER)}
        AS identifier,
    active = 'True' AS active,
    {_list(_key_value_struct("system", "phone", "phone"))} AS telecom,
    CASE WHEN address_line IS NOT NULL THEN [struct_pack(
        display := concat(address_line, ' ', city, ' ', state, ' ', postal_code, ' ', country)
    )] END AS location,
    {_if_not_null("specialty_code", _list(_concept("specialty", code="specialty_code")))} AS specialty,
    {_entry(display="organization_name")} AS organization
FROM {_linked_feed_rows("practitioner_role", "Practitioner", "npi")}"""

ALLERGY_LOAD = f"""
SELECT row_id, tenant, 'allergyintolerance-' || row_id AS id,
    link AS patient,
    {_concept("status", display=_NULL_VARCHAR)} AS clinical_status,
    type,
    {_list("category")} AS category,
    criticality,
    {_NAMED_CODE} AS code,
    {_entry(display="facility")} AS encounter,
    {_PERIOD_WITH_START} AS onset_period,
    recorded_on AS recorded_date,
    {_entry(display="recorded_by")} AS recorder,
    {_NOTE} AS note,
    {_list(_entry(
        substance=_concept("substance", display=_NULL_VARCHAR),
        manifestation=_list(_concept("reaction", display=_NULL_VARCHAR)),
        exposure_route=_concept("route", display=_NULL_VARCHAR),
        description="reaction",
        severity="CASE severity WHEN 'low' THEN 'mild' WHEN 'high' THEN 'severe' END",
    ))} AS reaction
FROM {_linked_feed_rows("allergy")}"""

CONDITION_LOAD = f"""
SELECT row_id, tenant, 'condition-' || row_id AS id,
    link AS subject,
    {_concept("status", display=_NULL_VARCHAR)} AS clinical_status,
    {_list(_concept("category"))} AS category,
    {_concept("severity")} AS severity,
    {_NAMED_CODE} AS code,
    {_list(_concept("body_site", code=_NULL_VARCHAR))} AS body_site,
    {_entry(display="facility")} AS encounter,
    {_PERIOD_WITH_START} AS onset_period,
    recorded_on AS recorded_date,
    {_entry(display="recorded_by")} AS recorder,
    {_entry(display="recorded_by")} AS asserter,
    {_list(_entry(summary=_concept("summary")))} AS stage,
    {_NOTE} AS note
FROM {_linked_feed_rows("condition")}"""

PROCEDURE_LOAD = f"""
SELECT row_id, tenant, 'procedure-' || row_id AS id,
    link AS subject,
    status,
    {_concept("category")} AS category,
    {_NAMED_CODE} AS code,
    {_PERIOD_WITH_START} AS performed_period,
    {_entry(display="recorded_by")} AS recorder,
    {_NOTE_OR_DEFAULT} AS note,
    {_list(_concept("reason"))} AS reason_code,
    {_list(_concept("body_site"))} AS body_site,
    {_concept("outcome")} AS outcome,
    {_list(_concept("coalesce(complications, 'NA')"))} AS complication,
    {_list(_concept("follow_up"))} AS follow_up,
    'location-' || row_id AS location_id,
    facility AS location_name
FROM {_linked_feed_rows("procedure")}"""

IMMUNIZATION_LOAD = f"""
SELECT row_id, tenant, 'immunization-' || row_id AS id,
    link AS patient,
    status,
    {_if_not_null("name", _concept("name", code="code"))} AS vaccine_code,
    administered_on AS occurrence,
    {_entry(display="manufacturer")} AS manufacturer,
    lot_no AS lot_number,
    {_concept("body_site")} AS site,
    {_concept("route")} AS route,
    {_quantity("dosage")} AS dose_quantity,
    CASE WHEN recorded_by IS NOT NULL THEN [
        struct_pack(actor := struct_pack(display := recorded_by), function_code := 'AP')
    ] END AS performer,
    {_list(_concept("reason"))} AS reason_code,
    {_list(_entry(detail=_entry(display="reaction")))} AS reaction,
    {as_integer("dose_no")} AS dose_number,
    expiration_date,
    {_NOTE} AS note,
    'location-' || row_id AS location_id,
    facility AS location_name
FROM {_linked_feed_rows("immunization")}"""

_REPEAT = _entry(
    frequency=as_integer("no_of_pills"),
    time_of_day=_list("time_of_day"),
    bounds_period=_PERIOD,
)
_TIMING = _entry(
    code=_entry(text="frequency"),
    repeat=_if_not_null("coalesce(no_of_pills, time_of_day)", _REPEAT),
)

MEDICATION_REQUEST_LOAD = f"""
SELECT row_id, tenant, 'medicationrequest-' || row_id AS id,
    link AS subject,
    status,
    {_if_not_null("name", _concept("name", code="code"))} AS medication,
    CASE WHEN coalesce(frequency, dosage, no_of_pills) IS NOT NULL
        THEN {_list(_entry(text="dosage", timing=_TIMING))} END AS dosage_instruction,
    start_date AS authored_on,
    {_entry(display="recorded_by")} AS performer,
    {_entry(display="requested_by")} AS requester,
    {_entry(display="prescriber")} AS recorder,
    {_NOTE} AS note
FROM {_linked_feed_rows("medication")}"""

ENCOUNTER_LOAD = f"""
SELECT row_id, tenant, 'encounter-' || row_id AS id,
    link AS subject,
    status,
    {_list(_concept("type"))} AS type,
    {_concept("service_type")} AS service_type,
    {_entry(display="facility")} AS service_provider,
    {_list(_concept("description"))} AS reason_code,
    {_list(_entry(location=_entry(display="location")))} AS location,
    {_entry(code="visit_class", display="visit_class")} AS visit_class,
    {_PERIOD_WITH_START} AS period,
    {_list(_entry(individual=_entry(display="provider")))} AS participant,
    'practitionerrole-' || row_id AS role_id,
    {_list(_concept("specialty", code=_NULL_VARCHAR))} AS role_specialty
FROM {_linked_feed_rows("encounter")}"""

DIAGNOSTIC_REPORT_LOAD = f"""
SELECT row_id, tenant, 'diagnosticreport-' || row_id AS id,
    link AS subject,
    status,
    {_list(_concept("lower(category)"))} AS category,
    {_NAMED_CODE} AS code,
    {_entry(display="facility")} AS encounter,
    recorded_on AS effective,
    issued_date || 'T00:00:00Z' AS issued,
    {_list(_entry(display="recorded_by"))} AS performer,
    {_list(_entry(display="issuer"))} AS results_interpreter,
    coalesce(note, 'NA') AS conclusion,
    'observation-' || row_id AS observation_id,
    {_if_not_null(as_number("value"), _entry(value=as_number("value"), unit="unit"))} AS value_quantity,
    {_list(_concept("result", code="lower(result)"))} AS interpretation,
    CASE WHEN len(bounds) = 2 AND list_count(bounds) = 2 THEN [struct_pack(
        low := struct_pack(value := bounds[1], unit := range_unit),
        high := struct_pack(value := bounds[2], unit := range_unit)
    )] END AS reference_range
FROM (
    SELECT *,
        [{as_number("bound")} FOR bound IN string_split(split_part(reference_range, ' ', 1), '-')]
            AS bounds,
        nullif(split_part(reference_range, ' ', 2), '') AS range_unit
    FROM {_linked_feed_rows("diagnostic_report")}
)"""

VITALS_LOAD = f"""
SELECT row_id, tenant, 'observation-' || row_id AS id,
    link AS subject,
    status,
    {_list(_concept("'vital-signs'"))} AS category,
    {_NAMED_CODE} AS code,
    recorded_on AS effective,
    {_list(_entry(display="recorded_by"))} AS performer,
    {_list(_entry(coding=_list(_entry(code="result"))))} AS interpretation,
    {_quantity("value")} AS value_quantity,
    CASE WHEN bounds[1].value IS NOT NULL AND bounds[2].value IS NOT NULL
        THEN [struct_pack(low := bounds[1], high := bounds[2], text := reference_range)]
    END AS reference_range
FROM (
    SELECT *, [
        struct_pack(value := TRY_CAST(found.value AS DOUBLE), unit := nullif(found.unit, ''))
        FOR found IN [
            regexp_extract({trimmed("bound")}, '^({UNSIGNED_DECIMAL_PATTERN}) *(°F|F|cm|KG)?$', ['value', 'unit'])
            FOR bound IN string_split(reference_range, '-')
        ]
    ] AS bounds
    FROM {_linked_feed_rows("vitals")}
)"""

SOCIAL_HISTORY_LOAD = f"""
SELECT row_id, tenant, 'observation-' || row_id AS id,
    link AS subject,
    status,
    {_list(_concept("'social-history'"))} AS category,
    {_NAMED_CODE} AS code,
    start_date AS effective,
    recorded_on || 'T00:00:00Z' AS issued,
    {_concept("frequency", code=_NULL_VARCHAR)} AS value_concept,
    {_NOTE_OR_DEFAULT} AS note,
    'practitioner-' || row_id AS performer_id,
    {_list(_entry(text="recorded_by"))} AS performer_name
FROM {_linked_feed_rows("social_history")}"""

CLINICAL_COVERAGE_LOAD = f"""
SELECT row_id, tenant, 'coverage-' || row_id AS id,
    link AS beneficiary,
    link AS subscriber,
    link AS policy_holder,
    {_list(
        _DATA_SOURCE_IDENTIFIER,
        _key_value_struct("system", "Policy-Number", "policy_number"),
        _key_value_struct("system", "Plan-Id", "plan_id"),
    )} AS identifier,
    status,
    {_concept("type")} AS type,
    subscriber_id,
    {_concept("relationship")} AS relationship,
    {_list(_entry(display="issuer"))} AS payor,
    {_PERIOD_WITH_START} AS period,
    {_list(_entry(name="plan_name", type=_concept("plan_type")))} AS plan_class,
    {_list(_entry(type=_concept("services"), value=as_number("amount")))} AS cost_to_beneficiary
FROM {_linked_feed_rows("coverage")}"""


def _total(category: str, column: str) -> str:
    value = as_money(f"left({column}, -1)")
    entry = f"struct_pack(category := '{category}', value := {value}, currency := right({column}, 1))"
    return _if_not_null(value, entry)


EXPLANATION_OF_BENEFIT_LOAD = f"""
SELECT row_id, tenant, 'explanationofbenefit-' || row_id AS id,
    link AS patient,
    if(status = 'Active', 'active', status) AS status,
    recorded_on AS created,
    claim_number,
    {_entry(coding=_list(_entry(code="type", display="type")))} AS type,
    {_list(_total("submitted", "amount"), _total("paidtoprovider", "paid_to_provider"))} AS total,
    {_PERIOD_WITH_START} AS billable_period,
    {_DIAGNOSIS} AS diagnosis,
    {_if_not_null("name", _list(_concept("name", code="code")))} AS procedure,
    'practitioner-' || row_id AS provider_id,
    {_list(_entry(text="provider"))} AS provider_name,
    phone AS provider_phone
FROM {_linked_feed_rows("explanation_of_benefit")}"""

INVOICE_LOAD = f"""
WITH accepted AS (
    SELECT *, {normalize_text("organization_name")} AS name_key,
        min(row_id) OVER (PARTITION BY tenant, name_key) AS first_row_id,
        arg_min(organization_name, row_id) OVER (PARTITION BY tenant, name_key) AS first_spelling
    FROM {_feed_rows("invoice")}
    WHERE name_key IS NOT NULL AND (amount IS NULL OR {as_integer("amount")} IS NOT NULL)
), known AS (
    SELECT tenant, {normalize_text("name")} AS name_key,
        min(resource_id) AS stored_issuer_id,
        arg_min(name, resource_id) AS stored_name
    FROM stored_resources
    WHERE resource_type = 'Organization'
    GROUP BY ALL
)
SELECT row_id, tenant, 'invoice-' || row_id AS id,
    {_list(_DATA_SOURCE_IDENTIFIER, _key_value_struct("system", "invoice_id", "bill_id"))} AS identifier,
    status,
    bill_date,
    CAST({as_integer("amount")} AS BIGINT) AS total_net,
    total_net AS total_gross,
    {_list(
        _key_value_struct("url", "paymentStatus", "payment_status"),
        _key_value_struct("url", "payment_date", "payment_date"),
    )} AS extension,
    struct_pack(reference := 'Organization/' || coalesce(
        CAST(stored_issuer_id AS VARCHAR), 'organization-' || first_row_id
    )) AS issuer,
    stored_issuer_id,
    coalesce(stored_name, first_spelling) AS issuer_name
FROM accepted LEFT JOIN known USING (tenant, name_key)"""

PRIOR_AUTHORIZATION_LOAD = f"""
SELECT row_id, tenant, 'servicerequest-' || row_id AS id,
    {normalize_text("status")} AS status,
    {normalize_text("priority")} AS priority,
    request_date AS authored_on,
    due_date AS occurrence,
    {_PERIOD} AS occurrence_period,
    {_list(_entry(display="location"))} AS location_reference,
    {_DIAGNOSIS} AS reason_code,
    {_NOTE} AS note,
    {_entry(value=as_number("units"))} AS quantity,
    {_list(_concept("category"))} AS category
FROM {_feed_rows("prior_authorization")}"""

_ACTIVITY = _entry(
    display="activities", coding=_list(_entry(code="activities", display="activities"))
)

CARE_PLAN_LOAD = f"""
SELECT row_id, tenant, 'careplan-' || row_id AS id,
    status,
    intent,
    name AS title,
    {_list(_concept("category"))} AS category,
    description,
    {_entry(display="recorded_by")} AS author,
    {_list(_entry(display="facility"))} AS contributor,
    {_NOTE} AS note,
    {_list(_entry(detail=_entry(code=_ACTIVITY)))} AS activity,
    'careteam-' || row_id AS care_team_id,
    care_team_name,
    'goal-' || row_id AS goal_id,
    goal_status,
    {_concept("goal")} AS goal,
    'condition-' || row_id AS condition_id,
    {_concept("problem_status")} AS problem_status,
    {_concept("problem")} AS problem
FROM {_feed_rows("care_plan")}"""

CARE_TEAM_LOAD = f"""
SELECT row_id, tenant, 'careteam-' || row_id AS id,
    care_team_name AS name,
    {_list(_concept("category"))} AS category,
    status,
    {_PERIOD} AS period,
    {_NOTE} AS note,
    {_list(_entry(
        on_behalf_of=_entry(display="organization_name"),
        member=_entry(display="name"),
        role=_list(_concept("role")),
    ))} AS participant,
    {_list(_concept("reason"))} AS reason_code,
    {_list(_entry(value="phone"))} AS telecom,
    'careplan-' || row_id AS care_plan_id,
    care_plan_name AS care_plan_title,
    {_list(_entry(detail=_entry(code=_concept("activities", code=_NULL_VARCHAR))))}
        AS care_plan_activity,
    struct_pack(reference := 'CareTeam/' || id) AS care_plan_team
FROM {_feed_rows("care_team")}"""

NEW_PATIENTS = f"""
SELECT tenant, {as_id("identifier[1].value")} AS number, min(row_id) AS first_row_id
FROM ({PATIENT_LOAD})
GROUP BY ALL"""

VALIDATED_ROWS = f"""
WITH known AS (
    SELECT tenant, needs, number, bool_and(is_new) AS is_new FROM (
        SELECT tenant, 'patient' AS needs, number, false AS is_new FROM ({PATIENT_INDEX})
        UNION ALL SELECT tenant, 'patient', number, true FROM ({NEW_PATIENTS})
        UNION ALL SELECT tenant, 'practitioner', number, false FROM ({_resource_index("Practitioner")})
        UNION ALL
        SELECT tenant, 'practitioner', identifier[1].value, true FROM ({PRACTITIONER_LOAD})
    )
    GROUP BY ALL
), keyed AS (
    SELECT *,
        CASE WHEN feed IN {DEPENDENT_FEEDS} THEN 'patient'
            WHEN feed = 'practitioner_role' THEN 'practitioner' END AS needs,
        if(needs = 'patient', {as_id("patient_id")}, {as_id("npi")}) AS number
    FROM clinical_rows
)
SELECT *, is_new IS NOT NULL
    OR feed IN ('prior_authorization', 'care_plan', 'care_team')
    OR row_id IN (SELECT row_id FROM ({PATIENT_LOAD}))
    OR row_id IN (SELECT row_id FROM ({PRACTITIONER_LOAD}))
    OR row_id IN (SELECT row_id FROM ({INVOICE_LOAD})) AS accepted
FROM keyed LEFT JOIN known USING (tenant, needs, number)"""

REJECTED_CLINICAL_ROWS = f"""
SELECT row_id, tenant, feed, file_name, CASE feed
    WHEN 'patient' THEN if(patient_id <> '', 'bad_birth_date', 'no_patient_id')
    WHEN 'practitioner' THEN 'bad_npi'
    WHEN 'invoice' THEN if({trimmed("organization_name")} <> '', 'bad_amount', 'no_issuer')
    ELSE 'unknown_' || coalesce(needs, 'feed') END AS reason
FROM ({VALIDATED_ROWS})
WHERE NOT accepted"""

CLINICAL_FEEDS_LOAD = f"""
SELECT tenant, feed,
    count(*) AS total_rows,
    count(*) FILTER (accepted) AS processed,
    total_rows - processed AS unprocessed,
    count(*) FILTER (is_new) AS linked_new,
    processed * CASE WHEN feed = 'care_plan' THEN 4 WHEN feed IN (
        'procedure', 'immunization', 'encounter', 'diagnostic_report', 'social_history',
        'explanation_of_benefit', 'care_team'
    ) THEN 2 ELSE 1 END AS resources_written
FROM ({VALIDATED_ROWS})
GROUP BY tenant, feed"""

DANGLING_PATIENT_LINKS = f"""
WITH supplied AS (
    SELECT DISTINCT tenant, {as_id("patient_id")} AS number, true AS in_feed
    FROM clinical_rows
    WHERE feed = 'patient'
)
SELECT tenant,
    coalesce(number, '') AS patient_key,
    count(*) AS row_count,
    list(DISTINCT feed ORDER BY feed) AS feeds,
    min(row_id) AS first_row_id,
    in_feed IS NOT NULL AS in_patient_feed
FROM (FROM ({DEPENDENT_ROWS}) ANTI JOIN ({PATIENT_INDEX}) USING (tenant, number))
LEFT JOIN supplied USING (tenant, number)
GROUP BY ALL"""

PATIENT_RECORD_SUMMARY = f"""
WITH owned AS (
    SELECT resource_id, row_id, feed,
        if(status = 'active', nullif(code, ''), NULL) AS active_code,
        if(feed = 'vitals', {as_iso_date("recorded_on")}, NULL) AS measured_on
    FROM ({DEPENDENT_ROWS}) JOIN ({PATIENT_INDEX}) USING (tenant, number)
)
SELECT resource_id, tenant,
    count(row_id) AS record_count,
    count(*) FILTER (feed = 'encounter') AS encounter_count,
    list_sort(list_distinct(list(feed))) AS feeds,
    list_sort(list_distinct(list(if(feed = 'condition', active_code, NULL)))) AS active_conditions,
    list_sort(list_distinct(list(if(feed = 'medication', active_code, NULL))))
        AS active_medications,
    max(measured_on) AS last_vitals_on,
    last(row_id ORDER BY measured_on, row_id) FILTER (measured_on IS NOT NULL) AS last_vitals_row
FROM stored_resources LEFT JOIN owned USING (resource_id)
WHERE resource_type = 'Patient'
GROUP BY ALL"""
