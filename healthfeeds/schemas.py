"""Fixed schemas for partner files and their landing tables.

Feed columns are always read as strings and cast explicitly later. This preserves leading zeros
and prevents a single malformed value from changing a column's type.
"""

from collections.abc import Iterable, Mapping


def typed_columns(types: Mapping[str, str]) -> str:
    """Build a DDL string from a mapping of column names to SQL types."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in types.items()
    )


def text_columns(names: Iterable[str]) -> str:
    """Build a DDL string that declares each of the given columns as a string."""
    return typed_columns(dict.fromkeys(names, "string"))


def rate_item_ddl(price_fields: Mapping[str, str]) -> str:
    """Build the DDL for a price file's billing item with the given price fields."""
    return f"""
        billing_code string, billing_code_type string, billing_code_type_version string,
        name string, negotiation_arrangement string,
        negotiated_rates array<struct<
            provider_references array<string>,
            negotiated_prices array<struct<{typed_columns(price_fields)}>>>>"""


def provider_reference_ddl(provider_fields: Mapping[str, str]) -> str:
    """Build the DDL for a price file's provider reference with the given provider group fields."""
    groups_type = f"array<struct<{typed_columns(provider_fields)}>>"
    return f"provider_group_id string, provider_groups {groups_type}"


def _names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


CLAIM_COLUMNS = _names("""
    clm_id clm_line_no mem_id prv_in_network_flag prv_npi prv_tin svc_cpt_code svc_cpt_desc
    svc_cpt_long_desc svc_hcpcs_code svc_hcpcs_desc svc_hcpcs_long_desc svc_service_frm_date
    svc_pos_code svc_pos_desc svc_modifier_code svc_modifier_2_code svc_modifier_3_code
    rev_claim_type_flag rev_allowed_amt rev_billed_amt
    """)

ACCUMULATOR_COLUMNS = _names("""
    version_number group_number ssn member_id alt_member_id dep_ssn dep_member_id
    dep_alt_member_id name accum_desc coverage_type specific_type current_amount maximum_amount
    in_network individual_accum count_met count_required count_type date_range claim_system_code
    bnft_plan benefit_code plan_year action_flag
    """)

ROSTER_COLUMNS = _names("""
    prov_name prov_last_name prov_first_name prov_mid_init prov_title serv_name serv_addr_line_1
    serv_city serv_state serv_zip_cd appt_phone_area_cd appt_phone_no desco board_cert_fl
    new_patnt_in prov_npi
    """)

BROKER_COLUMNS = _names("""
    transaction_id policy_number medicare_id status first_name last_name email mobile_phone
    home_phone pid birth_date gender county zip csr_tier alliance_id premium end_date
    effective_date plan_type plan_type_name plan_name carrier_name cms_contract_id carrier_id
    cms_plan_id plan_id cms_segment_id
    """)

# Columns of each clinical feed.
CLINICAL_COLUMNS = {
    "practitioner": _names("npi active gender qualification language"),
    "patient": _names(
        "patient_id first_name last_name email phone dob gender address_line postal_code"
    ),
    "practitioner_role": _names(
        """npi plan_id active phone address_line city state postal_code country specialty_code
        specialty organization_name"""
    ),
    "allergy": _names(
        """patient_id status type category criticality code name facility start_date end_date
        recorded_on recorded_by note substance reaction route severity"""
    ),
    "condition": _names(
        """patient_id status category severity code name body_site facility start_date end_date
        recorded_on recorded_by summary note"""
    ),
    "procedure": _names(
        """patient_id status category code name start_date end_date recorded_by note reason
        body_site outcome complications follow_up facility"""
    ),
    "immunization": _names(
        """patient_id status code name administered_on manufacturer lot_no body_site route dosage
        recorded_by reason reaction dose_no expiration_date note facility"""
    ),
    "medication": _names(
        """patient_id status code name frequency dosage no_of_pills time_of_day start_date end_date
        recorded_by requested_by prescriber note"""
    ),
    "encounter": _names(
        """patient_id status type service_type facility description location visit_class start_date
        end_date specialty provider"""
    ),
    "diagnostic_report": _names(
        """patient_id status category code name facility recorded_on issued_date recorded_by issuer
        value unit result reference_range note"""
    ),
    "vitals": _names(
        "patient_id status code name recorded_on recorded_by value reference_range result"
    ),
    "social_history": _names(
        "patient_id status code name start_date recorded_on frequency note recorded_by"
    ),
    "coverage": _names(
        """patient_id status type subscriber_id relationship issuer policy_number plan_id start_date
        end_date plan_name plan_type services amount"""
    ),
    "explanation_of_benefit": _names(
        """patient_id status recorded_on claim_number type amount paid_to_provider start_date
        end_date diagnosis_code diagnosis code name provider phone"""
    ),
    "invoice": _names(
        "bill_id status bill_date amount payment_status payment_date organization_name"
    ),
    "prior_authorization": _names(
        """status priority request_date due_date location start_date end_date diagnosis_code
        diagnosis note units category"""
    ),
    "care_plan": _names(
        """status intent name category description recorded_by facility note activities
        care_team_name goal_status goal problem_status problem"""
    ),
    "care_team": _names(
        """care_team_name category status start_date end_date note organization_name name role
        reason phone care_plan_name activities"""
    ),
}
_ALL_CLINICAL_COLUMNS = dict.fromkeys(
    name for cols in CLINICAL_COLUMNS.values() for name in cols
)

# Lineage metadata for landed inbox rows. All other columns come from the source file.
LINEAGE_COLUMNS = ("row_id", "feed", "file_name", "modified_at")

PROVIDER_FIELDS = {"npi": "array<string>", "tin": "string"}
PRICE_FIELDS = {
    "negotiated_rate": "double",
    "negotiated_type": "string",
    "billing_class": "string",
    "service_code": "array<string>",
    "modifier": "string",
}

# Top-level arrays of a price file and their element schemas.
ITEMS_ARRAY = "in_network"
REFERENCES_ARRAY = "provider_references"
RATE_ITEM = rate_item_ddl(PRICE_FIELDS)
PROVIDER_REFERENCE = provider_reference_ddl(PROVIDER_FIELDS)

PERSON_NAMES = """array<struct<
    text: string, family: string, given: array<string>, prefix: array<string>>>"""

# Fields used to search, match and merge resources of any type.
RESOURCE_CONTENT = f"""
    identifiers array<struct<use: string, system: string, type_text: string, value: string>>,
    person_names {PERSON_NAMES},
    telecoms array<struct<system: string, value: string>>,
    address struct<line: string, city: string, state: string, postal_code: string>,
    extensions array<struct<url: string, value: string>>,
    active boolean, name string, status string, gender string, birth_date string,
    type_code string, class_value string, period_start string, period_end string,
    beneficiary string"""
STORED_RESOURCES = f"""
    resource_id bigint, tenant string, resource_type string, last_updated timestamp,
    {RESOURCE_CONTENT}"""

# Tenant for resources that do not belong to a specific partner.
SHARED_TENANT = "DEFAULT"

# The key used in document references, and the store's surrogate key. Child resources share their
# parent's ``resource_id``.
RESOURCE_KEY = ("tenant", "resource_type", "id")
RESOURCE_ID_KEY = ("resource_type", "resource_id")

# A resource from a server export, with its server-side ID and full JSON document.
EXPORTED_RESOURCES = f"""
    {text_columns(RESOURCE_KEY)}, last_updated timestamp, {RESOURCE_CONTENT},
    document string, layout string"""

# One version of a stored resource. References resolve within its own tenant unless
# ``cited_tenant`` overrides it. ``action`` records the merge or repair action that produced it.
RESOURCE_VERSIONS = f"""
    {STORED_RESOURCES}, searchable boolean, id string, document string, layout string,
    cites array<string>, cited_tenant string, origin string, origin_id bigint, role string,
    run_no int, version int, method string, action string, from_server boolean"""

SERVER_IDS = f"{text_columns(RESOURCE_KEY)}, server_id string"

_CHANGE_OUTCOME = f"""
    {text_columns(RESOURCE_KEY)}, version int, method string, origin string, origin_id bigint,
    role string, cites array<string>, outcome string, reason string"""
DELIVERY_OUTCOMES = f"{_CHANGE_OUTCOME}, wave int, server_id string"
UNDELIVERED_CHANGES = (
    f"{_CHANGE_OUTCOME}, is_new boolean, cited_tenant string, document string"
)

ENROLLMENTS = """
    sid bigint, status string, start_date date, expiry_date date, policy_number string,
    hot_link string, insurer string"""

REGISTERED_MEMBERS = """
    patient_id bigint, tenant string, affiliate_id bigint, first_name string, last_name string,
    email string, phone string, birth_date date, created_on date, updated_on date"""

LOAD_CONTROL = """
    record_id bigint, kind string, batch_id bigint, organization_id bigint, affiliate_id bigint,
    lob_id bigint, organization_name string, affiliate_name string, lob_name string,
    tenant_name string, status string, start_date date, schedule_time string, resource string,
    file_type string, schedule_type string, frequency string, resource_sequence int,
    last_run timestamp"""

CONTROL_SHEETS = """
    row_id bigint, sheet string, code string, column_name string, src string, tgt string,
    fixed_values string, expect_not_null string, expect_null string, expect_unique string"""

TABLES = {
    "claim_lines": f"file_name string, {text_columns(CLAIM_COLUMNS)}",
    "rate_items": f"item_id bigint, network string, file_name string, {RATE_ITEM}",
    "provider_refs": f"ref_id bigint, network string, file_name string, {PROVIDER_REFERENCE}",
    "edi_lines": "line_id bigint, file_name string, line string",
    "accumulators": f"row_id bigint, file_name string, {text_columns(ACCUMULATOR_COLUMNS)}",
    "roster_rows": f"row_id bigint, file_name string, {text_columns(ROSTER_COLUMNS)}",
    "broker_rows": f"""row_id bigint, feed string, file_name string, modified_at timestamp,
        {text_columns(BROKER_COLUMNS)}""",
    "clinical_rows": f"""row_id bigint, tenant string, feed string, file_name string,
        modified_at timestamp, {text_columns(_ALL_CLINICAL_COLUMNS)}""",
    "stored_resources": STORED_RESOURCES,
    "enrollments": ENROLLMENTS,
    "load_control": LOAD_CONTROL,
    "control_sheets": CONTROL_SHEETS,
    "events": "event_id bigint, props string",
}
