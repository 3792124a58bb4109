"""Test each clinical load on full, blank and invalid rows against handwritten expected results.

All people and records are fictional. In the full row, each column not in `TYPED_CELLS` is set to
its own name in uppercase, so an expected value identifies its source column.
"""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from healthfeeds.queries import clinical
from healthfeeds.schemas import CLINICAL_COLUMNS
from tests.support import numbered, collect_records, write_tables

TYPED_CELLS = {
    "patient_id": " 007.0",
    "npi": "0042",
    "dob": "02/29/2000",
    "gender": "Female",
    "active": "True",
    "severity": "high",
    "status": "Active",
    "priority": " Urgent ",
    "dosage": "0.5 mL",
    "dose_no": "2",
    "no_of_pills": "3",
    "units": "1.5",
    "amount": "120",
}
CELL_OVERRIDES_BY_FEED = {
    "diagnostic_report": {"value": "85", "reference_range": "70-99 mg/dL"},
    "vitals": {"value": "98.6 °F", "reference_range": "150cm - 190"},
    "explanation_of_benefit": {"amount": "120.505$", "paid_to_provider": "99€"},
}


def make_codeable_concept(text, code=..., display=...):
    """Build a FHIR CodeableConcept whose code and display default to its text."""
    code, display = (text if value is ... else value for value in (code, display))
    return {"text": text, "coding": [{"code": code, "display": display}]}


def make_display(text):
    return {"display": text}


def make_identifier(system, value):
    return {"system": system, "value": value}


PATIENT_REFERENCE = {"reference": "Patient/1"}
SOURCE_IDENTIFIER = make_identifier("data_source", "clinic")
NAMED_CODE = make_codeable_concept("NAME", "CODE")
PERIOD = {"start": "START_DATE", "end": "END_DATE"}
ACTIVITY = {
    "display": "ACTIVITIES",
    "coding": [{"code": "ACTIVITIES", "display": "ACTIVITIES"}],
}
NOTE = [{"text": "NOTE"}]

# Per feed: the expected output for a blank row, and the fields a full row adds or overrides.
EXPECTED = {
    "patient": (
        {
            "identifier": [
                make_identifier("source-patient-id", " 007.0"),
                SOURCE_IDENTIFIER,
            ]
        },
        {
            "name": [{"family": "LAST_NAME", "given": ["FIRST_NAME"]}],
            "telecom": [
                make_identifier("email", "EMAIL") | {"rank": 1},
                make_identifier("phone", "PHONE") | {"rank": 1},
            ],
            "birth_date": "2000-02-29",
            "gender": "female",
            "address": [{"line": ["ADDRESS_LINE"], "postal_code": "POSTAL_CODE"}],
        },
    ),
    "practitioner": (
        {"identifier": [make_identifier("npi", "42"), SOURCE_IDENTIFIER]},
        {
            "active": True,
            "gender": "Female",
            "qualification": [{"code": {"text": "QUALIFICATION"}}],
            "communication": [{"text": "LANGUAGE"}],
        },
    ),
    "practitioner_role": (
        {
            "practitioner": {"reference": "Practitioner/3"},
            "identifier": [make_identifier("npi", "42"), SOURCE_IDENTIFIER],
        },
        {
            "identifier": [
                make_identifier("npi", "42"),
                make_identifier("Plan-Id", "PLAN_ID"),
                SOURCE_IDENTIFIER,
            ],
            "active": True,
            "telecom": [make_identifier("phone", "PHONE")],
            "location": [make_display("ADDRESS_LINE CITY STATE POSTAL_CODE COUNTRY")],
            "specialty": [make_codeable_concept("SPECIALTY", "SPECIALTY_CODE")],
            "organization": make_display("ORGANIZATION_NAME"),
        },
    ),
    "allergy": (
        {"patient": PATIENT_REFERENCE},
        {
            "clinical_status": make_codeable_concept("Active", display=None),
            "type": "TYPE",
            "category": ["CATEGORY"],
            "criticality": "CRITICALITY",
            "code": NAMED_CODE,
            "encounter": make_display("FACILITY"),
            "onset_period": PERIOD,
            "recorded_date": "RECORDED_ON",
            "recorder": make_display("RECORDED_BY"),
            "note": NOTE,
            "reaction": [
                {
                    "substance": make_codeable_concept("SUBSTANCE", display=None),
                    "manifestation": [make_codeable_concept("REACTION", display=None)],
                    "exposure_route": make_codeable_concept("ROUTE", display=None),
                    "description": "REACTION",
                    "severity": "severe",
                }
            ],
        },
    ),
    "condition": (
        {"subject": PATIENT_REFERENCE},
        {
            "clinical_status": make_codeable_concept("Active", display=None),
            "category": [make_codeable_concept("CATEGORY")],
            "severity": make_codeable_concept("high"),
            "code": NAMED_CODE,
            "body_site": [make_codeable_concept("BODY_SITE", None)],
            "encounter": make_display("FACILITY"),
            "onset_period": PERIOD,
            "recorded_date": "RECORDED_ON",
            "recorder": make_display("RECORDED_BY"),
            "asserter": make_display("RECORDED_BY"),
            "stage": [{"summary": make_codeable_concept("SUMMARY")}],
            "note": NOTE,
        },
    ),
    "procedure": (
        {
            "subject": PATIENT_REFERENCE,
            "note": [{"text": "NA"}],
            "complication": [make_codeable_concept("NA")],
        },
        {
            "status": "Active",
            "category": make_codeable_concept("CATEGORY"),
            "code": NAMED_CODE,
            "performed_period": PERIOD,
            "recorder": make_display("RECORDED_BY"),
            "note": NOTE,
            "reason_code": [make_codeable_concept("REASON")],
            "body_site": [make_codeable_concept("BODY_SITE")],
            "outcome": make_codeable_concept("OUTCOME"),
            "complication": [make_codeable_concept("COMPLICATIONS")],
            "follow_up": [make_codeable_concept("FOLLOW_UP")],
            "location_name": "FACILITY",
        },
    ),
    "immunization": (
        {"patient": PATIENT_REFERENCE},
        {
            "status": "Active",
            "vaccine_code": NAMED_CODE,
            "occurrence": "ADMINISTERED_ON",
            "manufacturer": make_display("MANUFACTURER"),
            "lot_number": "LOT_NO",
            "site": make_codeable_concept("BODY_SITE"),
            "route": make_codeable_concept("ROUTE"),
            "dose_quantity": {"value": 0.5, "unit": "mL"},
            "performer": [
                {"actor": make_display("RECORDED_BY"), "function_code": "AP"}
            ],
            "reason_code": [make_codeable_concept("REASON")],
            "reaction": [{"detail": make_display("REACTION")}],
            "dose_number": 2,
            "expiration_date": "EXPIRATION_DATE",
            "note": NOTE,
            "location_name": "FACILITY",
        },
    ),
    "medication": (
        {"subject": PATIENT_REFERENCE},
        {
            "status": "Active",
            "medication": NAMED_CODE,
            "dosage_instruction": [
                {
                    "text": "0.5 mL",
                    "timing": {
                        "code": {"text": "FREQUENCY"},
                        "repeat": {
                            "frequency": 3,
                            "time_of_day": ["TIME_OF_DAY"],
                            "bounds_period": PERIOD,
                        },
                    },
                }
            ],
            "authored_on": "START_DATE",
            "performer": make_display("RECORDED_BY"),
            "requester": make_display("REQUESTED_BY"),
            "recorder": make_display("PRESCRIBER"),
            "note": NOTE,
        },
    ),
    "encounter": (
        {"subject": PATIENT_REFERENCE},
        {
            "status": "Active",
            "type": [make_codeable_concept("TYPE")],
            "service_type": make_codeable_concept("SERVICE_TYPE"),
            "service_provider": make_display("FACILITY"),
            "reason_code": [make_codeable_concept("DESCRIPTION")],
            "location": [{"location": make_display("LOCATION")}],
            "visit_class": {"code": "VISIT_CLASS", "display": "VISIT_CLASS"},
            "period": PERIOD,
            "participant": [{"individual": make_display("PROVIDER")}],
            "role_specialty": [make_codeable_concept("SPECIALTY", None)],
        },
    ),
    "diagnostic_report": (
        {"subject": PATIENT_REFERENCE, "conclusion": "NA"},
        {
            "status": "Active",
            "category": [make_codeable_concept("category")],
            "code": NAMED_CODE,
            "encounter": make_display("FACILITY"),
            "effective": "RECORDED_ON",
            "issued": "ISSUED_DATET00:00:00Z",
            "performer": [make_display("RECORDED_BY")],
            "results_interpreter": [make_display("ISSUER")],
            "conclusion": "NOTE",
            "value_quantity": {"value": 85.0, "unit": "UNIT"},
            "interpretation": [make_codeable_concept("RESULT", "result")],
            "reference_range": [
                {
                    "low": {"value": 70.0, "unit": "mg/dL"},
                    "high": {"value": 99.0, "unit": "mg/dL"},
                }
            ],
        },
    ),
    "vitals": (
        {
            "subject": PATIENT_REFERENCE,
            "category": [make_codeable_concept("vital-signs")],
        },
        {
            "status": "Active",
            "code": NAMED_CODE,
            "effective": "RECORDED_ON",
            "performer": [make_display("RECORDED_BY")],
            "interpretation": [{"coding": [{"code": "RESULT"}]}],
            "value_quantity": {"value": 98.6, "unit": "°F"},
            "reference_range": [
                {
                    "low": {"value": 150.0, "unit": "cm"},
                    "high": {"value": 190.0, "unit": None},
                    "text": "150cm - 190",
                }
            ],
        },
    ),
    "social_history": (
        {
            "subject": PATIENT_REFERENCE,
            "category": [make_codeable_concept("social-history")],
            "note": [{"text": "NA"}],
        },
        {
            "status": "Active",
            "code": NAMED_CODE,
            "effective": "START_DATE",
            "issued": "RECORDED_ONT00:00:00Z",
            "value_concept": make_codeable_concept("FREQUENCY", None),
            "note": NOTE,
            "performer_name": [{"text": "RECORDED_BY"}],
        },
    ),
    "coverage": (
        dict.fromkeys(["beneficiary", "subscriber", "policy_holder"], PATIENT_REFERENCE)
        | {"identifier": [SOURCE_IDENTIFIER]},
        {
            "identifier": [
                SOURCE_IDENTIFIER,
                make_identifier("Policy-Number", "POLICY_NUMBER"),
                make_identifier("Plan-Id", "PLAN_ID"),
            ],
            "status": "Active",
            "type": make_codeable_concept("TYPE"),
            "subscriber_id": "SUBSCRIBER_ID",
            "relationship": make_codeable_concept("RELATIONSHIP"),
            "payor": [make_display("ISSUER")],
            "period": PERIOD,
            "plan_class": [
                {"name": "PLAN_NAME", "type": make_codeable_concept("PLAN_TYPE")}
            ],
            "cost_to_beneficiary": [
                {"type": make_codeable_concept("SERVICES"), "value": 120.0}
            ],
        },
    ),
    "explanation_of_benefit": (
        {"patient": PATIENT_REFERENCE},
        {
            "status": "active",
            "created": "RECORDED_ON",
            "claim_number": "CLAIM_NUMBER",
            "type": {"coding": [{"code": "TYPE", "display": "TYPE"}]},
            "total": [
                {"category": "submitted", "value": Decimal("120.51"), "currency": "$"},
                {
                    "category": "paidtoprovider",
                    "value": Decimal("99.00"),
                    "currency": "€",
                },
            ],
            "billable_period": PERIOD,
            "diagnosis": [make_codeable_concept("DIAGNOSIS", "DIAGNOSIS_CODE")],
            "procedure": [NAMED_CODE],
            "provider_name": [{"text": "PROVIDER"}],
            "provider_phone": "PHONE",
        },
    ),
    "invoice": (
        {
            "identifier": [SOURCE_IDENTIFIER],
            "issuer": {"reference": "Organization/4"},
            "stored_issuer_id": 4,
            "issuer_name": " Organization_Name",
        },
        {
            "identifier": [SOURCE_IDENTIFIER, make_identifier("invoice_id", "BILL_ID")],
            "status": "Active",
            "bill_date": "BILL_DATE",
            "total_net": 120,
            "total_gross": 120,
            "extension": [
                {"url": "paymentStatus", "value": "PAYMENT_STATUS"},
                {"url": "payment_date", "value": "PAYMENT_DATE"},
            ],
        },
    ),
    "prior_authorization": (
        {},
        {
            "status": "active",
            "priority": "urgent",
            "authored_on": "REQUEST_DATE",
            "occurrence": "DUE_DATE",
            "occurrence_period": PERIOD,
            "location_reference": [make_display("LOCATION")],
            "reason_code": [make_codeable_concept("DIAGNOSIS", "DIAGNOSIS_CODE")],
            "note": NOTE,
            "quantity": {"value": 1.5},
            "category": [make_codeable_concept("CATEGORY")],
        },
    ),
    "care_plan": (
        {},
        {
            "status": "Active",
            "intent": "INTENT",
            "title": "NAME",
            "category": [make_codeable_concept("CATEGORY")],
            "description": "DESCRIPTION",
            "author": make_display("RECORDED_BY"),
            "contributor": [make_display("FACILITY")],
            "note": NOTE,
            "activity": [{"detail": {"code": ACTIVITY}}],
            "care_team_name": "CARE_TEAM_NAME",
            "goal_status": "GOAL_STATUS",
            "goal": make_codeable_concept("GOAL"),
            "problem_status": make_codeable_concept("PROBLEM_STATUS"),
            "problem": make_codeable_concept("PROBLEM"),
        },
    ),
    "care_team": (
        {},
        {
            "name": "CARE_TEAM_NAME",
            "category": [make_codeable_concept("CATEGORY")],
            "status": "Active",
            "period": PERIOD,
            "note": NOTE,
            "participant": [
                {
                    "on_behalf_of": make_display("ORGANIZATION_NAME"),
                    "member": make_display("NAME"),
                    "role": [make_codeable_concept("ROLE")],
                }
            ],
            "reason_code": [make_codeable_concept("REASON")],
            "telecom": [{"value": "PHONE"}],
            "care_plan_title": "CARE_PLAN_NAME",
            "care_plan_activity": [
                {"detail": {"code": make_codeable_concept("ACTIVITIES", None)}}
            ],
        },
    ),
}

QUERY_NAMES = {"medication": "medication_request", "coverage": "clinical_coverage"}
GENERATED_ID_COLUMNS = """id location_id role_id observation_id performer_id provider_id care_team_id goal_id
    condition_id care_plan_id""".split()


@pytest.fixture(scope="module")
def examples_dir(spark, tmp_path_factory) -> str:
    """Write a blank row, a full row and one invalid row per rejection case for each feed."""
    rows = []
    for feed, cols in CLINICAL_COLUMNS.items():
        full_row = {col: TYPED_CELLS.get(col, col.upper()) for col in cols}
        full_row |= CELL_OVERRIDES_BY_FEED.get(feed, {}) | {"feed": feed}
        required = {
            "feed",
            "patient_id",
            "npi",
            *["organization_name"] * (feed == "invoice"),
        }
        rows += [
            {col: text if col in required else "" for col, text in full_row.items()},
            full_row,
        ]
        rows += [full_row | {col: ""} for col in cols if col in required]
        invalid_values = {
            "patient": {"dob": "02/30/2000"},
            "invoice": {"amount": "1.5"},
        }
        if overrides := invalid_values.get(
            feed, {"patient_id": "8"} if "patient_id" in cols else None
        ):
            rows.append(full_row | overrides)
    stored_resources = [
        {"resource_type": "Patient", "identifiers": [{"value": "07"}]},
        {"resource_type": "Patient", "identifiers": [{"value": "7"}]},
        {"resource_type": "Practitioner", "identifiers": [{"value": "42.0"}]},
        {"resource_type": "Organization", "name": " Organization_Name"},
        {
            "resource_type": "Patient",
            "identifiers": [{"value": "8"}],
            "tenant": "other",
        },
    ]
    now = datetime(2024, 6, 30, tzinfo=UTC)
    return write_tables(
        tmp_path_factory.mktemp("examples"),
        clinical_rows=numbered(
            "row_id", rows, tenant="a", file_name="a.csv", modified_at=now
        ),
        stored_resources=numbered(
            "resource_id", stored_resources, tenant="a", last_updated=now
        ),
    )


@pytest.mark.parametrize("feed", CLINICAL_COLUMNS)
def test_loads_blank_and_full_rows_and_rejects_invalid_rows(spark, examples_dir, feed):
    load_feed = getattr(clinical, f"{QUERY_NAMES.get(feed, feed)}_load")
    rows = sorted(
        collect_records(load_feed(spark, examples_dir)),
        key=lambda row: row.pop("row_id"),
    )

    generated_ids = []
    for row in rows:
        assert row.pop("tenant") == "a"
        if feed == "care_team":
            assert row.pop("care_plan_team") == {"reference": f"CareTeam/{row['id']}"}
        generated_ids += [row.pop(name) for name in GENERATED_ID_COLUMNS if name in row]
    assert all(generated_ids) and len(set(generated_ids)) == len(generated_ids)
    expected_blank, full_overrides = EXPECTED[feed]
    actual = [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]
    assert actual == [expected_blank, expected_blank | full_overrides]
