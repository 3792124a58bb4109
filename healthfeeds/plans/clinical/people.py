"""Patient, practitioner and practitioner role feeds."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, isnotnull, isnull, lit, lower

from healthfeeds.functions.dates import as_us_date
from healthfeeds.functions.elements import (
    address_text,
    display,
    element,
    given,
    listed,
    concept_from_code,
    system_value,
    texts,
)
from healthfeeds.functions.text import as_id, recode
from healthfeeds.plans.clinical.feed import (
    PATIENT_LINK,
    PRACTITIONER_LINK,
    Feed,
    Fields,
    Source,
)

# Maps patient feed genders to FHIR codes. Gender is omitted for any other value.
GENDERS = {"Male": "male", "Female": "female"}


def _patient_fields(source: Source) -> Fields:
    preferred_rank = lit(1)
    return {
        "identifier": array(
            system_value(source.patient_id_system, "patient_id"), source.identifier()
        ),
        "name": listed(element(family="last_name", given=listed("first_name"))),
        "telecom": listed(
            system_value("email", "email", rank=preferred_rank),
            system_value("phone", "phone", rank=preferred_rank),
        ),
        "birth_date": as_us_date("dob").cast("string"),
        "gender": recode("gender", GENDERS),
        "address": listed(
            element(line=listed("address_line"), postal_code="postal_code")
        ),
    }


def _patient_rejection_rules() -> dict[str, Column]:
    return {
        "no_patient_id": isnull("patient_id"),
        "bad_birth_date": isnotnull("dob") & as_us_date("dob").isNull(),
    }


PATIENT = Feed(
    name="patient",
    resource_type="Patient",
    record=_patient_fields,
    provides=PATIENT_LINK,
    rejections=_patient_rejection_rules,
)


def _practitioner_fields(source: Source) -> Fields:
    return {
        "identifier": array(system_value("npi", as_id("npi")), source.identifier()),
        "active": recode(lower("active"), {"true": True, "false": False}),
        "gender": "gender",
        "qualification": listed(element(code=element(text="qualification"))),
        "communication": texts("language"),
    }


PRACTITIONER = Feed(
    name="practitioner",
    resource_type="Practitioner",
    record=_practitioner_fields,
    provides=PRACTITIONER_LINK,
    rejections=lambda: {"bad_npi": as_id("npi").isNull()},
)


def _practitioner_role_fields(source: Source) -> Fields:
    address = address_text("address_line", "city", "state", "postal_code", "country")
    return {
        "practitioner": PRACTITIONER_LINK.reference(),
        "identifier": listed(
            system_value("npi", as_id("npi")),
            system_value("Plan-Id", "plan_id"),
            source.identifier(),
        ),
        "active": col("active") == "True",
        "telecom": listed(system_value("phone", "phone")),
        "location": given("address_line", array(display(address))),
        "specialty": listed(concept_from_code("specialty_code", "specialty")),
        "organization": display("organization_name"),
    }


PRACTITIONER_ROLE = Feed(
    name="practitioner_role",
    resource_type="PractitionerRole",
    record=_practitioner_role_fields,
    links_to=PRACTITIONER_LINK,
)
