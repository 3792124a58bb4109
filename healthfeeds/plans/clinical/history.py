"""Patient history feeds: allergies, conditions, treatments and encounters."""

from pyspark.sql.functions import array, get, lit, transform, when

from healthfeeds.functions.elements import (
    any_not_null,
    concept_without_display,
    concept_from_text,
    codeable_concept,
    display,
    element,
    given,
    link,
    listed,
    concept_from_code,
    period,
    record,
    reference,
    period_if_started,
    texts,
)
from healthfeeds.functions.measures import split_quantity
from healthfeeds.functions.text import as_integer, blank_to_default, recode
from healthfeeds.plans.clinical.feed import (
    NOT_STATED,
    PATIENT_LINK,
    Feed,
    Fields,
    Source,
    rename,
    take,
)

# Maps allergy feed severities to FHIR codes. Severity is omitted for any other value.
REACTION_SEVERITIES = {"low": "mild", "high": "severe"}

# The function code of the provider who administers a vaccine.
ADMINISTERING_PROVIDER = "AP"


def _allergy_fields(_: Source) -> Fields:
    reaction = element(
        substance=concept_without_display("substance"),
        manifestation=listed(concept_without_display("reaction")),
        exposure_route=concept_without_display("route"),
        description="reaction",
        severity=recode("severity", REACTION_SEVERITIES),
    )
    return {
        "patient": PATIENT_LINK.reference(),
        "clinical_status": concept_without_display("status"),
        "type": "type",
        "category": listed("category"),
        "criticality": "criticality",
        "code": concept_from_code("code", "name"),
        "encounter": display("facility"),
        "onset_period": period_if_started("start_date", "end_date"),
        "recorded_date": "recorded_on",
        "recorder": display("recorded_by"),
        "note": texts("note"),
        "reaction": listed(reaction),
    }


ALLERGY = Feed(
    name="allergy",
    resource_type="AllergyIntolerance",
    record=_allergy_fields,
    links_to=PATIENT_LINK,
)


def _condition_fields(_: Source) -> Fields:
    return {
        "subject": PATIENT_LINK.reference(),
        "clinical_status": concept_without_display("status"),
        "category": listed(codeable_concept("category")),
        "severity": codeable_concept("severity"),
        "code": concept_from_code("code", "name"),
        "body_site": listed(concept_from_text("body_site", None)),
        "encounter": display("facility"),
        "onset_period": period_if_started("start_date", "end_date"),
        "recorded_date": "recorded_on",
        "recorder": display("recorded_by"),
        "asserter": display("recorded_by"),
        "stage": listed(element(summary=codeable_concept("summary"))),
        "note": texts("note"),
    }


CONDITION = Feed(
    name="condition",
    resource_type="Condition",
    record=_condition_fields,
    links_to=PATIENT_LINK,
)


def _procedure_fields(source: Source) -> Fields:
    return {
        "subject": PATIENT_LINK.reference(),
        "status": "status",
        "category": codeable_concept("category"),
        "code": concept_from_code("code", "name"),
        "performed_period": period_if_started("start_date", "end_date"),
        "recorder": display("recorded_by"),
        "note": texts(blank_to_default("note", NOT_STATED)),
        "reason_code": listed(codeable_concept("reason")),
        "body_site": listed(codeable_concept("body_site")),
        "outcome": codeable_concept("outcome"),
        "complication": listed(
            codeable_concept(blank_to_default("complications", NOT_STATED))
        ),
        "follow_up": listed(codeable_concept("follow_up")),
        "location_id": source.new_id("Location"),
        "location_name": "facility",
    }


def _split_location(fields: Fields) -> dict[str, Fields]:
    location = take(fields, id="location_id", name="location_name")
    fields["location"] = reference("Location", location["id"])
    return {"Location": location}


PROCEDURE = Feed(
    name="procedure",
    resource_type="Procedure",
    record=_procedure_fields,
    split=_split_location,
    children_per_row=1,
    links_to=PATIENT_LINK,
)


def _immunization_fields(source: Source) -> Fields:
    performer = record(
        actor=display("recorded_by"), function_code=lit(ADMINISTERING_PROVIDER)
    )
    return {
        "patient": PATIENT_LINK.reference(),
        "status": "status",
        "vaccine_code": concept_from_text("name", "code"),
        "occurrence": "administered_on",
        "manufacturer": display("manufacturer"),
        "lot_number": "lot_no",
        "site": codeable_concept("body_site"),
        "route": codeable_concept("route"),
        "dose_quantity": split_quantity("dosage"),
        "performer": given("recorded_by", array(performer)),
        "reason_code": listed(codeable_concept("reason")),
        "reaction": listed(element(detail=display("reaction"))),
        "dose_number": as_integer("dose_no"),
        "expiration_date": "expiration_date",
        "note": texts("note"),
        "location_id": source.new_id("Location"),
        "location_name": "facility",
    }


def _split_immunization(fields: Fields) -> dict[str, Fields]:
    rename(fields, occurrence_date_time="occurrence")
    fields["performer"] = transform(
        fields["performer"],
        lambda entry: record(
            actor=entry["actor"],
            function=concept_without_display(entry["function_code"]),
        ),
    )
    fields["protocol_applied"] = listed(
        element(dose_number_positive_int=fields.pop("dose_number"))
    )
    return _split_location(fields)


IMMUNIZATION = Feed(
    name="immunization",
    resource_type="Immunization",
    record=_immunization_fields,
    split=_split_immunization,
    children_per_row=1,
    links_to=PATIENT_LINK,
)


def _medication_fields(_: Source) -> Fields:
    # Omit the schedule if only dates are set, and the instruction if only a time of day is set.
    schedule = when(
        any_not_null("no_of_pills", "time_of_day"),
        element(
            frequency=as_integer("no_of_pills"),
            time_of_day=listed("time_of_day"),
            bounds_period=period("start_date", "end_date"),
        ),
    )
    instruction = element(
        text="dosage", timing=element(code=element(text="frequency"), repeat=schedule)
    )
    return {
        "subject": PATIENT_LINK.reference(),
        "status": "status",
        "medication": concept_from_text("name", "code"),
        "dosage_instruction": when(
            any_not_null("frequency", "dosage", "no_of_pills"), listed(instruction)
        ),
        "authored_on": "start_date",
        "performer": display("recorded_by"),
        "requester": display("requested_by"),
        "recorder": display("prescriber"),
        "note": texts("note"),
    }


def _split_medication(fields: Fields) -> dict[str, Fields]:
    rename(fields, medication_codeable_concept="medication")
    return {}


MEDICATION = Feed(
    name="medication",
    resource_type="MedicationRequest",
    record=_medication_fields,
    split=_split_medication,
    links_to=PATIENT_LINK,
)


def _encounter_fields(source: Source) -> Fields:
    return {
        "subject": PATIENT_LINK.reference(),
        "status": "status",
        "type": listed(codeable_concept("type")),
        "service_type": codeable_concept("service_type"),
        "service_provider": display("facility"),
        "reason_code": listed(codeable_concept("description")),
        "location": listed(element(location=display("location"))),
        "visit_class": element(code="visit_class", display="visit_class"),
        "period": period_if_started("start_date", "end_date"),
        "participant": listed(element(individual=display("provider"))),
        "role_id": source.new_id("PractitionerRole"),
        "role_specialty": listed(concept_from_text("specialty", None)),
    }


def _split_encounter(fields: Fields) -> dict[str, Fields]:
    role = take(fields, id="role_id", specialty="role_specialty")
    individual = record(
        reference=link("PractitionerRole", role["id"]),
        display=get(fields["participant"], 0)["individual"]["display"],
    )
    fields["participant"] = array(record(individual=individual))
    fields["class"] = fields.pop("visit_class")
    return {"PractitionerRole": role}


ENCOUNTER = Feed(
    name="encounter",
    resource_type="Encounter",
    record=_encounter_fields,
    split=_split_encounter,
    children_per_row=1,
    links_to=PATIENT_LINK,
)
