"""Patient observation feeds: lab results, vital signs and social history."""

from pyspark.sql.functions import array, lit, lower

from healthfeeds.functions.dates import format_utc_midnight
from healthfeeds.functions.elements import (
    concept_from_text,
    codeable_concept,
    display,
    element,
    listed,
    concept_from_code,
    quantity,
    reference,
    texts,
)
from healthfeeds.functions.measures import lab_range, split_quantity, vital_range
from healthfeeds.functions.text import as_number, blank_to_default
from healthfeeds.plans.clinical.feed import (
    NOT_STATED,
    PATIENT_LINK,
    Feed,
    Fields,
    Source,
    rename,
    take,
)


def _diagnostic_report_fields(source: Source) -> Fields:
    return {
        "subject": PATIENT_LINK.reference(),
        "status": "status",
        "category": listed(codeable_concept(lower("category"))),
        "code": concept_from_code("code", "name"),
        "encounter": display("facility"),
        "effective": "recorded_on",
        "issued": format_utc_midnight("issued_date"),
        "performer": listed(display("recorded_by")),
        "results_interpreter": listed(display("issuer")),
        "conclusion": blank_to_default("note", NOT_STATED),
        "observation_id": source.new_id("Observation"),
        "value_quantity": quantity(as_number("value"), "unit"),
        "interpretation": listed(concept_from_text("result", lower("result"))),
        "reference_range": listed(lab_range("reference_range")),
    }


def _split_diagnostic_report(fields: Fields) -> dict[str, Fields]:
    rename(fields, effective_date_time="effective")
    observation = take(
        fields,
        id="observation_id",
        value_quantity="value_quantity",
        interpretation="interpretation",
        reference_range="reference_range",
    )
    fields["result"] = array(reference("Observation", observation["id"]))
    return {"Observation": observation}


DIAGNOSTIC_REPORT = Feed(
    name="diagnostic_report",
    resource_type="DiagnosticReport",
    record=_diagnostic_report_fields,
    split=_split_diagnostic_report,
    children_per_row=1,
    links_to=PATIENT_LINK,
)


def _vitals_fields(_: Source) -> Fields:
    return {
        "subject": PATIENT_LINK.reference(),
        "status": "status",
        "category": listed(codeable_concept(lit("vital-signs"))),
        "code": concept_from_code("code", "name"),
        "effective": "recorded_on",
        "performer": listed(display("recorded_by")),
        "interpretation": listed(element(coding=listed(element(code="result")))),
        "value_quantity": split_quantity("value"),
        "reference_range": listed(vital_range("reference_range")),
    }


def _split_vitals(fields: Fields) -> dict[str, Fields]:
    rename(fields, effective_date_time="effective")
    return {}


VITALS = Feed(
    name="vitals",
    resource_type="Observation",
    record=_vitals_fields,
    split=_split_vitals,
    links_to=PATIENT_LINK,
)


def _social_history_fields(source: Source) -> Fields:
    return {
        "subject": PATIENT_LINK.reference(),
        "status": "status",
        "category": listed(codeable_concept(lit("social-history"))),
        "code": concept_from_code("code", "name"),
        "effective": "start_date",
        "issued": format_utc_midnight("recorded_on"),
        "value_concept": concept_from_text("frequency", None),
        "note": texts(blank_to_default("note", NOT_STATED)),
        "performer_id": source.new_id("Practitioner"),
        "performer_name": texts("recorded_by"),
    }


def _split_social_history(fields: Fields) -> dict[str, Fields]:
    rename(
        fields, effective_date_time="effective", value_codeable_concept="value_concept"
    )
    performer = take(fields, id="performer_id", name="performer_name")
    fields["performer"] = array(reference("Practitioner", performer["id"]))
    return {"Practitioner": performer}


SOCIAL_HISTORY = Feed(
    name="social_history",
    resource_type="Observation",
    record=_social_history_fields,
    split=_split_social_history,
    children_per_row=1,
    links_to=PATIENT_LINK,
)
