"""Care planning feeds: authorizations, care plans and care teams. None references a patient."""

from pyspark.sql.functions import array

from healthfeeds.functions.elements import (
    concept_from_text,
    coding,
    codeable_concept,
    display,
    element,
    given,
    listed,
    period,
    record,
    reference,
    texts,
)
from healthfeeds.functions.text import as_number, folded
from healthfeeds.plans.clinical.feed import Feed, Fields, Source, rename, take


def _prior_authorization_fields(_: Source) -> Fields:
    return {
        "status": folded("status"),
        "priority": folded("priority"),
        "authored_on": "request_date",
        "occurrence": "due_date",
        "occurrence_period": period("start_date", "end_date"),
        "location_reference": listed(display("location")),
        "reason_code": listed(concept_from_text("diagnosis", "diagnosis_code")),
        "note": texts("note"),
        "quantity": element(value=as_number("units")),
        "category": listed(codeable_concept("category")),
    }


def _split_prior_authorization(fields: Fields) -> dict[str, Fields]:
    rename(fields, occurrence_date_time="occurrence", quantity_quantity="quantity")
    return {}


PRIOR_AUTHORIZATION = Feed(
    name="prior_authorization",
    resource_type="ServiceRequest",
    record=_prior_authorization_fields,
    split=_split_prior_authorization,
)


def _care_plan_fields(source: Source) -> Fields:
    activity = record(display="activities", coding=coding("activities", "activities"))
    return {
        "status": "status",
        "intent": "intent",
        "title": "name",
        "category": listed(codeable_concept("category")),
        "description": "description",
        "author": display("recorded_by"),
        "contributor": listed(display("facility")),
        "note": texts("note"),
        "activity": given("activities", array(record(detail=record(code=activity)))),
        "care_team_id": source.new_id("CareTeam"),
        "care_team_name": "care_team_name",
        "goal_id": source.new_id("Goal"),
        "goal_status": "goal_status",
        "goal": codeable_concept("goal"),
        "condition_id": source.new_id("Condition"),
        "problem_status": codeable_concept("problem_status"),
        "problem": codeable_concept("problem"),
    }


def _split_care_plan(fields: Fields) -> dict[str, Fields]:
    team = take(fields, id="care_team_id", name="care_team_name") | {
        "category": fields["category"]
    }
    goal = take(
        fields, id="goal_id", lifecycle_status="goal_status", description="goal"
    )
    condition = take(
        fields, id="condition_id", clinical_status="problem_status", code="problem"
    )
    fields["care_team"] = array(reference("CareTeam", team["id"]))
    fields["goal"] = array(reference("Goal", goal["id"]))
    fields["addresses"] = array(reference("Condition", condition["id"]))
    return {"CareTeam": team, "Goal": goal, "Condition": condition}


CARE_PLAN = Feed(
    name="care_plan",
    resource_type="CarePlan",
    record=_care_plan_fields,
    split=_split_care_plan,
    children_per_row=3,
)


def _care_team_fields(source: Source) -> Fields:
    participant = element(
        on_behalf_of=display("organization_name"),
        member=display("name"),
        role=listed(codeable_concept("role")),
    )
    activity = record(detail=record(code=concept_from_text("activities", None)))
    return {
        "name": "care_team_name",
        "category": listed(codeable_concept("category")),
        "status": "status",
        "period": period("start_date", "end_date"),
        "note": texts("note"),
        "participant": listed(participant),
        "reason_code": listed(codeable_concept("reason")),
        "telecom": listed(element(value="phone")),
        "care_plan_id": source.new_id("CarePlan"),
        "care_plan_title": "care_plan_name",
        "care_plan_activity": given("activities", array(activity)),
        "care_plan_team": reference("CareTeam", source.new_id("CareTeam")),
    }


def _split_care_team(fields: Fields) -> dict[str, Fields]:
    plan = take(
        fields,
        id="care_plan_id",
        title="care_plan_title",
        activity="care_plan_activity",
    )
    return {"CarePlan": plan | {"care_team": array(fields.pop("care_plan_team"))}}


CARE_TEAM = Feed(
    name="care_team",
    resource_type="CareTeam",
    record=_care_team_fields,
    split=_split_care_team,
    children_per_row=1,
)
