"""The eighteen clinical CSV feeds and their mappings to FHIR resources.

To add a feed, list its columns in `healthfeeds.schemas`, define a `Feed` in the module for its
subject area, and register it in `FEEDS`.
"""

from healthfeeds.plans.clinical import billing, care, history, observations, people
from healthfeeds.plans.clinical.feed import Feed

# In load order: practitioners and patients come before the feeds that reference them.
FEEDS: dict[str, Feed] = {
    feed.name: feed
    for feed in (
        people.PRACTITIONER,
        people.PATIENT,
        people.PRACTITIONER_ROLE,
        history.ALLERGY,
        history.CONDITION,
        history.PROCEDURE,
        history.IMMUNIZATION,
        history.MEDICATION,
        history.ENCOUNTER,
        observations.DIAGNOSTIC_REPORT,
        observations.VITALS,
        observations.SOCIAL_HISTORY,
        billing.COVERAGE,
        billing.EXPLANATION_OF_BENEFIT,
        billing.INVOICE,
        care.PRIOR_AUTHORIZATION,
        care.CARE_PLAN,
        care.CARE_TEAM,
    )
}
